"""Evaluation metrics for scores and predictors, and baseline models for comparison.

The evaluated score is the historical download rate of a click's app, which needs no training.
"""

from pyspark.sql import DataFrame, SparkSession

from clickloom.models import baselines
from clickloom.models.stopping import best_round
from clickloom.operators import metrics
from clickloom.operators.counts import COUNT_KEYS
from clickloom.operators.logs import with_time_features
from clickloom.plans.submission import with_prediction, write_submission
from clickloom.queries.counts import CLICK_COUNTS_SQL, click_counts
from clickloom.schema import LABEL
from clickloom.session import create_small_dataframe
from clickloom.sources.storage import new_scratch_dir
from clickloom.sources.tables import load_logs, load_table

PAST_RATE_SCORES_SQL = """
SELECT *, coalesce(avg(is_attributed) FILTER (click_time IS NOT NULL) OVER (
              PARTITION BY app, click_time IS NULL ORDER BY click_time
              RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING), 0) AS score
FROM train_clicks WHERE is_attributed IN (0, 1)
"""

# Rank-sum AUC over the `judged` CTE, grouped by its `part` column.
AUC_BY_PART_SQL = """
SELECT part, count(*) FILTER (is_attributed = 1) AS positives,
       count(*) FILTER (is_attributed = 0) AS negatives,
       (sum(rank * is_attributed) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM (SELECT *, rank() OVER (PARTITION BY part ORDER BY score)
                + (count(*) OVER (PARTITION BY part, score) - 1) / 2 AS rank FROM judged)
GROUP BY part
"""


def past_rate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each labelled train click by the download rate of its app's earlier clicks."""
    return baselines.with_past_rate_score(load_table(spark, data_dir, "train_clicks"))


ROC_AUC_BY_SEGMENT_SQL = f"""
WITH judged AS (
    SELECT *, unnest([{{'segment': 'all', 'segment_value': NULL}},
                      {{'segment': 'day', 'segment_value': day(click_time)}},
                      {{'segment': 'channel', 'segment_value': channel}}]) AS part
    FROM ({PAST_RATE_SCORES_SQL})
)
SELECT part.*, positives, negatives, auc FROM ({AUC_BY_PART_SQL})
"""


def roc_auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC overall, by day of month and by channel."""
    scored = with_time_features(past_rate_scores(spark, data_dir))
    return metrics.auc_by_segment(scored, ["day", "channel"])


FEATURE_AUC_SCREEN_SQL = f"""
WITH judged AS (
    FROM ({CLICK_COUNTS_SQL})
    UNPIVOT (score FOR part IN (ip, n_channels, ip_app_count, ip_app_os_count))
    WHERE is_attributed IN (0, 1)
)
SELECT part AS predictor, positives, negatives, auc FROM ({AUC_BY_PART_SQL})
"""


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate AUC of `ip` and each count feature."""
    return metrics.auc_by_predictor(click_counts(spark, data_dir), ["ip", *COUNT_KEYS])


THRESHOLD_SEARCH_SQL = f"""
WITH counted AS (
    SELECT milli::INT AS threshold_milli,
           count(*) FILTER (score > milli / 1000 AND is_attributed = 1) AS tp,
           count(*) FILTER (score > milli / 1000 AND is_attributed = 0) AS fp,
           count(*) FILTER (score <= milli / 1000 AND is_attributed = 1) AS fn,
           count(*) FILTER (score <= milli / 1000 AND is_attributed = 0) AS tn
    FROM (SELECT score, is_attributed, unnest(range(1000)) AS milli FROM ({PAST_RATE_SCORES_SQL}))
    GROUP BY milli
)
SELECT *, if(tp = 0, 0, tp / (tp + fp)) AS precision, if(tp = 0, 0, tp / (tp + fn)) AS recall,
       if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1,
       row_number() OVER (ORDER BY f1 DESC, threshold_milli) = 1 AS is_best
FROM counted
"""


def threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 at 1,000 score thresholds."""
    return metrics.threshold_curve(past_rate_scores(spark, data_dir))


SCORE_DECILE_LIFT_SQL = f"""
WITH tenths AS (
    SELECT decile::INT AS decile, count(*) AS click_count, sum(is_attributed)::BIGINT AS downloads,
           avg(score) AS mean_score, avg(is_attributed) AS download_rate
    FROM (SELECT *, 1 + 10 * (row_number() OVER (ORDER BY score DESC, row_id) - 1)
                        // count(*) OVER () AS decile
          FROM ({PAST_RATE_SCORES_SQL}))
    GROUP BY ALL
)
SELECT *, download_rate / nullif(sum(downloads) OVER () / sum(click_count) OVER (), 0) AS lift,
       sum(downloads) OVER (ORDER BY decile) / nullif(sum(downloads) OVER (), 0) AS captured
FROM tenths
"""


def score_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and the cumulative share of downloads for each score decile."""
    return metrics.decile_lift(past_rate_scores(spark, data_dir), "row_id")


RATE_BASELINE_SUBMISSION_SQL = """
WITH counted AS (
    SELECT [app, channel] AS key, count(*) FILTER (is_attributed = 1) AS p,
           count(*) FILTER (is_attributed = 0) AS n
    FROM train_clicks GROUP BY ALL
),
weighed AS (SELECT key, p * sum(n) OVER () AS pro, n * sum(p) OVER () AS contra FROM counted)
SELECT click_id, coalesce(pro / nullif(pro + contra, 0), 0.5) AS score,
       (score > 0.5)::INT AS is_attributed
FROM test_clicks LEFT JOIN weighed ON key IS NOT DISTINCT FROM [app, channel]
"""


def rate_baseline_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a submission scored by the class-balanced download rate per (app, channel)."""
    train, test = load_logs(spark, data_dir)
    predictions = with_prediction(baselines.with_balanced_rate_score(train, test))
    write_submission(predictions, test, new_scratch_dir(spark, "submission"))
    return predictions.select("click_id", "score", LABEL)


def category_boosting_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-round AUC for an additive model boosted cyclically over categorical predictors."""
    clicks = with_time_features(load_table(spark, data_dir, "train_clicks"))
    settings = baselines.AdditiveSettings()
    history = baselines.boost_categories(clicks, "row_id", settings)
    rows = [
        (
            iteration,
            settings.predictor(iteration),
            train_auc,
            valid_auc,
            best_round(history[:iteration]),
        )
        for iteration, train_auc, valid_auc in history
    ]
    schema = "iteration int, predictor string, train_auc double, valid_auc double, best_iteration int"
    return create_small_dataframe(spark, rows, schema)
