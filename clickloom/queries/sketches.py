"""Approximate queries served from sketches and histograms instead of raw clicks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.operators import sketches
from clickloom.operators.counts import COUNT_KEYS
from clickloom.operators.history import with_history
from clickloom.queries.counts import click_counts
from clickloom.queries.evaluation import past_rate_scores
from clickloom.queries.logs import COMBINED_LOG_SQL, timed_log
from clickloom.sources.storage import new_scratch_dir, write_table
from clickloom.sources.tables import load_table


def approx_distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct IP count per app and channel from saved daily sketches."""
    keys = ["app", "channel"]
    daily_sketches = sketches.build_daily_reach_sketches(
        timed_log(spark, data_dir), keys
    )
    return sketches.merge_reach_sketches(
        write_table(daily_sketches, new_scratch_dir(spark, "reach")), keys
    )


def approx_ip_app_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each test click's `ip_app_count` from a saved sketch.

    For 99% of (ip, app) pairs, the overestimate is at most 1/50,000 of the total click count.
    """
    output_dir = new_scratch_dir(spark, "count-sketch")
    clicks = timed_log(spark, data_dir).dropna(subset="channel")
    sketches.CountSketch.of(clicks, ["ip", "app"], error=1 / 50_000).save(output_dir)
    test = load_table(spark, data_dir, "test_clicks")
    output_col = "approx_ip_app_count"
    return (
        sketches.CountSketch.load(spark, output_dir)
        .estimate(test, output_col)
        .select("click_id", output_col)
    )


APPROX_HEAVY_KEYS_SQL = f"""
WITH clicks AS ({COMBINED_LOG_SQL})
SELECT CASE grouping(app, os) WHEN 3 THEN 'ip' WHEN 1 THEN 'ip_app' ELSE 'ip_app_os' END
           AS key_columns,
       ip, app, os, count(*) AS approx_clicks
FROM clicks GROUP BY ip, ROLLUP (app, os) HAVING 1000 * count(*) >= (SELECT count(*) FROM clicks)
"""


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ip, (ip, app) and (ip, app, os) keys with at least 0.1% of all clicks."""
    key_sets = {"ip": ["ip"], "ip_app": ["ip", "app"], "ip_app_os": ["ip", "app", "os"]}
    heavy_hitters = sketches.find_heavy_hitters(timed_log(spark, data_dir), key_sets)
    return heavy_hitters.withColumnRenamed("clicks", "approx_clicks")


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-channel percentiles of the time to the next click from the same IP."""
    clicks = load_table(spark, data_dir, "train_clicks")
    gaps = with_history(clicks, ["ip"], deltas_in=[col("row_id")])
    percentiles = sketches.approx_percentiles(
        gaps, ["channel"], "next_secs", (10, 50, 90, 99), rank_error=0.002
    )
    return percentiles.selectExpr(
        "channel", "pct", "size AS gap_count", "percentile AS gap_secs"
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 99 edges that divide each count feature into 100 quantile bins, per split."""
    values = click_counts(spark, data_dir).unpivot(
        "split", list(COUNT_KEYS), "predictor", "value"
    )
    group_cols = ["split", "predictor"]
    percentiles = sketches.approx_percentiles(
        values, group_cols, "value", range(1, 100), rank_error=0.0005
    )
    return percentiles.selectExpr(*group_cols, "pct", "percentile AS edge")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative AUC of the past-rate score from saved daily histograms."""
    histograms = sketches.daily_score_histograms(past_rate_scores(spark, data_dir))
    return sketches.daily_auc(
        write_table(histograms, new_scratch_dir(spark, "score-histograms"))
    )
