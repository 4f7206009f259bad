"""Per-click count features: computation, storage, lookup and encoding for model input."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.models.matrix import MatrixCoding
from clickloom.operators import counts
from clickloom.operators.counts import COUNT_KEYS
from clickloom.operators.feed import distinct_clicks
from clickloom.operators.logs import CLICK_KEY, split_logs, with_time_features
from clickloom.plans.features import PREDICTORS_WITHOUT_TOPICS, build_count_sets
from clickloom.queries.logs import TIMED_LOG_SQL, timed_log
from clickloom.sources.feature_store import FeatureStore
from clickloom.sources.storage import materialize, new_scratch_dir
from clickloom.sources.tables import load_table

CLICK_COUNTS_SQL = f"""
SELECT *, count(channel) OVER (PARTITION BY ip, day, hour) AS n_channels,
       count(channel) OVER (PARTITION BY ip, app) AS ip_app_count,
       count(channel) OVER (PARTITION BY ip, app, os) AS ip_app_os_count
FROM ({TIMED_LOG_SQL})
"""


def click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clicks with time and per-IP count features, bypassing the feature store."""
    return counts.with_counts(timed_log(spark, data_dir))


def _build_count_store(clicks: DataFrame) -> FeatureStore:
    store = FeatureStore(
        clicks.sparkSession, new_scratch_dir(clicks.sparkSession, "features")
    )
    build_count_sets(clicks, store)
    return store


COUNT_FEATURE_SETS_SQL = f"""
SELECT split, id, day, hour, n_channels, ip_app_count, ip_app_os_count FROM ({CLICK_COUNTS_SQL})
"""


def count_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the three count feature sets, then reload them and join them to each click."""
    clicks = timed_log(spark, data_dir)
    enriched = _build_count_store(clicks).attach(clicks, list(COUNT_KEYS))
    return enriched.select(*CLICK_KEY, "day", "hour", *COUNT_KEYS)


FEATURE_STORE_LOOKUP_SQL = f"""
WITH clicks AS ({TIMED_LOG_SQL}),
a AS (SELECT [ip, day, hour] AS key, count(channel) AS n_channels FROM clicks GROUP BY ALL),
b AS (SELECT [ip, app] AS key, count(channel) AS ip_app_count FROM clicks GROUP BY ALL),
c AS (SELECT [ip, app, os] AS key, count(channel) AS ip_app_os_count FROM clicks GROUP BY ALL)
SELECT click_id, n_channels, ip_app_count, ip_app_os_count
FROM (SELECT DISTINCT * FROM click_feed)
LEFT JOIN a ON a.key IS NOT DISTINCT FROM [ip, day(click_time), hour(click_time)]
LEFT JOIN b ON b.key IS NOT DISTINCT FROM [ip, app]
LEFT JOIN c ON c.key IS NOT DISTINCT FROM [ip, app, os]
"""


def feature_store_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up stored count features for each click in the feed; unseen keys get null."""
    feed_clicks = materialize(
        distinct_clicks(load_table(spark, data_dir, "click_feed"))
    )
    store = _build_count_store(timed_log(spark, data_dir))
    return store.attach(with_time_features(feed_clicks), list(COUNT_KEYS)).select(
        "click_id", *COUNT_KEYS
    )


POINT_IN_TIME_COUNTS_SQL = f"""
WITH clicks AS ({TIMED_LOG_SQL})
SELECT split, id,
       count(channel) OVER (PARTITION BY ip, day, hour ORDER BY click_time) AS n_channels,
       count(channel) OVER (PARTITION BY ip, app ORDER BY click_time) AS ip_app_count,
       count(channel) OVER (PARTITION BY ip, app, os ORDER BY click_time) AS ip_app_os_count
FROM clicks WHERE click_time IS NOT NULL
UNION ALL BY NAME SELECT split, id FROM clicks WHERE click_time IS NULL
"""


def point_in_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three count features as of each click's timestamp."""
    return counts.with_running_counts(timed_log(spark, data_dir)).select(
        *CLICK_KEY, *COUNT_KEYS
    )


DISTINCT_CHANNEL_COUNTS_SQL = f"""
SELECT split, id, count(DISTINCT channel) OVER (PARTITION BY ip, day, hour) AS hour_channels,
       count(DISTINCT channel) OVER (PARTITION BY ip, app) AS ip_app_channels,
       count(DISTINCT channel) OVER (PARTITION BY ip, app, os) AS ip_app_os_channels
FROM ({TIMED_LOG_SQL})
"""


def distinct_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each click's distinct channel counts for the three IP-based grouping keys."""
    channel_counts = counts.with_distinct_channels(timed_log(spark, data_dir))
    return channel_counts.select(*CLICK_KEY, *counts.DISTINCT_CHANNEL_KEYS)


TRAINING_MATRIX_SQL = f"""
WITH clicks AS ({CLICK_COUNTS_SQL}),
known AS (
    SELECT list_sort(list_distinct(list(COLUMNS('^(app|device|os|channel|hour|day)$')))) AS '\\1s'
    FROM clicks WHERE split = 'train'
)
SELECT split, id, coalesce(ip, -1)::DOUBLE AS ip,
       coalesce(list_position(apps, app) - 1, len(apps))::INT AS app_code,
       coalesce(list_position(devices, device) - 1, len(devices))::INT AS device_code,
       coalesce(list_position(oss, os) - 1, len(oss))::INT AS os_code,
       coalesce(list_position(channels, channel) - 1, len(channels))::INT AS channel_code,
       coalesce(list_position(known.hours, hour) - 1, len(known.hours))::INT AS hour_code,
       coalesce(list_position(known.days, day) - 1, len(known.days))::INT AS day_code,
       n_channels::DOUBLE AS n_channels, ip_app_count::DOUBLE AS ip_app_count,
       ip_app_os_count::DOUBLE AS ip_app_os_count, is_attributed
FROM clicks, known
"""


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix for all clicks, with category encodings fit on the train log."""
    clicks = timed_log(spark, data_dir)
    encoder = MatrixCoding.of_all_values(
        split_logs(clicks)[0], PREDICTORS_WITHOUT_TOPICS
    )
    return encoder.apply(counts.with_counts(clicks), CLICK_KEY)
