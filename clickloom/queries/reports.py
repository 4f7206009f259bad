"""Click log reports: conversion rates, drift, key cardinality and suspected fraud."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import profiles
from clickloom.operators.history import HISTORY_KEY_COLUMNS
from clickloom.operators.logs import with_time_features
from clickloom.queries.history import CLICKS_BY_KEY_SUBSET_SQL
from clickloom.queries.logs import COMBINED_LOG_SQL, TIMED_LOG_SQL, timed_log
from clickloom.schema import CATEGORICAL, CODE_COLUMNS, TIME_FEATURES
from clickloom.sources.tables import load_table

CONVERSION_BY_CATEGORY_SQL = f"""
SELECT predictor, category, count(*) AS click_count,
       count(*) FILTER (is_attributed IN (0, 1)) AS labelled,
       count(*) FILTER (is_attributed = 1) AS downloads,
       downloads / nullif(labelled, 0) AS download_rate
FROM ({TIMED_LOG_SQL})
UNPIVOT INCLUDE NULLS (category FOR predictor IN (app, device, os, channel, hour, day))
WHERE split = 'train' GROUP BY predictor, category
"""


def conversion_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clicks, downloads and download rate per value of the six categorical predictors."""
    clicks = with_time_features(load_table(spark, data_dir, "train_clicks"))
    return profiles.conversion_rates(clicks, CATEGORICAL)


TRAIN_TEST_DRIFT_SQL = f"""
WITH counted AS (
    SELECT predictor, count(*) FILTER (split = 'train') AS a, count(*) FILTER (split = 'test') AS b
    FROM ({TIMED_LOG_SQL})
    UNPIVOT INCLUDE NULLS (value FOR predictor IN (ip, app, device, os, channel, hour, day))
    GROUP BY predictor, value
),
compared AS (
    SELECT *, abs(a / nullif(sum(a) OVER own, 0) - b / nullif(sum(b) OVER own, 0)) AS difference
    FROM counted WINDOW own AS (PARTITION BY predictor)
)
SELECT predictor, count(*) FILTER (a > 0) AS train_values, count(*) FILTER (b > 0) AS test_values,
       count(*) FILTER (a = 0) AS unseen_values, sum(if(a = 0, b, 0))::BIGINT AS unseen_clicks,
       sum(difference) / 2 AS distance
FROM compared GROUP BY predictor
"""


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each raw predictor's train/test drift as total variation distance."""
    return profiles.compute_drift(
        timed_log(spark, data_dir), [*CODE_COLUMNS, *TIME_FEATURES]
    )


KEY_SUBSET_PROFILE_SQL = f"""
WITH clicks AS ({COMBINED_LOG_SQL})
SELECT key_columns, count(*) AS group_count, count(*) FILTER (size = 1) AS single_click_groups,
       max(size) AS largest_group
FROM (SELECT key_columns, count(*) AS size FROM ({CLICKS_BY_KEY_SUBSET_SQL})
      GROUP BY key_columns, key)
GROUP BY key_columns
"""


def key_subset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile cardinality and group sizes for all 31 combinations of key columns."""
    return profiles.profile_key_subsets(timed_log(spark, data_dir), HISTORY_KEY_COLUMNS)


TOP_NONCONVERTING_IPS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, ip)::INT AS suspect_rank, ip,
       count(*) AS click_count, count(DISTINCT app) AS apps, count(DISTINCT channel) AS channels,
       max(in_hour) AS peak_hour_clicks
FROM (SELECT *, count(click_time) OVER (PARTITION BY ip, date_trunc('hour', click_time)) AS in_hour
      FROM train_clicks WHERE ip IS NOT NULL AND is_attributed IN (0, 1))
GROUP BY ip HAVING max(is_attributed) = 0 QUALIFY suspect_rank <= 100
"""


def top_nonconverting_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 IPs by click count among those with no downloads."""
    return profiles.find_nonconverting_ips(load_table(spark, data_dir, "train_clicks"))
