"""Queries that union, split and sample the click logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickloom.operators import logs, sampling
from clickloom.schema import LABEL
from clickloom.session import run_concurrently
from clickloom.sources.storage import new_scratch_dir, write_table
from clickloom.sources.tables import load_logs, load_table

HEAD_ROWS = 100_000

COMBINED_LOG_SQL = """
SELECT 'train' AS split, row_id AS id, ip, app, device, os, channel, click_time, is_attributed
FROM train_clicks
UNION ALL
SELECT 'test', click_id, ip, app, device, os, channel, click_time, NULL FROM test_clicks
"""

TIMED_LOG_SQL = f"""
SELECT *, hour(click_time)::INT AS hour, day(click_time)::INT AS day FROM ({COMBINED_LOG_SQL})
"""


def timed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the train and test logs and add `hour` and `day`, as input to most feature jobs."""
    return logs.with_time_features(logs.union_logs(*load_logs(spark, data_dir)))


TIME_FEATURES_SQL = f"SELECT * EXCLUDE (click_time) FROM ({TIMED_LOG_SQL})"


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clicks with `click_time` replaced by the hour and day of month."""
    return timed_log(spark, data_dir).drop("click_time")


HEAD_ROWS_SQL = f"""
SELECT * FROM ({COMBINED_LOG_SQL})
QUALIFY row_number() OVER (PARTITION BY split ORDER BY id) <= {HEAD_ROWS}
"""


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100,000 rows of each log."""
    tables = dict(zip(("row_id", "click_id"), load_logs(spark, data_dir)))
    heads = run_concurrently(
        spark, lambda key: logs.filter_first_rows(tables[key], key, HEAD_ROWS), tables
    )
    return logs.union_logs(*heads)


BIND_TRAIN_TEST_SQL = f"""
SELECT row_number() OVER (ORDER BY split = 'test', id) - 1 AS row_no, * FROM ({COMBINED_LOG_SQL})
"""


def bind_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both logs, assign row numbers and restore `split` from the train/test boundary."""
    numbered, boundary = logs.add_row_numbers(
        logs.union_logs(*load_logs(spark, data_dir))
    )
    splits = zip(("train", "test"), logs.split_at_boundary(numbered, boundary))
    restored = logs.union_rows(
        [df.withColumn("split", lit(name)) for name, df in splits]
    )
    return restored.select("row_no", *restored.drop("row_no").columns)


CLASS_BALANCE_SQL = """
WITH counted AS (
    SELECT 'train' AS split, count(*) AS row_count,
           count(*) FILTER (is_attributed = 1) AS positives,
           count(*) FILTER (is_attributed = 0) AS negatives
    FROM train_clicks
    UNION ALL
    SELECT 'test', count(*), 0, 0 FROM test_clicks
)
SELECT *, row_count - positives - negatives AS unlabelled,
       positives / nullif(row_count, 0) AS positive_ratio,
       positive_ratio / nullif(1 - positive_ratio, 0) AS keep_rate
FROM counted
"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each log's size, class balance and the negative sampling rate that balances it."""
    splits = zip(
        ("train", "test"), logs.split_logs(logs.union_logs(*load_logs(spark, data_dir)))
    )
    return logs.union_rows(
        [
            sampling.class_balance(df).select(lit(name).alias("split"), "*")
            for name, df in splits
        ]
    )


def _union_with_roles(**tables: DataFrame) -> DataFrame:
    return logs.union_rows(
        [
            df.select("row_id", LABEL, lit(role).alias("role"))
            for role, df in tables.items()
        ]
    )


VALIDATION_HOLDOUT_SQL = f"""
SELECT row_id, is_attributed,
       if(row_number() OVER (ORDER BY row_id DESC) <= {sampling.VALIDATION_ROWS}, 'valid', 'train')
           AS role
FROM train_clicks
"""


def validation_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each train click a `role`, holding out the last 25,000 rows for validation."""
    train, valid = sampling.split_tail_holdout(
        load_table(spark, data_dir, "train_clicks"), "row_id"
    )
    return _union_with_roles(train=train, valid=valid)


def negative_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the train log to all positives and exactly as many negatives."""
    return sampling.downsample_negatives(
        load_table(spark, data_dir, "train_clicks"), "row_id"
    )


def balanced_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write balanced train and validation tables, and return each labelled click's `role`."""
    clicks = load_table(spark, data_dir, "train_clicks")
    output_dir = new_scratch_dir(spark, "balanced")
    is_sampled = sampling.balanced_sample_condition(clicks, "row_id")
    sample = clicks.filter(is_sampled)
    splits = sampling.split_holdout(
        sample, sampling.stratified_tail_condition(sample, "row_id")
    )._asdict()
    written = run_concurrently(
        spark, lambda role: write_table(splits[role], f"{output_dir}/{role}"), splits
    )
    dropped = sampling.filter_by_label(clicks, 0).filter(~is_sampled)
    return _union_with_roles(**dict(zip(splits, written)), dropped=dropped)


def negative_downsample_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an approximately balanced sample with inverse probability weights."""
    sample = sampling.downsample_by_rate(
        load_table(spark, data_dir, "train_clicks"), "row_id"
    )
    return sample.select("row_id", LABEL, "weight")
