"""Tests for time, count and history features against hand-computed or brute-force results."""

import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from clickloom.functions import times
from clickloom.operators.counts import COUNT_KEYS, with_counts
from clickloom.operators.logs import with_time_features
from clickloom.session import create_small_dataframe
from tests.support import collect_sorted


@pytest.fixture
def ten_clicks(spark):
    rows = [
        (0, 1, 10, 13, 100, "2017-11-07 09:00:00", 0),
        (1, 1, 10, 13, 100, "2017-11-07 09:00:00", 1),
        (2, 1, 20, 13, 200, "2017-11-07 09:59:59", 0),
        (3, 1, 10, 19, 100, "2017-11-07 10:00:00", 0),
        (4, 2, 10, 13, 100, "2017-11-07 09:30:00", 0),
        (5, 2, 20, 13, 300, "2017-11-07 15:30:00", 1),
        (6, 3, 10, 19, 100, "2017-11-08 23:59:59", 0),
        (7, 3, 20, 19, 200, "2017-11-09 00:00:00", 0),
        (8, 1, 10, 13, 100, "2017-11-10 04:00:00", None),
        (9, 4, 30, 22, 400, "2017-11-10 04:00:00", None),
    ]
    schema = "id bigint, ip int, app int, os int, channel int, click_time string, is_attributed int"
    clicks_df = create_small_dataframe(spark, rows, schema).withColumn(
        "split", lit("train")
    )
    return clicks_df.withColumn("click_time", col("click_time").cast("timestamp_ntz"))


def test_count_features_count_clicks_not_distinct_channels(ten_clicks):
    counts_df = with_counts(with_time_features(ten_clicks))
    assert collect_sorted(counts_df, "id", "day", "hour", *COUNT_KEYS) == [
        (0, 7, 9, 3, 4, 3),
        (1, 7, 9, 3, 4, 3),
        (2, 7, 9, 3, 1, 1),
        (3, 7, 10, 1, 4, 1),
        (4, 7, 9, 1, 1, 1),
        (5, 7, 15, 1, 1, 1),
        (6, 8, 23, 1, 1, 1),
        (7, 9, 0, 1, 1, 1),
        (8, 10, 4, 1, 4, 3),
        (9, 10, 4, 1, 1, 1),
    ]


def test_counts_do_not_overflow_at_16_bits(spark):
    constant_columns = dict.fromkeys(
        ("ip", "app", "os", "channel", "day", "hour"), lit(1)
    )
    counts_df = with_counts(spark.range(65_536).withColumns(constant_columns))
    assert collect_sorted(counts_df.select(*COUNT_KEYS).distinct()) == [(65_536,) * 3]


@pytest.mark.parametrize(
    "moment",
    [
        datetime(2025, 3, 9, 2, 30, 0, 123),
        datetime(1969, 12, 31, 23, 59, 59, 250000),
        datetime(1, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59, 999999),
    ],
)
def test_timestamp_functions_ignore_session_time_zone(spark, moment):
    time_col = col("time")
    epoch_micros = times.to_epoch_micros(time_col)
    derived_columns = [epoch_micros, times.from_epoch_micros(epoch_micros)]
    derived_columns += [times.hour_start(time_col), times.format_timestamp(time_col)]
    assert collect_sorted(
        create_small_dataframe(spark, [(moment,)], "time timestamp_ntz").select(
            *derived_columns
        )
    ) == [
        (
            (moment - datetime(1970, 1, 1)) // datetime.resolution,
            moment,
            moment.replace(minute=0, second=0, microsecond=0),
            moment.isoformat(" ", "seconds"),
        )
    ]
