import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from clickloom.operators.joins import Lookup, attach, materialize_lookup
from clickloom.operators.skew import (
    ROWS_PER_TASK_KEY,
    find_hot_keys,
    get_hot_key_threshold,
    partition_non_hot_keys,
)
from clickloom.session import default_settings
from tests.support import get_physical_plan, collect_sorted


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 30,000 rows: a third have a null key and the rest have unique keys."""
    return spark.range(30_000).withColumn("key", when(col("id") % 3 > 0, col("id")))


def test_only_skewed_key_is_detected_as_hot(lopsided, as_if_large):
    hot_keys, hot_ids = find_hot_keys(lopsided, ["key"], ["id"])
    assert collect_sorted(
        lopsided.filter(hot_keys.matches(lopsided)).select("key").distinct()
    ) == [(None,)]
    assert not hot_ids


def test_keys_below_threshold_are_not_hot(lopsided):
    assert not find_hot_keys(lopsided, ["key"])[0]


def test_join_distributes_hot_key_across_partitions(lopsided, as_if_large):
    joined_df = attach(lopsided, Lookup(lopsided.groupBy("key").count(), ["key"]))
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.sum("count"))
        .collect()
    )
    assert sum(size for _, size, _ in partition_stats) == 30_000
    assert sum(total for _, _, total in partition_stats) == 20_000 + 10_000**2
    assert max(size for _, size, _ in partition_stats) < 6_000


def test_hot_keys_match_across_integer_widths(spark, as_if_large):
    df = spark.range(500).withColumn("key", lit(3).cast("tinyint"))
    lookup_df = spark.createDataFrame(
        [(3, "found"), (2**40, "other")], "key bigint, value string"
    )
    assert (
        collect_sorted(attach(df, Lookup(lookup_df, ["key"])), "value")
        == [("found",)] * 500
    )


def test_null_join_key_matches_null_but_not_zero(spark, either_size):
    df = spark.createDataFrame([(None, 0), (0, None), (0, 0), (0, 0)], "a int, b int")
    lookup_df = spark.createDataFrame(
        [(None, 0, "x"), (0, 0, "y")], "a int, b int, value string"
    )
    assert collect_sorted(attach(df, materialize_lookup(lookup_df, ["a", "b"]))) == [
        (None, 0, "x"),
        (0, None, None),
        (0, 0, "y"),
        (0, 0, "y"),
    ]


def test_small_materialized_lookup_is_broadcast(spark):
    lookup = materialize_lookup(spark.range(10).withColumn("value", lit(1)), ["id"])
    assert "BroadcastHashJoin" in get_physical_plan(attach(spark.range(100), lookup))


def test_lookup_over_size_limit_is_not_broadcast(spark, as_if_large):
    lookup = materialize_lookup(spark.range(10).withColumn("value", lit(1)), ["id"])
    assert "Broadcast" not in get_physical_plan(attach(spark.range(100), lookup))


@pytest.mark.parametrize("key", ["id", "key"])
def test_large_lookups_share_one_input_shuffle(lopsided, as_if_large, key):
    df = lopsided.withColumns({"a": col("id") % 2, "b": col("id") % 5})
    count_dfs = {
        column: df.groupBy(key, column).agg(F.count("*").alias(f"n_{column}"))
        for column in "ab"
    }
    lookups = [
        materialize_lookup(counts_df, [key, column])
        for column, counts_df in count_dfs.items()
    ]
    joined_df = attach(df, *lookups)
    expected = (
        [(1, 1, 30_000)] if key == "id" else [(1, 1, 20_000), (5000, 2000, 10_000)]
    )
    assert collect_sorted(joined_df.groupBy("n_a", "n_b").count()) == expected
    assert get_physical_plan(joined_df).count("Exchange shufflepartitionid") == 1 + len(
        lookups
    )
    assert ("Exchange hashpartitioning" in get_physical_plan(joined_df)) == (
        key == "key"
    )


def test_key_sets_must_overlap(lopsided):
    with pytest.raises(ValueError, match="in common"):
        partition_non_hot_keys(lopsided, [["id"], ["key"]])


@pytest.mark.parametrize("size", [20_000, 60_000])
def test_partition_size_stays_bounded_as_input_grows(spark, size):
    with default_settings(spark, {ROWS_PER_TASK_KEY: "1000"}):
        partitioned_df, _ = partition_non_hot_keys(spark.range(size), [["id"]])
    partition_sizes = [
        count
        for _, count in partitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == size
    assert max(partition_sizes) < 1200


def test_hot_key_threshold_is_capped(spark):
    assert (
        get_hot_key_threshold(spark, 10**8)
        == get_hot_key_threshold(spark, 10**10)
        == 2_000_000
    )
