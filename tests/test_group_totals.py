from pyspark.sql.functions import col, count, when

from clickloom.operators.joins import Lookup, attach, with_group_totals
from clickloom.operators.skew import ROWS_PER_TASK_KEY
from clickloom.queries import counts
from clickloom.session import default_settings
from tests.support import max_partition_rows, get_physical_plan, collect_sorted


def test_three_count_features_use_two_sorts(spark, tiny_tables):
    assert (
        get_physical_plan(counts.click_counts(spark, tiny_tables)).count("Sort [") == 2
    )


def test_group_totals_split_hot_key_across_partitions(spark, as_if_large):
    skewed_key = when(col("id") % 20 == 0, -1).otherwise(col("id"))
    df = spark.range(0, 30_000, 1, 8).withColumn("key", skewed_key)
    with default_settings(spark, {ROWS_PER_TASK_KEY: "500"}):
        counts_df = with_group_totals(df, count("id"), {"size": ["key"]})
        assert max_partition_rows(counts_df) < 1000
    assert collect_sorted(counts_df.groupBy("size").count()) == [
        (1, 28_500),
        (1500, 1500),
    ]


def test_large_lookup_join_has_bounded_partition_size(spark, as_if_large):
    df = spark.range(6000).withColumn("key", when(col("id") % 3 > 0, col("id")))
    size_lookup = Lookup(df.groupBy("key").agg(count("*").alias("size")), ["key"], 4001)
    with default_settings(spark, {ROWS_PER_TASK_KEY: "100"}):
        joined_df = attach(df, size_lookup)
        assert max_partition_rows(joined_df) < 500
    assert collect_sorted(joined_df.groupBy("size").count()) == [
        (1, 4000),
        (2000, 2000),
    ]
