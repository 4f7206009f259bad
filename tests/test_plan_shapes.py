"""Tests for physical plan properties that affect scalability."""

import pytest
from pyspark.sql.functions import spark_partition_id, udf

from clickloom.models.stopping import auc_per_round
from clickloom.operators.logs import filter_first_rows
from clickloom.operators.ordering import (
    RANGE_ID_COLUMN,
    repartition_by_range_id,
    assign_range_ids,
)
from clickloom.operators.skew import MIN_HOT_ROWS_KEY
from clickloom.queries import counts
from clickloom.session import default_settings, spread
from clickloom.sources.tables import load_table
from tests.support import get_physical_plan, collect_sorted


def test_hot_key_clicks_with_few_groups_are_not_shuffled(spark, odd_tables):
    with default_settings(spark, {MIN_HOT_ROWS_KEY: "150"}):
        plan = get_physical_plan(counts.click_counts(spark, odd_tables))
    assert plan.count("BroadcastHashJoin") == 3
    assert plan.count("Exchange hashpartitioning") == 1


def test_each_range_id_maps_to_its_own_partition(spark, as_if_large):
    range_sizes_df = (
        repartition_by_range_id(assign_range_ids(spark.range(8000), "id"))
        .groupBy(RANGE_ID_COLUMN)
        .count()
    )
    assignments = collect_sorted(
        range_sizes_df.withColumn("task", spark_partition_id())
    )
    assert [(range_id, partition_id) for range_id, _, partition_id in assignments] == [
        (n, n) for n in range(8)
    ]
    assert max(size for _, size, _ in assignments) < 1500


def test_auc_per_round_computes_margins_once(spark):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("array<double>")
    def compute_margins(label):
        udf_calls.add(1)
        return [0.0, float(label)]

    df = spark.range(40).selectExpr(
        "true is_valid", "id % 2 positives", "1 - id % 2 negatives"
    )
    history = auc_per_round(df.withColumn("margins", compute_margins("positives")))
    assert [entry.valid_auc for entry in history] == [0.5, 1.0]
    assert udf_calls.value == 40


def test_spread_repartitions_only_with_fewer_files_than_cores(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    for num_files, expected_shuffles in ((1, 1), (4, 0)):
        spark.range(0, 100, 1, num_files).write.parquet(f"{tmp_path}/{num_files}")
        df = spread(spark.read.parquet(f"{tmp_path}/{num_files}"), "id")
        assert get_physical_plan(df).count("Exchange") == expected_shuffles
        assert collect_sorted(df) == [(row_id,) for row_id in range(100)]


def test_filter_first_rows_uses_predicate_pushdown(spark, odd_tables):
    clicks_df = load_table(spark, odd_tables, "train_clicks")
    first_rows_df = filter_first_rows(clicks_df, "row_id", 100)
    assert "LessThanOrEqual(row_id" in get_physical_plan(first_rows_df)
    assert "Exchange" not in get_physical_plan(first_rows_df)
    assert collect_sorted(first_rows_df) == collect_sorted(clicks_df)[:100]
