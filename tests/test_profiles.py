"""Tests for cardinality profiling of column combinations."""

from clickloom.operators.profiles import profile_key_subsets
from clickloom.operators.skew import ROWS_PER_TASK_KEY
from clickloom.session import default_settings
from tests.support import collect_sorted, count_shuffled_rows


def test_subsets_with_highest_cardinality_column_share_one_shuffle(spark):
    clicks_df = spark.range(4000).selectExpr("id ip", "id % 2 os", "id % 3 app")
    assert (
        count_shuffled_rows(profile_key_subsets(clicks_df, clicks_df.columns))
        < 2 * 4000
    )


def test_profile_counts_are_correct_with_hot_ip(spark):
    clicks_df = spark.range(600).selectExpr("IF(id < 300, NULL, id) ip", "id % 150 app")
    with default_settings(spark, {ROWS_PER_TASK_KEY: "100"}):
        actual = collect_sorted(profile_key_subsets(clicks_df, clicks_df.columns))
    assert actual == [
        ("app", 150, 0, 4),
        ("ip", 301, 300, 300),
        ("ip_app", 450, 300, 2),
    ]
