import random

import pytest
from pyspark.sql.functions import col, desc, when

from clickloom.operators import ordering
from clickloom.session import create_small_dataframe
from tests.support import collect_sorted

_rng = random.Random(2)
VALUES = [
    -(2**63),
    2**63 - 1,
    *range(40),
    *[_rng.getrandbits(62) - 2**61 for _ in range(200)],
]


@pytest.fixture
def numbers(spark):
    return create_small_dataframe(spark, [(value,) for value in VALUES], "value bigint")


def test_global_row_numbers_are_consecutive(numbers, either_size):
    numbered_df = ordering.with_global_row_number(numbers, [desc("value")], "place")
    assert collect_sorted(numbered_df, "place", "value") == list(
        enumerate(sorted(VALUES, reverse=True))
    )


def test_global_row_number_handles_empty_dataframe(spark):
    assert (
        ordering.with_global_row_number(spark.range(0), ["id"], "place").collect() == []
    )


def test_row_numbers_restart_in_each_group(spark, as_if_large):
    df = spark.range(300).withColumn("group", when(col("id") >= 250, 1))
    numbered_df = ordering.with_group_row_number(df, ["group"], ["id"], "place")
    assert collect_sorted(numbered_df, "id", "place") == [
        (n, n % 250) for n in range(300)
    ]


@pytest.mark.parametrize("n", [1, 2, 120, len(VALUES) - 1, len(VALUES)])
def test_nth_smallest_matches_full_sort(numbers, n):
    assert ordering.nth_smallest(numbers, col("value"), n) == sorted(VALUES)[n - 1]


def test_nth_smallest_counts_duplicates_and_ignores_nulls(spark):
    df = create_small_dataframe(
        spark, [(5,), (None,), (5,), (5,), (1,), (9,)], "value int"
    )
    actual = [ordering.nth_smallest(df, col("value"), n) for n in (3, 5, 6)]
    assert actual == [5, 9, None]


@pytest.mark.parametrize("n", [0, 7, 1000])
def test_top_and_bottom_n_conditions_match_full_sort(numbers, n):
    value_col = col("value")
    bottom_df = numbers.filter(ordering.bottom_n_condition(numbers, value_col, n))
    top_df = numbers.filter(ordering.top_n_condition(numbers, value_col, n))
    assert {row.value for row in bottom_df.collect()} == set(sorted(VALUES)[:n])
    assert {row.value for row in top_df.collect()} == set(
        sorted(VALUES, reverse=True)[:n]
    )
