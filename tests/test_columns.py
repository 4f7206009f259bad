"""Tests for numeric downcasting, dictionary encoding and the feature matrix."""

import math

import pytest

from clickloom.models.matrix import MatrixCoding, Predictors
from clickloom.operators.encoding import Dictionaries
from clickloom.operators.narrowing import (
    estimate_column_sizes,
    downcast_numeric_columns,
)
from clickloom.session import create_small_dataframe
from tests.support import collect_sorted


def test_integer_downcast_bounds_are_exclusive(spark):
    cases = [
        (-127, 126, "tinyint"),
        (0, 127, "smallint"),
        (-128, 0, "smallint"),
        (0, 32766, "smallint"),
        (0, 32767, "int"),
        (0, 2**31 - 1, "bigint"),
        (-(2**63), 0, "bigint"),
        (None, 5, "tinyint"),
        (None, None, "bigint"),
    ]
    min_values, max_values, expected_types = zip(*cases)
    df = create_small_dataframe(
        spark,
        [min_values, max_values],
        ", ".join(f"c{i} bigint" for i in range(len(cases))),
    )
    downcast_df = downcast_numeric_columns(df)
    assert tuple(dtype for _, dtype in downcast_df.dtypes) == expected_types
    assert collect_sorted(downcast_df) == collect_sorted(df)


def test_doubles_are_downcast_only_when_enabled_and_in_range(spark):
    schema = "fits double, huge double, empty double, flag boolean"
    df = create_small_dataframe(
        spark, [(0.1, 1e39, None, True), (math.nan, 0.0, None, False)], schema
    )
    assert downcast_numeric_columns(df).dtypes == df.dtypes
    dtypes = [dtype for _, dtype in downcast_numeric_columns(df, floats=True).dtypes]
    assert dtypes == ["float", "double", "double", "boolean"]


def test_size_estimate_counts_string_bytes_and_allows_negative_savings(spark):
    df = create_small_dataframe(
        spark, [("é", 0.5), ("a", 1.0), (None, 2.0)], "text string, number double"
    )
    assert collect_sorted(estimate_column_sizes(df)) == [
        ("number", 24, 12, 50.0),
        ("text", 3, 6, -100.0),
        ("total", 27, 18, 100 / 3),
    ]


def test_saved_dictionaries_encode_in_sorted_order_and_decode(
    spark, tmp_path, either_size
):
    df = create_small_dataframe(
        spark, enumerate(["b", "a", "b", None, "Z"], 1), "id int, x string"
    )
    Dictionaries.of(df, ["x"]).save(f"{tmp_path}/codes")
    dictionaries = Dictionaries.load(spark, f"{tmp_path}/codes")
    encoded_df = dictionaries.encode(df).drop("x")
    assert collect_sorted(encoded_df) == [(1, 2), (2, 1), (3, 2), (4, None), (5, 0)]
    assert collect_sorted(dictionaries.decode(encoded_df), "id", "x") == collect_sorted(
        df
    )


def test_only_unseen_and_null_categories_share_the_last_code(spark):
    schema = "id int, app int, rate double, is_attributed int"
    train_df = create_small_dataframe(
        spark, [(0, app, 0.0, 0) for app in (30, 30, 30, 10, 10, 20, None)], schema
    )
    encoder = MatrixCoding.of_all_values(train_df, Predictors.of(["app", "rate"]))
    rows = [(1, 10, 0.5), (2, 30, None), (3, 20, math.nan), (4, None, 0.0), (5, 7, 1.0)]
    matrix_df = encoder.apply(
        create_small_dataframe(spark, [(*row, 0) for row in rows], schema), ["id"]
    )
    assert collect_sorted(matrix_df, "id", "app_code", "rate") == [
        (1, 0, 0.5),
        (2, 2, -1.0),
        (3, 1, -1.0),
        (4, 3, 0.0),
        (5, 3, 1.0),
    ]


@pytest.mark.parametrize("name", ["is_attributed", "attributed_time", "click_id"])
def test_predictors_reject_target_leakage_and_id_columns(name):
    with pytest.raises(ValueError, match=name):
        Predictors.of(["app", name])
