"""Union, filter and split click logs.

Nothing here relies on physical row order. A combined log identifies each click by `split` and `id`.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when

from clickloom.functions.times import time_features
from clickloom.functions.vectors import array_literal
from clickloom.operators.ordering import bottom_n_condition, with_global_row_number
from clickloom.schema import CLICK_COLUMNS, LABEL

CLICK_KEY = ("split", "id")


def union_rows(dfs: Sequence[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by name, keeping duplicates. `fill_missing` fills missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def union_logs(
    train_df: DataFrame, test_df: DataFrame, train_only_columns: Sequence[str] = ()
) -> DataFrame:
    """Union the train and test logs so that features are computed over both.

    `id` is the train log's `row_id` or the test log's `click_id`. The label and any
    `train_only_columns` are null for test clicks.
    """

    def tag_split(
        log: DataFrame, split: str, id_column: str, *extra_columns: str
    ) -> DataFrame:
        key_columns = [
            lit(split).alias("split"),
            col(id_column).cast("bigint").alias("id"),
        ]
        return log.select(*key_columns, *CLICK_COLUMNS, *extra_columns)

    return tag_split(
        train_df, "train", "row_id", LABEL, *train_only_columns
    ).unionByName(tag_split(test_df, "test", "click_id"), allowMissingColumns=True)


def split_logs(combined_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `union_logs` back into train and test rows."""
    return combined_log.filter(col("split") == "train"), combined_log.filter(
        col("split") == "test"
    )


def log_order() -> list[Column]:
    """Return the sort keys of a combined log: train rows by `id`, then test rows by `id`."""
    return [col("split") != "train", col("id")]


def add_row_numbers(combined_log: DataFrame) -> tuple[DataFrame, int]:
    """Add a zero-based `row_no` in log order and also return the first test row's number."""
    return (
        with_global_row_number(combined_log, log_order(), "row_no"),
        split_logs(combined_log)[0].count(),
    )


def split_at_boundary(
    numbered_df: DataFrame, boundary: int
) -> tuple[DataFrame, DataFrame]:
    """Split the output of `add_row_numbers` into rows with `row_no < boundary` and the rest."""
    is_below_boundary = col("row_no") < boundary
    return numbered_df.filter(is_below_boundary), numbered_df.filter(~is_below_boundary)


def filter_first_rows(log: DataFrame, id_column: str, num_rows: int) -> DataFrame:
    """Return the first `num_rows` rows by a unique ID, using a filter that can be pushed down."""
    return log.filter(bottom_n_condition(log, col(id_column), num_rows))


def with_time_features(clicks: DataFrame, time_column: str = "click_time") -> DataFrame:
    """Add `hour` and `day` (day of month). The same day in different months gets the same value."""
    return clicks.withColumns(time_features(col(time_column)))


def key_subsets(columns: Sequence[str]) -> dict[str, tuple[str, ...]]:
    """Return every non-empty subset of `columns`, keyed by its underscore-joined column names."""
    sizes = range(1, len(columns) + 1)
    return {
        "_".join(keys): keys for size in sizes for keys in combinations(columns, size)
    }


def stack_key_sets(
    df: DataFrame, key_sets: Mapping[str, Sequence[str]]
) -> tuple[DataFrame, list[str]]:
    """Replicate each row once per key set, so that all sets can be grouped in one shuffle.

    Each copy has its set's index in `key_set`, and key columns outside that set are null.
    Returns the expanded DataFrame and its grouping columns.
    """
    key_columns = list(dict.fromkeys(key for keys in key_sets.values() for key in keys))
    expanded_df = df.withColumn(
        "key_set", explode(array_literal(range(len(key_sets)), "int"))
    )
    masked_columns = {}
    for column in key_columns:
        in_set = array_literal(
            [column in keys for keys in key_sets.values()], "boolean"
        )
        masked_columns[column] = when(in_set[col("key_set")], col(column))
    return expanded_df.withColumns(masked_columns), [*key_columns, "key_set"]


def key_set_name(key_sets: Mapping[str, Sequence[str]]) -> Column:
    """Map the `key_set` index from `stack_key_sets` to the set's name, aliased as `key_columns`."""
    return lit(list(key_sets))[col("key_set")].alias("key_columns")
