"""Class balance statistics, negative downsampling and holdout splits.

Sampling hashes a unique integer id with the seed, so it is deterministic regardless of row order
or partitioning.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, try_divide, when, xxhash64

from clickloom.functions.labels import class_counts, is_labelled
from clickloom.functions.vectors import hashed_uniform
from clickloom.operators.ordering import top_n_condition, bottom_n_condition
from clickloom.schema import LABEL, SEED
from clickloom.session import run_concurrently

VALIDATION_ROWS = 25_000


class HoldoutSplit(NamedTuple):
    """Training and validation DataFrames with the same schema."""

    train: DataFrame
    valid: DataFrame


def filter_by_label(rows: DataFrame, label_value: int, label: str = LABEL) -> DataFrame:
    """Return the rows with the given label value. Unlabelled rows match neither class."""
    return rows.filter(col(label) == label_value)


def count_classes(rows: DataFrame, label: str = LABEL) -> tuple[int, int]:
    """Return the positive and negative row counts."""
    positives, negatives = rows.agg(*class_counts(label)).collect()[0]
    return positives, negatives


def class_balance(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Return one row with the class counts, the positive ratio p and the keep rate p / (1 - p)."""
    ratio = try_divide("positives", "row_count")
    return rows.agg(count("*").alias("row_count"), *class_counts(label)).withColumns(
        {
            "unlabelled": col("row_count") - col("positives") - col("negatives"),
            "positive_ratio": ratio,
            "keep_rate": try_divide(ratio, 1 - ratio),
        }
    )


def balanced_sample_condition(
    rows: DataFrame, id_column: str, seed: int = SEED, label: str = LABEL
) -> Column:
    """Build a non-null predicate matching all P positives and exactly min(P, N) of N negatives.

    For a fixed seed the hash is collision-free on 64-bit ids, so taking the lowest hashes samples
    without replacement and without ties.
    """
    id_hash = xxhash64(lit(seed), col(id_column).cast("bigint"))
    is_sampled = bottom_n_condition(
        filter_by_label(rows, 0, label),
        id_hash,
        filter_by_label(rows, 1, label).count(),
    )
    return col(label).eqNullSafe(1) | (col(label).eqNullSafe(0) & is_sampled)


def downsample_negatives(
    rows: DataFrame, id_column: str, seed: int = SEED, label: str = LABEL
) -> DataFrame:
    """Keep all positives and an equal number of negatives, or all negatives if there are fewer."""
    return rows.filter(balanced_sample_condition(rows, id_column, seed, label))


def downsample_by_rate(
    rows: DataFrame, id_column: str, seed: int = SEED, label: str = LABEL
) -> DataFrame:
    """Keep all positives, sample negatives at rate P / N and add an inverse-rate `weight`."""
    positives, negatives = count_classes(rows, label)
    rate = min(positives / negatives, 1.0) if negatives else 1.0
    is_sampled = hashed_uniform(lit(seed), col(id_column).cast("bigint")) < rate
    weight = when(col(label) == 1, 1.0).otherwise(try_divide(lit(1.0), lit(rate)))
    sampled = rows.filter((col(label) == 1) | ((col(label) == 0) & is_sampled))
    return sampled.withColumn("weight", weight)


def _ceil_div(divisor: int, rows: int) -> int:
    return (rows + divisor - 1) // divisor


def stratified_tail_condition(
    rows: DataFrame, id_column: str, max_rows: int = VALIDATION_ROWS, label: str = LABEL
) -> Column:
    """Build a predicate matching the last 10% of each class, up to `max_rows // 2` rows per class.

    Stratifying by label ensures that both classes appear in the validation set.
    """

    def class_tail_condition(label_value: int) -> Column:
        class_rows = filter_by_label(rows, label_value, label)
        size = min(max_rows // 2, _ceil_div(10, class_rows.count()))
        return col(label).eqNullSafe(label_value) & top_n_condition(
            class_rows, col(id_column), size
        )

    in_negative_tail, in_positive_tail = run_concurrently(
        rows.sparkSession, class_tail_condition, (0, 1)
    )
    return in_negative_tail | in_positive_tail


def split_holdout(rows: DataFrame, condition: Column) -> HoldoutSplit:
    """Hold out the rows matching `condition`, which must never be null."""
    return HoldoutSplit(rows.filter(~condition), rows.filter(condition))


def split_tail_holdout(
    rows: DataFrame, id_column: str, size: int = VALIDATION_ROWS
) -> HoldoutSplit:
    """Hold out the `size` rows with the highest ids, or all rows if there are fewer."""
    return split_holdout(rows, top_n_condition(rows, col(id_column), size))


def labelled_tail_condition(rows: DataFrame, id_column: str, num_splits: int) -> Column:
    """Build a predicate for the last 1 / `num_splits` of the rows labelled 0 or 1, rounded up."""
    labelled = rows.filter(is_labelled())
    return top_n_condition(
        labelled, col(id_column), _ceil_div(num_splits, labelled.count())
    )
