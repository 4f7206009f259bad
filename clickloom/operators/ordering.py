"""Row numbers and order statistics without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from clickloom.functions.vectors import array_literal
from clickloom.operators.joins import attach, materialize_lookup
from clickloom.operators.skew import get_num_partitions
from clickloom.session import get_shuffle_partitions
from clickloom.sources.storage import materialize

RANGE_ID_COLUMN = "_range"

# Each radix selection pass uses 2 ** _RADIX_BITS buckets, which bounds the rows it collects.
_RADIX_BITS = 12


def assign_range_ids(
    df: DataFrame, *order_by: Column | str, size: int = 0
) -> DataFrame:
    """Range-partition `df` by `order_by` and store each row's partition ID in `RANGE_ID_COLUMN`.

    Spark resamples the boundaries on every execution, so materialize the result before reusing it.
    Ranges are about equal in size, but tied rows share a range; aggregate large ties first. If
    `size` gives an upper bound on the row count, enough ranges are used to keep each within the
    per-task row limit.
    """
    if (
        num_partitions := get_num_partitions(df.sparkSession, size)
    ) > get_shuffle_partitions(df.sparkSession):
        ranged_df = df.repartitionByRange(num_partitions, *order_by)
    else:
        ranged_df = df.repartitionByRange(*order_by)
    return ranged_df.withColumn(RANGE_ID_COLUMN, spark_partition_id())


def repartition_by_range_id(ranged_df: DataFrame) -> DataFrame:
    """Put each range in its own partition, for windows or groupings keyed on `RANGE_ID_COLUMN`.

    By default, Spark would hash the range IDs, and several would collide in one partition.
    """
    return ranged_df.repartitionById(
        get_shuffle_partitions(ranged_df.sparkSession), RANGE_ID_COLUMN
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add `output_column` with consecutive, zero-based row numbers sorted by `order_by`.

    Rows are numbered within each range, then offset using row counts collected per range.
    """
    ranged_df = assign_range_ids(df, *order_by).sortWithinPartitions(*order_by)
    ranged_df = materialize(
        ranged_df.withColumn(output_column, monotonically_increasing_id())
    )
    range_stats = sorted(
        ranged_df.groupBy(RANGE_ID_COLUMN)
        .agg(F.min(output_column), count("*"))
        .collect()
    )

    offsets = [0] * (range_stats[-1][RANGE_ID_COLUMN] + 1 if range_stats else 1)
    starts = accumulate((row_count for _, _, row_count in range_stats), initial=0)
    for (range_id, min_id, _), start in zip(range_stats, starts):
        offsets[range_id] = start - min_id
    offset = array_literal(offsets, "bigint")[col(RANGE_ID_COLUMN)]
    return ranged_df.withColumn(output_column, col(output_column) + offset).drop(
        RANGE_ID_COLUMN
    )


def with_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Like `with_global_row_number`, but restart at 0 for each group of `keys`, of any size."""
    numbered_df = with_global_row_number(df, [*keys, *order_by], output_column)
    group_offsets = numbered_df.groupBy(*keys).agg(F.min(output_column).alias("_first"))
    joined_df = attach(numbered_df, materialize_lookup(group_offsets, keys))
    return joined_df.withColumn(output_column, col(output_column) - col("_first")).drop(
        "_first"
    )


def nth_smallest(df: DataFrame, value: Column, n: int) -> int | None:
    """Return the `n`-th smallest (one-based) non-null integer `value`, or None if there are fewer.

    Uses radix selection: each pass counts rows in a fixed number of buckets and narrows the search
    to the bucket containing the answer. No input rows are shuffled, and `n` may be as large as `df`.
    """
    if n < 1:
        raise ValueError("n counts from 1")
    values_df = df.select(value.cast("bigint").alias("value"))
    agg_exprs = [F.min("value"), F.max("value"), count("value")]
    low, high, row_count = values_df.agg(*agg_exprs).collect()[0]
    if row_count < n:
        return None
    while 1 < n < row_count and low < high:
        shift = max((high - low).bit_length() - _RADIX_BITS, 0)
        candidates_df = values_df.filter(col("value").between(low, high))
        buckets = (
            candidates_df.groupBy(shiftright("value", shift)).agg(*agg_exprs).collect()
        )
        for _, low, high, row_count in sorted(buckets):
            if n <= row_count:
                break
            n -= row_count
    return low if n == 1 else high


def bottom_n_condition(df: DataFrame, value: Column, n: int) -> Column:
    """Return a predicate for the `n` rows with the lowest `value`, which must be a unique integer."""
    if n < 1:
        return lit(False)
    cutoff = nth_smallest(df, value, n)
    return lit(True) if cutoff is None else value <= cutoff


def top_n_condition(df: DataFrame, value: Column, n: int) -> Column:
    """Return a predicate for the `n` rows with the highest `value`, which must be a unique integer."""
    if n < 1:
        return lit(False)
    # Bitwise NOT reverses the order and, unlike negation, cannot overflow.
    cutoff = nth_smallest(df, bitwise_not(value), n)
    return lit(True) if cutoff is None else value >= ~cutoff
