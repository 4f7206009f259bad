"""Hot key detection and skew-aware partitioning.

A carrier gateway or a click farm can account for a third of all clicks. These hot keys are detected
up front and handled separately, so the remaining keys use the cheapest plan. Classifying a key as
hot affects only the query plan, never the result.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, isnull, posexplode, xxhash64
from pyspark.sql.types import IntegralType

from clickloom.schema import SEED
from clickloom.session import get_shuffle_partitions

# Session config: groups with up to this many rows fit in one task and are never split.
MIN_HOT_ROWS_KEY = "spark.clickloom.minHotKeyRows"
_DEFAULT_MIN_HOT_ROWS = 100_000

# Session config: target rows per sort or aggregation task. Larger tables get more tasks.
ROWS_PER_TASK_KEY = "spark.clickloom.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000

# A key that would fill this many tasks is hot, regardless of its share of the table.
_TASKS_PER_HOT_KEY = 4

# Expected number of sampled rows for a key at the hot key threshold.
_PROBES_PER_HOT_KEY = 400


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot values of `keys`, and the number of tasks the largest hot key needs.

    `rows` is the row count of the source table.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    tasks: int = 1
    rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def matches(self, df: DataFrame) -> Column:
        """Build a non-null predicate matching rows with a hot key."""
        return key_hash(df, self.keys).isin(*self.hashes)

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows with non-hot keys and rows with hot keys."""
        return df.filter(~self.matches(df)), df.filter(self.matches(df))


def key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the key columns, distinguishing null positions but ignoring integer width."""
    hash_inputs = []
    for key in keys:
        is_integral = isinstance(df.schema[key].dataType, IntegralType)
        hash_inputs += [
            col(key).cast("bigint") if is_integral else col(key),
            isnull(key),
        ]
    return xxhash64(*hash_inputs)


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per sort or aggregation task."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, str(_DEFAULT_ROWS_PER_TASK)))


def get_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count for `row_count` rows, at least the session default."""
    return max(
        get_shuffle_partitions(spark), math.ceil(row_count / get_rows_per_task(spark))
    )


def partition_by_size(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, using the estimated `row_count` to keep partition sizes bounded."""
    spark = df.sparkSession
    num_tasks = math.ceil(row_count / get_rows_per_task(spark))
    num_cores = spark.sparkContext.defaultParallelism
    if num_tasks <= min(get_shuffle_partitions(spark), num_cores):
        return df.repartition(*keys)
    return df.repartition(max(num_tasks, num_cores), *keys)


def get_hot_key_threshold(
    spark: SparkSession,
    total_rows: int,
    copies: int = 1,
    tasks_per_key: int = _TASKS_PER_HOT_KEY,
) -> int:
    """Return the maximum row count of a non-hot key. `total_rows` includes all row `copies`."""
    min_threshold = int(spark.conf.get(MIN_HOT_ROWS_KEY, str(_DEFAULT_MIN_HOT_ROWS)))
    max_threshold = tasks_per_key * get_rows_per_task(spark) * copies
    return max(
        min_threshold,
        min(total_rows // (2 * get_shuffle_partitions(spark)), max_threshold),
        1,
    )


def find_hot_keys_from_counts(
    key_counts: DataFrame, keys: Sequence[str], count_column: str
) -> HotKeys:
    """Find hot keys from pre-aggregated `key_counts`, with one `count_column` value per key."""
    total_rows, max_count = key_counts.agg(
        F.sum(count_column), F.max(count_column)
    ).collect()[0]
    limit = get_hot_key_threshold(key_counts.sparkSession, total_rows or 0)
    if (max_count or 0) <= limit:
        return HotKeys(tuple(keys), rows=total_rows or 0)
    hot_key_rows = (
        key_counts.filter(col(count_column) > limit)
        .select(key_hash(key_counts, keys))
        .collect()
    )
    hashes = tuple(sorted(row[0] for row in hot_key_rows))
    return HotKeys(tuple(keys), hashes, math.ceil(max_count / limit), total_rows)


def find_hot_keys(
    df: DataFrame,
    *key_sets: Sequence[str],
    copies: int = 1,
    repeat: Callable[[DataFrame], DataFrame] = lambda df: df,
    limit: int | None = None,
    tasks_per_key: int = _TASKS_PER_HOT_KEY,
) -> list[HotKeys]:
    """For each key set, find the keys larger than half an average shuffle partition.

    All key sets share one sample of the table. Each set has at most about twice as many hot keys as
    the table has shuffle partitions. If the keys belong to a table where `repeat` creates several
    `copies` of each row, only the sampled rows are replicated. `limit` overrides the row count
    threshold; without it, any key that would fill `tasks_per_key` tasks is also hot.
    """
    total_rows = df.count() * copies
    limit = limit or get_hot_key_threshold(
        df.sparkSession, total_rows, copies, tasks_per_key
    )
    if total_rows <= limit:
        return [HotKeys(tuple(keys), rows=total_rows) for keys in key_sets]

    fraction = min(1.0, _PROBES_PER_HOT_KEY / limit)
    sampled = repeat(df.sample(fraction, SEED))
    hashes = array(*[key_hash(sampled, keys) for keys in key_sets])
    hot_key_rows = (
        sampled.select(posexplode(hashes).alias("key_set", "hash"))
        .groupBy("key_set", "hash")
        .agg((count("*") / (limit * fraction)).alias("tasks"))
        .filter(col("tasks") > 1)
        .collect()
    )
    result = []
    for index, keys in enumerate(key_sets):
        tasks_by_hash = {
            row.hash: math.ceil(row.tasks)
            for row in hot_key_rows
            if row.key_set == index
        }
        max_tasks = max(tasks_by_hash.values(), default=1)
        result.append(
            HotKeys(tuple(keys), tuple(sorted(tasks_by_hash)), max_tasks, total_rows)
        )
    return result


def common_keys(key_sets: Iterable[Sequence[str]]) -> list[str]:
    """Return the columns present in every key set."""
    first, *others = key_sets
    return [key for key in first if all(key in keys for keys in others)]


def partition_non_hot_keys(
    df: DataFrame,
    key_sets: Iterable[Sequence[str]],
    hot_keys: HotKeys | None = None,
    tasks_per_key: int = _TASKS_PER_HOT_KEY,
) -> tuple[DataFrame, DataFrame | None]:
    """Repartition non-hot rows by the columns common to all `key_sets`, so they share one shuffle.

    Returns the repartitioned rows and the unshuffled hot key rows (None if there are no hot keys).
    Pass `hot_keys` if the hot values of the common columns are already known.
    """
    partition_keys = common_keys(key_sets)
    if not partition_keys:
        raise ValueError("the key sets must have a column in common")
    if hot_keys is None:
        (hot_keys,) = find_hot_keys(df, partition_keys, tasks_per_key=tasks_per_key)
    non_hot_df, hot_df = hot_keys.separate(df)
    return partition_by_size(non_hot_df, hot_keys.rows, *partition_keys), (
        hot_df if hot_keys else None
    )


def aggregate_by_size(
    df: DataFrame, hot_keys: HotKeys, *aggregates: Column
) -> DataFrame:
    """Aggregate `df` by `hot_keys.keys`, keeping task sizes bounded.

    Spark uses the session's shuffle partition count for the final aggregation, regardless of the
    number of groups. For large tables, non-hot keys are therefore repartitioned based on row count
    first, and only the few hot keys are pre-aggregated.
    """
    spark = df.sparkSession
    if get_num_partitions(spark, hot_keys.rows) == get_shuffle_partitions(spark):
        return df.groupBy(*hot_keys.keys).agg(*aggregates)
    non_hot_df, hot_df = partition_non_hot_keys(df, [hot_keys.keys], hot_keys)
    aggregated = non_hot_df.groupBy(*hot_keys.keys).agg(*aggregates)
    return (
        aggregated
        if hot_df is None
        else aggregated.union(hot_df.groupBy(*hot_keys.keys).agg(*aggregates))
    )
