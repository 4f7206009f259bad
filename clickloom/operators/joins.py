"""Lookup joins: broadcast when the row count allows, and skew-aware shuffle joins otherwise."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from clickloom.operators.skew import (
    HotKeys,
    common_keys,
    find_hot_keys,
    key_hash,
    partition_non_hot_keys,
    get_num_partitions,
)
from clickloom.session import run_concurrently, get_shuffle_partitions
from clickloom.sources.storage import materialize

# Session config: the maximum number of cells (rows times columns) to broadcast.
MAX_BROADCAST_CELLS_KEY = "spark.clickloom.maxBroadcastCells"
_DEFAULT_MAX_BROADCAST_CELLS = 2_000_000


class Lookup(NamedTuple):
    """A table that is unique on `keys`, with an optional upper bound on its row count."""

    table: DataFrame
    keys: Sequence[str]
    size: int | None = None

    @property
    def is_small(self) -> bool:
        """Whether the table is known to be small enough to broadcast."""
        has_size = self.size is not None
        return has_size and can_broadcast(
            self.table.sparkSession, self.size * len(self.table.columns)
        )


def can_broadcast(spark: SparkSession, num_cells: int) -> bool:
    """Return whether `num_cells` is within the broadcast threshold."""
    return num_cells <= int(
        spark.conf.get(MAX_BROADCAST_CELLS_KEY, str(_DEFAULT_MAX_BROADCAST_CELLS))
    )


def materialize_lookup(df: DataFrame, keys: Sequence[str]) -> Lookup:
    """Materialize and count a lookup so that, if small, it can be broadcast to avoid a shuffle."""
    df = materialize(df)
    return Lookup(df, keys, df.count())


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    plain: Sequence[str] = (),
) -> DataFrame:
    """Equi-join using null-safe equality on `keys` and standard equality on `plain` keys.

    Only the key columns of `left` are kept.
    """
    right_aliases = {key: f"_right_{key}" for key in (*keys, *plain)}
    conditions = [col(key).eqNullSafe(col(right_aliases[key])) for key in keys]
    conditions += [col(key) == col(right_aliases[key]) for key in plain]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def semi_join_lookup(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Return the rows whose key exists in `lookup`, broadcasting it if small to avoid a shuffle."""
    keys_df = lookup.table.select(*lookup.keys)
    is_small = lookup._replace(table=keys_df).is_small
    return join_on_keys(
        df, broadcast(keys_df) if is_small else keys_df, lookup.keys, "left_semi"
    )


def attach(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left-join each lookup to `df` with null-safe equality, preserving the row count.

    Lookups known to be small are broadcast-joined last, which keeps shuffled rows narrow. Multiple
    lookups that are known to be large and have a common join key share one shuffle of `df`.
    Otherwise, Spark picks the join strategy by size in bytes, and hot keys are salted. Detecting
    hot keys scans `df`, so it should be materialized or cheap to compute.
    """
    value_columns = [
        name for table, keys, _ in lookups for name in table.columns if name not in keys
    ]
    small_lookups = [lookup for lookup in lookups if lookup.is_small]
    other_lookups = [lookup for lookup in lookups if not lookup.is_small]

    joined_df = df
    all_large = len(other_lookups) > 1 and all(lookup.size for lookup in other_lookups)
    if all_large and (
        shared_keys := common_keys(lookup.keys for lookup in other_lookups)
    ):
        joined_df = _join_copartitioned(df, other_lookups, shared_keys)
    elif other_lookups:
        joined_df = _join_sequentially(df, other_lookups)
    for table, keys, _ in small_lookups:
        joined_df = join_on_keys(joined_df, broadcast(table), keys)
    return joined_df.select(*df.columns, *value_columns)


def _join_copartitioned(
    df: DataFrame, lookups: Sequence[Lookup], shared_keys: Sequence[str]
) -> DataFrame:
    """Co-partition `df` and all lookups by `shared_keys`, then join within those partitions."""
    (hot_keys,) = find_hot_keys(df, shared_keys)
    num_partitions = get_num_partitions(
        df.sparkSession, max(hot_keys.rows, *[lookup.size for lookup in lookups])
    )

    def repartition_non_hot(table: DataFrame) -> DataFrame:
        return _repartition_with_task_id(
            hot_keys.separate(table)[0], shared_keys, num_partitions
        )

    # Spark would reshuffle data hash-partitioned on only a subset of the join keys, but it reuses
    # partitioning by an explicit partition ID as long as that ID is one of the join keys.
    joined_df = repartition_non_hot(df)
    for table, keys, _ in lookups:
        joined_df = join_on_keys(
            joined_df, repartition_non_hot(table), keys, plain=["_task"]
        )
    joined_df = joined_df.drop("_task")
    if not hot_keys:
        return joined_df
    hot_lookups = [
        Lookup(hot_keys.separate(table)[1], keys) for table, keys, _ in lookups
    ]
    return joined_df.unionByName(
        attach_to_hot_rows(hot_keys.separate(df)[1], hot_lookups)
    )


def attach_to_hot_rows(hot_df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Like `attach`, but for rows of a few hot keys, which must not be partitioned by those keys.

    The lookups are counted first because they are often small enough to broadcast, avoiding a shuffle.
    """
    lookups = run_concurrently(
        hot_df.sparkSession,
        lambda lookup: materialize_lookup(lookup.table, lookup.keys),
        lookups,
    )
    large_lookups = [lookup for lookup in lookups if not lookup.is_small]
    joined_df = _join_sequentially(hot_df, large_lookups) if large_lookups else hot_df
    return attach(joined_df, *[lookup for lookup in lookups if lookup.is_small])


def _join_sequentially(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    salt_columns = df.columns
    hot_key_sets = find_hot_keys(df, *[lookup.keys for lookup in lookups])
    for lookup, hot_keys in zip(lookups, hot_key_sets):
        row_count = max(hot_keys.rows, lookup.size) if lookup.size else 0
        # Spark estimates size from bytes on disk and would broadcast a large, well-compressed table.
        lookup_df = lookup.table.hint("merge") if row_count else lookup.table
        df = salted_join(df, lookup_df, hot_keys, salt_columns, row_count)
    return df


def _repartition_with_task_id(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Hash-partition `df` by `keys` and store each row's partition ID in `_task`."""
    partition_id = pmod(key_hash(df, keys), num_partitions).cast("int")
    return df.withColumn("_task", partition_id).repartitionById(num_partitions, "_task")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    hot_keys: HotKeys,
    salt_columns: Sequence[str],
    row_count: int = 0,
) -> DataFrame:
    """Left-join a lookup, salting the rows of `hot_keys` and replicating their lookup rows.

    The salt is a hash of `salt_columns`, so partitioning is deterministic across stage retries. If
    `lookup_df` is too large to broadcast, pass the larger side's `row_count` to bound task size.
    """
    extra_keys = []
    if hot_keys:
        # Use more salts than tasks, because several salts may hash to the same partition.
        num_salts = 4 * hot_keys.tasks
        salt = when(
            hot_keys.matches(df), pmod(xxhash64(*salt_columns), num_salts).cast("int")
        ).otherwise(0)
        max_salt = when(hot_keys.matches(lookup_df), num_salts - 1).otherwise(0)
        df = df.withColumn("_salt", salt)
        lookup_df = lookup_df.withColumn("_salt", explode(sequence(lit(0), max_salt)))
        extra_keys.append("_salt")
    if (
        num_partitions := get_num_partitions(df.sparkSession, row_count)
    ) > get_shuffle_partitions(df.sparkSession):
        df, lookup_df = [
            _repartition_with_task_id(
                side, [*hot_keys.keys, *extra_keys], num_partitions
            )
            for side in (df, lookup_df)
        ]
        extra_keys.append("_task")
    return join_on_keys(df, lookup_df, hot_keys.keys, plain=extra_keys).drop(
        *extra_keys
    )


def with_group_totals(
    df: DataFrame,
    agg_expr: Column,
    key_sets: Mapping[str, Sequence[str]],
    over: Callable[[WindowSpec], Column] | None = None,
) -> DataFrame:
    """Add a column for each entry in `key_sets`, holding `agg_expr` computed over the row's group.

    Non-hot rows are shuffled once by the keys common to all sets, and each aggregate runs as a
    window function on that partitioning. Pass `over` for aggregates that do not support windows.
    Hot-key rows are pre-aggregated and joined instead. This is cheap, so any key large enough to
    fill a task is treated as hot.
    """
    result_df, hot_df = partition_non_hot_keys(df, key_sets.values(), tasks_per_key=1)
    over = over or agg_expr.over
    # A task holds all of its sort buffers at once, so reuse a sort when the keys are a prefix of it.
    sort_keys = ()
    for name in sorted(key_sets, key=lambda name: tuple(key_sets[name]), reverse=True):
        keys = tuple(key_sets[name])
        if sort_keys[: len(keys)] != keys:
            result_df = result_df.sortWithinPartitions(*keys)
            sort_keys = keys
        result_df = result_df.withColumn(name, over(Window.partitionBy(*keys)))
    result_df = result_df.select(*dict.fromkeys([*df.columns, *key_sets]))
    if hot_df is None:
        return result_df
    lookups = [
        Lookup(hot_df.groupBy(*keys).agg(agg_expr.alias(name)), keys)
        for name, keys in key_sets.items()
    ]
    return result_df.unionByName(attach_to_hot_rows(hot_df, lookups))
