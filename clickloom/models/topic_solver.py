"""Batched topic inference over multiple sparse count matrices.

Implements the update for latent Dirichlet allocation (Blei, Ng and Jordan, 2003) as formulated by
Asuncion et al. (2009): allocate each cell's count to topics in proportion to the current topic
counts of its row and column, then aggregate by row and by column. With equal priors the two
dimensions are interchangeable, so callers use the lower-cardinality dimension as the columns.

MLlib's `LDA` isn't used because it needs each document in one vector and the whole vocabulary on
every machine. Treating apps as documents and IP addresses as tokens exceeds both limits.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clickloom.functions.vectors import (
    matrix_to_list_array,
    list_array_to_matrix,
    factorize,
)
from clickloom.operators.joins import (
    Lookup,
    attach,
    can_broadcast,
    join_on_keys,
    salted_join,
)
from clickloom.operators.skew import find_hot_keys
from clickloom.session import get_shuffle_partitions
from clickloom.sources.storage import (
    materialize,
    materialize_compactly,
    new_scratch_dir,
    write_table,
)

Numbers = TypeVar("Numbers", Column, np.ndarray)

# A pass is CPU-bound, so partitioning by input size in bytes would create too few tasks.
_MIN_CELLS_PER_TASK = 40_000

# Rows are packed one group at a time, into blocks small enough to fit in the CPU cache.
_CELLS_PER_GROUP = 1_000_000
_CELLS_PER_BLOCK = 16_384
_BLOCK_SCHEMA = "matrix array<int>, row array<bigint>, slots binary, occurrences binary"

# Session config: the join-based solver splits rows with more cells than this into chunks.
MAX_ROW_CELLS_KEY = "spark.clickloom.maxTopicRowCells"
_DEFAULT_MAX_ROW_CELLS = 200_000

_ROW = ["matrix", "row"]
_COLUMN = ["matrix", "column"]


def exp_digamma(x: Numbers, exp: Callable[[Numbers], Numbers]) -> Numbers:
    """Approximate exp(digamma(x)) for x > 0 with two recurrence steps and the asymptotic series."""
    z = x + 1.5
    return (z + 1 / (24 * z) - 37 / (5760 * z * z * z)) * exp(-1 / x - 1 / (x + 1))


@dataclass(frozen=True)
class IterationSchedule:
    """Iteration settings for the solver.

    Each of the `passes` updates the row counts `refinements` times with the columns held fixed,
    then updates the columns. If `restart` is set, row counts are reset before each pass.
    `variational` selects variational Bayes instead of plain expectation maximization.
    """

    topics: int
    passes: int
    refinements: int
    restart: bool = True
    variational: bool = True

    @property
    def prior(self) -> float:
        """The Dirichlet prior: the per-topic pseudo-count added to every row and column."""
        return 1 / self.topics

    def pull(self, smoothed: Numbers, exp: Callable[[Numbers], Numbers]) -> Numbers:
        """Convert a smoothed count (prior included) to an unnormalized topic weight."""
        return exp_digamma(smoothed, exp) if self.variational else smoothed


class TopicCounts(NamedTuple):
    """Per-topic click `counts` arrays, keyed by (`matrix`, `row`) and by (`matrix`, `column`)."""

    rows: DataFrame
    columns: DataFrame


def solve_topic_counts(
    cells: DataFrame,
    columns: Lookup,
    vocabularies: Sequence[int],
    schedule: IterationSchedule,
    shifts: Sequence[int] = (0,),
) -> TopicCounts:
    """Run `schedule` and return the row and column topic counts from the final pass.

    `cells` has `matrix` (an index into `vocabularies`), `row`, `column` and `occurrences`.
    `columns` must have a known size. For each (`matrix`, `column`) it holds the initial counts in
    `start` and fixed `base` counts that are added to those from `cells`. Cells with no match in
    `columns` are ignored. `vocabularies` holds each matrix's vocabulary size, regardless of whether
    its tokens are the rows or the columns.

    Matrices with identical cells and columns can share one copy of the cells: each cell applies to
    its `matrix` index plus each offset in `shifts`. The offsets must be ascending and further apart
    than any two matrix indices in `cells`.

    If `columns` is small enough to broadcast, each pass is one scan with no shuffle of the cells.
    Otherwise each pass joins with the columns, groups by row and aggregates by column. Both
    strategies refine rows locally within tasks and produce the same result.
    """
    num_copies = 1 if schedule.restart else schedule.passes
    if can_broadcast(cells.sparkSession, columns.size * schedule.topics * num_copies):
        return _solve_with_broadcast(
            cells, columns.table, vocabularies, schedule, shifts
        )
    matrix_ids = array(*[col("matrix") + shift for shift in shifts])
    cells = cells.withColumn("matrix", explode(matrix_ids))
    return _solve_with_join(cells, columns.table, vocabularies, schedule)


def sum_per_topic(counts: str, topics: int) -> Column:
    """Build an aggregate that sums the array column `counts` element-wise and keeps its name."""
    sum_exprs = ", ".join(f"sum({counts}[{topic}])" for topic in range(topics))
    return expr(f"array({sum_exprs})").alias(counts)


def _pack_blocks(cells: pa.Table) -> pa.Table:
    """Pack complete rows into dense blocks of shape (cells per row, rows).

    Rows are bucketed by length and padded with zero-count cells. Each block ends with an empty row,
    because NumPy would otherwise use a different summation order for single-row blocks.
    """
    slots = cells["slot"].to_numpy()
    occurrences = cells["occurrences"].to_numpy()
    row_keys = cells["matrix"].to_numpy().astype(np.int64) << 32 | factorize(
        cells["row"]
    )
    row_codes = factorize(pa.array(row_keys))
    order = np.argsort(row_codes << 32 | slots)
    lengths = np.bincount(row_codes)
    row_offsets = np.cumsum(lengths) - lengths
    pad_multiple = 1 << np.maximum(np.frexp(lengths)[1] - 3, 0)
    padded_lengths = -(-lengths // pad_multiple) * pad_multiple

    blocks = {"slots": [], "occurrences": []}
    first_cells = []
    for length in np.unique(padded_lengths):
        bucket = np.flatnonzero(padded_lengths == length)
        positions = np.arange(length)[:, None]
        rows_per_block = max(_CELLS_PER_BLOCK // length, 1)
        for rows in np.array_split(bucket, math.ceil(len(bucket) / rows_per_block)):
            mask = positions < np.append(lengths[rows], 0)
            cell_indices = order[np.append(row_offsets[rows], 0) + positions * mask]
            blocks["slots"].append(slots[cell_indices].tobytes())
            blocks["occurrences"].append(
                np.where(mask, occurrences[cell_indices], 0.0).tobytes()
            )
            first_cells.append(order[row_offsets[rows]])
    offsets, first_cells = np.cumsum([0, *map(len, first_cells)]), np.concatenate(
        first_cells
    )
    ids = {
        name: pa.ListArray.from_arrays(
            offsets, cells[name].take(first_cells).combine_chunks()
        )
        for name in _ROW
    }
    return pa.table(ids | blocks)


class _BlockResult(NamedTuple):
    slots: np.ndarray
    parts: np.ndarray
    row_counts: np.ndarray


def _refine_blocks(
    blocks: pa.RecordBatch, weights: Sequence[np.ndarray], schedule: IterationSchedule
) -> Iterator[_BlockResult]:
    """Apply the `_refine_rows` update to each block, once per matrix of column `weights`."""
    for rows, slots, occurrences in zip(
        blocks["row"], blocks["slots"], blocks["occurrences"]
    ):
        slots = np.frombuffer(slots.as_py(), np.int32).reshape(-1, len(rows) + 1)
        occurrences = np.frombuffer(occurrences.as_py(), np.float64).reshape(
            slots.shape
        )
        row_counts = np.zeros((schedule.topics, len(rows) + 1))
        for column_weights in weights:
            cell_weights = column_weights.take(slots, axis=1)
            for _ in range(schedule.refinements):
                row_weights = schedule.pull(row_counts + schedule.prior, np.exp)
                scale = occurrences / np.einsum("tcr,tr->cr", cell_weights, row_weights)
                row_counts = row_weights * np.einsum("tcr,cr->tr", cell_weights, scale)
        cell_weights *= scale
        cell_weights *= row_weights[:, None]
        cell_counts = cell_weights.reshape(schedule.topics, -1)
        yield _BlockResult(slots.ravel(), cell_counts, row_counts[:, :-1])


def _refine_rows(
    row_counts: np.ndarray,
    lengths: np.ndarray,
    occurrences: np.ndarray,
    cell_weights: np.ndarray,
    schedule: IterationSchedule,
) -> tuple[np.ndarray, np.ndarray]:
    """Refine rows of the given `lengths` with fixed weights; return cell and row topic counts."""
    row_offsets = np.cumsum(lengths) - lengths
    for _ in range(schedule.refinements):
        cell_counts = schedule.pull(row_counts + schedule.prior, np.exp).repeat(
            lengths, axis=1
        )
        cell_counts *= cell_weights
        cell_counts *= occurrences / cell_counts.sum(axis=0)
        row_counts = np.add.reduceat(cell_counts, row_offsets, axis=1)
    return cell_counts, row_counts


def _stack_weights_by_shift(
    weights: Sequence[np.ndarray], shifts: Sequence[int]
) -> np.ndarray:
    """Split `weights` into one slot range per shift and stack them in a contiguous array."""
    return np.ascontiguousarray(np.split(np.array(weights), len(shifts), axis=2))


def _counts_by_row(
    packed: DataFrame,
    weights: Sequence[np.ndarray],
    schedule: IterationSchedule,
    shifts: Sequence[int],
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stacked_weights = _stack_weights_by_shift(weights, shifts)
        for batch in batches:
            matrix_ids, rows = (batch[name].flatten() for name in _ROW)
            for shift, shift_weights in zip(shifts, stacked_weights):
                counts = [
                    block.row_counts
                    for block in _refine_blocks(batch, shift_weights, schedule)
                ]
                ids = {"matrix": matrix_ids.to_numpy() + np.int32(shift), "row": rows}
                yield pa.record_batch(
                    {**ids, "counts": matrix_to_list_array(np.hstack(counts))}
                )

    return packed.mapInArrow(
        process_partition, "matrix int, row bigint, counts array<double>"
    )


def _counts_by_slot(
    packed: DataFrame,
    weights: Sequence[np.ndarray],
    schedule: IterationSchedule,
    shifts: Sequence[int],
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(weights[0].shape)
        stacked_weights = _stack_weights_by_shift(weights, shifts)
        for batch in batches:
            for shift_sums, shift_weights in zip(
                np.hsplit(sums, len(shifts)), stacked_weights
            ):
                for slots, cell_counts, _ in _refine_blocks(
                    batch, shift_weights, schedule
                ):
                    for topic_sums, topic_counts in zip(shift_sums, cell_counts):
                        np.add.at(topic_sums, slots, topic_counts)
        nonzero = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            {"slot": nonzero, "counts": matrix_to_list_array(sums[:, nonzero])}
        )

    partial_sums = packed.mapInArrow(
        process_partition, "slot bigint, counts array<double>"
    )
    return partial_sums.groupBy("slot").agg(sum_per_topic("counts", schedule.topics))


def _solve_with_broadcast(
    cells: DataFrame,
    columns: DataFrame,
    vocabularies: Sequence[int],
    schedule: IterationSchedule,
    shifts: Sequence[int],
) -> TopicCounts:
    """Pack cells by row and scan them once per pass. Row length is bounded by the column count."""
    spark = cells.sparkSession
    column_table = columns.toArrow().sort_by(
        [("matrix", "ascending"), ("column", "ascending")]
    )
    slot_ids = pa.array(np.arange(len(column_table), dtype=np.int32))
    slots = column_table.select(["matrix", "column"]).append_column("slot", slot_ids)
    slots = broadcast(spark.createDataFrame(slots))
    num_cells = cells.count()
    num_tasks = min(
        get_shuffle_partitions(spark),
        num_cells * len(shifts) // _MIN_CELLS_PER_TASK + 1,
    )
    num_groups = num_tasks * (num_cells // (num_tasks * _CELLS_PER_GROUP) + 1)
    group = pmod(xxhash64(*_ROW), num_groups).cast("int").alias("group")
    ids = [col("matrix").cast("int"), col("row").cast("bigint")]
    packed = materialize(
        join_on_keys(cells, slots, _COLUMN, "inner")
        .select(group, *ids, "slot", col("occurrences").cast("double"))
        .repartitionById(num_tasks, "group")
        .groupBy("group")
        .applyInArrow(_pack_blocks, _BLOCK_SCHEMA)
    )

    matrix_ids = column_table["matrix"].to_numpy()
    smoothing = np.array(vocabularies) * schedule.prior

    def compute_weights(counts: np.ndarray) -> np.ndarray:
        totals = smoothing + [
            np.bincount(matrix_ids, topic_counts, len(vocabularies))
            for topic_counts in counts
        ]
        raw_weights = schedule.pull(counts + schedule.prior, np.exp)
        return raw_weights / schedule.pull(totals[:, matrix_ids], np.exp)

    base_counts = list_array_to_matrix(column_table["base"], schedule.topics)
    weights = [
        compute_weights(list_array_to_matrix(column_table["start"], schedule.topics))
    ]
    for _ in range(schedule.passes - 1):
        by_slot = _counts_by_slot(packed, weights, schedule, shifts).toArrow()
        counts = base_counts.copy()
        counts[:, by_slot["slot"].to_numpy()] += list_array_to_matrix(
            by_slot["counts"], schedule.topics
        )
        # Without restarts, replay the earlier weights, which is cheaper than storing row state.
        weights = (
            [compute_weights(counts)]
            if schedule.restart
            else [*weights, compute_weights(counts)]
        )
    by_column = (
        _counts_by_slot(packed, weights, schedule, shifts)
        .join(slots, "slot")
        .drop("slot")
    )
    return TopicCounts(_counts_by_row(packed, weights, schedule, shifts), by_column)


def _solve_with_join(
    cells: DataFrame,
    columns: DataFrame,
    vocabularies: Sequence[int],
    schedule: IterationSchedule,
) -> TopicCounts:
    """Solve for any number of rows and columns, collecting only per-matrix totals to the driver."""
    cells, duplicates = _deduplicate_rows(cells)
    columns = materialize(columns)
    can_solve_in_place = schedule.restart and all(
        cells.groupBy(*keys).count().filter("count > 1").isEmpty()
        for keys in (_COLUMN, _ROW)
    )
    solve = _solve_in_place if can_solve_in_place else _solve_with_shuffle
    by_row, by_column = solve(cells, columns, vocabularies, schedule)
    duplicate_results = attach(
        duplicates, Lookup(by_row.withColumnRenamed("row", "twin"), ["matrix", "twin"])
    )
    return TopicCounts(
        by_row.unionByName(duplicate_results.drop("twin").dropna(subset="counts")),
        by_column,
    )


def _solve_in_place(
    cells: DataFrame,
    columns: DataFrame,
    vocabularies: Sequence[int],
    schedule: IterationSchedule,
) -> TopicCounts:
    """Solve cells that share no row or column (e.g. single-token documents) within each partition.

    These cells interact only through the per-matrix totals, so a pass doesn't shuffle them.
    """
    topics, prior = schedule.topics, schedule.prior

    def collect_totals(df: DataFrame, col_name: str) -> np.ndarray:
        totals = np.zeros((topics, len(vocabularies)))
        for matrix, counts in (
            df.groupBy("matrix").agg(sum_per_topic(col_name, topics)).collect()
        ):
            totals[:, matrix] = counts
        return totals

    def allocate_counts(df: DataFrame, totals: np.ndarray) -> DataFrame:
        normalizers = schedule.pull(totals + np.array(vocabularies) * prior, np.exp)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                raw_weights = schedule.pull(
                    list_array_to_matrix(batch["counts"], topics) + prior, np.exp
                )
                weights = np.ascontiguousarray(
                    raw_weights / normalizers[:, batch["matrix"].to_numpy()]
                )
                lengths = np.ones(len(batch), np.int64)
                clicks = batch["occurrences"].to_numpy()
                cell_counts, _ = _refine_rows(
                    np.zeros(weights.shape), lengths, clicks, weights, schedule
                )
                yield batch.drop_columns("counts").append_column(
                    "counts", matrix_to_list_array(cell_counts)
                )

        return materialize_compactly(
            df.mapInArrow(process_partition, df.schema.toNullable())
        )

    cell_cols = [*_ROW, "column", "occurrences", "copies", "base"]
    by_cell = join_on_keys(cells, columns, _COLUMN, "inner")
    by_cell = allocate_counts(
        by_cell.select(*cell_cols, col("start").alias("counts")),
        collect_totals(columns, "start"),
    )
    scaled_counts = [col("counts")[topic] * col("copies") for topic in range(topics)]
    column_counts = array(
        *[col("base")[topic] + scaled_counts[topic] for topic in range(topics)]
    )
    base_totals = collect_totals(columns, "base")
    for _ in range(schedule.passes - 1):
        totals = base_totals + collect_totals(
            by_cell.withColumn("counts", array(*scaled_counts)), "counts"
        )
        by_cell = allocate_counts(by_cell.withColumn("counts", column_counts), totals)
    by_column = by_cell.select(*_COLUMN, array(*scaled_counts).alias("counts"))
    return TopicCounts(by_cell.select(*_ROW, "counts"), by_column)


def _solve_with_shuffle(
    cells: DataFrame,
    columns: DataFrame,
    vocabularies: Sequence[int],
    schedule: IterationSchedule,
) -> TopicCounts:
    """On each pass, join the cells with the columns, group by row and aggregate by column."""
    sum_counts = sum_per_topic("counts", schedule.topics)
    (hot_keys,) = find_hot_keys(cells, _COLUMN)
    has_chunks = not cells.dropna(subset="piece").isEmpty()
    collect_cells = sort_array(
        collect_list(struct("column", "occurrences", "counts"))
    ).alias("cells")

    base_counts = columns.select(*_COLUMN, col("base").alias("counts"))
    column_counts = columns.select(*_COLUMN, col("start").alias("counts"))
    scratch_dir = new_scratch_dir(cells.sparkSession, "topics")
    by_row = None
    for index in range(schedule.passes):
        totals = np.tile(np.array(vocabularies) * schedule.prior, (schedule.topics, 1))
        for matrix, counts in column_counts.groupBy("matrix").agg(sum_counts).collect():
            totals[:, matrix] += counts
        joined = salted_join(
            cells, column_counts.groupBy(*_COLUMN).agg(sum_counts), hot_keys, _ROW
        )
        packed = (
            joined.dropna(subset="counts")
            .groupBy(*_ROW, "piece", "copies")
            .agg(collect_cells)
        )
        sums = _run_pass(
            packed, None if schedule.restart else by_row, totals, schedule, has_chunks
        )
        if schedule.restart and index < schedule.passes - 1:
            sums = sums.filter("NOT is_row")
        # A checkpoint would retain Spark's size estimates, which compound with every pass.
        sums = write_table(sums, f"{scratch_dir}/{index}")
        by_row = _select_row_counts(sums)
        by_column = sums.filter("NOT is_row").drop("is_row")
        by_column = by_column.withColumnRenamed("value", "column")
        column_counts = base_counts.unionByName(by_column)
    return TopicCounts(by_row, by_column)


def _deduplicate_rows(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated cells and a mapping of duplicate rows to canonical rows (`twin`).

    Identical single-cell rows are solved once, with their count in `copies`. Rows too long for one
    task are split into chunks, with each cell's chunk ID in `piece`.
    """
    max_cells = int(
        cells.sparkSession.conf.get(MAX_ROW_CELLS_KEY, str(_DEFAULT_MAX_ROW_CELLS))
    )
    lengths = cells.groupBy(*_ROW).agg(count("*").alias("length"))
    cells = materialize(attach(cells, Lookup(lengths, _ROW)))
    length = col("length")
    dedup_keys = [*_COLUMN, "occurrences"]
    singletons = cells.filter(length == 1)
    canonical = singletons.groupBy(*dedup_keys).agg(
        F.min("row").alias("row"), count("*").alias("copies")
    )
    duplicates = attach(
        singletons, Lookup(canonical.withColumnRenamed("row", "twin"), dedup_keys)
    )
    duplicates = duplicates.filter(~col("row").eqNullSafe(col("twin"))).select(
        *_ROW, "twin"
    )

    chunk_id = when(
        length > max_cells, pmod(xxhash64("column"), ceil(length / max_cells))
    )
    multi_cell_rows = cells.filter(length > 1).withColumns(
        {"piece": chunk_id, "copies": lit(1)}
    )
    return (
        materialize(
            multi_cell_rows.drop("length").unionByName(
                canonical, allowMissingColumns=True
            )
        ),
        duplicates,
    )


def _run_pass(
    packed: DataFrame,
    start: DataFrame | None,
    totals: np.ndarray,
    schedule: IterationSchedule,
    has_chunks: bool,
) -> DataFrame:
    """Return updated `counts` by `matrix` and `value`, a row ID if `is_row` and else a column ID.

    Chunks of the same row must synchronize its counts after every refinement. The chunks stay in
    their partitions, and only one partial sum per chunk is shuffled.
    """

    def aggregate_counts(partial_counts: DataFrame) -> DataFrame:
        grouped = partial_counts.groupBy("matrix", "is_row", "value")
        return grouped.agg(sum_per_topic("counts", schedule.topics))

    if not has_chunks:
        return aggregate_counts(_refine_packed_rows(packed, start, totals, schedule))
    unchunked_counts = _refine_packed_rows(
        packed.filter(isnull("piece")), start, totals, schedule
    )
    chunks = materialize(packed.dropna(subset="piece"))
    single_step = replace(schedule, refinements=1)
    scratch_dir = new_scratch_dir(packed.sparkSession, "topic-rows")
    for index in range(schedule.refinements - 1):
        row_counts = _select_row_counts(
            aggregate_counts(_refine_packed_rows(chunks, start, totals, single_step))
        )
        start = write_table(row_counts, f"{scratch_dir}/{index}")
    return aggregate_counts(
        unchunked_counts.union(_refine_packed_rows(chunks, start, totals, single_step))
    )


def _select_row_counts(sums: DataFrame) -> DataFrame:
    return sums.filter("is_row").select("matrix", col("value").alias("row"), "counts")


def _refine_packed_rows(
    packed: DataFrame,
    start: DataFrame | None,
    totals: np.ndarray,
    schedule: IterationSchedule,
) -> DataFrame:
    """Refine packed rows from the initial counts in `start`; return row and cell topic counts."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["cells"].value_lengths().to_numpy()
            cells = batch["cells"].flatten()
            matrix_ids = batch["matrix"].to_numpy()
            smoothed = (
                list_array_to_matrix(cells.field("counts"), schedule.topics)
                + schedule.prior
            )
            normalizers = schedule.pull(totals[:, matrix_ids], np.exp).repeat(
                lengths, axis=1
            )
            cell_counts, row_counts = _refine_rows(
                list_array_to_matrix(batch["counts"], schedule.topics),
                lengths,
                cells.field("occurrences").to_numpy(),
                schedule.pull(smoothed, np.exp) / normalizers,
                schedule,
            )
            cell_counts *= batch["copies"].to_numpy().repeat(lengths)
            for is_row, matrix, value, counts in (
                (True, matrix_ids, batch["row"], row_counts),
                (False, matrix_ids.repeat(lengths), cells.field("column"), cell_counts),
            ):
                ids = {
                    "matrix": matrix,
                    "is_row": np.full(len(matrix), is_row),
                    "value": value,
                }
                yield pa.record_batch({**ids, "counts": matrix_to_list_array(counts)})

    if start is None:
        packed = packed.withColumn("counts", array_repeat(lit(0.0), schedule.topics))
    else:
        packed = join_on_keys(packed, start, _ROW)
    return packed.mapInArrow(
        process_partition,
        "matrix int, is_row boolean, value bigint, counts array<double>",
    )
