"""Early stopping on validation AUC."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, percentile_approx, try_divide

from clickloom.functions.vectors import list_array_to_matrix
from clickloom.sources.storage import materialize_compactly

# Maps an Arrow table to a matrix of its margins, with one row per boosting round.
MarginReader = Callable[[pa.Table], np.ndarray]

_CURVE_KEYS = ["is_valid", "offset"]
_SORTED_RUN_SCHEMA = "is_valid boolean, offset bigint, scores binary, classes binary"
_BYTES_PER_SLICE = 8 << 20
_SCORES_PER_RANGE = 1_000_000
_SCORES_PER_SAMPLE = 1000


class RoundAuc(NamedTuple):
    """AUC after a 1-based boosting round. `train_auc` is None if it wasn't tracked."""

    iteration: int
    train_auc: float | None
    valid_auc: float


def _read_margins_column(rows: pa.Table) -> np.ndarray:
    return list_array_to_matrix(rows["margins"], len(rows["margins"][0]))


def auc_per_round(
    margins_df: DataFrame,
    first_round: int = 1,
    read: MarginReader = _read_margins_column,
) -> list[RoundAuc]:
    """Compute the exact AUC of consecutive rounds in a single scan, counting ties as 0.5.

    Each row has `is_valid`, `positives` and `negatives` counts, and a `margins` array with its
    score after each round, unless `read` derives the margins from other columns.

    There is one score per row per round, so scores are shuffled as sorted runs rather than as rows.
    The runs are partitioned into score ranges of bounded size. Concordant pairs within a range are
    counted in that range's task, and pairs across ranges are derived from per-range totals.
    """
    runs = materialize_compactly(
        margins_df.mapInArrow(
            partial(_build_sorted_runs, read=read),
            f"{_SORTED_RUN_SCHEMA}, marks array<double>",
        )
    )
    if cuts := _compute_range_boundaries(runs):
        partitioned_df = runs.drop("marks").mapInArrow(
            partial(_split_runs_by_range, cuts=cuts),
            f"{_SORTED_RUN_SCHEMA}, range bigint",
        )
    else:
        partitioned_df = runs.drop("marks").withColumn("range", lit(0).cast("bigint"))
    totals_df = partitioned_df.groupBy(*_CURVE_KEYS, "range").applyInArrow(
        _count_concordant_pairs,
        "is_valid boolean, offset bigint, range bigint, "
        "positives double, negatives double, wins double",
    )
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy(*_CURVE_KEYS).orderBy("range")
    )
    concordant_pairs = col("wins") + col("positives") * (
        cumulative_negatives - col("negatives")
    )
    auc_expr = try_divide(F.sum("wins"), F.sum("positives") * F.sum("negatives"))
    auc_rows = (
        totals_df.withColumn("wins", concordant_pairs)
        .groupBy(*_CURVE_KEYS)
        .agg(auc_expr)
        .collect()
    )
    auc = {(is_valid, offset): value for is_valid, offset, value in auc_rows}
    offsets = sorted({offset for _, offset in auc})
    return [
        RoundAuc(first_round + o, auc.get((False, o)), auc.get((True, o)))
        for o in offsets
    ]


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BYTES_PER_SLICE:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_score_histogram(
    scores: np.ndarray, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct scores in ascending order with their positive and negative counts."""
    order = np.argsort(scores)
    scores = scores[order]
    starts = np.flatnonzero(np.append(True, scores[1:] != scores[:-1]))
    return scores[starts], np.add.reduceat(
        classes.take(order, axis=0), starts, dtype=np.int64
    )


def _serialize_histogram(scores: np.ndarray, classes: np.ndarray) -> dict[str, bytes]:
    downcast_counts = classes.astype(np.min_scalar_type(classes.max()))
    return {"scores": scores.tobytes(), "classes": downcast_counts.tobytes()}


def _deserialize_histogram(run: Mapping[str, bytes]) -> tuple[np.ndarray, np.ndarray]:
    scores = np.frombuffer(run["scores"], np.float64)
    itemsize = len(run["classes"]) // (2 * len(scores))
    return scores, np.frombuffer(run["classes"], f"u{itemsize}").reshape(-1, 2)


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch], read: MarginReader
) -> Iterator[pa.RecordBatch]:
    """Yield one sorted run per slice, train/validation split and round.

    `marks` holds an evenly spaced sample of each run's scores.
    """
    for rows in _coalesce_batches(batches):
        validation_mask = rows["is_valid"].to_numpy()
        for is_valid in np.unique(validation_mask).tolist():
            split_rows = rows.filter(validation_mask == is_valid)
            classes = np.column_stack(
                [split_rows["positives"].to_numpy(), split_rows["negatives"].to_numpy()]
            )
            runs = []
            for offset, margins in enumerate(
                np.ascontiguousarray(read(split_rows), np.float64)
            ):
                scores, counts = _build_score_histogram(margins, classes)
                run = {
                    "is_valid": is_valid,
                    "offset": offset,
                    **_serialize_histogram(scores, counts),
                }
                runs.append(run | {"marks": scores[::_SCORES_PER_SAMPLE].tolist()})
            yield pa.RecordBatch.from_pylist(runs)


def _compute_range_boundaries(runs: DataFrame) -> dict[tuple[bool, int], list[float]]:
    """Return score range boundaries per split and round, or an empty dict if one range suffices."""
    samples_by_curve = runs.select(
        *_CURVE_KEYS, explode("marks").alias("mark")
    ).groupBy(*_CURVE_KEYS)
    max_samples = max(
        (num_samples for *_, num_samples in samples_by_curve.count().collect()),
        default=0,
    )
    num_ranges = math.ceil(max_samples * _SCORES_PER_SAMPLE / _SCORES_PER_RANGE)
    if num_ranges < 2:
        return {}
    quantiles = [index / num_ranges for index in range(1, num_ranges)]
    boundary_rows = samples_by_curve.agg(
        percentile_approx("mark", quantiles, 100 * num_ranges)
    ).collect()
    return {(is_valid, offset): cuts for is_valid, offset, cuts in boundary_rows}


def _split_runs_by_range(
    batches: Iterator[pa.RecordBatch], cuts: Mapping[tuple[bool, int], Sequence[float]]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in batch.to_pylist():
            scores, classes = _deserialize_histogram(run)
            cut_indices = np.searchsorted(scores, cuts[run["is_valid"], run["offset"]])
            chunks = enumerate(
                zip(np.split(scores, cut_indices), np.split(classes, cut_indices))
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {**run, **_serialize_histogram(*chunk), "range": range_id}
                    for range_id, chunk in chunks
                    if len(chunk[0])
                ]
            )


def _count_concordant_pairs(runs: pa.Table) -> pa.Table:
    scores, classes = map(
        np.concatenate, zip(*map(_deserialize_histogram, runs.to_pylist()))
    )
    positives, negatives = _build_score_histogram(scores, classes)[1].T.astype(
        np.float64
    )
    concordant_pairs = positives * (np.cumsum(negatives) - negatives / 2)
    counts = {"positives": positives, "negatives": negatives, "wins": concordant_pairs}
    group_keys = {name: runs[name][:1] for name in (*_CURVE_KEYS, "range")}
    return pa.table(
        group_keys | {name: [values.sum()] for name, values in counts.items()}
    )


def best_round(history: Sequence[RoundAuc]) -> int:
    """Return the earliest round with the highest validation AUC."""
    return max(history, key=lambda entry: entry.valid_auc).iteration


def truncate_at_early_stop(
    history: Sequence[RoundAuc], patience: int
) -> list[RoundAuc]:
    """Truncate the history after `patience` consecutive rounds with no strict AUC improvement."""
    for length in range(1, len(history)):
        if length - best_round(history[:length]) >= patience:
            return list(history[:length])
    return list(history)


def earliest_stopping_round(
    history: Sequence[RoundAuc], patience: int, max_rounds: int
) -> int:
    """Return the earliest round at which training can stop.

    Training is complete once `history` contains that many rounds.
    """
    best_iteration = (
        best_round(truncate_at_early_stop(history, patience)) if history else 1
    )
    return min(best_iteration + patience, max_rounds)
