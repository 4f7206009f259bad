"""Pack documents into training sequences of several allowed lengths to reduce padding."""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, pmod, sequence, xxhash64

from clickloom.llm.arrays import slice_batches
from clickloom.llm.documents import deduplicate_by_id, stored, select_sanitized_texts
from clickloom.llm.tokenizer import Tokenizer

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)

_PLACEMENT_SCHEMA = (
    "bin_id bigint, capacity bigint, bin_tokens bigint, bin_offset bigint, "
    "doc_id bigint, token_start bigint, n_tokens bigint"
)


def training_costs(
    lengths: Sequence[int] = SEQUENCE_LENGTHS,
    overhead: int = 128,
    attention_parity: int = 32_768,
) -> dict[int, float]:
    """Return the training cost of each sequence length, in token equivalents.

    The cost is a fixed `overhead`, plus the length, plus a quadratic attention term that equals
    the linear term at `attention_parity` tokens.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] | None = None,
    pool_pieces: int = 20_000,
) -> DataFrame:
    """Count each document's tokens, plus one end-of-document token, and apply `pack_lengths`.

    A null or empty text counts as just that token. Rows with a null ID are dropped, and duplicate
    IDs resolve to the lexicographically greatest text.
    """
    texts = deduplicate_by_id(select_sanitized_texts(docs))
    lengths = texts.mapInArrow(
        partial(_compute_token_lengths, tokenizer=tokenizer),
        "doc_id long, n_tokens long",
    )
    return pack_lengths(stored(lengths, "token-lengths"), costs, pool_pieces)


def pack_lengths(
    lengths: DataFrame,
    costs: Mapping[int, float] | None = None,
    pool_pieces: int = 20_000,
) -> DataFrame:
    """Bin-pack the documents in `lengths` (`doc_id`, `n_tokens`) and return one row per chunk.

    `costs` maps each allowed bin capacity to its cost. Only documents over the largest capacity are
    split, into chunks of that size and a remainder. `token_start` is a chunk's offset in its
    document and `bin_offset` its offset in bin `bin_id`, which uses `bin_tokens` of its `capacity`.

    Chunks are hash-partitioned into pools of about `pool_pieces`, each packed by
    `best_fit_decreasing`. Every pool has a representative mix of lengths, so pooling costs only one
    or two extra bins per pool, and the result is independent of input partitioning. Ties in length
    are broken by ID. Rows with a null or non-positive count are skipped; duplicate rows are each
    packed separately.
    """
    costs = dict(costs or training_costs())
    if min(costs) < 1:
        raise ValueError("capacities must be positive")
    max_capacity = max(costs)
    doc_tokens = col("n_tokens").cast("bigint")
    starts = sequence(lit(0).cast("bigint"), doc_tokens - 1, lit(max_capacity))
    chunks = (
        lengths.select(col("doc_id").cast("bigint"), "n_tokens")
        .filter(doc_tokens > 0)
        .withColumn("token_start", explode(starts))
        .withColumn(
            "n_tokens", least(doc_tokens - col("token_start"), lit(max_capacity))
        )
    )
    n_pools = chunks.count() // pool_pieces + 1

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, costs)

    pool_id = pmod(xxhash64("doc_id", "token_start"), n_pools)
    return (
        chunks.withColumn("pool", pool_id)
        .groupBy("pool")
        .applyInArrow(pack, _PLACEMENT_SCHEMA)
    )


def best_fit_decreasing(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], ...]:
    """Bin-pack `sizes`, returning each item's bin and offset and each bin's load and capacity.

    `sizes` should be in descending order. Each item goes to the bin, of any capacity, that it fits
    most tightly. If none fits, a new bin is opened with the capacity that has the lowest cost per
    token, counting only the tokens left to pack. Finally, each bin is resized to the cheapest
    capacity that holds its contents.
    """

    def choose_capacity(min_capacity: int, available_tokens: int) -> int:
        candidates = (
            capacity for capacity in sorted(costs) if capacity >= min_capacity
        )
        return min(
            candidates,
            key=lambda capacity: costs[capacity] / min(capacity, available_tokens),
        )

    bin_ids, offsets, loads = [], [], []
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    remaining_tokens = sum(sizes)
    for size in sizes:
        index = bisect_left(free_spaces, size)
        if index < len(free_spaces):
            free_space = free_spaces[index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
        else:
            free_space = choose_capacity(size, remaining_tokens)
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        remaining_tokens -= size
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return bin_ids, offsets, loads, [choose_capacity(load, load) for load in loads]


def _compute_token_lengths(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[pa.RecordBatch]:
    encode = tokenizer.encoder()
    for batch in slice_batches(batches):
        _, offsets = encode(batch["text"])
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_tokens": np.diff(offsets) + 1}
        )


def _pack_pool(pool: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    sort_keys = [
        ("n_tokens", "descending"),
        ("doc_id", "ascending"),
        ("token_start", "ascending"),
    ]
    pool = pool.sort_by(sort_keys)
    bin_ids, offsets, loads, capacities = map(
        np.array, best_fit_decreasing(pool["n_tokens"].to_pylist(), costs)
    )
    return pa.table(
        {
            "bin_id": pool["pool"].to_numpy() << 32 | bin_ids,
            "capacity": capacities[bin_ids],
            "bin_tokens": loads[bin_ids],
            "bin_offset": offsets,
            **{name: pool[name] for name in ("doc_id", "token_start", "n_tokens")},
        }
    )
