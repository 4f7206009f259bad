"""Export token ids as pre-shuffled binary shards for sequential reads during training.

Documents are tokenized in id order into a single stream, each followed by the end-of-text token,
and the stream is split into fixed-length sequences. A keyed permutation assigns each sequence a
slot, and each range of slots is written as one file. A record contains a sequence's little-endian
token ids followed by one zero id as a separator. Records are fixed-size, so the slot at which
training stopped determines the file and byte offset to resume from.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    lit,
    rpad,
    sort_array,
    struct,
)

from clickloom.functions.vectors import array_literal
from clickloom.llm.arrays import (
    sizes_to_segment_ids,
    pack_binary,
    concat_ranges,
    slice_batches,
    unpack_binary,
)
from clickloom.llm.documents import (
    SHUFFLE_CLEANUP_CONF,
    deduplicate_by_id,
    stored,
    select_sanitized_texts,
)
from clickloom.llm.permutation import FeistelPermutation
from clickloom.llm.tokenizer import Tokenizer
from clickloom.operators.ordering import RANGE_ID_COLUMN, assign_range_ids
from clickloom.schema import SEED
from clickloom.session import default_settings, create_small_dataframe
from clickloom.sources.storage import list_names, require_manifest, write_manifest

_RECORD_SCHEMA = "slot bigint, shard bigint, byte_offset bigint, sequence bigint, n_tokens bigint, tokens binary"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read an export, stored in the folder's manifest."""

    n_tokens: int
    sequence_length: int
    shard_sequences: int
    waves: int
    key: int
    dtype: str
    end_of_text: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ShardLayout":
        """Load the layout from the manifest of a completed export."""
        return cls(**require_manifest(spark, folder))

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def wave_shards(self) -> int:
        return max(math.ceil(self.n_shards / self.waves), 1)

    @property
    def stride(self) -> int:
        """Record size in bytes, including the separator."""
        return (self.sequence_length + 1) * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """Permutation that maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)

    def locate(self, slot: int) -> tuple[str, int]:
        """Return the single-file partition directory for `slot` and its record's byte offset."""
        shard, record_index = divmod(slot, self.shard_sequences)
        return (
            f"shards/wave={shard // self.wave_shards}/shard={shard}",
            record_index * self.stride,
        )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    key: int = SEED,
    waves: int = 4,
) -> ShardLayout:
    """Write `docs` as token shards to a new or empty `folder` on any Spark-supported file system.

    The last sequence in the stream is padded with end-of-text tokens. A `documents` Parquet table
    alongside the shards records each document's `start` and `n_tokens` in the stream. Shards are
    written in `waves` batches, so only one batch's share of the tokens is on executor disks at a
    time. The output bytes depend on the documents and `key`, not on partitioning.

    A null or empty text produces only an end-of-text token, and an empty input produces no shards.
    Rows with a null id are dropped, and duplicate ids resolve to the maximum text value.
    """
    spark = docs.sparkSession
    if min(sequence_length, shard_sequences, waves) < 1:
        raise ValueError("lengths and counts must be positive")
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    stream, n_tokens = _build_token_stream(docs, tokenizer)
    dtype = tokenizer.dtype.str
    end_of_text = tokenizer.end_of_text
    layout = ShardLayout(
        n_tokens, sequence_length, shard_sequences, waves, key, dtype, end_of_text
    )

    stream.drop("tokens").write.parquet(f"{folder}/documents")
    for wave, first_shard in enumerate(range(0, layout.n_shards, layout.wave_shards)):
        records = _build_shard_records(
            stream, layout, range(first_shard, first_shard + layout.wave_shards)
        )
        # The text writer emits each value's raw bytes followed by the line separator.
        separator = "\0" * tokenizer.dtype.itemsize
        with default_settings(spark, SHUFFLE_CLEANUP_CONF):
            writer = records.write.partitionBy("shard").option("maxRecordsPerFile", 0)
            writer.text(
                f"{folder}/shards/wave={wave}", compression="none", lineSep=separator
            )
    write_manifest(spark, folder, **asdict(layout))
    return layout


def read_token_shards(
    spark: SparkSession, folder: str, from_slot: int = 0
) -> DataFrame:
    """Read the records of a completed export starting at `from_slot`, pruning earlier shards.

    Each row contains `slot`, `shard`, `byte_offset`, the `sequence` index in the stream, the token
    ids as binary `tokens`, and `n_tokens`, the token count excluding padding.
    """
    layout = ShardLayout.load(spark, folder)
    if layout.n_shards == 0:
        return create_small_dataframe(spark, [], _RECORD_SCHEMA)
    files = spark.read.format("binaryFile").load(f"{folder}/shards")
    files = files.filter(col("shard") >= from_slot // layout.shard_sequences)
    records = files.select("shard", "content").mapInArrow(
        partial(_parse_shard_files, layout=layout), _RECORD_SCHEMA
    )
    return records.filter(col("slot") >= from_slot)


def _build_token_stream(docs: DataFrame, tokenizer: Tokenizer) -> tuple[DataFrame, int]:
    """Return each document's `tokens`, `n_tokens` and `start` offset, plus the total token count.

    Offsets start at 0 in each id range. One total per range is collected to make them global.
    """
    texts = deduplicate_by_id(select_sanitized_texts(docs))
    encoded = (
        assign_range_ids(texts, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            partial(_encode_batches, tokenizer=tokenizer),
            f"{RANGE_ID_COLUMN} int, doc_id bigint, start bigint, n_tokens bigint, tokens binary",
        )
    )
    encoded = stored(encoded, "token-stream")
    totals = dict(encoded.groupBy(RANGE_ID_COLUMN).agg(F.sum("n_tokens")).collect())
    sizes = [totals.get(range_id, 0) for range_id in range(max(totals, default=0) + 1)]
    range_offset = array_literal(accumulate(sizes, initial=0), "bigint")[
        col(RANGE_ID_COLUMN)
    ]
    return encoded.withColumn("start", col("start") + range_offset).drop(
        RANGE_ID_COLUMN
    ), sum(sizes)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[pa.RecordBatch]:
    encode, batch_offset = tokenizer.encoder(), 0
    for batch in slice_batches(batches):
        token_ids, offsets = encode(batch["text"])
        token_ids = np.insert(
            token_ids.astype(tokenizer.dtype), offsets[1:], tokenizer.end_of_text
        )
        offsets += np.arange(len(offsets))
        yield pa.record_batch(
            {
                RANGE_ID_COLUMN: batch[RANGE_ID_COLUMN],
                "doc_id": batch["doc_id"],
                "start": batch_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "tokens": pack_binary(token_ids, offsets),
            }
        )
        batch_offset += len(token_ids)


def _build_shard_records(
    stream: DataFrame, layout: ShardLayout, shards: range
) -> DataFrame:
    """Build the sequence records for `shards`, with one partition per shard, sorted by slot."""
    chunks = stream.select("start", "tokens").mapInArrow(
        partial(_split_at_sequence_boundaries, layout=layout, shards=shards),
        "shard int, slot long, start long, ids binary",
    )
    chunk = struct("start", col("ids").cast("string").alias("ids"))
    sorted_chunks = sort_array(collect_list(chunk))
    padding = np.array(layout.end_of_text, layout.dtype).tobytes()
    sequence_bytes = array_join(sorted_chunks["ids"], "").cast("binary")
    record = rpad(sequence_bytes, layout.sequence_length * len(padding), lit(padding))
    return (
        chunks.repartitionById(len(shards), "shard")
        .groupBy("shard", "slot")
        .agg(record.cast("string").alias("record"))
        .sortWithinPartitions("shard", "slot")
        .drop("slot")
    )


def _split_at_sequence_boundaries(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout, shards: range
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries and keep the chunks assigned to `shards`."""
    length = layout.sequence_length
    for batch in slice_batches(batches, "tokens"):
        token_ids, offsets = unpack_binary(batch["tokens"], layout.dtype)
        starts = batch["start"].to_numpy()
        counts = (starts + np.diff(offsets) - 1) // length - starts // length + 1
        rows = sizes_to_segment_ids(counts)
        sequence_ids = concat_ranges(starts // length, counts)
        chunk_starts = np.maximum(sequence_ids * length, starts[rows])
        slots = layout.order.forward(sequence_ids)
        shard_ids = (slots // layout.shard_sequences).astype(np.int32)
        chunks = pack_binary(
            token_ids,
            np.append(offsets[rows] + chunk_starts - starts[rows], len(token_ids)),
        )
        chunk_batch = pa.record_batch(
            {"shard": shard_ids, "slot": slots, "start": chunk_starts, "ids": chunks}
        )
        yield chunk_batch.filter(
            (shard_ids >= shards.start) & (shard_ids < shards.stop)
        )


def _parse_shard_files(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    length = layout.sequence_length
    for file in slice_batches(batches, "content", max_bytes=0):
        shard = file["shard"][0].as_py()
        records = unpack_binary(file["content"], layout.dtype)[0].reshape(
            -1, length + 1
        )
        record_indices = np.arange(len(records))
        slots = shard * layout.shard_sequences + record_indices
        sequence_ids = layout.order.backward(slots)
        yield pa.record_batch(
            {
                "slot": slots,
                "shard": np.full(len(slots), shard),
                "byte_offset": record_indices * layout.stride,
                "sequence": sequence_ids,
                "n_tokens": np.minimum(layout.n_tokens - sequence_ids * length, length),
                "tokens": pack_binary(
                    records[:, :-1].ravel(), np.arange(len(slots) + 1) * length
                ),
            }
        )
