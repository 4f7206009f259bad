"""Exact substring deduplication across documents, using sharded suffix arrays.

A suffix array only finds duplicates within its own shard, so the data is partitioned by content.
Each byte window has an anchor (minimizer): the minimum hash of its shorter substrings. Identical
windows have identical anchors. Consecutive windows with the same anchor form a segment, which is
routed to that anchor's shard. This co-locates all occurrences of a window across documents.

Segments whose anchor appears in no other distinct text cannot be duplicates and are not indexed.
Byte-identical texts and segments are indexed once. Hashes are only used for routing; matches are
confirmed by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    col,
    lit,
    octet_length,
    sha2,
    size,
    unhex,
    when,
)

from clickloom.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    pack_binary,
    concat_ranges,
    run_offsets,
    splitmix64,
    slice_batches,
    unpack_binary,
)
from clickloom.llm.documents import (
    repartition_round_robin,
    group_count,
    deduplicate_by_id,
    stored,
    select_texts,
    unique_column_name,
    with_canonical_ids,
)
from clickloom.llm.sharing import find_shared_keys
from clickloom.llm.spans import merge_spans, spans_or_empty
from clickloom.llm.suffix_arrays import group_equal_windows
from clickloom.llm.words import hash_strings

# Within a packet, `fresh` is false when a segment has the same bytes as the previous segment.
_SEGMENT_DTYPE = np.dtype(
    [("doc_id", "i8"), ("start", "i4"), ("size", "i4"), ("fresh", "?")]
)

_SHARD_BYTES = 1 << 20
_CACHED_BYTES = 1 << 15
_MAX_SEGMENT_WINDOWS = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 50, max_holders: int = 2000
) -> DataFrame:
    """Return `doc_id` and duplicate byte `spans` for each document that repeats earlier text.

    A byte is a duplicate if it lies in a window of `min_bytes` UTF-8 bytes that also occurs in a
    document with a smaller id. Matches never cross document boundaries, and repetition within a
    document is ignored. Null texts and texts shorter than `min_bytes` have no spans. Rows with a
    null id are dropped, and duplicate ids resolve to the maximum text value.

    To limit skew, windows whose anchor occurs in more than `max_holders` documents are partitioned
    by their own hash instead. This bounds shard size without changing the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = deduplicate_by_id(select_texts(docs)).withColumn(
        "text", col("text").cast("binary")
    )
    texts = texts.filter(F.length("text") >= min_bytes)
    digest = unhex(sha2("text", 256)).alias("digest")
    digests = stored(
        texts.select("doc_id", F.length("text").alias("size"), digest), "digests"
    )
    id_mapping = with_canonical_ids(digests)
    canonical_docs = id_mapping.filter(col("doc_id") == col("leader")).select(
        "doc_id", "copies"
    )
    duplicate_docs = id_mapping.filter(col("doc_id") != col("leader"))

    anchor_spacing = (min_bytes - _anchor_bytes(min_bytes) + 2) / 2
    total_bytes = id_mapping.agg(F.sum("size")).first()[0] or 0
    anchors = find_shared_keys(
        texts, partial(_anchor_keys, width=min_bytes), total_bytes / anchor_spacing
    )
    anchors = (
        anchors.filter(size("keys") > 0).drop("n_keys").join(canonical_docs, "doc_id")
    )
    anchors = stored(anchors.filter(array_max("holders") > col("copies")), "anchors")

    n_segments = anchors.agg(F.sum(size("holders"))).first()[0] or 0
    shards = group_count(texts, n_segments * (min_bytes + anchor_spacing), _SHARD_BYTES)
    packets = (
        texts.join(anchors, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            partial(
                _route_segments_to_shards,
                width=min_bytes,
                shards=shards,
                max_holders=max_holders,
            ),
            "shard int, places binary, content binary",
        )
    )

    def search_shard(shard: pa.Table) -> pa.Table:
        return _find_repeats_in_shard(shard, min_bytes)

    matches = repartition_round_robin(packets, "shard").groupBy("shard")
    matches = matches.applyInArrow(search_shard, "doc_id bigint, start int, end int")
    return stored(
        merge_spans(matches.union(duplicate_docs.select("doc_id", lit(0), "size"))),
        "repeats",
    )


def remove_repeated_bytes(docs: DataFrame, **settings: int) -> DataFrame:
    """Remove duplicate bytes and return `doc_id`, `n_bytes`, `spans` and `kept` per document.

    `spans` comes from `find_repeated_spans`, and `kept` contains exactly the remaining bytes. It is
    binary because a span boundary may split a multi-byte character.
    """
    texts = deduplicate_by_id(select_texts(docs)).join(
        find_repeated_spans(docs, **settings), "doc_id", "left"
    )
    return texts.select(
        "doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        spans_or_empty("spans").alias("spans"),
        _remove_spans(col("text"), col("spans"), whole_characters=False).alias("kept"),
    )


def remove_repeated_text(docs: DataFrame, **settings: int) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from `text`, updating `n_chars` if present.

    Characters split by a span boundary are removed entirely. Documents left empty or
    whitespace-only by the removal are dropped. All others are retained, and those without duplicate
    spans are unchanged.
    """
    join_key_col = unique_column_name(docs, "cut_id")
    spans_col = unique_column_name(docs, "spans")
    repeated_spans = find_repeated_spans(docs, **settings).toDF(join_key_col, spans_col)
    joined = deduplicate_by_id(docs).join(
        repeated_spans, col("doc_id") == col(join_key_col), "left"
    )
    is_unchanged = col(spans_col).isNull()
    text = _remove_spans(col("text"), col(spans_col), whole_characters=True).cast(
        "string"
    )
    joined = joined.withColumn("text", text).filter(
        is_unchanged | col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        joined = joined.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length)
        )
    return joined.drop(join_key_col, spans_col)


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    def remove_byte_ranges(content: bytes, doc_spans: list[dict[str, int]]) -> bytes:
        starts = [0, *(span["end"] for span in doc_spans)]
        ends = [*(span["start"] for span in doc_spans), None]
        chunks = (content[start:end] for start, end in zip(starts, ends))
        if whole_characters:
            chunks = (chunk.decode(errors="ignore").encode() for chunk in chunks)
        return b"".join(chunks)

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                remove_byte_ranges(text, doc_spans) if doc_spans else text
                for text, doc_spans in rows
            ],
            texts.type,
        )

    # Mark the UDF nondeterministic so Spark does not duplicate the call in a filter on its result.
    return remove_spans_udf.asNondeterministic()(text.cast("binary"), spans)


def _anchor_bytes(width: int) -> int:
    """Return the anchor length in bytes, a power of two.

    It is long enough to make chance matches rare and short enough for many windows to share it.
    """
    return 1 << max(2 * width // 3, 1).bit_length() - 1


def _window_anchors(content: np.ndarray, width: int) -> np.ndarray:
    """Compute each window's anchor, using doubling for both the hashes and the sliding minimum."""
    hashes, hash_width = content.astype(np.uint64), 1
    while hash_width < _anchor_bytes(width):
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
        hashes = hashes[:-hash_width] * _HASH_MULTIPLIER + hashes[hash_width:]
        hash_width *= 2
    n_covered = 1
    hashes_per_window = width - hash_width + 1
    while n_covered < hashes_per_window:
        step = min(n_covered, hashes_per_window - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes


def _segment_by_anchor(texts: pa.Array, width: int) -> tuple[np.ndarray, ...]:
    """Return the row index, start, window count and anchor of each run of same-anchor windows."""
    content, offsets = unpack_binary(texts)
    run_starts, run_anchors = [], []
    for start in range(0, len(content) - width + 1, _CACHED_BYTES):
        anchors = _window_anchors(
            content[start : start + _CACHED_BYTES + width - 1], width
        )
        runs = run_offsets(anchors)[:-1]
        run_starts.append(start + runs)
        run_anchors.append(anchors[runs])
    run_starts = np.concatenate(run_starts)
    run_anchors = np.concatenate(run_anchors)
    change_indices = run_offsets(run_anchors)[:-1]
    run_starts = run_starts[change_indices]
    run_anchors = run_anchors[change_indices]

    doc_starts = offsets[:-1]
    window_limits = offsets[1:] - width + 1
    first_runs = np.searchsorted(run_starts, doc_starts, "right") - 1
    counts = np.searchsorted(run_starts, window_limits) - first_runs
    rows = sizes_to_segment_ids(counts)
    runs = concat_ranges(first_runs, counts)
    starts = np.maximum(run_starts[runs], doc_starts[rows])
    window_counts = (
        np.minimum(np.append(run_starts, len(content))[runs + 1], window_limits[rows])
        - starts
    )
    return rows, starts - doc_starts[rows], window_counts, splitmix64(run_anchors[runs])


def _anchor_keys(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    rows, _, _, anchors = _segment_by_anchor(texts, width)
    return rows, anchors


def _route_segments_to_shards(
    batches: Iterator[pa.RecordBatch], width: int, shards: int, max_holders: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        doc_ids = batch["doc_id"].to_numpy()
        rows, starts, window_counts, anchors = _segment_by_anchor(batch["text"], width)
        key_indices = pc.index_in(anchors.view(np.int64), batch["keys"].flatten())
        doc_freqs = batch["holders"].flatten().take(key_indices).fill_null(1).to_numpy()
        segments = np.zeros(len(rows), _SEGMENT_DTYPE)
        segments["doc_id"], segments["start"], segments["size"] = (
            doc_ids[rows],
            starts,
            window_counts + width - 1,
        )
        is_shared = doc_freqs > batch["copies"].to_numpy()[rows]
        is_hot_key = doc_freqs > max_holders

        chunks, parent_indices = _split_segments(
            segments[is_shared], width, _MAX_SEGMENT_WINDOWS
        )
        anchors = anchors[is_shared][parent_indices]
        is_hot_key = is_hot_key[is_shared][parent_indices]
        contents = _extract_segment_bytes(batch, chunks)
        # Chunks also found in an earlier document of this slice are known duplicates and need no
        # shard lookup.
        is_first = _min_id_by_content(chunks, contents) == chunks["doc_id"]
        yield _build_shard_packets(
            _merge_adjacent_segments(chunks[~is_first]), None, doc_ids[0] % shards
        )
        route_by_anchor = is_first & ~is_hot_key
        yield _build_shard_packets(
            chunks[route_by_anchor],
            contents.filter(route_by_anchor),
            anchors[route_by_anchor] % shards,
        )

        hot_chunks = chunks[is_first & is_hot_key]
        batch_size = max(1, _SHARD_BYTES // (width * width))
        for start in range(0, len(hot_chunks), batch_size):
            windows, _ = _split_segments(
                hot_chunks[start : start + batch_size], width, 1
            )
            contents = _extract_segment_bytes(batch, windows)
            is_first = _min_id_by_content(windows, contents) == windows["doc_id"]
            yield _build_shard_packets(
                _merge_adjacent_segments(windows[~is_first]), None, doc_ids[0] % shards
            )
            contents = contents.filter(is_first)
            yield _build_shard_packets(
                windows[is_first], contents, hash_strings(contents) % shards
            )


def _split_segments(
    segments: np.ndarray, width: int, max_windows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split segments into chunks of up to `max_windows` windows, returned with parent indices."""
    counts = (segments["size"] - width) // max_windows + 1
    parent_indices = sizes_to_segment_ids(counts)
    chunk_offsets = concat_ranges(np.zeros_like(counts), counts) * max_windows
    chunks = segments[parent_indices]
    chunks["start"] += chunk_offsets
    chunks["size"] = np.minimum(chunks["size"] - chunk_offsets, max_windows + width - 1)
    return chunks, parent_indices


def _extract_segment_bytes(
    batch: pa.RecordBatch, segments: np.ndarray
) -> pa.BinaryArray:
    """Extract the bytes of each segment. `batch` must be sorted by `doc_id`."""
    content, offsets = unpack_binary(batch["text"])
    rows = np.searchsorted(batch["doc_id"].to_numpy(), segments["doc_id"])
    starts = offsets[rows] + segments["start"]
    sizes = segments["size"]
    blocks = range(0, len(segments) + 1, _CACHED_BYTES // 8)
    parts = [
        content[concat_ranges(starts[i : i + blocks.step], sizes[i : i + blocks.step])]
        for i in blocks
    ]
    return pack_binary(np.concatenate(parts), sizes_to_offsets(sizes))


def _min_id_by_content(segments: np.ndarray, contents: pa.BinaryArray) -> np.ndarray:
    """For each segment, return the minimum `doc_id` among segments with the same content."""
    codes = contents.dictionary_encode().indices.to_numpy()
    return _min_id_by_group(codes, segments["doc_id"])[codes]


def _min_id_by_group(groups: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_ids = np.full(groups.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, groups, np.ascontiguousarray(doc_ids))
    return min_ids


def _merge_adjacent_segments(segments: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent segments. Input must be sorted by document, start and end."""
    ends = segments["start"] + segments["size"]
    run_ids = np.cumsum(segments["start"] > np.roll(ends, 1))
    runs = run_offsets(segments["doc_id"], run_ids)
    merged = segments[runs[:-1]]
    merged["size"] = ends[runs[1:] - 1] - merged["start"]
    return merged


def _build_shard_packets(
    segments: np.ndarray, contents: pa.BinaryArray | None, shards: np.ndarray | int
) -> pa.RecordBatch:
    """Pack segments into one row per shard.

    If `contents` is None, the segments are known duplicates that the shard passes through.
    """
    shards = np.broadcast_to(shards, len(segments)).astype(np.int32)
    encoded = None if contents is None else contents.dictionary_encode()
    codes = np.zeros(len(segments)) if encoded is None else encoded.indices.to_numpy()
    order = np.lexsort((codes, shards))
    segments = segments[order]
    shards = shards[order]
    codes = codes[order]
    runs = run_offsets(shards)
    packed = pa.nulls(len(runs) - 1, pa.binary())
    if encoded is not None:
        first_indices = run_offsets(shards, codes)[:-1]
        segments["fresh"][first_indices] = True
        content, offsets = unpack_binary(encoded.dictionary.take(codes[first_indices]))
        packed = pack_binary(content, offsets[np.searchsorted(first_indices, runs)])
    columns = {
        "shard": shards[runs[:-1]],
        "places": pack_binary(segments, runs),
        "content": packed,
    }
    return pa.record_batch(columns)


def _find_repeats_in_shard(packets: pa.Table, width: int) -> pa.Table:
    duplicates, _ = unpack_binary(
        packets.filter(packets["content"].is_null())["places"], _SEGMENT_DTYPE
    )
    packets = packets.drop_null()
    if len(packets):
        segments, _ = unpack_binary(packets["places"], _SEGMENT_DTYPE)
        contents = pack_binary(
            unpack_binary(packets["content"])[0],
            sizes_to_offsets(segments["size"][segments["fresh"]]),
        )
        duplicates = np.concatenate(
            [duplicates, _find_repeated_runs(segments, contents, width)]
        )
    ends = duplicates["start"] + duplicates["size"]
    return pa.table(
        {"doc_id": duplicates["doc_id"], "start": duplicates["start"], "end": ends}
    )


def _find_repeated_runs(
    segments: np.ndarray, contents: pa.BinaryArray, width: int
) -> np.ndarray:
    """Use the shard's suffix array to find runs of windows that occur under a smaller `doc_id`."""
    encoded = contents.dictionary_encode()
    codes = encoded.indices.to_numpy()[np.cumsum(segments["fresh"]) - 1]
    text, offsets = unpack_binary(encoded.dictionary)
    suffix_array, group_offsets = group_equal_windows(text, width)
    group_ids = np.empty(len(text), np.int32)
    group_ids[suffix_array] = sizes_to_segment_ids(np.diff(group_offsets))

    min_doc_ids = _min_id_by_group(codes, segments["doc_id"])
    # Exclude windows that cross a segment boundary, since they do not belong to any document.
    window_counts = np.diff(offsets) - width + 1
    segment_ids = sizes_to_segment_ids(window_counts)
    starts = concat_ranges(offsets[:-1], window_counts)
    window_groups = group_ids[starts]
    window_doc_ids = min_doc_ids[segment_ids]
    is_duplicate = (
        _min_id_by_group(window_groups, window_doc_ids)[window_groups] < window_doc_ids
    )
    runs = run_offsets(segment_ids, is_duplicate)
    is_duplicate_run = is_duplicate[runs[:-1]]
    run_starts = runs[:-1][is_duplicate_run]
    sizes = np.diff(runs)[is_duplicate_run] + width - 1

    # Report only the duplicate runs for a segment's earliest document, and the entire segment for
    # later documents.
    is_first = segments["doc_id"] == min_doc_ids[codes]
    run_counts = np.bincount(segment_ids[run_starts], minlength=len(min_doc_ids))
    run_indices = concat_ranges(
        sizes_to_offsets(run_counts)[codes[is_first]], run_counts[codes[is_first]]
    )
    matches = segments[is_first].repeat(run_counts[codes[is_first]])
    matches["start"] += (starts[run_starts] - offsets[segment_ids[run_starts]])[
        run_indices
    ]
    matches["size"] = sizes[run_indices]
    return np.concatenate([matches, segments[~is_first]])
