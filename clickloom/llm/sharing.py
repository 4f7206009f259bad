"""Find hashed keys that occur in more than one document.

Most shingles and fingerprints in a corpus are unique, and they outnumber documents by hundreds to
one, so they are not shuffled as individual rows. Each slice of documents sends one binary packet to
each key bucket, at about nine bytes per key, and buckets respond only for shared keys. A key that
recurs within a slice is sent once with its count, so a hot key present in every document costs its
bucket no more than a partial aggregate would. Packets shrink as the bucket count grows; beyond a
few terabytes they hold single keys and cost as much as a row-level shuffle.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    pack_binary,
    run_offsets,
    slice_batches,
    unpack_binary,
)
from clickloom.llm.documents import repartition_round_robin, group_count

# Maps a batch of texts to parallel arrays of row indices and 64-bit keys.
KeyFunction = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_KEYS_PER_BUCKET = 1 << 20

# A key is serialized as its high 16 bits, which repeat and compress well, and its low 48 bits plus
# a 16-bit tag. The tag is the row index if only one document in the slice has the key; otherwise
# it is this flag combined with the document count.
_MULTIPLE_DOCS_FLAG = 1 << 15

_POSTING_DTYPE = np.dtype([("key", "u8"), ("row", "u2")])
_RESPONSE_DTYPE = np.dtype([("key", "u8"), ("note", "u2"), ("holders", "i8")])

# Metadata needed to decode a slice's responses. It is passed through a single arbitrary bucket.
_MANIFEST_SCHEMA = "struct<ids binary, sizes binary, holdings binary>"
_MANIFEST_ARROW_TYPE = pa.struct(
    [(name, pa.binary()) for name in ("ids", "sizes", "holdings")]
)


def find_shared_keys(
    texts: DataFrame, keys_of: KeyFunction, expected_keys: float
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_keys`, and the arrays `keys` and `holders`.

    `n_keys` is the document's distinct key count. `keys` lists the keys shared with other
    documents, sorted by ascending document frequency and then by value, and `holders` gives each
    key's document frequency. `doc_id` must be unique in `texts`. `expected_keys` is an estimate of
    the total key count across all documents, used to size the buckets.
    """
    buckets = group_count(texts, expected_keys, _KEYS_PER_BUCKET)
    # Sort so that rows land in the same slices when a task is retried.
    requests = texts.sortWithinPartitions("doc_id").mapInArrow(
        partial(_emit_key_requests, keys_of=keys_of, buckets=buckets),
        f"bucket int, slice bigint, tops binary, rests binary, roster {_MANIFEST_SCHEMA}",
    )
    responses = (
        repartition_round_robin(requests, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            _count_bucket_keys,
            f"slice bigint, answers binary, roster {_MANIFEST_SCHEMA}",
        )
    )
    return responses.groupBy("slice").applyInArrow(
        _merge_responses,
        "doc_id bigint, n_keys bigint, keys array<bigint>, holders array<bigint>",
    )


def _emit_key_requests(
    batches: Iterator[pa.RecordBatch], keys_of: KeyFunction, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        doc_ids = batch["doc_id"].to_numpy()
        rows, keys = _deduplicate_key_pairs(*keys_of(batch["text"]))
        runs = run_offsets(keys)
        doc_freqs = np.diff(runs)
        is_multi_doc = np.repeat(doc_freqs > 1, doc_freqs)
        manifest = {
            "ids": doc_ids.tobytes(),
            "sizes": np.bincount(rows, minlength=len(doc_ids)).tobytes(),
            "holdings": np.rec.fromarrays(
                [keys[is_multi_doc], rows[is_multi_doc]], _POSTING_DTYPE
            ).tobytes(),
        }

        keys = keys[runs[:-1]]
        tags = np.where(
            doc_freqs > 1, _MULTIPLE_DOCS_FLAG | doc_freqs, rows[runs[:-1]]
        ).astype(np.uint64)
        bucket_ids = (((keys >> 32) * buckets) >> 32).astype(np.int32)
        packet_offsets = run_offsets(bucket_ids)
        offsets_with_manifest = np.append(packet_offsets, len(keys))
        yield pa.record_batch(
            {
                "bucket": np.append(
                    bucket_ids[packet_offsets[:-1]], doc_ids[0] % buckets
                ).astype(np.int32),
                "slice": np.full(len(packet_offsets), doc_ids[0]),
                "tops": pack_binary(
                    (keys >> 48).astype(np.uint16), offsets_with_manifest
                ),
                "rests": pack_binary(keys << 16 | tags, offsets_with_manifest),
                "roster": pa.array(
                    [None] * (len(packet_offsets) - 1) + [manifest],
                    _MANIFEST_ARROW_TYPE,
                ),
            }
        )


def _deduplicate_key_pairs(
    rows: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    runs = run_offsets(keys)
    pairs = np.sort(np.repeat(runs[:-1], np.diff(runs)) << 16 | rows[order])
    pairs = pairs[run_offsets(pairs)[:-1]]
    return pairs & 0xFFFF, keys[pairs >> 16]


def _count_bucket_keys(packets: pa.Table) -> pa.Table:
    high_bits, offsets = unpack_binary(packets["tops"], np.uint16)
    tagged_low_bits, _ = unpack_binary(packets["rests"], np.uint64)
    keys = high_bits.astype(np.uint64) << 48 | tagged_low_bits >> 16
    tags = tagged_low_bits.astype(np.uint16)

    order = np.argsort(keys)
    runs = run_offsets(keys[order])
    totals = np.diff(
        sizes_to_offsets(
            np.where(tags & _MULTIPLE_DOCS_FLAG, tags ^ _MULTIPLE_DOCS_FLAG, 1)[order]
        )[runs]
    )
    doc_freqs = np.empty(len(keys), np.int64)
    doc_freqs[order] = np.repeat(totals, np.diff(runs))

    is_shared = doc_freqs > 1
    responses = np.rec.fromarrays(
        [keys[is_shared], tags[is_shared], doc_freqs[is_shared]], _RESPONSE_DTYPE
    )
    offsets = sizes_to_offsets(is_shared)[offsets]
    replies = pa.table(
        {
            "slice": packets["slice"],
            "answers": pack_binary(responses, offsets),
            "roster": packets["roster"],
        }
    )
    return replies.filter(
        (np.diff(offsets) > 0) | packets["roster"].is_valid().to_numpy()
    )


def _merge_responses(replies: pa.Table) -> pa.Table:
    (manifest,) = replies["roster"].drop_null().to_pylist()
    doc_ids = np.frombuffer(manifest["ids"], np.int64)
    postings = np.frombuffer(manifest["holdings"], _POSTING_DTYPE)
    responses, _ = unpack_binary(replies["answers"], _RESPONSE_DTYPE)

    single_doc = responses[responses["note"] < _MULTIPLE_DOCS_FLAG]
    multi_doc = responses[responses["note"] >= _MULTIPLE_DOCS_FLAG]
    multi_doc = multi_doc[np.argsort(multi_doc["key"])]
    posting_doc_freqs = multi_doc["holders"][
        np.searchsorted(multi_doc["key"], postings["key"])
    ]
    rows = np.concatenate([single_doc["note"], postings["row"]])
    keys = np.concatenate([single_doc["key"], postings["key"]]).view(np.int64)
    doc_freqs = np.concatenate([single_doc["holders"], posting_doc_freqs])

    order = np.lexsort((keys, doc_freqs, rows))
    offsets = sizes_to_offsets(np.bincount(rows, minlength=len(doc_ids)))
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_keys": np.frombuffer(manifest["sizes"], np.int64),
            "keys": to_list_array(keys[order], offsets),
            "holders": to_list_array(doc_freqs[order], offsets),
        }
    )
