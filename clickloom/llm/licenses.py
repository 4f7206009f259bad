"""Detect license notices in text using MinHash LSH retrieval and exact containment verification.

Texts are scanned in sliding windows of 32 shingles with a stride of 16, and templates are indexed
in chunks of at most 16 shingles, so each chunk of a notice always fits inside one window. If a text
contains a fraction c of a template's shingles, it also contains at least that fraction of some
chunk, which gives a lower bound on the Jaccard similarity of the chunk and its window. Each chunk
uses the most selective banding that still reaches the target collision probability at that bound.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, sort_array

from clickloom.llm.arrays import (
    sizes_to_segment_ids,
    concat_ranges,
    run_offsets,
    slice_batches,
)
from clickloom.llm.documents import select_sanitized_texts
from clickloom.llm.license_templates import STANDARD_TEMPLATES
from clickloom.llm.words import TokenizedTexts, tokenize_alphanumeric, shingle_hashes
from clickloom.schema import SEED

STRIDE = 16
N_HASHES = 256

# The index is shipped to every task, so cap it at a few tens of megabytes.
MAX_TEMPLATE_WORDS = 500_000

_WINDOWS_PER_BATCH = 2048
_FILTER_BITS = 20


class LicenseMatch(NamedTuple):
    """A verified license notice and its span in the document, as word offsets."""

    license: str
    containment: float
    start: int
    end: int


_MATCH_SCHEMA = "struct<license string, containment double, start bigint, end bigint>"
_MATCH_ARROW_TYPE = pa.struct(
    zip(LicenseMatch._fields, [pa.string(), pa.float64(), pa.int64(), pa.int64()])
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = STANDARD_TEMPLATES,
    min_containment: float = 0.8,
    shingle_words: int = 3,
    recall: float = 0.999,
) -> DataFrame:
    """Return `doc_id`, `matches` in text order and sorted `licenses` for each input row.

    `templates` holds (license, text) pairs. Matching ignores case, punctuation and line breaks. A
    template matches where at least `min_containment` of its shingles occur close together, and each
    such span is retrieved with probability at least `recall`. A match is dropped if better matches
    cover all of its words, so a version 3 notice is not also reported as version 2. Ties go to the
    earlier template. Null and empty texts have no matches. Null and duplicate IDs pass through.
    """
    index = TemplateIndex(templates, min_containment, shingle_words, recall)
    matches_df = select_sanitized_texts(docs).mapInArrow(
        partial(_scan_license_batches, index=index),
        f"doc_id bigint, matches array<{_MATCH_SCHEMA}>",
    )
    return matches_df.withColumn(
        "licenses", sort_array(array_distinct(col("matches.license")))
    )


def collision_probability(similarity: float, rows_per_band: int) -> float:
    """Return the probability that two sets with this Jaccard similarity collide in any band."""
    return 1 - (1 - similarity**rows_per_band) ** (N_HASHES // rows_per_band)


def choose_rows_per_band(n_shingles: int, min_containment: float, recall: float) -> int:
    """Return the largest band size that achieves `recall` for a chunk of `n_shingles` shingles."""
    min_overlap = math.ceil(round(min_containment * n_shingles, 9))
    similarity = min_overlap / (2 * STRIDE + n_shingles - min_overlap)
    valid_sizes = [
        size
        for size in range(1, 9)
        if collision_probability(similarity, size) >= recall
    ]
    if not valid_sizes:
        raise ValueError(
            f"no bands find a template of {n_shingles} shingles with recall {recall}"
        )
    return max(valid_sizes)


class TemplateIndex:
    """LSH index of template chunks, with each template's word shingles for exact verification."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        min_containment: float,
        width: int,
        recall: float,
    ):
        words = tokenize_alphanumeric(
            pa.array([text or "" for _, text in templates], pa.string())
        )
        if not templates or words.counts.min() < width:
            raise ValueError(
                f"there must be templates, and each needs {width} words at least"
            )
        if len(words.codes) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"one scan takes templates of {MAX_TEMPLATE_WORDS} words at most"
            )
        self.width = width
        self.min_containment = min_containment
        self.licenses = [name for name, _ in templates]
        self.lengths = words.counts
        self.shingles = [
            set(self._spelled(words, row, 0, n)) for row, n in enumerate(self.lengths)
        ]
        rng = np.random.default_rng(SEED)
        self._multipliers, self._mixers = (
            rng.integers(0, 1 << 32, (2, N_HASHES), np.uint32) | 1
        )

        hashes = self._hashes(words)
        entries: dict[int, list[np.ndarray]] = {}
        for template_id, (start, end) in enumerate(
            zip(words.offsets, words.offsets[1:] - width + 1)
        ):
            for chunk in np.array_split(
                hashes[start:end], math.ceil((end - start) / STRIDE)
            ):
                band_size = choose_rows_per_band(
                    len(set(chunk)), min_containment, recall
                )
                keys = self._band_keys(
                    self._signatures(chunk[:, None]), band_size
                ).ravel()
                entries.setdefault(band_size, []).append(
                    keys.astype(np.uint64) << 32 | template_id
                )
        self._bands = {
            band_size: np.unique(np.concatenate(parts))
            for band_size, parts in entries.items()
        }

    def matches(self, texts: pa.Array) -> list[list[LicenseMatch]]:
        """Return the verified license matches for each text."""
        words = tokenize_alphanumeric(texts)
        candidates_by_row = [[] for _ in range(len(texts))]
        for row, template_id, start, end in self._neighbourhoods(words):
            expected = self.shingles[template_id]
            shingles = enumerate(self._spelled(words, row, start, end), start)
            matched = {
                position: shingle
                for position, shingle in shingles
                if shingle in expected
            }
            overlap = len(set(matched.values()))
            if overlap / len(expected) >= self.min_containment:
                candidates_by_row[row].append(
                    (-overlap, len(expected), template_id, min(matched), set(matched))
                )
        return [self._best(candidates) for candidates in candidates_by_row]

    def _best(self, candidates: list[tuple]) -> list[LicenseMatch]:
        covered, selected = set(), []
        for neg_overlap, size, template_id, start, positions in sorted(candidates):
            if not positions <= covered:
                covered |= positions
                end = max(positions) + self.width
                selected.append(
                    LicenseMatch(
                        self.licenses[template_id], -neg_overlap / size, start, end
                    )
                )
        return sorted(selected, key=lambda match: (match.start, match.license))

    def _neighbourhoods(
        self, words: TokenizedTexts
    ) -> Iterable[tuple[int, int, int, int]]:
        """Return the candidate word spans to verify, as (text row, template ID, start, end)."""
        rows, template_ids, starts = np.unique(
            np.hstack(list(self._collisions(words))), axis=1
        )
        ends = starts + 2 * STRIDE + self.width + self.lengths[template_ids]
        starts = np.maximum(starts - self.lengths[template_ids], 0)
        runs = run_offsets(rows, template_ids, np.cumsum(starts > np.roll(ends, 1)))
        first, last = runs[:-1], runs[1:] - 1
        return np.array(
            [rows[first], template_ids[first], starts[first], ends[last]]
        ).T.tolist()

    def _collisions(self, words: TokenizedTexts) -> Iterator[np.ndarray]:
        """Yield arrays with one (text row, template ID, window start) column per band collision."""
        hashes = self._hashes(words)
        counts = -(-np.maximum(words.counts - self.width + 1, 0) // STRIDE)
        rows = sizes_to_segment_ids(counts)
        starts = concat_ranges(np.zeros_like(counts), counts) * STRIDE
        key_filters = {
            band_size: _build_key_filter(entries)
            for band_size, entries in self._bands.items()
        }
        yield np.empty((3, 0), np.int64)
        for offset in range(0, len(rows), _WINDOWS_PER_BATCH):
            # A window spans two strides, so each shingle is hashed once and reused by two windows.
            batch_rows, batch_starts = (
                array[offset : offset + _WINDOWS_PER_BATCH + 1]
                for array in (rows, starts)
            )
            positions = (
                words.offsets[batch_rows] + batch_starts + np.arange(STRIDE)[:, None]
            )
            positions = np.minimum(
                positions, words.offsets[batch_rows + 1] - self.width
            )
            signatures = self._signatures(hashes[positions])
            boundary_mask = np.where(
                batch_rows[1:] == batch_rows[:-1], 0, 0xFFFFFFFF
            ).astype(np.uint32)
            np.minimum(
                signatures[:, :-1],
                signatures[:, 1:] | boundary_mask,
                out=signatures[:, :-1],
            )
            for band_size, entries in self._bands.items():
                keys = self._band_keys(signatures[:, :_WINDOWS_PER_BATCH], band_size)
                windows, template_ids = _find_candidate_templates(
                    keys, entries, key_filters[band_size]
                )
                yield np.array(
                    [batch_rows[windows], template_ids, batch_starts[windows]]
                )

    def _hashes(self, words: TokenizedTexts) -> np.ndarray:
        return (shingle_hashes(words.hashes(), words.offsets, self.width) >> 32).astype(
            np.uint32
        )

    def _signatures(self, hash_sets: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of each column of `hash_sets`."""
        return np.array(
            [(hash_sets * multiplier).min(axis=0) for multiplier in self._multipliers]
        )

    def _band_keys(self, signatures: np.ndarray, band_size: int) -> np.ndarray:
        mixed = (signatures * self._mixers[:, None])[
            : N_HASHES // band_size * band_size
        ]
        return mixed.reshape(-1, band_size, mixed.shape[1]).sum(axis=1, dtype=np.uint32)

    def _spelled(
        self, words: TokenizedTexts, row: int, start: int, end: int
    ) -> Iterable[tuple[str, ...]]:
        """Return the shingles in the word range `[start, end)` of one text, as word tuples."""
        codes = words.codes[words.offsets[row] : words.offsets[row + 1]][start:end]
        decoded = words.vocabulary.take(codes).to_pylist()
        return zip(*(decoded[shift:] for shift in range(self.width)))


def _build_key_filter(entries: np.ndarray) -> np.ndarray:
    """Build a bitmap of indexed key prefixes so that most keys can skip the binary search."""
    key_filter = np.zeros(1 << _FILTER_BITS, bool)
    key_filter[entries >> (64 - _FILTER_BITS)] = True
    return key_filter


def _find_candidate_templates(
    keys: np.ndarray, entries: np.ndarray, key_filter: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Look up `keys`, shaped (band, window), and return the window and template ID of each hit."""
    filter_hits = np.flatnonzero(key_filter.take(keys >> (32 - _FILTER_BITS)))
    lower_bounds = keys.ravel()[filter_hits].astype(np.uint64) << 32
    starts = np.searchsorted(entries, lower_bounds)
    counts = np.searchsorted(entries, lower_bounds | 0xFFFFFFFF) - starts
    template_ids = (entries[concat_ranges(starts, counts)] & 0xFFFFFFFF).astype(
        np.int64
    )
    return np.repeat(filter_hits % keys.shape[1], counts), template_ids


def _scan_license_batches(
    batches: Iterator[pa.RecordBatch], index: TemplateIndex
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        matches = pa.array(index.matches(batch["text"]), pa.list_(_MATCH_ARROW_TYPE))
        yield pa.record_batch({"doc_id": batch["doc_id"], "matches": matches})
