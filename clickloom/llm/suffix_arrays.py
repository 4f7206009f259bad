"""Suffix array construction by induced sorting, and repeated substring detection for one shard.

Sorting uses SA-IS (Nong, Zhang and Chan, 2009). Longest common prefixes use the permuted LCP array
(Kärkkäinen, Manzini and Puglisi, 2009).
"""

import numpy as np

from clickloom.llm.arrays import sizes_to_offsets, concat_ranges, run_offsets

_EMPTY = -1

# A batch of slots fits in the CPU cache. Below the minimum size, NumPy calls cost more than a loop.
_MIN_BATCH_SIZE = 64
_MAX_BATCH_SIZE = 1 << 15


def group_equal_windows(
    symbols: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group all positions by the window of `width` symbols starting at each.

    Returns the suffix array and the offsets of the groups within it. Positions with fewer than
    `width` symbols remaining form singleton groups.
    """
    suffix_array = build_suffix_array(symbols)
    is_group_start = permuted_lcp(symbols, suffix_array)[suffix_array] < width
    return suffix_array, np.append(np.flatnonzero(is_group_start), len(suffix_array))


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence of small non-negative integers."""
    return _sort_suffixes(_append_sentinel(symbols))[1:]


def _append_sentinel(symbols: np.ndarray) -> np.ndarray:
    text = np.zeros(len(symbols) + 1, np.int32)
    np.add(symbols, 1, out=text[:-1], dtype=np.int32, casting="unsafe")
    return text


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of `text`, which must end with a unique zero sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    buckets = _SuffixBuckets(text)
    is_lms = np.append(False, buckets.smaller[1:] & ~buckets.smaller[:-1])
    lms_positions = np.flatnonzero(is_lms)

    # Inducing from unsorted LMS (leftmost S-type) positions sorts the LMS substrings.
    order = buckets.induce(
        np.sort(text[lms_positions].astype(np.int64) << 32 | lms_positions) & 0xFFFFFFFF
    )
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[order[is_lms[order]]]
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[lms_order] = _rank_substrings(
        text,
        lms_positions[lms_order],
        np.append(np.diff(lms_positions), 0)[lms_order] + 1,
    )
    if ranks[lms_order[-1]] + 1 < len(lms_positions):
        lms_order = _sort_suffixes(ranks)
    return buckets.induce(lms_positions[lms_order])


def _rank_substrings(
    text: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Assign zero-based dense ranks to sorted substrings."""
    is_new_rank = np.append(False, sizes[1:] != sizes[:-1])
    same_size_indices = np.flatnonzero(~is_new_rank)[1:]
    if len(same_size_indices):
        sizes = sizes[same_size_indices]
        positions = concat_ranges(starts[same_size_indices], sizes)
        prev_positions = positions + np.repeat(
            starts[same_size_indices - 1] - starts[same_size_indices], sizes
        )
        is_new_rank[same_size_indices] = np.logical_or.reduceat(
            text[positions] != text[prev_positions], sizes_to_offsets(sizes)[:-1]
        )
    return np.cumsum(is_new_rank)


class _SuffixBuckets:
    """Suffixes bucketed by first symbol and type: S (smaller than the next one) or L (larger)."""

    def __init__(self, text: np.ndarray):
        runs = run_offsets(text)
        run_symbols = text[runs[:-1]]
        self.text = text
        self.smaller = np.repeat(
            np.append(run_symbols[:-1] < run_symbols[1:], True), np.diff(runs)
        )
        sizes = np.bincount(2 * text + self.smaller, minlength=2 * int(text.max()) + 2)
        self._bounds = sizes_to_offsets(sizes)[::2]
        self._smaller_slots = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        self._larger_before = np.where(self.smaller, _EMPTY, text)[:-1]
        self._larger_before = np.append(np.int32(_EMPTY), self._larger_before)
        self._smaller_before = np.where(self.smaller, text, _EMPTY)[:-1]
        self._smaller_before = np.append(np.int32(_EMPTY), self._smaller_before)

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Place `lms_positions` at their bucket tails, then induce L-type and S-type suffixes."""
        # Suffix 0 has no predecessor, so it serves as a placeholder that the scan skips.
        slots = self._smaller_slots.astype(np.int32) - 1
        symbols = self.text[lms_positions]
        runs = run_offsets(symbols)
        sizes = np.diff(runs)
        slots[concat_ranges(self._bounds[symbols[runs[:-1]] + 1] - sizes, sizes)] = (
            lms_positions
        )
        _induce_sort(slots, self._larger_before, self._bounds[:-1].copy())

        slots[1:][self._smaller_slots[1:]] = _EMPTY
        reversed_slots = slots[::-1].copy()
        _induce_sort(
            reversed_slots, self._smaller_before, len(slots) - self._bounds[1:]
        )
        return reversed_slots[::-1]


def _induce_sort(
    slots: np.ndarray, prev_buckets: np.ndarray, heads: np.ndarray
) -> None:
    """Scan `slots` and append each suffix's predecessor to the bucket given by `prev_buckets`.

    All slots up to the next empty one are final, so they are processed as one vectorized batch.
    """
    batch_indices = np.arange(_MAX_BATCH_SIZE)
    cursor, width = 0, _MIN_BATCH_SIZE
    while cursor < len(slots):
        batch = slots[cursor : cursor + width]
        if batch[min_index := batch.argmin()] == _EMPTY:
            batch = batch[:min_index]
        width = min(2 * len(batch) + 16 * _MIN_BATCH_SIZE, _MAX_BATCH_SIZE)
        if len(batch) < _MIN_BATCH_SIZE:
            _induce_sort_sequential(
                slots.data,
                prev_buckets.data,
                heads.data,
                cursor,
                cursor + _MIN_BATCH_SIZE,
            )
            cursor += _MIN_BATCH_SIZE
            continue
        cursor += len(batch)
        sort_keys = (
            prev_buckets.take(batch) * np.int64(_MAX_BATCH_SIZE)
            + batch_indices[: len(batch)]
        )
        sort_keys.sort()
        sort_keys = sort_keys[sort_keys.searchsorted(0) :]
        target_buckets = sort_keys // _MAX_BATCH_SIZE
        runs = run_offsets(target_buckets)
        starts, sizes = runs[:-1], runs[1:] - runs[:-1]
        target_buckets = target_buckets[starts]
        target_slots = (heads[target_buckets] - starts).repeat(sizes) + batch_indices[
            : len(sort_keys)
        ]
        slots[target_slots] = batch.take(sort_keys & (_MAX_BATCH_SIZE - 1)) - 1
        heads[target_buckets] += sizes


def _induce_sort_sequential(
    slots: memoryview, prev_buckets: memoryview, heads: memoryview, start: int, end: int
):
    for suffix in slots[start:end]:
        if (bucket := prev_buckets[suffix]) != _EMPTY:
            slots[heads[bucket]] = suffix - 1
            heads[bucket] += 1


def permuted_lcp(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in `suffix_array`, in text order.

    If both suffixes are preceded by the same symbol, the value is one less than at the previous
    position. Only the remaining (irreducible) values are computed by direct comparison.
    """
    size = len(symbols)
    text = _append_sentinel(symbols)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    positions = np.flatnonzero(
        (np.roll(text, 1)[:-1] != text[predecessors - 1]) | (predecessors == size)
    )

    match_ends = np.zeros(size, np.int64)
    cursors = positions
    prev_cursors = predecessors[positions]
    width = 1
    while len(positions):
        offsets = np.arange(width)[:, None]
        is_equal = text.take(cursors + offsets, mode="clip") == text.take(
            prev_cursors + offsets, mode="clip"
        )
        match_lengths = (
            np.logical_and.accumulate(is_equal).sum(axis=0)
            if width > 1
            else is_equal[0]
        )
        match_ends[positions] = cursors + match_lengths
        active = np.flatnonzero(match_lengths == width)
        positions = positions[active]
        cursors = cursors[active] + width
        prev_cursors = prev_cursors[active] + width
        width = max(1, _MAX_BATCH_SIZE // max(len(positions), 1))
    return np.maximum.accumulate(match_ends) - np.arange(size)
