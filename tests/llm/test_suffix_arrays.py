from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.suffix_arrays import (
    group_equal_windows,
    permuted_lcp,
    build_suffix_array,
)


def assert_matches_naive_sort(symbols: list[int]) -> None:
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    suffix_array = build_suffix_array(np.array(symbols, np.int32))
    assert suffix_array.tolist() == expected
    suffixes = [[], *(symbols[start:] for start in expected)]
    expected_lcp = [len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])]
    assert (
        permuted_lcp(np.array(symbols, np.int32), suffix_array)[suffix_array].tolist()
        == expected_lcp
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3), max_size=80))
def test_suffix_array_matches_naive_sort_on_short_inputs(symbols):
    assert_matches_naive_sort(symbols)


@pytest.mark.parametrize("alphabet", [2, 256, 5000])
def test_batched_induced_sort_matches_naive_sort(alphabet):
    symbols = np.random.default_rng(alphabet).integers(0, alphabet, 2500).tolist()
    assert_matches_naive_sort(symbols + symbols[700:1000])


def test_handles_runs_periodic_inputs_and_deep_recursion():
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 600:
        previous, fibonacci = fibonacci, fibonacci + previous
    for symbols in ([7] * 500, [7] * 300 + [9], [2, 1, 3] * 200, fibonacci):
        assert_matches_naive_sort(symbols)


def test_groups_positions_with_equal_windows():
    positions, group_offsets = group_equal_windows(
        np.frombuffer(b"abcabcab", np.uint8), 3
    )
    groups = [
        sorted(positions[start:end])
        for start, end in zip(group_offsets, group_offsets[1:])
    ]
    assert sorted(groups) == [[0, 3], [1, 4], [2, 5], [6], [7]]
