import random
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.packing import (
    SEQUENCE_LENGTHS,
    best_fit_decreasing,
    pack_documents,
    pack_lengths,
)
from clickloom.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    expected_texts_by_id,
    with_conflicting_columns,
)
from tests.support import collect_sorted

COSTS = {4: 6, 8: 9, 16: 20}


def assert_valid_packing(placements: list[tuple], lengths: dict[int, int]) -> float:
    """Assert that bins and documents have no gaps or overlaps, and return the bin utilization."""
    bin_loads = defaultdict(int)
    doc_offsets = defaultdict(int)
    for bin_id, capacity, load, offset, _, _, size in placements:
        assert offset == bin_loads[bin_id, capacity, load]
        bin_loads[bin_id, capacity, load] += size
    for doc_id, start, size in sorted(row[4:] for row in placements):
        assert start == doc_offsets[doc_id] and start % SEQUENCE_LENGTHS[-1] == 0
        doc_offsets[doc_id] += size
    assert doc_offsets == lengths
    for (_, capacity, load), actual_load in bin_loads.items():
        assert load == actual_load
        assert capacity == min(length for length in SEQUENCE_LENGTHS if length >= load)
    return sum(bin_loads.values()) / sum(capacity for _, capacity, _ in bin_loads)


def test_bins_open_at_lowest_cost_and_shrink_to_fit():
    bins, _, loads, capacities = best_fit_decreasing([12, 7, 5, 4, 3, 3, 1], COSTS)
    assert (bins, loads, capacities) == (
        [0, 1, 2, 0, 2, 3, 3],
        [16, 7, 8, 4],
        [16, 8, 8, 4],
    )
    assert best_fit_decreasing([5, 4, 3], COSTS)[2:] == ([8, 4], [8, 4])


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16)))
def test_each_chunk_is_assigned_to_best_fit_bin(sizes):
    sizes = sorted(sizes, reverse=True)
    loads = defaultdict(int)
    for size, bin_id, offset in zip(sizes, *best_fit_decreasing(sizes, {16: 1})[:2]):
        best_fit_load = max(
            (load for load in loads.values() if load + size <= 16), default=0
        )
        assert offset == loads[bin_id] == best_fit_load
        loads[bin_id] += size


def test_pooled_packing_has_high_utilization_and_is_independent_of_partitioning(spark):
    rng = random.Random(4)
    lengths = {doc_id: int(rng.lognormvariate(6.3, 1.2)) + 1 for doc_id in range(6000)}
    df = create_small_dataframe(
        spark, [*lengths.items(), (-1, None), (-2, 0)], "doc_id int, n_tokens int"
    )
    placements = collect_sorted(pack_lengths(df, pool_pieces=2000))
    assert assert_valid_packing(placements, lengths) > 0.995
    assert (
        collect_sorted(pack_lengths(df.repartition(3), pool_pieces=2000)) == placements
    )


def test_edge_case_documents_are_fully_packed(spark, tokenizer, plain_bpe):
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), tokenizer
    )
    lengths = {
        i: len(plain_bpe.encode_ordinary(text)) + 1
        for i, text in expected_texts_by_id(EDGE_CASE_ROWS).items()
    }
    assert_valid_packing(collect_sorted(packed_df), lengths)
    assert pack_documents(documents(spark, []), tokenizer).count() == 0
