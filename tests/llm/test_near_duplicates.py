import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, format_string, when

from clickloom.llm import queries
from clickloom.llm.arrays import sizes_to_segment_ids
from clickloom.llm.components import connected_components
from clickloom.llm.near_duplicates import (
    SimilarityJoinSettings,
    drop_near_duplicates,
    near_duplicate_groups,
    overlap_counts,
)
from clickloom.llm.sharing import find_shared_keys
from clickloom.llm.words import tokenize_whitespace
from clickloom.session import create_small_dataframe
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    expected_texts_by_id,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, collect_sorted


def brute_force_near_duplicates(
    texts: dict[int, str], width: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    groups, link_counts = {doc_id: {doc_id} for doc_id in shingles}, Counter()
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts.update((a, b))
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return [(i, len(shingles[i]), min(groups[i]), link_counts[i]) for i in shingles]


def make_near_duplicate_texts(seed: int, count: int) -> list[tuple[int, str]]:
    """Generate texts by lightly editing earlier ones, so near duplicates form chains and clusters."""
    rng = random.Random(seed)
    texts = [
        random_text(text_seed, size).split()
        for text_seed, size in enumerate([3, 12, 40, 70, 70, 200])
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = random_text(
                rng.random(), rng.randrange(3)
            ).split()
        texts.append(words)
    ids = rng.sample(range(10, 10_000), count)
    joined_texts = (rng.choice([" ", "\n", " \t"]).join(words) for words in texts)
    return [
        (i, text.upper() if i % 3 == 0 else text) for i, text in zip(ids, joined_texts)
    ]


@pytest.mark.parametrize("block_rows", [1024, 6])
def test_groups_and_link_counts_match_brute_force(spark, block_rows):
    rows = [
        *make_near_duplicate_texts(block_rows, 300),
        *EDGE_CASE_ROWS,
        (7, LONG_TEXT[9999:]),
        (8, " "),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).repartition(3)
    result = near_duplicate_groups(docs, SimilarityJoinSettings(block_rows=block_rows))
    assert collect_sorted(result) == brute_force_near_duplicates(
        expected_texts_by_id(rows)
    )


def test_threshold_is_inclusive_and_only_ascii_is_lowercased(spark, as_if_large):
    words = random_text(1, 104).split()
    texts = [" ".join(part) for part in (words, words[:79], words[26:])] + [
        "É a",
        "é a",
        "É A",
    ]
    result = collect_sorted(
        near_duplicate_groups(documents(spark, texts)), "doc_id", "component_id"
    )
    assert [component for _, component in result] == [0, 0, 2, 3, 4, 3]


def test_jaccard_join_matches_reference_sql(spark, tiny_tables):
    result = queries.jaccard_join(spark, tiny_tables)
    assert_matches_sql(result, queries.JACCARD_JOIN_SQL, tiny_tables)


def test_keeps_first_document_per_group_and_preserves_columns(spark):
    rows = [*make_near_duplicate_texts(3, 200), *EDGE_CASE_ROWS]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs, SimilarityJoinSettings(block_rows=5))
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated, "doc_id") == sorted(
        {row[2:3] for row in brute_force_near_duplicates(expected_texts_by_id(rows))}
    )


def test_groups_many_templated_documents_without_all_pairs_comparison(spark):
    long_text = format_string(f"dear customer%d {random_text(1, 30)}", "id")
    short_text = format_string(f"dear customer%d {random_text(2, 9)}", "id")
    text = when(col("id") < 60_000, long_text).otherwise(short_text).alias("text")
    result = near_duplicate_groups(
        spark.range(60_002).select(col("id").alias("doc_id"), text)
    )
    assert collect_sorted(result.groupBy("component_id", "n_links").count()) == [
        (0, 59_999, 60_000),
        (60_000, 0, 1),
        (60_001, 0, 1),
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_overlap_counts_sum_sparse_and_dense_columns():
    rng = random.Random(5)
    sets = [
        {*rng.sample(range(20), 12), *rng.sample(range(9000), 40)} for _ in range(150)
    ]
    left, right = sets[:90], sets[70:]
    result = overlap_counts(
        *(pa.chunked_array([list(map(list, side))]) for side in (left, right))
    )
    assert result.tolist() == [[len(a & b) for b in right] for a in left]


def test_hot_key_is_counted_across_partitions(spark):
    def extract_word_keys(texts):
        words = tokenize_whitespace(texts)
        return sizes_to_segment_ids(words.counts), words.hashes()

    docs = documents(
        spark, [f"all all own{n} pair{n // 2}" for n in range(3000)]
    ).repartition(5)
    result = (
        find_shared_keys(docs, extract_word_keys, 9000)
        .groupBy("n_keys", "holders")
        .count()
    )
    assert collect_sorted(result) == [(3, [2, 3000], 3000)]


def test_long_chain_forms_single_connected_component(spark):
    nodes = np.random.default_rng(1).permutation(40).tolist()
    edges = create_small_dataframe(
        spark, [*zip(nodes, nodes[1:]), (70, 50), (9, 9)], "node long, other long"
    )
    assert collect_sorted(connected_components(edges)) == [
        *((n, 0) for n in range(1, 40)),
        (70, 50),
    ]
