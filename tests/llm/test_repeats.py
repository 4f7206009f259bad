import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from clickloom.llm import queries
from clickloom.llm.repeats import remove_repeated_bytes, remove_repeated_text
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    expected_texts_by_id,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def brute_force_repeats(texts: dict[int, str], width: int = 50) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        content = text.encode()
        windows = [
            content[start : start + width] for start in range(len(content) - width + 1)
        ]
        duplicate_mask = bytearray(len(content))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + width] = b"\1" * width
        seen.update(windows)
        spans = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
        deduped = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        results.append((doc_id, len(content), spans, deduped))
    return results


def make_overlapping_texts(seed: int, n_docs: int) -> list[tuple[int, str]]:
    """Build texts from excerpts of shared sources, sized above and below the minimum match length."""
    rng = random.Random(seed)
    sources = [
        random_text(1, 300),
        "é漢😀" * 90,
        "a" * 900,
        "ab " * 400,
        random_text(2, 900, vocabulary=3),
    ]
    rows = []
    for doc_id in rng.sample(range(10, 10_000), n_docs):
        parts = []
        for _ in range(rng.randrange(4)):
            source = rng.choice(sources)
            size = rng.choice([32, 49, 50, 51, 70, 600])
            start = rng.randrange(len(source))
            parts += [
                source[start : start + size],
                random_text(rng.random(), rng.randrange(8)),
            ]
        rows.append((doc_id, "".join(parts)))
    return rows


@pytest.mark.parametrize(
    ("partitions", "settings"),
    [(1, {}), (7, {"max_holders": 2}), (3, {"min_bytes": 9})],
)
def test_removed_spans_match_brute_force(spark, partitions, settings):
    rows = [
        *make_overlapping_texts(partitions, 300),
        *EDGE_CASE_ROWS,
        (7, LONG_TEXT),
        (8, LONG_TEXT[999:-999] + "!"),
    ]
    df = with_conflicting_columns(documents(spark, rows)).repartition(partitions)
    expected = brute_force_repeats(
        expected_texts_by_id(rows), settings.get("min_bytes", 50)
    )
    assert collect_sorted(remove_repeated_bytes(df, **settings)) == expected


def test_ignores_matches_spanning_document_boundaries_or_within_one_document(
    spark, as_if_large
):
    first = random_text(1, 30)
    second = random_text(2, 30)
    texts = [first, second, first[-40:] + second[:40], random_text(3, 30) * 2]
    assert (
        collect_sorted(
            remove_repeated_bytes(documents(spark, texts).coalesce(1)), "spans"
        )
        == [([],)] * 4
    )


def test_dedup_job_returns_hashes_of_deduplicated_content(spark, tiny_tables):
    docs = pq.read_table(f"{tiny_tables}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force_repeats(
            expected_texts_by_id(zip(docs["doc_id"], docs["text"]))
        )
    ]
    assert collect_sorted(queries.suffix_array_dedup(spark, tiny_tables)) == expected


def test_text_dedup_preserves_character_boundaries_and_other_columns(spark):
    passage = random_text(4, 20)
    # "é" and "è" share their first UTF-8 byte, so the match ends mid-character.
    texts = [f"{passage}é one", f"two:{passage}è three", passage, None, ""]
    df = documents(spark, texts).selectExpr("*", "CAST(-1 AS BIGINT) AS n_chars")
    deduped_df = remove_repeated_text(df := with_conflicting_columns(df))
    assert deduped_df.dtypes == df.dtypes
    assert collect_sorted(deduped_df, "doc_id", "text", "n_chars", "spans") == [
        (0, texts[0], -1, "extra"),
        (1, "two: three", 10, "extra"),
        (3, None, -1, "extra"),
        (4, "", -1, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).count() == 0
