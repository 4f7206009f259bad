import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from clickloom.llm.token_counts import (
    ASSIGNMENT_RULES,
    field_token_counts,
    section_token_counts,
)
from clickloom.session import create_small_dataframe
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import collect_sorted


def character_spans(text: str, bpe) -> list[range]:
    byte_to_char = [i for i, character in enumerate(text) for _ in character.encode()]
    spans, offset = [], 0
    for token_bytes in bpe.decode_tokens_bytes(bpe.encode_ordinary(text)):
        spans.append(
            range(byte_to_char[offset], byte_to_char[offset + len(token_bytes) - 1] + 1)
        )
        offset += len(token_bytes)
    return spans


def test_encoding_matches_reference_bpe(tokenizer, plain_bpe):
    encode = tokenizer.encoder()

    @settings(deadline=None, database=None)
    @given(st.text(" \n\t \x1c'stlé9.漢"))
    def assert_matches_reference(text):
        assert encode(pa.array([text]))[0].tolist() == plain_bpe.encode_ordinary(text)

    assert_matches_reference()
    whitespace_runs = "a" + " " * 150_000 + "b" + "\n" * 150_001 + "c" + " " * 150_000
    assert encode(pa.array([whitespace_runs]))[0].tolist() == plain_bpe.encode_ordinary(
        whitespace_runs
    )
    stack_overflow_text = " " * 1_200_000 + "x"
    assert (
        plain_bpe.decode(encode(pa.array([stack_overflow_text]))[0])
        == stack_overflow_text
    )


@pytest.mark.parametrize("rule", ASSIGNMENT_RULES)
def test_tokens_are_assigned_to_sections_by_rule(spark, tokenizer, plain_bpe, rule):
    rng = random.Random(1)
    rows, expected = [], []
    for doc_id in range(40):
        text = "".join(
            rng.choices([" understand", " the", "😀", "é", "漢字", ".\n\n"], k=12)
        )
        spans = character_spans(text, plain_bpe)
        bounds = [
            sorted(rng.choices(range(len(text) + 1), k=2)) for _ in range(doc_id % 5)
        ]
        rows.append((doc_id, text, [("part", *bound) for bound in bounds]))
        for section_index, (start, end) in enumerate(bounds):
            anchors = [
                s[{"first": 0, "middle": len(s) // 2, "last": -1}[rule]] for s in spans
            ]
            n_tokens = sum(start <= anchor < end for anchor in anchors)
            n_crossing = sum(
                0 < sum(start <= pos < end for pos in s) < len(s) for s in spans
            )
            expected.append(
                (
                    doc_id,
                    section_index,
                    "part",
                    start,
                    end,
                    n_tokens,
                    n_crossing,
                    len(spans),
                )
            )
    schema = (
        "doc_id long, text string, parts array<struct<name string, start int, end int>>"
    )
    counts_df = section_token_counts(
        create_small_dataframe(spark, rows, schema), tokenizer, col("parts"), rule
    )
    assert collect_sorted(counts_df) == expected


def test_line_token_counts_sum_to_document_total_for_edge_cases(
    spark, tokenizer, plain_bpe
):
    lines_df = section_token_counts(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), tokenizer
    )
    totals = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        totals[doc_id] += len(plain_bpe.encode_ordinary(text or ""))
    assert dict(lines_df.groupBy("doc_id").sum("n_tokens").collect()) == totals
    assert collect_sorted(
        lines_df.filter("doc_id IN (1, 3)"), "doc_id", "start", "end"
    ) == [
        (1, 0, 0),
        (3, 0, 4),
        (3, 4, 4),
    ]
    assert section_token_counts(documents(spark, []), tokenizer).count() == 0


def test_null_and_out_of_range_bounds_are_clamped_to_text(spark, tokenizer):
    sections = expr(
        "IF(doc_id = 0, array(('a', NULL, NULL), ('b', -5, 99), ('c', 6, 2)), NULL)"
    )
    counts_df = section_token_counts(
        documents(spark, ["one two", "none"]), tokenizer, sections
    )
    assert collect_sorted(counts_df, "name", "start", "end", "n_tokens") == [
        ("a", 0, 7, 2),
        ("b", 0, 7, 2),
        ("c", 6, 6, 0),
    ]


def test_separator_merged_into_next_token_is_counted_once(spark, tokenizer):
    rows = [(1, "the question", "the answer"), (2, None, "the answer")]
    df = create_small_dataframe(spark, rows, "doc_id long, prompt string, reply string")
    counts_df = field_token_counts(df, ["prompt", "reply"], tokenizer, separator=" ")
    assert collect_sorted(counts_df, "doc_id", "name", "n_tokens", "n_crossing") == [
        (1, "prompt", 2, 1),
        (1, "reply", 2, 1),
        (2, "prompt", 0, 1),
        (2, "reply", 2, 1),
    ]
