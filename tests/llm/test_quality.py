import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from clickloom.llm import queries
from clickloom.llm.quality import assess_quality, js_distance
from clickloom.session import create_small_dataframe
from tests.llm.support import EDGE_CASE_ROWS, random_text, with_conflicting_columns
from tests.support import collect_sorted, sql_to_pandas

SCHEMA = "doc_id bigint, text string, lang string"
FUNCTION_WORDS = "the of and to in is that it for with as was on be by at".split()


def random_sentences(seed: int, n_words: int = 200) -> str:
    """Generate synthetic text in which about 40% of the words are function words."""
    rng = random.Random(seed)
    rare_words = [
        "".join(rng.choices("abcdefghilmnorstu", k=6)) for _ in range(n_words)
    ]
    return " ".join(
        rng.choice(FUNCTION_WORDS) if rng.random() < 0.4 else word
        for word in rare_words
    )


def reference_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols, n_duplicate_lines = len(re.findall(r"[#*$%&|<>]", text)), len(
        lines
    ) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_base_metrics_match_reference_implementation(spark, either_size):
    rng = random.Random(8)
    parts = [
        "a b",
        "a",
        "\n",
        "\r\n",
        " ",
        "<é😀>",
        "#|",
        "\x0b",
        random_text(1, 9),
        random_text(2, 8),
    ]
    rows = [(n, " ".join(rng.choices(parts, k=n % 40))) for n in range(10, 200)]
    rows += [
        *EDGE_CASE_ROWS,
        (7, "x " * 8),
        (8, "x " * 9),
        (9, random_text(3, 20_000, vocabulary=4)),
    ]
    df = create_small_dataframe(
        spark, [(*row, rng.choice(["en", None])) for row in rows], SCHEMA
    )
    actual = collect_sorted(assess_quality(with_conflicting_columns(df)))
    assert Counter(row[:7] for row in actual) == Counter(
        (i, *reference_quality_metrics(t)) for i, t in rows
    )
    assert not any(failed and kept for *_, failed, kept, _, _ in actual)


def test_js_distance_matches_definition(spark):
    p = np.array([0.5, 0.5, 0.0, 0.0])
    q = np.array([0.1, 0.3, 0.6, 0.0])

    def entropy(probs):
        return -np.sum(probs[probs > 0] * np.log2(probs[probs > 0]))

    expected = np.sqrt(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2)
    pairs = [(p, q), (p, p), (p, p[::-1])]
    distances = [js_distance(lit(a.tolist()), lit(b.tolist())) for a, b in pairs]
    assert list(spark.range(1).select(*distances).first()) == pytest.approx(
        [expected, 0, 1]
    )


def test_rejects_language_outliers_unless_text_is_short_or_language_is_unknown(spark):
    trusted_df = create_small_dataframe(
        spark, [(n, random_sentences(n), "en") for n in range(30)], SCHEMA
    )
    keywords = [
        word for word in random_sentences(50, 400).split() if word not in FUNCTION_WORDS
    ]
    cases = [
        (random_sentences(51), "en", True),
        (random_sentences(52).upper(), "en", False),
        (random_sentences(53).replace(" ", " | "), "en", False),
        (" ".join(keywords), "en", False),
        (" ".join(keywords[:30]), "en", True),
        (" ".join(keywords), "xx", True),
        (" ".join(keywords), None, True),
    ]
    df = create_small_dataframe(
        spark, [(n, *case[:2]) for n, case in enumerate(cases)], SCHEMA
    )
    actual = assess_quality(df, trusted=trusted_df).orderBy("doc_id").collect()
    assert [row.kept for row in actual] == [kept for _, _, kept in cases]
    assert [row.word_distance is None for row in actual] == [False] * 4 + [True] * 3


def test_quality_filter_agrees_with_unseen_labels(spark, medium_tables):
    result_pdf = (
        queries.quality_rules(spark, medium_tables).where("NOT base_failed").toPandas()
    )
    pass_rates = (
        result_pdf.merge(sql_to_pandas(medium_tables, "FROM labels"))
        .groupby("quality")
        .kept.mean()
    )
    assert pass_rates[0] < 0.15 and pass_rates[1] > 0.99


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(create_small_dataframe(spark, [], SCHEMA)).count() == 0
