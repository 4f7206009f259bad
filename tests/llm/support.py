"""Helpers for building small document DataFrames. All texts are synthetic."""

import random

from pyspark.sql.functions import lit

from clickloom.session import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = """row key keys size count start end spans score tile shard digest words hashes window
    sections common n_tokens toxic part unwanted_id cut_id _score _spans a.b""".split()


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def documents(spark, texts):
    """Create a DataFrame from (id, text) pairs or plain texts, which use their index as the id."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


LONG_TEXT = random_text(99, 60_000)

# Nulls, blanks, a very long text, a duplicate row, one id with two texts, and min/max bigint ids.
EDGE_CASE_ROWS = [
    (None, "a text without an id"),
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, LONG_TEXT),
    (5, "twice the same row"),
    (5, "twice the same row"),
    (6, "first of two texts"),
    (6, "second of two texts"),
    (-(2**63), "Ünïcode ΣΑΣ 漢字 😀 \x00 <|endoftext|>"),
    (2**63 - 1, "the end"),
]


def expected_texts_by_id(rows) -> dict[int, str]:
    """Return the id-to-text mapping that operators requiring a unique key derive from `rows`."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
