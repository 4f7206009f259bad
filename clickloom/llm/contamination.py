"""Finding benchmark passages in training text by winnowing, with built-in functions only.

Every run of k words is hashed, and each stretch of words keeps its smallest hash as a fingerprint
(Schleimer, Wilkerson and Aiken, 2003). The choice depends on the stretch's words alone, so a
benchmark window and each of its occurrences in a document keep the same hash at the same offset:
no occurrence is missed. Fingerprints are joined, and each hit is extended to the whole window and
compared word by word, so no hash decides a match.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    sequence,
    sort_array,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from clickloom.llm.documents import (
    deduplicate_by_id,
    stored,
    select_texts,
    exclude_documents,
)
from clickloom.llm.spans import merge_spans, spans_or_empty, total_span_length
from clickloom.operators.joins import can_broadcast

# Everything in ASCII but digits and letters.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# What a window takes in a broadcast table, in 8-byte cells, besides its characters.
_CELLS_PER_WINDOW = 8


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """One row per document: `doc_id`, `n_words`, `n_hit`, the hit word `spans` and `item_ids`.

    `benchmark` has `item_id` and `text`. Words are runs of digits, letters and non-ASCII
    characters, with A-Z in lower case. A window is `window_words` consecutive words of an item, or
    all the words of a shorter one. A document's word is hit if it lies in an occurrence of one.

    Null texts have no words, and items without words match nothing. An item without an id hits
    words but is not listed; repeated items count once. Documents without an id are left out, and
    of rows that share an id the greatest text counts.
    """
    texts = deduplicate_by_id(select_texts(docs))
    windows = _build_benchmark_windows(benchmark, window_words)
    hits = stored(
        _find_window_occurrences(texts, windows, window_words), "benchmark-hits"
    )
    items = (
        hits.select("doc_id", "window")
        .distinct()
        .join(windows, "window")
        .groupBy("doc_id")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    no_items = array().cast(items.schema["item_ids"].dataType)
    return (
        texts.select(
            "doc_id", F.size(_split_words(col("text"))).cast("bigint").alias("n_words")
        )
        .join(merge_spans(hits.drop("window")), "doc_id", "left")
        .join(items, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            total_span_length(spans_or_empty("spans")).alias("n_hit"),
            spans_or_empty("spans").alias("spans"),
            coalesce("item_ids", no_items).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Keep the documents in which `contamination` finds no hit."""
    docs = deduplicate_by_id(docs)
    hits = _find_window_occurrences(
        select_texts(docs),
        _build_benchmark_windows(benchmark, window_words),
        window_words,
    )
    return exclude_documents(
        docs, stored(hits.select("doc_id").distinct(), "contaminated")
    )


def _split_words(text: Column) -> Column:
    return array_remove(split(text, _SEPARATOR_PATTERN), "")


def _tokenize(text: Column) -> Column:
    # `lower` is much faster, but it would also change letters outside ASCII.
    is_ascii = octet_length(text) == F.length(text)
    by_letter = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return _split_words(when(is_ascii, lower(text)).otherwise(by_letter))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Each `item_id` with each of its windows, as words joined by spaces, and their `length`."""
    items = benchmark.select(
        "item_id", _tokenize(col("text").cast("string")).alias("words")
    )
    length = least(F.size("words"), lit(window_words))
    starts = sequence(lit(1), F.size("words") - length + 1)
    window = array_join(F.slice("words", "start", length), " ")
    windows = (
        items.filter(F.size("words") > 0)
        .withColumn("start", explode(starts))
        .select("item_id", window.alias("window"), length.alias("length"))
    )
    return stored(windows.distinct(), "benchmark-windows")


def _find_window_occurrences(
    texts: DataFrame, windows: DataFrame, window_words: int
) -> DataFrame:
    """`doc_id`, `window`, and the word positions `start` and `end` of each occurrence.

    Windows of short items are winnowed by their first 1, 2, 4, ... words. The documents are read
    once for each such stretch that the benchmark needs, which is usually just the full one.
    """
    powers = [1 << exponent for exponent in range(window_words.bit_length())]
    fitting = [when(col("length") >= size, size) for size in (*powers, window_words)]
    windows = windows.select("window", "length").distinct()
    windows = windows.withColumn("stretch", greatest(*fitting))
    cells = F.sum(octet_length("window") / 8 + _CELLS_PER_WINDOW)
    sizes = dict(windows.groupBy("stretch").agg(cells).collect()) or {window_words: 0}

    found = []
    for stretch, size in sorted(sizes.items()):
        index = _window_fingerprints(windows.filter(col("stretch") == stretch), stretch)
        index = broadcast(index) if can_broadcast(texts.sparkSession, size) else index
        found.append(
            _verify_fingerprint_matches(
                _text_fingerprints(texts, stretch, window_words), index
            )
        )
    return reduce(DataFrame.union, found)


def _ngram_size(stretch: int) -> int:
    return stretch // 2 + 1


def _ngram_hash(words: Column, start: Column, stretch: int) -> Column:
    return xxhash64(*[get(words, start + step) for step in range(_ngram_size(stretch))])


def _min_hash_value(hashes: list[Column]) -> Column:
    return least(*hashes) if len(hashes) > 1 else hashes[0]


def _first_match_offset(hashes: list[Column], wanted: Column) -> Column:
    return coalesce(
        *[when(value == wanted, offset) for offset, value in enumerate(hashes)]
    )


def _window_fingerprints(windows: DataFrame, stretch: int) -> DataFrame:
    """Each window's `fingerprint`, and the `offset` of the words that it hashes."""
    choices = range(stretch - _ngram_size(stretch) + 1)
    hashes = [_ngram_hash(col("words"), lit(offset), stretch) for offset in choices]
    return (
        windows.withColumn("words", split("window", " "))
        .withColumn("fingerprint", _min_hash_value(hashes))
        .withColumn("offset", _first_match_offset(hashes, col("fingerprint")))
        .select("fingerprint", "offset", "window", "length")
    )


def _text_fingerprints(texts: DataFrame, stretch: int, window_words: int) -> DataFrame:
    """Each kept `fingerprint` once, with its word `position` and the `context` from `base` on."""
    gram = _ngram_size(stretch)
    choices = stretch - _ngram_size(stretch) + 1
    words, start = col("words"), col("start")

    def starts(span: int) -> Column:
        return when(F.size(words) >= span, sequence(lit(0), F.size(words) - span))

    stretches = (
        texts.select("doc_id", _tokenize(col("text")).alias("words"))
        .withColumn(
            "hashes",
            transform(starts(gram), lambda at: _ngram_hash(words, at, stretch)),
        )
        .withColumn("start", explode(starts(stretch)))
    )
    hashes = [get("hashes", start + offset) for offset in range(choices)]
    if choices > 1:
        # The choice moves only if the last one has left the stretch or a smaller hash has entered.
        staying = _min_hash_value(hashes[:-1])
        moved = (
            (start == 0)
            | (get("hashes", start - 1) <= staying)
            | (hashes[-1] < staying)
        )
        stretches = stretches.filter(moved)
    return (
        stretches.withColumn("fingerprint", _min_hash_value(hashes))
        .withColumn("position", start + _first_match_offset(hashes, col("fingerprint")))
        .withColumn("context", F.slice(words, start + 1, choices - 1 + window_words))
        .select("doc_id", "fingerprint", "position", start.alias("base"), "context")
    )


def _verify_fingerprint_matches(fingerprints: DataFrame, index: DataFrame) -> DataFrame:
    start = col("position") - col("offset")
    around = F.slice("context", start - col("base") + 1, "length")
    matches = when(start >= col("base"), array_join(around, " ") == col("window"))
    return (
        fingerprints.join(index, "fingerprint")
        .filter(matches)
        .select(
            "doc_id",
            "window",
            start.alias("start"),
            (start + col("length")).alias("end"),
        )
    )
