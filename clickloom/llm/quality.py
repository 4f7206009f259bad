"""Text quality rules for repetition and language divergence, using only Spark built-in functions.

Prose has a typical distribution of lowercase and uppercase letters, digits, whitespace and symbols,
and of its language's most common words. Tables, all-caps text, symbol noise and keyword lists don't.
Each document's character and word histograms are compared with its language's reference histograms
by Jensen-Shannon distance (base 2, from 0 to 1).
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    get,
    least,
    length,
    lit,
    log2,
    lower,
    median,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from clickloom.llm.documents import stored
from clickloom.llm.spans import bind_once
from clickloom.operators.joins import Lookup, attach
from clickloom.sources.storage import materialize

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_LETTER_CHARS = r"a-z\p{L}\p{M}"

# Character classes other than whitespace and lowercase or caseless letters: uppercase letters,
# digits and sentence punctuation. All remaining characters count as symbols.
_MINOR_CHARACTER_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r""".,;:!?¡¿'"()\p{Pd}\p{Pi}\p{Pf}、。，""",
)
_CHARACTER_BINS = len(_MINOR_CHARACTER_CLASSES) + 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and the character and word distances.

    A histogram is evaluated only with at least `min_judged_chars` characters or `min_judged_words`
    words, and only for languages with at least `min_reference_docs` documents. Short texts have
    more sampling noise, so each squared threshold is increased by `chance_margin` times the
    divergence expected from that noise.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    common_words: int = 16
    max_char_distance: float = 0.15
    max_word_distance: float = 0.25
    min_judged_chars: int = 80
    min_judged_words: int = 50
    min_reference_docs: int = 10
    chance_margin: float = 2.0


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Return quality metrics and a `kept` flag for each input row (`doc_id`, `text`, `lang`).

    Words are split on ASCII whitespace. The base metrics are `n_words`, `word_chars`, `n_symbols`,
    `n_dup_lines` and `n_repeat_words` (words in n-grams that occur more than once). `base_failed`
    flags documents with too few words or too many repeated words. Other documents are kept unless
    `char_distance` or `word_distance` exceeds its threshold. A distance is null if the text is too
    short or its language has too few reference documents.

    Reference histograms are built per language from the documents that pass the base rules, in
    `trusted` if given and otherwise in `docs`. Only the base rules apply when `lang` is null.
    Null and empty texts have no words and fail. Null and duplicate IDs are passed through.
    """
    common_words = _find_common_words(
        _select_input_columns(docs if trusted is None else trusted), rules
    )
    profiles = stored(
        _compute_profiles(_select_input_columns(docs), common_words, rules),
        "text-profiles",
    )
    reference_profiles = (
        profiles
        if trusted is None
        else _compute_profiles(_select_input_columns(trusted), common_words, rules)
    )
    scored = attach(profiles, _build_reference_histograms(reference_profiles, rules))

    failed = col("base_failed")
    for kind, n_bins, max_distance, min_total in (
        ("char", _CHARACTER_BINS, rules.max_char_distance, rules.min_judged_chars),
        (
            "word",
            rules.common_words + 1,
            rules.max_word_distance,
            rules.min_judged_words,
        ),
    ):
        total = col(f"{kind}_total")
        distance_col = f"{kind}_distance"
        distance = js_distance(_normalize_histogram(kind), col(f"{kind}_reference"))
        scored = scored.withColumn(
            distance_col, when(total >= max(min_total, 1), distance)
        )
        # Adjacent characters tend to share a class, so both histograms use words as the sample size.
        expected_divergence = try_divide(
            lit((n_bins - 1) / (8 * math.log(2))), "n_words"
        )
        exceeds_threshold = col(distance_col) > sqrt(
            max_distance**2 + rules.chance_margin * expected_divergence
        )
        failed |= coalesce(exceeds_threshold, lit(False))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    flag_cols = ("base_failed", (~failed).alias("kept"))
    return scored.select(
        "doc_id", *metric_cols, *flag_cols, "char_distance", "word_distance"
    )


def js_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance between two probability arrays."""

    def bin_divergence(p: Column, q: Column) -> Column:
        kl_terms = [
            when(x == 0, 0.0).otherwise(x * log2(2 * x / (p + q))) for x in (p, q)
        ]
        return (kl_terms[0] + kl_terms[1]) / 2

    divergence = aggregate(
        zip_with(left, right, bin_divergence), lit(0.0), lambda acc, x: acc + x
    )
    return sqrt(F.abs(divergence))


def _select_input_columns(docs: DataFrame) -> DataFrame:
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select("doc_id", text.alias("text"), col("lang").cast("string"))


def _split_words(text: Column | str, separators: str) -> Column:
    return array_remove(split(text, separators), "")


def _build_language_lookup(df: DataFrame, values_per_row: int) -> Lookup:
    """Build a lookup keyed by language, sized as its row count times the array values per row."""
    df = materialize(df)
    return Lookup(df, ["lang"], df.count() * values_per_row)


def _find_common_words(docs: DataFrame, rules: QualityRules) -> Lookup:
    """Find each language's top words by document frequency, breaking ties lexicographically."""
    words = explode(
        array_distinct(_split_words(lower("text"), f"[^{_LETTER_CHARS}]+"))
    ).alias("word")
    # Spark takes the top words per partition first, so no task gets a language's full vocabulary.
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    common_words = (
        docs.filter(col("lang").isNotNull())
        .select("lang", words)
        .groupBy("lang", "word")
        .count()
        .withColumn("rank", rank)
        .filter(col("rank") <= rules.common_words)
        .groupBy("lang")
        .agg(sort_array(collect_list("word")).alias("common"))
    )
    return _build_language_lookup(common_words, rules.common_words)


def _compute_profiles(
    docs: DataFrame, common_words: Lookup, rules: QualityRules
) -> DataFrame:
    """Compute the base metrics and the character and word histograms for each document."""
    word_pattern = concat(
        lit(f"[^{_LETTER_CHARS}]("), array_join("common", "|"), lit(")")
    )
    whole_word_pattern = concat(word_pattern, lit(f"(?![{_LETTER_CHARS}])"))
    tokenized = attach(docs, common_words).withColumns(
        {
            "words": _split_words("text", f"[{_WHITESPACE_CHARS}]+"),
            "used": regexp_extract_all(
                concat(lit(" "), lower("text")), whole_word_pattern
            ),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
            ),
            "rarer": regexp_replace(
                "text", rf"[\p{{Ll}}{_WHITESPACE_CHARS}\p{{Lo}}\p{{Lm}}\p{{M}}]+", ""
            ),
        }
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": _count_characters(r"#*$%&|<>", "rarer"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words"), rules.window_words),
    }
    with_metrics = tokenized.withColumns(
        {name: value.cast("bigint") for name, value in metrics.items()}
    )

    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    n_whitespace = length("text") - col("word_chars")
    n_lowercase = col("word_chars") - length("rarer")
    char_counts = array(
        n_whitespace,
        n_lowercase,
        *[
            _count_characters(char_class, "rarer")
            for char_class in _MINOR_CHARACTER_CLASSES
        ],
    )
    word_counts = transform(
        "common", lambda word: size("used") - size(array_remove("used", word))
    )
    return with_metrics.select(
        "doc_id",
        "lang",
        *metrics,
        failed.alias("base_failed"),
        length("text").alias("char_total"),
        char_counts.alias("char_counts"),
        regexp_count("text", lit(f"[{_LETTER_CHARS}]+")).alias("word_total"),
        word_counts.alias("word_counts"),
    )


def _count_characters(char_class: str, text_col: str) -> Column:
    return length(regexp_replace(text_col, f"[^{char_class}]+", ""))


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by n-grams of length `width` that occur more than once in the text.

    A cheap hash check, which doubles the hashed span at each step, rules out most texts. Only the
    remaining texts have their n-grams built as strings and sorted.
    """

    def hash_ngrams(values: Column, span: int = 1) -> Column:
        if span >= width:
            return values
        step = min(span, width - span)
        shifted = F.slice(values, step + 1, size(values))
        combined = zip_with(values, shifted, lambda left, right: xxhash64(left, right))
        return bind_once(combined, lambda hashes: hash_ngrams(hashes, span + step))

    def build_ngram(start: Column) -> Column:
        return concat_ws(" ", *[get(words, start + offset) for offset in range(width)])

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(width))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    ngrams = transform(
        sequence(lit(0), size(words) - width),
        lambda start: struct(build_ngram(start).alias("window"), start.alias("start")),
    )
    may_have_duplicates = (size(words) > width) & (
        size(array_distinct(hash_ngrams(words))) < size(words)
    )
    return when(
        may_have_duplicates,
        bind_once(
            bind_once(sort_array(ngrams), find_duplicate_starts), count_covered_words
        ),
    ).otherwise(0)


def _normalize_histogram(kind: str) -> Column:
    """Convert histogram counts to proportions, appending a bin for the uncounted remainder."""
    counts = col(f"{kind}_counts").cast("array<bigint>")
    total = col(f"{kind}_total")
    remainder = aggregate(counts, total.cast("bigint"), lambda acc, count: acc - count)
    return transform(
        array_append(counts, remainder), lambda count: try_divide(count, total)
    )


def _build_reference_histograms(profiles: DataFrame, rules: QualityRules) -> Lookup:
    """Build per-language reference histograms, weighting documents equally regardless of length.

    Character proportions use the median so that noisy documents don't inflate the symbol baseline.
    Word proportions use the mean because even a common word is missing from most short texts.
    """
    histograms = profiles.filter(~col("base_failed") & col("lang").isNotNull()).select(
        "lang",
        _normalize_histogram("char").alias("char"),
        _normalize_histogram("word").alias("word"),
    )
    # Rounding bounds the exact median's aggregation state; decimal sums don't depend on row order.
    medians = [median(F.round(get("char", i), 4)) for i in range(_CHARACTER_BINS)]
    means = [
        avg(get("word", i).cast("decimal(8, 7)")) for i in range(rules.common_words + 1)
    ]
    language_stats = histograms.groupBy("lang").agg(
        F.count("*").alias("n"),
        array(*medians).alias("char"),
        array(*means).alias("word"),
    )
    total = aggregate("char", lit(0.0), lambda acc, x: acc + x)
    references = language_stats.filter(col("n") >= rules.min_reference_docs).select(
        "lang",
        transform("char", lambda proportion: try_divide(proportion, total)).alias(
            "char_reference"
        ),
        array_compact("word").cast("array<double>").alias("word_reference"),
    )
    return _build_language_lookup(references, rules.common_words)
