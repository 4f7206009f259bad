"""Cheap, noisy labeling functions used to bootstrap the toxicity model."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, log, when

from clickloom.llm.arrays import sizes_to_segment_ids, slice_batches
from clickloom.llm.near_duplicates import drop_near_duplicates
from clickloom.llm.words import tokenize_alphanumeric

# Common abusive words in English, German, French and Spanish, grouped by category.
SEED_LEXICONS = {
    "name_calling": """idiot idiots moron morons imbecile loser losers jerk scum scumbag
        dummkopf trottel vollidiot abschaum versager abruti crétin imbécile connard
        idiota imbécil gilipollas escoria""".split(),
    "belittling": """stupid dumb pathetic worthless disgusting brainless
        dämlich erbärmlich widerlich stupide minable débile
        estúpido patético asqueroso""".split(),
    "obscenity": """fuck fucking shit asshole bitch bastard
        scheiße arschloch merde putain salaud mierda joder cabrón""".split(),
}

# RE2 patterns for abuse that cannot be detected from a single word.
SEED_PATTERNS = {
    "personal_attack": r"(?i)\byou('re| are)? (such |so |an? )*(idiot|moron|fool|stupid|ugly)",
    "dismissal": r"(?i)\b(shut up|get lost|go to hell|nobody likes you|halts maul|ta gueule)\b",
    "threat": r"(?i)\b(kill yourself|i('ll| will) (kill|hurt) you|hope you die)\b",
    "shouting": r"([A-Z]{3,}[ ,]+){2}[A-Z]{3,}!",
}

# Votes are aggregated by distinct combination; this limit keeps the resulting table small.
MAX_LABELING_FUNCTIONS = 20

_NUM_MINED_LEXICONS = 8
_DENSE_HITS_PER_WORD = 0.005


@dataclass(frozen=True)
class TermCounts:
    """Sparse document-term matrix in coordinate (COO) format.

    For each entry, `rows` holds the text index, `codes` the index into `vocabulary` and `counts`
    the term frequency. `lengths` holds the number of words in each text.
    """

    vocabulary: pa.Array
    rows: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TermCounts":
        tokens = tokenize_alphanumeric(texts)
        packed_keys, counts = np.unique(
            sizes_to_segment_ids(tokens.counts) << 32 | tokens.codes, return_counts=True
        )
        return cls(
            tokens.vocabulary,
            packed_keys >> 32,
            packed_keys & 0xFFFFFFFF,
            counts,
            tokens.counts,
        )


@dataclass(frozen=True)
class LabelingFunctions:
    """Lowercase lexicons and regex patterns, each of which casts a boolean vote on a text.

    Two additional labeling functions use all lexicons combined: one fires on multiple distinct
    lexicon words, the other on a high density of hits.
    """

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    def __post_init__(self):
        if len(self.names) > MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"there can be {MAX_LABELING_FUNCTIONS} voters at most; merge some lexicons"
            )

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns, "several_words", "dense_use"]

    def listed(self, terms: TermCounts) -> np.ndarray:
        """Return the indices of the entries in `terms` whose word appears in any lexicon."""
        lexicon_words = pa.array(
            [word for lexicon in self.lexicons.values() for word in lexicon],
            pa.string(),
        )
        return np.flatnonzero(_is_in(terms.vocabulary, lexicon_words)[terms.codes])

    def votes(self, texts: pa.Array, terms: TermCounts) -> np.ndarray:
        """Return a boolean vote matrix with one row per text and columns ordered as in `names`."""
        hit_indices = self.listed(terms)
        rows = terms.rows[hit_indices]
        words = terms.vocabulary.take(terms.codes[hit_indices])

        def sum_per_text(weights: np.ndarray | None) -> np.ndarray:
            return np.bincount(rows, weights, len(texts))

        lexicons = (
            pa.array(lexicon, pa.string()) for lexicon in self.lexicons.values()
        )
        matches = (
            pc.match_substring_regex(texts, pattern)
            for pattern in self.patterns.values()
        )
        return np.column_stack(
            [
                *(sum_per_text(_is_in(words, lexicon)) > 0 for lexicon in lexicons),
                *(match.to_numpy(zero_copy_only=False) for match in matches),
                sum_per_text(None) > 1,
                sum_per_text(terms.counts[hit_indices])
                > _DENSE_HITS_PER_WORD * terms.lengths,
            ]
        )


def _is_in(words: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(words, value_set).to_numpy(zero_copy_only=False)


def mine_lexicons(
    labelled_df: DataFrame,
    min_precision: float = 0.6,
    min_llr: float = 10,
    max_words: int = 100_000,
) -> dict[str, list[str]]:
    """Mine lexicons of words that predict toxicity in `labelled_df` (`doc_id`, `text`, `toxic`).

    A word qualifies if at least `min_precision` of the distinct texts containing it are toxic, and
    this exceeds the base rate with a log-likelihood ratio of at least `min_llr`. Words are assigned
    round-robin to several lexicons so the label model can measure their agreement. `max_words`
    limits the size of the model, which is serialized with every task.

    Duplicates add no evidence: a few copies of one toxic text would make all its rare words
    qualify. Only the first row of each near-duplicate group (by exact Jaccard similarity) counts.
    """
    deduplicated_df = drop_near_duplicates(labelled_df)
    counts_df = deduplicated_df.mapInArrow(
        _count_word_usage, "word string, uses bigint, toxic bigint"
    )
    counts_df = counts_df.groupBy("word").agg(
        F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic")
    )
    base_rate = labelled_df.agg(avg("toxic")).first()[0]
    if base_rate is None or not 0 < base_rate < 1:
        return {}

    toxic_count = col("toxic")
    clean_count = col("uses") - col("toxic")
    precision = toxic_count / col("uses")
    clean_llr = when(
        clean_count > 0, clean_count * log((1 - precision) / (1 - base_rate))
    ).otherwise(0)
    top_words_df = (
        counts_df.filter((precision >= min_precision) & (precision > base_rate))
        .select(
            "word",
            (toxic_count * log(precision / base_rate) + clean_llr).alias("evidence"),
        )
        .filter(col("evidence") >= min_llr)
        .orderBy(desc("evidence"), "word")
        .limit(max_words)
    )
    words = [row.word for row in top_words_df.collect()]
    lexicon_indices = range(min(_NUM_MINED_LEXICONS, len(words)))
    return {
        f"mined_{index}": words[index::_NUM_MINED_LEXICONS] for index in lexicon_indices
    }


def _count_word_usage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        terms = TermCounts.of(batch["text"])
        vocab_size = len(terms.vocabulary)
        is_toxic = batch["toxic"].to_numpy()[terms.rows] == 1
        yield pa.record_batch(
            {
                "word": terms.vocabulary,
                "uses": np.bincount(terms.codes, minlength=vocab_size),
                "toxic": np.bincount(terms.codes[is_toxic], minlength=vocab_size),
            }
        )
