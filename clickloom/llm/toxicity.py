"""Toxicity scoring with weak supervision (Ratner et al., 2016).

Labeling functions (lexicons and regex patterns) vote on every document. A label model estimates
their accuracies and correlations from those votes. Its probabilities are then used as soft labels
for a linear bag-of-words classifier, which generalizes to words no labeling function covers.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length, xxhash64

from clickloom.llm.arrays import (
    sizes_to_offsets,
    pack_binary,
    slice_batches,
    unpack_binary,
)
from clickloom.llm.documents import (
    deduplicate_by_id,
    unique_column_name,
    sanitize_text,
    select_sanitized_texts,
)
from clickloom.llm.label_model import UNKNOWN, LabelModel, sigmoid
from clickloom.llm.linear import SparseRows, fit_logistic
from clickloom.llm.voters import (
    SEED_LEXICONS,
    SEED_PATTERNS,
    TermCounts,
    LabelingFunctions,
    mine_lexicons,
)
from clickloom.llm.words import hash_strings
from clickloom.operators.joins import attach, materialize_lookup

TOXICITY_THRESHOLD = 0.3

# Words are feature-hashed into buckets. Four summary features hold the intercept, text length, and
# count and density of lexicon hits. Their large scale nearly exempts them from regularization.
_NUM_HASH_FEATURES = 1 << 17
_NUM_SUMMARY_FEATURES = 4
_SUMMARY_SCALE = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """Labeling functions, their fitted label model and the classifier weights."""

    voters: LabelingFunctions
    label_model: LabelModel
    weights: np.ndarray

    def score(self, text_column: str = "text") -> Column:
        """Return the probability that the full text is toxic, or 0 if it contains no words."""
        voters, weights = self.voters, self.weights

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            batch_scores = [np.empty(0)]
            for batch in slice_batches([pa.record_batch({"text": texts})]):
                terms = TermCounts.of(batch["text"])
                batch_scores.append(
                    sigmoid(_extract_features(terms, voters).times(weights))
                    * (terms.lengths > 0)
                )
            return pa.array(np.concatenate(batch_scores).round(9))

        # Mark the UDF nondeterministic so Spark doesn't duplicate it in a filter on its result.
        return score_texts.asNondeterministic()(sanitize_text(text_column))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lexicons: Mapping[str, Sequence[str]] = SEED_LEXICONS,
    patterns: Mapping[str, str] = SEED_PATTERNS,
    max_labels: int = 200_000,
    sample_rows: int = 20_000,
    sample_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Fit a toxicity model on `docs`. Its features are derived from the text only.

    `labels` (`doc_id`, `toxic`) is optional. Up to `max_labels` of its rows are sampled by hash to
    mine extra lexicons and anchor the label model. Votes are counted over all documents. The
    classifier is fitted on a sample of at most `sample_rows` documents and `sample_bytes` of text.

    Labels other than 0 and 1 are ignored, and duplicate labels resolve to the maximum. Rows with a
    null id are excluded, and duplicate ids resolve to the text that sorts last. If there is no
    text to train on, the model scores every text close to 0.
    """
    texts = deduplicate_by_id(select_sanitized_texts(docs))
    if labels is None:
        texts = texts.withColumn("toxic", lit(None).cast("int"))
    else:
        texts = attach(
            texts, materialize_lookup(_sample_labels(labels, max_labels), ["doc_id"])
        )
        lexicons = {**lexicons, **mine_lexicons(texts.filter(col("toxic").isNotNull()))}
    voters = LabelingFunctions(lexicons, patterns)
    label_model = _fit_label_model(texts, voters)
    sample_df = _sample_texts(texts.drop("toxic"), sample_rows, sample_bytes)
    return ToxicityModel(
        voters, label_model, _fit_classifier(sample_df, voters, label_model)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows that score below `threshold`, including null and empty texts.

    Each row is scored independently.
    """
    score_column = unique_column_name(docs, "score")
    return (
        docs.withColumn(score_column, model.score())
        .filter(col(score_column) < threshold)
        .drop(score_column)
    )


def _sample_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    valid_df = labels.select("doc_id", col("toxic").try_cast("int")).dropna()
    valid_df = valid_df.filter(col("toxic").isin(0, 1))
    deduplicated_df = valid_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return deduplicated_df.orderBy(xxhash64("doc_id")).limit(max_labels)


def _sample_texts(texts: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample the documents with the lowest id hashes, up to `max_rows` and `max_bytes`."""
    id_hash = xxhash64("doc_id")
    text_size = octet_length("text")
    texts = texts.filter(text_size <= max_bytes)
    candidates = (
        texts.select(id_hash.alias("draw"), text_size.alias("size"))
        .orderBy("draw")
        .take(max_rows)
    )
    cumulative_bytes = accumulate(row["size"] for row in candidates)
    sampled_hashes = [
        row["draw"]
        for row, total in zip(candidates, cumulative_bytes)
        if total <= max_bytes
    ]
    return texts.filter(id_hash <= sampled_hashes[-1]) if sampled_hashes else texts


def _fit_label_model(texts: DataFrame, voters: LabelingFunctions) -> LabelModel:
    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            votes = voters.votes(batch["text"], TermCounts.of(batch["text"]))
            yield pa.record_batch({"votes": votes @ bit_masks, "known": batch["known"]})

    bit_masks = 1 << np.arange(len(voters.names))
    known_label = coalesce("toxic", lit(UNKNOWN)).alias("known")
    votes_df = texts.select("text", known_label).mapInArrow(
        compute_votes, "votes bigint, known int"
    )
    vote_counts = votes_df.groupBy("votes", "known").count().toArrow()
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("known", "ascending")])
    vote_patterns, labels, counts = (
        column.to_numpy() for column in vote_counts.columns
    )
    return LabelModel.fit(vote_patterns[:, None] & bit_masks > 0, counts, labels)


def _fit_classifier(
    sample_df: DataFrame, voters: LabelingFunctions, label_model: LabelModel
) -> np.ndarray:
    examples = sample_df.mapInArrow(
        partial(_build_training_examples, voters=voters, label_model=label_model),
        "doc_id bigint, target double, columns binary, values binary",
    )
    examples = examples.toArrow().sort_by("doc_id")
    if len(examples) == 0:
        return np.where(
            np.arange(_NUM_HASH_FEATURES + _NUM_SUMMARY_FEATURES) == _NUM_HASH_FEATURES,
            -_SUMMARY_SCALE,
            0,
        )
    columns, offsets = unpack_binary(examples["columns"], np.int32)
    features = SparseRows(
        offsets,
        columns.astype(np.intp),
        unpack_binary(examples["values"], np.float32)[0],
    )
    return fit_logistic(
        features,
        examples["target"].to_numpy(),
        _NUM_HASH_FEATURES + _NUM_SUMMARY_FEATURES,
    )


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
    voters: LabelingFunctions,
    label_model: LabelModel,
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        terms = TermCounts.of(batch["text"])
        features = _extract_features(terms, voters)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "target": label_model.posterior(voters.votes(batch["text"], terms)),
                "columns": pack_binary(
                    features.columns.astype(np.int32), features.offsets
                ),
                "values": pack_binary(features.values, features.offsets),
            }
        )


def _extract_features(terms: TermCounts, voters: LabelingFunctions) -> SparseRows:
    """Build hashed log term frequencies and summary features for each text.

    Frequencies are normalized by the square root of the text length, so that length alone does not
    raise the score.
    """
    num_texts = len(terms.lengths)
    length_norm = 1 / np.sqrt(terms.lengths + 1)
    hit_indices = voters.listed(terms)
    hit_counts = np.bincount(
        terms.rows[hit_indices], terms.counts[hit_indices], num_texts
    )
    log_length = np.log1p(terms.lengths) / 8
    summary_features = [
        np.ones(num_texts),
        log_length,
        np.log1p(hit_counts),
        np.tanh(hit_counts * length_norm),
    ]

    buckets = (hash_strings(terms.vocabulary) % _NUM_HASH_FEATURES).astype(np.intp)[
        terms.codes
    ]
    values = (1 + np.log(terms.counts)) * length_norm[terms.rows]
    offsets = sizes_to_offsets(np.bincount(terms.rows, minlength=num_texts))
    row_ends = np.repeat(offsets[1:], _NUM_SUMMARY_FEATURES)
    return SparseRows(
        offsets + _NUM_SUMMARY_FEATURES * np.arange(num_texts + 1),
        np.insert(
            buckets,
            row_ends,
            np.tile(_NUM_HASH_FEATURES + np.arange(_NUM_SUMMARY_FEATURES), num_texts),
        ),
        np.insert(
            values, row_ends, _SUMMARY_SCALE * np.column_stack(summary_features).ravel()
        ).astype("f4"),
    )
