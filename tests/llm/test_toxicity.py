"""Tests for toxicity classification. All toxic examples are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from clickloom.llm import queries
from clickloom.llm.label_model import LabelModel, sigmoid
from clickloom.llm.linear import SparseRows, fit_logistic
from clickloom.llm.toxicity import drop_toxic, fit_toxicity
from clickloom.llm.voters import mine_lexicons
from clickloom.session import create_small_dataframe
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import pairwise_auc, collect_sorted, sql_to_pandas

LABELS_SCHEMA = "doc_id bigint, toxic int"


def corpus(toxic_words: list[str], n_docs: int = 800) -> list[str]:
    """Generate random texts, appending three of `toxic_words` to every eighth one."""
    rng = random.Random(1)
    return [
        " ".join(
            [
                random_text(doc_id, 40, 300),
                *rng.sample(toxic_words, 3 * (doc_id % 8 == 0)),
            ]
        )
        for doc_id in range(n_docs)
    ]


def flagged_doc_ids(df, model) -> list[int]:
    return [row[0] for row in collect_sorted(df.where(model.score() >= 0.3), "doc_id")]


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(60_000) < 0.25
    accuracies = np.array([0.9, 0.85, 0.8, 0.85, 0.9, 0.7])
    votes = y_true[:, None] == (rng.random((len(y_true), 6)) < accuracies)
    correlated_votes = votes[:, 5] ^ (rng.random(len(y_true)) < 0.02)
    votes = np.column_stack([votes, correlated_votes])

    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.prior == pytest.approx(0.25, abs=0.01)
    assert model.accuracies[:6] == pytest.approx(accuracies, abs=0.01)
    assert model.parents.tolist() == [0, 1, 2, 3, 4, 5, 5]
    assert model.correlations[5, 6] > 0.9 > 0.05 > abs(model.correlations[0, 1])
    majority_vote_accuracy = np.mean((votes.sum(axis=1) > 3) == y_true)
    assert (
        np.mean((model.posterior(votes) > 0.5) == y_true)
        > majority_vote_accuracy + 0.01
    )


def test_logistic_regression_recovers_weights_from_soft_labels():
    features = np.random.default_rng(1).normal(size=(500, 4))
    weights = np.array([2, -1, 0, 0.5])
    rows = SparseRows(np.arange(501) * 4, np.tile(np.arange(4), 500), features.ravel())
    fitted_weights = fit_logistic(rows, sigmoid(features @ weights), 4, penalty=1e-6)
    assert fitted_weights == pytest.approx(weights, abs=1e-3)


def test_classifier_trains_on_seed_labeling_functions_alone(spark):
    df = documents(
        spark, corpus(["Idiot!", "moron", "stupid", "PATHETIC", "shit", "zorp"])
    )
    model = fit_toxicity(df)
    assert flagged_doc_ids(df, model) == list(range(0, 800, 8))
    # No labeling function matches "zorp"; it is learned from co-occurrence with toxic words.
    seen_score, unseen_score = (
        documents(spark, ["zorp w1", "blip w1"]).select(model.score()).collect()
    )
    assert seen_score > unseen_score


def test_lexicons_mined_from_labels_generalize_to_unlabeled_texts(spark, either_size):
    df = documents(
        spark, corpus([f"grr{letter}" for letter in "abcdefgh"])
    ).repartition(3)
    labels = [(n, int(n % 8 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (8, 0),
    ]
    model = fit_toxicity(
        df, create_small_dataframe(spark, labels, LABELS_SCHEMA), sample_rows=500
    )
    assert flagged_doc_ids(df, model) == list(range(0, 800, 8))
    toxic_suffix_df = documents(spark, [LONG_TEXT + " grra grrb grrc" * 300, LONG_TEXT])
    assert flagged_doc_ids(toxic_suffix_df, model) == [0]


def test_toxic_near_duplicates_do_not_add_benign_words_to_lexicons(spark):
    toxic_words = [f"grr{letter}" for letter in "abcdefgh"]
    rows = [(n, text, int(n % 8 == 0)) for n, text in enumerate(corpus(toxic_words))]
    rows += [
        (n, f"grra {random_text(0.5, 99, 10**6)} {n}", 1) for n in range(1000, 1040)
    ]
    labeled_df = create_small_dataframe(
        spark, [*rows, (2000, "", 1)], "doc_id bigint, text string, toxic int"
    )
    assert (
        sorted(word for words in mine_lexicons(labeled_df).values() for word in words)
        == toxic_words
    )


def test_lexicon_mining_does_not_deduplicate_partially_overlapping_texts(spark):
    # The toxic texts have a pairwise similarity of 0.65, and all five are needed to mine the word.
    passage = random_text(0.5, 80)
    rows = [(n, f"{passage} {random_text(n, 19)} grra", 1) for n in range(5)]
    rows += [(n, f"{passage} {random_text(n, 200)}", 0) for n in range(5, 50)]
    labeled_df = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, toxic int"
    )
    assert mine_lexicons(labeled_df) == {"mined_0": ["grra"]}


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_non_toxic_corpus_is_unchanged(spark, rows):
    df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    labels_df = create_small_dataframe(spark, [], LABELS_SCHEMA).withColumn(
        "text", lit("extra")
    )
    model = fit_toxicity(with_conflicting_columns(documents(spark, rows)), labels_df)
    assert collect_sorted(drop_toxic(df, model)) == collect_sorted(df)
    assert (
        collect_sorted(df.where("doc_id IN (1, 2, 3)").select(model.score()))
        == [(0.0,)] * 3
    )


def test_toxicity_job_is_accurate_on_held_out_labels(spark, medium_tables):
    scores = queries.toxicity_scores(spark, medium_tables).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % i) % 4 == 2 for i in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    held_out = scores[scores.held_out].merge(
        sql_to_pandas(medium_tables, "FROM labels")
    )
    assert pairwise_auc(held_out.toxic, held_out.score) > 0.75
    assert (held_out.toxic == held_out.predicted).mean() > 0.9
