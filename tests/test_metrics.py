"""Tests for AUC, early stopping, calibration and the additive baseline against brute-force results."""

import math
import random

import numpy as np
import pytest

from clickloom.models.baselines import AdditiveSettings, boost_categories
from clickloom.models.stopping import (
    RoundAuc,
    best_round,
    earliest_stopping_round,
    truncate_at_early_stop,
)
from clickloom.operators.logs import with_time_features
from clickloom.queries.evaluation import category_boosting_rounds
from clickloom.queries.logs import TIMED_LOG_SQL
from clickloom.schema import CATEGORICAL
from clickloom.sources.tables import load_table
from tests.support import pairwise_auc, collect_sorted, sql_to_pandas

SCORED_SCHEMA = "is_attributed int, score double"


@pytest.fixture(scope="module")
def noisy_scores():
    rng = random.Random(5)
    scores = [
        rng.choice([0.25, round(rng.random(), 2), rng.random()]) for _ in range(1500)
    ]
    return [(int(rng.random() < score**2), score) for score in scores]


@pytest.mark.parametrize(("patience", "best", "needed"), [(2, 2, 4), (3, 5, 7)])
def test_patience_resets_only_on_strict_auc_improvement(patience, best, needed):
    history = [
        RoundAuc(iteration, None, auc)
        for iteration, auc in enumerate([0.6, 0.7, 0.7, 0.65, 0.9], 1)
    ]
    assert best_round(truncate_at_early_stop(history, patience)) == best
    assert earliest_stopping_round(history, patience, max_rounds=7) == needed


def reference_boosting(data_dir, num_rounds):
    clicks_pdf = sql_to_pandas(
        data_dir, f"FROM ({TIMED_LOG_SQL}) WHERE is_attributed IN (0, 1) ORDER BY id"
    )
    labels = clicks_pdf.is_attributed
    is_train = clicks_pdf.index < len(clicks_pdf) - math.ceil(len(clicks_pdf) / 10)
    margins = np.full(
        len(clicks_pdf), math.log(labels[is_train].sum() / (1 - labels[is_train]).sum())
    )
    for round_index in range(num_rounds):
        categories = clicks_pdf[CATEGORICAL[round_index % 6]].fillna(-1)
        probs = 1 / (1 + np.exp(-margins))
        derivatives = clicks_pdf.assign(
            up=(labels - probs) * is_train, down=probs * (1 - probs) * is_train
        )
        sums = derivatives.groupby(categories)[["up", "down"]].transform("sum")
        margins = margins + (0.2 * sums.up / (1 + sums.down)).to_numpy()
        yield [
            pairwise_auc(labels[mask], margins.round(9)[mask])
            for mask in (is_train, ~is_train)
        ]


def test_additive_boosting_follows_early_stopping_rule(spark, odd_tables):
    actual = collect_sorted(category_boosting_rounds(spark, odd_tables))
    expected = np.array(list(reference_boosting(odd_tables, len(actual))))
    np.testing.assert_allclose([row[2:4] for row in actual], expected, rtol=1e-12)
    for round_number, (iteration, predictor, _, _, best_iteration) in enumerate(
        actual, 1
    ):
        assert (iteration, predictor) == (
            round_number,
            CATEGORICAL[(round_number - 1) % 6],
        )
        assert best_iteration == 1 + expected[:round_number, 1].argmax()
        assert (round_number == min(best_iteration + 10, 30)) == (
            round_number == len(actual)
        )


def test_join_based_additive_boosting_matches_reference(spark, odd_tables, as_if_large):
    clicks_df = with_time_features(load_table(spark, odd_tables, "train_clicks"))
    history = boost_categories(
        clicks_df, "row_id", AdditiveSettings(CATEGORICAL[:2], max_rounds=2)
    )
    expected = list(reference_boosting(odd_tables, 2))
    np.testing.assert_allclose([entry[1:] for entry in history], expected, rtol=1e-12)


def test_additive_boosting_requires_both_classes(spark, odd_tables):
    clicks_df = with_time_features(load_table(spark, odd_tables, "train_clicks"))
    assert boost_categories(clicks_df.where("is_attributed = 0"), "row_id") == []
