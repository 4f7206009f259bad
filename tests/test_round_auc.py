"""Tests for computing AUC across multiple boosting rounds at once."""

import numpy as np
import pytest

from clickloom.models import stopping
from clickloom.session import create_small_dataframe
from tests.support import pairwise_auc


def test_auc_is_exact_for_range_partitioned_scores_with_ties_and_weights(
    spark, monkeypatch
):
    monkeypatch.setattr(stopping, "_SCORES_PER_RANGE", 2000)
    rng = np.random.default_rng(4)
    margins = rng.integers(-2000, 2000, (6000, 2)) / [1, np.inf]
    class_counts = rng.integers(0, 2, (6000, 2))
    class_counts[:2] = [300, 1]
    validation_mask = np.arange(6000) % 2 == 1
    rows = zip(validation_mask.tolist(), *class_counts.T.tolist(), margins.tolist())
    schema = "is_valid boolean, positives int, negatives int, margins array<double>"

    def compute_expected_auc(is_validation, offset):
        counts = class_counts[validation_mask == is_validation].ravel()
        labels = np.tile([1, 0], 3000).repeat(counts)
        return pairwise_auc(
            labels,
            margins[validation_mask == is_validation, offset].repeat(2).repeat(counts),
        )

    history = stopping.auc_per_round(
        create_small_dataframe(spark, rows, schema).repartition(2), 7
    )
    assert history == [
        pytest.approx(
            (
                7 + offset,
                compute_expected_auc(False, offset),
                compute_expected_auc(True, offset),
            ),
            rel=1e-12,
        )
        for offset in range(2)
    ]
