"""Tests for topic models fitted on single-token documents."""

import numpy as np

from clickloom.models import topic_solver
from clickloom.models.topics import TopicSettings, fit_topics
from clickloom.operators.corpus import count_cooccurrences
from clickloom.operators.joins import MAX_BROADCAST_CELLS_KEY
from clickloom.session import default_settings
from tests.support import collect_sorted


def test_vocabulary_over_broadcast_limit_avoids_per_pass_join(spark, monkeypatch):
    pair = ("ip", "app")
    clicks_df = spark.range(60).selectExpr(
        "nullif(id, 0) ip", "nullif(id * id % 37, 1) app"
    )

    def fit_and_collect():
        result = fit_topics(
            count_cooccurrences(clicks_df, [pair]), [pair], TopicSettings(passes=3)
        )[pair]
        return zip(
            *collect_sorted(result.embedding), *collect_sorted(result.model.tokens)
        )

    expected_keys, expected_vectors = fit_and_collect()
    monkeypatch.delattr(topic_solver, "salted_join")
    with default_settings(spark, {MAX_BROADCAST_CELLS_KEY: "0"}):
        actual_keys, actual_vectors = fit_and_collect()
    assert actual_keys == expected_keys
    np.testing.assert_allclose(actual_vectors, expected_vectors, rtol=1e-9, atol=1e-12)
