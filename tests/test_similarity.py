import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from clickloom.operators.similarity import (
    build_tile_pairs,
    similar_by_audience,
    similar_by_profile,
)
from clickloom.queries import corpus
from clickloom.queries.logs import COMBINED_LOG_SQL, timed_log
from tests.support import assert_matches_sql, collect_sorted, sql_to_pandas


def check_neighbors_and_get_recall(
    neighbors_pdf: pd.DataFrame, clicks: pd.DataFrame | str
) -> float:
    """Validate ranks, check cosine similarities against brute-force results, and return recall@5."""
    clicks = (
        sql_to_pandas(clicks, COMBINED_LOG_SQL) if isinstance(clicks, str) else clicks
    )
    profiles = clicks.groupby(["ip", "app"]).size().unstack(fill_value=0)
    unit_vectors = profiles.to_numpy() / np.linalg.norm(profiles, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, 0)
    top_similarities = np.sort(similarities, axis=1)[:, -5:]

    ip_idx, neighbor_idx = (
        profiles.index.get_indexer(neighbors_pdf[name]) for name in ("ip", "other_ip")
    )
    assert not neighbors_pdf.duplicated(["ip", "other_ip"]).any()
    assert neighbors_pdf.cosine.min() > 0
    np.testing.assert_allclose(
        neighbors_pdf.cosine, similarities[ip_idx, neighbor_idx], rtol=1e-9
    )
    for _, group in neighbors_pdf.sort_values("neighbor_rank").groupby("ip"):
        assert list(group.neighbor_rank) == [1, 2, 3, 4, 5][: len(group)]
        assert group.cosine.is_monotonic_decreasing
    return np.sum(neighbors_pdf.cosine >= top_similarities[ip_idx, 0] - 0.01) / np.sum(
        top_similarities > 0
    )


def test_audience_similarity_is_exact_across_tiles(spark, tiny_tables):
    neighbors_df = similar_by_audience(
        timed_log(spark, tiny_tables), "app", "ip", tile=100
    )
    assert_matches_sql(neighbors_df, corpus.SIMILAR_APPS_BY_AUDIENCE_SQL, tiny_tables)


def test_approximate_neighbors_have_high_recall(spark, medium_tables):
    assert (
        check_neighbors_and_get_recall(
            corpus.approx_similar_ips(spark, medium_tables).toPandas(), medium_tables
        )
        > 0.95
    )


def test_small_block_size_keeps_acceptable_recall(spark, medium_tables):
    neighbors_df = similar_by_profile(
        timed_log(spark, medium_tables), "ip", "app", block_size=24
    )
    assert check_neighbors_and_get_recall(neighbors_df.toPandas(), medium_tables) > 0.8


def test_cosine_similarity_is_exact_on_edge_case_tables(spark, odd_tables, as_if_large):
    neighbors_df = similar_by_profile(timed_log(spark, odd_tables), "ip", "app")
    assert check_neighbors_and_get_recall(neighbors_df.toPandas(), odd_tables) > 0.8


def test_recall_stays_high_with_high_app_cardinality(spark):
    rng = np.random.default_rng(2)
    ips = np.arange(2000).repeat(50)
    apps = ips % 200 * 100 + (100 * rng.random(len(ips)) ** 4).astype(int)
    clicks_pdf = pd.DataFrame({"ip": ips, "app": apps})
    assert clicks_pdf.app.nunique() > 2 * 8192
    neighbors_df = similar_by_profile(
        spark.createDataFrame(pa.table(clicks_pdf)), "ip", "app"
    )
    assert check_neighbors_and_get_recall(neighbors_df.toPandas(), clicks_pdf) > 0.95


def test_tile_pairs_of_hot_ip_are_distributed_across_partitions(spark, as_if_large):
    memberships_df = spark.range(800).selectExpr("1 AS member", "id AS item_code")
    partition_sizes_df = (
        build_tile_pairs(memberships_df, 800, tile=4)
        .groupBy(spark_partition_id())
        .count()
    )
    partition_sizes = [size for _, size in partition_sizes_df.collect()]
    assert sum(partition_sizes) == 200 * 201 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("crowd", [3, 3000])
def test_ips_with_identical_profiles_get_full_neighbor_lists(spark, crowd):
    clicks_df = spark.range(crowd).select(col("id").alias("ip"), lit(1).alias("app"))
    neighbors_df = similar_by_profile(clicks_df, "ip", "app", orderings=2)
    assert collect_sorted(neighbors_df.groupBy("cosine").count()) == [
        (1.0, crowd * min(crowd - 1, 5))
    ]
