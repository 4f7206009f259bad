"""Check that sketch estimates match exact values within their configured error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from clickloom.operators import sketches
from clickloom.queries import sketches as queries
from clickloom.queries.counts import CLICK_COUNTS_SQL
from clickloom.queries.evaluation import PAST_RATE_SCORES_SQL
from clickloom.queries.logs import COMBINED_LOG_SQL
from tests.support import assert_matches_sql, pairwise_auc, sql_to_pandas


@pytest.fixture(params=["medium_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_is_percentile(values, estimate, percentile, error):
    assert estimate in values
    assert np.mean(values < estimate) <= (percentile + error) / 100
    assert np.mean(values <= estimate) >= (percentile - error) / 100


def test_approx_distinct_ips_is_exact_at_low_cardinality(spark, tables):
    exact_sql = f"""
        SELECT app, channel, count(*) AS click_count, count(DISTINCT ip) AS approx_ips
        FROM ({COMBINED_LOG_SQL}) GROUP BY ALL
    """
    assert_matches_sql(queries.approx_distinct_ips(spark, tables), exact_sql, tables)


def test_high_cardinality_reach_sketches_have_bounded_size_and_ignore_duplicates(spark):
    clicks_df = spark.range(600_000).selectExpr(
        "1 AS app",
        "id % 200000 AS ip",
        "date_add('2025-01-01', int(id % 3)) AS click_time",
    )
    estimates = set()
    for df in (clicks_df, clicks_df.union(clicks_df.where("ip < 5000")).repartition(3)):
        daily_sketches_df = sketches.build_daily_reach_sketches(df, ["app"])
        assert daily_sketches_df.agg(F.max(length("sketch"))).first()[0] < 70_000
        estimates.add(
            sketches.merge_reach_sketches(daily_sketches_df, ["app"]).first().approx_ips
        )
    assert list(estimates) == [pytest.approx(200_000, rel=0.05)]


def test_approx_counts_never_underestimate_and_rarely_exceed_error_bound(spark, tables):
    clicks_pdf = sql_to_pandas(tables, CLICK_COUNTS_SQL)
    estimates_pdf = queries.approx_ip_app_counts(spark, tables).toPandas()
    test_pdf = clicks_pdf[clicks_pdf.split == "test"].merge(
        estimates_pdf, "outer", left_on="id", right_on="click_id"
    )
    overcount = test_pdf.approx_ip_app_count - test_pdf.ip_app_count
    assert (overcount >= 0).all()
    overcount_per_key = overcount[~test_pdf.duplicated(["ip", "app"])]
    assert (
        np.mean(overcount_per_key <= math.ceil(clicks_pdf.channel.count() / 50_000))
        >= 0.99
    )


def test_count_sketch_size_is_independent_of_key_cardinality(spark):
    keys_df = spark.range(50_000)
    sketch = sketches.CountSketch.of(keys_df, ["id"], error=0.01)
    assert sketch.table.count() == 5 * 272
    min_estimate, max_estimate = (
        sketch.estimate(keys_df, "found").agg(F.min("found"), F.max("found")).first()
    )
    assert 1 <= min_estimate <= max_estimate <= 1 + 500


def test_gap_percentiles_are_within_error_bound(spark, tables):
    sql = """
        SELECT coalesce(channel, -1) AS channel,
               (lead(epoch_us(click_time)) OVER (PARTITION BY ip ORDER BY click_time, row_id)
                - epoch_us(click_time)) // 1000000 AS gap
        FROM train_clicks WHERE click_time IS NOT NULL QUALIFY gap IS NOT NULL
    """
    gaps_by_channel = {
        key: group.to_numpy()
        for key, group in sql_to_pandas(tables, sql).groupby("channel").gap
    }
    quantiles = queries.approx_gap_quantiles(spark, tables).fillna(-1).collect()
    assert len(quantiles) == 4 * len(gaps_by_channel)
    for channel, percentile, gap_count, gap in quantiles:
        assert gap_count == len(gaps_by_channel[channel])
        assert_is_percentile(gaps_by_channel[channel], gap, percentile, error=1)


def test_feature_percentiles_are_within_error_bound(spark, tables):
    splits = dict(list(sql_to_pandas(tables, CLICK_COUNTS_SQL).groupby("split")))
    quantiles_pdf = (
        queries.approx_feature_quantiles(spark, tables).toPandas().sort_values("pct")
    )
    assert len(quantiles_pdf) == 2 * 3 * 99
    assert quantiles_pdf.groupby(
        ["split", "predictor"]
    ).edge.is_monotonic_increasing.all()
    for split, predictor, percentile, edge in quantiles_pdf.itertuples(index=False):
        assert_is_percentile(
            splits[split][predictor].to_numpy(), edge, percentile, error=0.2
        )


def test_daily_and_running_auc_are_within_error_bound(spark, tables):
    scored_pdf = sql_to_pandas(tables, PAST_RATE_SCORES_SQL).dropna(subset="click_time")
    dates = scored_pdf.click_time.dt.date
    auc_rows = queries.approx_roc_auc(spark, tables).collect()
    assert sorted(row.click_date for row in auc_rows) == sorted(dates.unique())
    for row in auc_rows:
        day_pdf = scored_pdf[dates == row.click_date]
        assert (row.positives, row.positives + row.negatives) == (
            day_pdf.is_attributed.sum(),
            len(day_pdf),
        )
        for window_pdf, auc in (
            (day_pdf, row.day_auc),
            (scored_pdf[dates <= row.click_date], row.running_auc),
        ):
            if window_pdf.is_attributed.nunique() < 2:
                assert auc is None
            else:
                assert auc == pytest.approx(
                    pairwise_auc(window_pdf.is_attributed, window_pdf.score), abs=0.005
                )
