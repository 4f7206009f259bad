"""Streaming jobs must produce the same results as a batch computation over the same rows.

The input is unordered and contains duplicates. Each job processes two micro-batches, has its
second commit deleted, and is restarted with a third, so one micro-batch is reprocessed.
"""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from clickloom.__main__ import main
from clickloom.models.topics import TopicSettings
from clickloom.operators.counts import with_counts
from clickloom.queries.logs import timed_log
from clickloom.schema import TABLE_SCHEMAS
from clickloom.session import create_small_dataframe
from clickloom.sources.tables import load_table
from clickloom.streaming.attribution import AttributionJoin
from clickloom.streaming.base import read_table_stream
from clickloom.streaming.counts import AppCounts, BurstAlerts, HourlyCounts
from clickloom.streaming.landing import FeedLanding
from clickloom.streaming.topics import TopicUpdates
from tests.support import assert_matches_sql, collect_sorted

DEDUPLICATED_FEED_SQL = "(SELECT DISTINCT * FROM click_feed)"
STREAM_TABLES = ("click_feed", "install_reports")


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def delete_batch_commit(job, batch_id):
    for filename in (f"{batch_id}", f".{batch_id}.crc"):
        Path(job.folder, "progress", "commits", filename).unlink(missing_ok=True)


@pytest.fixture
def replay(spark, odd_tables, tmp_path):
    def run_with_restart(job_class, *job_args, tables=("click_feed",), sort_key=None):
        job = job_class(spark, f"{tmp_path}/job")
        for chunk_ids in ((0, 2), (1,)):
            for name in tables:
                rows = pq.read_table(f"{odd_tables}/{name}.parquet")
                rows, chunk_size = rows.sort_by(sort_key) if sort_key else rows, len(
                    rows
                ) // 3 + 1
                (tmp_path / name).mkdir(exist_ok=True)
                for chunk_id in chunk_ids:
                    chunk = rows.slice(chunk_id * chunk_size, chunk_size)
                    pq.write_table(chunk, tmp_path / name / f"{chunk_id}.parquet")
            delete_batch_commit(job, 1)
            streams = [
                read_table_stream(spark, f"{tmp_path}/{name}", name, 1)
                for name in tables
            ]
            query = job.start(*streams, *job_args)
            query.awaitTermination()
        assert [progress.batchId for progress in query.recentProgress] == [1, 2]
        return job.read()

    return run_with_restart


@pytest.fixture
def feed(spark, odd_tables):
    return load_table(spark, odd_tables, "click_feed").distinct()


def test_feed_landing_writes_each_click_exactly_once(replay, odd_tables):
    sql = f"""
        SELECT *, hour(click_time)::INT AS hour, day(click_time)::INT AS day,
               logged_time > click_time + INTERVAL 1 HOUR AS is_late FROM {DEDUPLICATED_FEED_SQL}
    """
    assert_matches_sql(replay(FeedLanding), sql, odd_tables)


def test_late_clicks_update_their_event_time_window(replay, odd_tables):
    sql = f"""
        SELECT ip, date_trunc('hour', click_time) AS hour_start, count(*) AS click_count,
               count(channel) AS n_channels,
               count(*) FILTER (logged_time > click_time + INTERVAL 1 HOUR) AS late_clicks
        FROM {DEDUPLICATED_FEED_SQL} WHERE click_time IS NOT NULL GROUP BY ALL
    """
    assert_matches_sql(replay(HourlyCounts), sql, odd_tables)


def test_running_counts_match_batch_aggregation(spark, replay, odd_tables, feed):
    history_df = timed_log(spark, odd_tables)
    expected_df = (
        with_counts(history_df.unionByName(feed, allowMissingColumns=True))
        .dropna(subset="click_id")
        .groupBy("ip", "app", "os")
        .agg(F.count("*"), F.max("ip_app_count"), F.max("ip_app_os_count"))
    )
    assert collect_sorted(replay(AppCounts, history_df)) == collect_sorted(expected_df)


def test_burst_alerts_cover_all_sliding_windows_meeting_threshold(replay, odd_tables):
    sql = f"""
        SELECT ip, time_bucket(INTERVAL 10 MINUTE, click_time) - to_minutes(back) AS window_start,
               count(*) AS click_count, count(DISTINCT app) AS apps
        FROM (SELECT *, unnest(range(0, 60, 10)) AS back FROM {DEDUPLICATED_FEED_SQL})
        WHERE ip IS NOT NULL AND click_time IS NOT NULL GROUP BY ALL HAVING count(*) >= 3
    """
    assert_matches_sql(replay(BurstAlerts, 3), sql, odd_tables)


def test_attribution_joins_reports_to_clicks_in_any_arrival_order(replay, odd_tables):
    sql = f"""
        SELECT report_id, click_id, app, channel,
               floor(epoch(attributed_time - click_time))::BIGINT AS delay_secs
        FROM (SELECT DISTINCT * FROM install_reports WHERE is_attributed = 1)
        JOIN {DEDUPLICATED_FEED_SQL} USING (click_id)
        WHERE attributed_time BETWEEN click_time AND click_time + INTERVAL 6 HOUR
    """
    assert_matches_sql(replay(AttributionJoin, tables=STREAM_TABLES), sql, odd_tables)


@pytest.mark.parametrize("first", STREAM_TABLES)
def test_attribution_distributes_skewed_join_key_across_tasks(
    spark, tmp_path, as_if_large, first
):
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    noon = datetime(2025, 1, 1, 12)
    rows_by_table = {
        "click_feed": [(7, 1, 2, 3, 4, 5, noon, noon)],
        "install_reports": [(report_id, 7, 1, noon, noon) for report_id in range(4000)],
    }
    job = AttributionJoin(spark, f"{tmp_path}/job")
    for name in STREAM_TABLES:
        (tmp_path / name).mkdir()
    for name in sorted(STREAM_TABLES, key=lambda name: name != first):
        df = create_small_dataframe(spark, rows_by_table[name], TABLE_SCHEMAS[name])
        df.write.mode("append").parquet(f"{tmp_path}/{name}")
        job.start(
            *[read_table_stream(spark, f"{tmp_path}/{t}", t) for t in STREAM_TABLES]
        ).awaitTermination()
    rows_per_file = [
        count for _, count in job.read().groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 4000
    assert max(rows_per_file) < 2000


def test_online_topics_count_every_click_once(replay, feed):
    terms_df = replay(TopicUpdates, ("ip", "app"), TopicSettings(topics=3, passes=2))
    app_counts = collect_sorted(feed.groupBy("app").count())
    expected = [(topic, *app_count) for topic in range(3) for app_count in app_counts]
    assert collect_sorted(terms_df, "topic", "token", "occurrences") == expected


def test_cli_streams_from_input_directory(spark, feed, tmp_path):
    feed.write.parquet(f"{tmp_path}/inbox")
    main(["stream", "land-feed", f"{tmp_path}/job", f"{tmp_path}/inbox"])
    assert FeedLanding(spark, f"{tmp_path}/job").read().count() == feed.count()
    with pytest.raises(SystemExit, match="feed, reports"):
        main(["stream", "attribution", f"{tmp_path}/other", f"{tmp_path}/inbox"])
