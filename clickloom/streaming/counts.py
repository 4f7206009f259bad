"""Streaming click counts per IP: by hour, by app, and over sliding windows for fraud alerts."""

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    to_epoch_micros,
    floor_micros,
    from_epoch_micros,
    hour_start,
)
from clickloom.operators.counts import COUNT_KEYS
from clickloom.operators.feed import distinct_clicks, is_late
from clickloom.operators.joins import Lookup, attach, materialize_lookup
from clickloom.session import run_concurrently
from clickloom.sources.batch_tables import (
    INITIAL_BATCH,
    KeyedTable,
    SummedTable,
    by_day,
)
from clickloom.sources.storage import materialize
from clickloom.streaming.base import StreamJob


class HourlyCounts(StreamJob):
    """Maintains hourly click counts per IP. A late click updates its event-time hour."""

    @cached_property
    def table(self) -> KeyedTable:
        """Counts keyed by `ip` and `hour_start`."""
        partitioning = by_day(to_epoch_micros(col("hour_start")))
        return KeyedTable(
            self.spark, f"{self.folder}/hours", ["ip", "hour_start"], partitioning
        )

    def start(self, feed: DataFrame) -> StreamingQuery:
        """Consume the click feed."""
        hourly_counts = (
            distinct_clicks(feed.filter(col("click_time").isNotNull()))
            .groupBy("ip", hour_start(col("click_time")).alias("hour_start"))
            .agg(
                count("*").alias("click_count"),
                count("channel").alias("n_channels"),
                count_if(is_late()).alias("late_clicks"),
            )
        )
        return self._start(hourly_counts, self.table.upsert, "update")

    def read(self) -> DataFrame:
        """Return counts of all clicks, clicks with a channel and late clicks per IP and hour."""
        return self.table.read()


class AppCounts(StreamJob):
    """Maintains `ip_app_count` and `ip_app_os_count`, bootstrapped from historical clicks."""

    @cached_property
    def tables(self) -> dict[str, SummedTable]:
        """One table per count feature, where `feed_clicks` counts each group's streamed clicks."""
        return {
            name: SummedTable(self.spark, f"{self.folder}/{name}", COUNT_KEYS[name])
            for name in ("ip_app_count", "ip_app_os_count")
        }

    def start(self, feed: DataFrame, history: DataFrame) -> StreamingQuery:
        """Consume the click feed. `history` is counted on the first start only."""
        self._add(INITIAL_BATCH, history)
        return self._start(distinct_clicks(feed), self._add)

    def _add(self, batch_id: int, clicks: DataFrame) -> None:
        feed_clicks = count_if(lit(batch_id != INITIAL_BATCH)).alias("feed_clicks")

        def upsert_counts(name: str) -> None:
            grouped = clicks.groupBy(*COUNT_KEYS[name])
            self.tables[name].upsert(
                batch_id, grouped.agg(feed_clicks, count("channel").alias(name))
            )

        run_concurrently(self.spark, upsert_counts, self.tables)

    def read(self) -> DataFrame:
        """Return both counts for every (`ip`, `app`, `os`) seen in the feed."""
        ip_app_os_counts = materialize(
            self.tables["ip_app_os_count"].read().filter("feed_clicks > 0")
        )
        ip_app_table = self.tables["ip_app_count"]
        return attach(
            ip_app_os_counts,
            Lookup(ip_app_table.read().drop("feed_clicks"), ip_app_table.keys),
        ).select("ip", "app", "os", "feed_clicks", *self.tables)


class BurstAlerts(StreamJob):
    """Maintains an alert for each IP and one-hour sliding window that reaches a click threshold.

    Clicks are pre-aggregated by IP, app and ten-minute slot. Each micro-batch recomputes only the
    affected windows, which gives exact distinct app counts without holding sets in state.
    """

    WINDOW = MICROS_PER_HOUR
    SLIDE = 10 * MICROS_PER_MINUTE

    @cached_property
    def slots(self) -> KeyedTable:
        """Click counts keyed by `ip`, `slot` and `app`."""
        partitioning = by_day(col("slot"))
        return KeyedTable(
            self.spark, f"{self.folder}/slots", ["ip", "slot", "app"], partitioning
        )

    @cached_property
    def alerts(self) -> KeyedTable:
        """Alerts keyed by `ip` and `window_start`."""
        partitioning = by_day(to_epoch_micros(col("window_start")))
        return KeyedTable(
            self.spark, f"{self.folder}/alerts", ["ip", "window_start"], partitioning
        )

    def start(self, feed: DataFrame, min_clicks: int = 10) -> StreamingQuery:
        """Consume the click feed, alerting on windows with at least `min_clicks` clicks."""
        slot = floor_micros(to_epoch_micros(col("click_time")), self.SLIDE).alias(
            "slot"
        )
        slot_counts = (
            distinct_clicks(feed.dropna(subset=["ip", "click_time"]))
            .groupBy("ip", slot, "app")
            .agg(count("*").alias("clicks"))
        )
        return self._start(
            slot_counts, partial(self._update, min_clicks=min_clicks), "update"
        )

    def _update(self, batch_id: int, updated_slots: DataFrame, min_clicks: int) -> None:
        self.slots.upsert(batch_id, updated_slots)

        # Two slots share a window only if they are at most `max_gap` apart.
        max_gap = self.WINDOW - self.SLIDE
        range_aggs = [
            (F.min("slot") - max_gap).alias("first"),
            (F.max("slot") + max_gap).alias("last"),
        ]
        slot_ranges = materialize_lookup(
            updated_slots.groupBy("ip").agg(*range_aggs), ["ip"]
        )
        bounds = explode(array(col("slot") - max_gap, col("slot") + max_gap)).alias(
            "slot"
        )
        nearby_slots = attach(
            self.slots.read(matching=slot_ranges, near=updated_slots.select(bounds)),
            slot_ranges,
        )
        nearby_slots = nearby_slots.filter(
            col("slot").between(col("first"), col("last"))
        )

        update_flags = updated_slots.select("ip", "slot", lit(True).alias("touched"))
        window_starts = sequence(col("slot") - max_gap, "slot", lit(self.SLIDE))
        windows = (
            nearby_slots.unionByName(update_flags, allowMissingColumns=True)
            .withColumn("start", explode(window_starts))
            .groupBy("ip", "start")
            .agg(
                F.sum("clicks").alias("click_count"),
                count_distinct("app").alias("apps"),
                bool_or("touched").alias("touched"),
            )
            .filter(col("touched") & (col("click_count") >= min_clicks))
        )
        window_start = from_epoch_micros(col("start")).alias("window_start")
        self.alerts.upsert(
            batch_id, windows.select("ip", window_start, "click_count", "apps")
        )

    def read(self) -> DataFrame:
        """Return the alerts with each window's click count and distinct app count."""
        return self.alerts.read()
