"""Streaming click-history features per device, corrected when a click arrives late."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, least, lit, struct
from pyspark.sql.streaming import StreamingQuery

from clickloom.operators.feed import distinct_clicks
from clickloom.operators.history import LOOKAHEAD_HOURS, with_history
from clickloom.operators.joins import attach, materialize_lookup
from clickloom.schema import DEVICE_KEY
from clickloom.sources.batch_tables import KeyedTable, by_bucket
from clickloom.sources.storage import materialize
from clickloom.streaming.base import StreamJob

_GAP_COLUMNS = ("prev_secs", "next_secs")
_COUNT_COLUMNS = tuple(f"next_{hours}h" for hours in LOOKAHEAD_HOURS)


class ClickHistory(StreamJob):
    """Maintains each click's time gaps to the previous and next click, and its lookahead counts.

    Each micro-batch recomputes features only for a time range around its own clicks. Near the range
    boundaries, gaps may be overestimated and counts underestimated. Additional clicks can only
    shorten gaps and raise counts, so merging the stored and recomputed values by minimum gap and
    maximum count gives the exact result.
    """

    @cached_property
    def table(self) -> KeyedTable:
        """One row per `click_id`, with its device key, timestamp and features."""
        keys = ["click_id", *DEVICE_KEY]
        return KeyedTable(
            self.spark, f"{self.folder}/clicks", keys, by_bucket(DEVICE_KEY)
        )

    def start(self, feed: DataFrame) -> StreamingQuery:
        """Consume the click feed."""
        clicks = distinct_clicks(feed.select("click_id", *DEVICE_KEY, "click_time"))
        return self._start(clicks, self._update)

    def _surroundings(self, clicks: DataFrame) -> DataFrame:
        """Return stored clicks within lookahead range of `clicks`, plus the nearest on each side."""
        time = col("click_time")
        time_ranges = clicks.groupBy(*DEVICE_KEY).agg(
            F.min(time).alias("first"), F.max(time).alias("last")
        )
        time_ranges = materialize_lookup(time_ranges.dropna(subset="first"), DEVICE_KEY)
        stored_clicks = materialize(self.table.read(matching=time_ranges))

        def is_in_range(distance: Column, gap_column: str) -> Column:
            # A stored gap smaller than the distance to the new clicks implies a closer neighbour.
            limit = greatest(lit(max(LOOKAHEAD_HOURS) * 3600), col(gap_column))
            return distance.isNotNull() & (
                isnull(gap_column) | (distance.cast("bigint") <= limit)
            )

        in_range = is_in_range(col("first") - time, "next_secs")
        in_range &= is_in_range(time - col("last"), "prev_secs")
        return attach(stored_clicks, time_ranges).filter(in_range).drop("first", "last")

    def _update(self, batch_id: int, clicks: DataFrame) -> None:
        if self.table.has(batch_id):
            return
        features = struct(*_GAP_COLUMNS, *_COUNT_COLUMNS)
        stored_features = col("stored")
        affected = clicks.withColumns(
            dict.fromkeys(_GAP_COLUMNS + _COUNT_COLUMNS, lit(None).cast("bigint"))
        )
        affected = affected.withColumn("is_new", lit(True))
        if self.table.exists():
            neighbours = self._surroundings(clicks).withColumn("is_new", lit(False))
            affected = materialize(affected.unionByName(neighbours))

        recomputed = with_history(
            affected.select(*clicks.columns, "is_new", features.alias("stored")),
            DEVICE_KEY,
            next_hours=LOOKAHEAD_HOURS,
            deltas_in=[col("click_id")],
        )
        merged = recomputed.withColumns(
            {name: least(name, stored_features[name]) for name in _GAP_COLUMNS}
            | {name: greatest(name, stored_features[name]) for name in _COUNT_COLUMNS}
        )
        updates = merged.filter(col("is_new") | (features != stored_features))
        self.table.upsert(
            batch_id, updates.select(*clicks.columns, *_GAP_COLUMNS, *_COUNT_COLUMNS)
        )

    def read(self) -> DataFrame:
        """Return the current features for every click."""
        return self.table.read().select("click_id", *_GAP_COLUMNS, *_COUNT_COLUMNS)
