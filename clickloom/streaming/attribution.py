"""Join the click feed with the stream of download reports. Either side may arrive first."""

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.times import (
    MICROS_PER_HOUR,
    to_epoch_micros,
    micros_to_seconds,
)
from clickloom.operators.feed import distinct_clicks, verdict, without_copies
from clickloom.operators.joins import Lookup, attach, materialize_lookup
from clickloom.schema import LABEL
from clickloom.sources.batch_tables import (
    AppendTable,
    KeyedTable,
    SummedTable,
    by_id_range,
)
from clickloom.streaming.base import StreamJob

_CLICK_EVENT_COLUMNS = ("click_id", "app", "channel", "click_time")
_DOWNLOAD_EVENT_COLUMNS = ("report_id", "click_id", "attributed_time")


class AttributionJoin(StreamJob):
    """Records each attributed download that falls within its click's attribution window.

    A stream-stream join would put all reports for a click under one state key, in a single task.
    To avoid that skew, the stream only deduplicates on each event's own id. Each micro-batch then
    joins its downloads to the stored clicks, and its clicks to the downloads that arrived early.
    """

    @cached_property
    def table(self) -> AppendTable:
        """Output table of matched clicks and downloads."""
        return AppendTable(self.spark, f"{self.folder}/matches")

    @cached_property
    def clicks(self) -> KeyedTable:
        """Clicks with a non-null `click_time`, including their app and channel."""
        return self._by_click("clicks", ["click_id"])

    @cached_property
    def early(self) -> KeyedTable:
        """Downloads that had no matching click on arrival. The click may never arrive."""
        return self._by_click("early", ["click_id", "report_id"])

    def _by_click(self, name: str, keys: list[str]) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", keys, by_id_range("click_id")
        )

    def start(
        self, feed: DataFrame, reports: DataFrame, within_hours: int = 6
    ) -> StreamingQuery:
        """Consume both streams. Rows that can never match are dropped before they enter state."""
        clicks = feed.dropna(subset="click_time").select(*_CLICK_EVENT_COLUMNS)
        downloads = reports.filter(
            (col(LABEL) == 1) & col("attributed_time").isNotNull()
        )
        downloads = without_copies(
            downloads.select(*_DOWNLOAD_EVENT_COLUMNS), "report_id"
        )
        events = distinct_clicks(clicks).unionByName(
            downloads, allowMissingColumns=True
        )
        return self._start(events, partial(self._match, within_hours=within_hours))

    def _match(self, batch_id: int, events: DataFrame, within_hours: int) -> None:
        if self.table.has(batch_id):
            return
        clicks = events.filter(isnull("report_id")).select(*_CLICK_EVENT_COLUMNS)
        downloads = events.dropna(subset="report_id").select(*_DOWNLOAD_EVENT_COLUMNS)
        self.clicks.upsert(batch_id, clicks)

        reported_ids = materialize_lookup(
            downloads.select("click_id").distinct(), ["click_id"]
        )
        joined = attach(
            downloads,
            materialize_lookup(self.clicks.read(matching=reported_ids), ["click_id"]),
        )
        self.early.upsert(
            batch_id,
            joined.filter(isnull("click_time")).select(*_DOWNLOAD_EVENT_COLUMNS),
        )
        if self.early.exists(before=batch_id):
            # Clicks are deduplicated, so a pending download matches at most once and needs no flag.
            pending = self.early.read(before=batch_id, near=clicks)
            joined = joined.unionByName(
                attach(pending, Lookup(clicks, ["click_id"], clicks.count()))
            )

        delay = to_epoch_micros(col("attributed_time")) - to_epoch_micros(
            col("click_time")
        )
        matches = joined.filter(
            delay.between(0, within_hours * MICROS_PER_HOUR)
        ).select(
            "report_id",
            "click_id",
            "app",
            "channel",
            micros_to_seconds(delay).alias("delay_secs"),
        )
        self.table.append(batch_id, matches)

    def read(self) -> DataFrame:
        """Return one row per matched report, with the app, channel and click-to-download delay."""
        return self.table.read()


class ChannelConversion(StreamJob):
    """Maintains each channel's download rate as clicks, attributions and withdrawals arrive.

    Both streams are aggregated to one outcome per click with `max`, so duplicates and arrival order
    have no effect. When an outcome changes, the old value is retracted from the channel totals and
    the new one is added.
    """

    @cached_property
    def outcomes(self) -> KeyedTable:
        """Each click's `channel` and the label of its highest-precedence report, if any."""
        partitioning = by_id_range("click_id")
        return KeyedTable(
            self.spark, f"{self.folder}/outcomes", ["click_id"], partitioning
        )

    @cached_property
    def channels(self) -> SummedTable:
        """Running totals keyed by `channel`."""
        return SummedTable(self.spark, f"{self.folder}/channels", ["channel"])

    def start(self, feed: DataFrame, reports: DataFrame) -> StreamingQuery:
        """Consume both streams."""
        clicks = feed.select("click_id", "channel", lit(True).alias("arrived"))
        verdicts = reports.select("click_id", verdict().alias("verdict")).dropna()
        outcomes = (
            clicks.unionByName(verdicts, allowMissingColumns=True)
            .groupBy("click_id")
            .agg(
                *[F.max(name).alias(name) for name in ("arrived", "channel", "verdict")]
            )
            .filter("arrived")
            .select("click_id", "channel", col("verdict")[LABEL].alias(LABEL))
        )
        return self._start(outcomes, self._update, "update")

    def _update(self, batch_id: int, outcomes: DataFrame) -> None:
        changelog = outcomes.withColumn("sign", lit(1))
        if self.outcomes.exists(before=batch_id):
            updated_keys = Lookup(outcomes, ["click_id"], outcomes.count())
            previous_outcomes = self.outcomes.read(
                before=batch_id, matching=updated_keys
            )
            changelog = changelog.unionByName(
                previous_outcomes.withColumn("sign", lit(-1))
            )
        sign = col("sign")
        deltas = changelog.groupBy("channel").agg(
            F.sum(sign).alias("click_count"),
            F.sum(when(col(LABEL) == 1, sign).otherwise(0)).alias("downloads"),
            F.sum(when(col(LABEL) == 0, sign).otherwise(0)).alias("withdrawn"),
        )
        self.channels.upsert(batch_id, deltas)
        self.outcomes.upsert(batch_id, outcomes)

    def read(self) -> DataFrame:
        """Return clicks, net downloads, withdrawn attributions and download rate per channel."""
        rate = col("downloads") / col("click_count")
        return self.channels.read().withColumn("download_rate", rate)
