"""Exactly-once ingestion of incoming CSV files and the click feed into landing tables."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from clickloom.operators.feed import distinct_clicks, is_late
from clickloom.operators.logs import with_time_features
from clickloom.schema import LABEL
from clickloom.sources import csv_lines
from clickloom.sources.batch_tables import AppendTable
from clickloom.sources.storage import materialize
from clickloom.streaming.base import StreamJob, file_stream_reader


class FileStaging(StreamJob):
    """Stages each CSV file that arrives in a directory and quarantines its invalid lines."""

    @cached_property
    def staged(self) -> AppendTable:
        """Accepted clicks, partitioned by split."""
        return AppendTable(self.spark, f"{self.folder}/staged", partition_by=["split"])

    @cached_property
    def quarantine(self) -> AppendTable:
        """Rejected lines with their rejection reasons."""
        return AppendTable(self.spark, f"{self.folder}/quarantine")

    @cached_property
    def ledger(self) -> AppendTable:
        """Audit table with one row per file, written after the file's data."""
        schema = "file_name string, split string, accepted long, rejected long, downloads long"
        return AppendTable(self.spark, f"{self.folder}/ledger", schema=schema)

    def start(
        self,
        input_dir: str,
        files_per_batch: int | None = None,
        reassemble: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Watch `input_dir` for new CSV files.

        If files are transferred in chunks, `reassemble` restores the original `file_name` and
        `line_no` of the numbered lines. All chunks of a file must arrive in the same micro-batch.
        """

        def stage_batch(batch_id: int, raw_lines: DataFrame) -> None:
            lines = csv_lines.number_lines(raw_lines)
            self._stage(
                batch_id, materialize(reassemble(lines)) if reassemble else lines
            )

        reader = file_stream_reader(self.spark, files_per_batch)
        return self._start(
            csv_lines.scan_lines(self.spark, reader, input_dir), stage_batch
        )

    def _stage(self, batch_id: int, lines: DataFrame) -> None:
        parsed = csv_lines.parse_lines(lines)
        self.staged.append(batch_id, csv_lines.accepted_lines(parsed))
        self.quarantine.append(batch_id, csv_lines.rejected_lines(parsed))

        # Include the headers so that header-only files also get an audit row.
        files = csv_lines.headers(lines).select("file_name", "split")
        is_accepted = col("accepted")
        file_stats = (
            parsed.select(
                "file_name", "split", LABEL, isnull("reason").alias("accepted")
            )
            .unionByName(files, allowMissingColumns=True)
            .groupBy("file_name", "split")
            .agg(
                count_if(is_accepted).alias("accepted"),
                count_if(~is_accepted).alias("rejected"),
                count_if(is_accepted & (col(LABEL) == 1)).alias("downloads"),
            )
        )
        self.ledger.append(batch_id, file_stats)

    def read(self) -> DataFrame:
        """Return each file's `split` and its `accepted`, `rejected` and `downloads` counts."""
        return self.ledger.read()


class FeedLanding(StreamJob):
    """Deduplicates the click feed and stores it with time features and a late-arrival flag."""

    @cached_property
    def table(self) -> AppendTable:
        """Landing table of deduplicated clicks."""
        return AppendTable(self.spark, f"{self.folder}/clicks")

    def start(self, feed: DataFrame) -> StreamingQuery:
        """Consume the click feed."""
        clicks = with_time_features(distinct_clicks(feed)).withColumn(
            "is_late", is_late()
        )
        return self._start(clicks, self.table.append)

    def read(self) -> DataFrame:
        """Return all clicks ingested so far."""
        return self.table.read()
