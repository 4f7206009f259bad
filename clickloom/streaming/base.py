"""Base class and readers for streaming jobs. Each job has a directory for its checkpoint and tables.

No job uses a watermark. Late clicks and duplicates are handled however late they arrive, so results
don't depend on arrival order, batch boundaries or restarts. State therefore grows with the feed,
and is stored off-heap in RocksDB unless the session configures another state store.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from clickloom.schema import TABLE_SCHEMAS
from clickloom.session import default_settings
from clickloom.sources.storage import materialize

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a streaming file reader. Files must be placed in the source directory atomically."""
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from `folder`, using the declared schema of `table_name`."""
    reader = file_stream_reader(spark, files_per_batch).schema(
        TABLE_SCHEMAS[table_name]
    )
    return reader.parquet(folder, recursiveFileLookup=True)


class StreamJob:
    """Base class for streaming jobs that resume from the checkpoint in `folder`.

    With a trigger `interval` such as '1 minute', the job runs until stopped. Without one, it
    processes all available data and terminates.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = folder
        self.interval = interval

    def _start(
        self,
        stream: DataFrame,
        process_batch: Callable[[int, DataFrame], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `process_batch` with each micro-batch's id and rows. A restart may replay a batch.

        Each batch is first materialized exactly once, which commits the streaming state whether
        `process_batch` reads the rows several times or, on a replay, not at all.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with default_settings(self.spark, _STATE_STORE_SETTINGS):
            return (
                stream.writeStream.foreachBatch(
                    lambda df, batch_id: process_batch(batch_id, materialize(df))
                )
                .outputMode(output_mode)
                .option("checkpointLocation", f"{self.folder}/progress")
                .trigger(**trigger)
                .start()
            )
