"""Readers for the input tables, each stored as a Parquet file or directory `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.schema import TABLE_SCHEMAS


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, applying its declared schema if it is one of the click tables."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(f"{folder}/{name}.parquet")


def load_logs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the labelled training clicks and the test clicks to score."""
    return load_table(spark, folder, "train_clicks"), load_table(
        spark, folder, "test_clicks"
    )
