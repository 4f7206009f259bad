"""Helpers for document DataFrames: unique keys, sizing and materializing intermediate results."""

import math
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    struct,
    to_json,
)

from clickloom.operators.joins import attach, materialize_lookup
from clickloom.session import default_settings, get_shuffle_partitions
from clickloom.sources.storage import new_scratch_dir

# Upstream shuffle files are no longer needed once a result is written to shared storage.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on `doc_id` so that cross-document operators can use it as a unique key.

    Rows with a null id are dropped. For duplicate ids, the row with the lexicographically greatest
    text is kept. The duplicate check reads only the ids, so no text is shuffled if they are unique.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter(col("count") > 1).count() == 0:
        return docs
    row = struct("*")
    max_row = max_by(row, struct("text", to_json(row))).alias("row")
    return docs.groupBy("doc_id").agg(max_row).select("row.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("bigint"), text.alias("text"))


def sanitize_text(column: str = "text") -> Column:
    """Make text safe to decode: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_sanitized_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, cleaning the text with `sanitize_text`."""
    return docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))


def with_canonical_ids(df: DataFrame) -> DataFrame:
    """Replace `digest` with its group's smallest `doc_id` (`leader`) and row count (`copies`)."""
    aggregates = F.min("doc_id").alias("leader"), count("*").alias("copies")
    duplicate_groups = df.groupBy("digest").agg(*aggregates).filter(col("copies") > 1)
    singleton_defaults = {
        "leader": coalesce("leader", "doc_id"),
        "copies": coalesce("copies", lit(1)),
    }
    return (
        attach(df, materialize_lookup(duplicate_groups, ["digest"]))
        .withColumns(singleton_defaults)
        .drop("digest")
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the `text` column in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def group_count(df: DataFrame, total_size: float, group_size: int) -> int:
    """Return the number of `group_size` groups needed, as a multiple of the shuffle partitions."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return num_partitions * max(1, math.ceil(total_size / group_size / num_partitions))


def repartition_round_robin(df: DataFrame, group_col: str) -> DataFrame:
    """Assign integer group ids to partitions round-robin, avoiding hash partitioning skew."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), group_col)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` as compressed Parquet in the shared scratch directory and read it back.

    The result survives executor loss, and downstream steps benefit from column pruning.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, purpose)
    with default_settings(spark, SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(
    df: DataFrame, purpose: str, key: str, buckets: int
) -> DataFrame:
    """Materialize `df` like `stored`, bucketed by `key` so that grouping by it needs no shuffle.

    Each task writes one file per bucket it has rows for, so each input partition should contain few
    distinct values of `key`.
    """
    spark = df.sparkSession
    table_name = f"clickloom_{uuid.uuid4().hex}"
    path = new_scratch_dir(spark, purpose)
    buckets = min(
        buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    with default_settings(spark, SHUFFLE_CLEANUP_CONF):
        writer = df.write.bucketBy(buckets, key)
        writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")
    bucketed_df = spark.table(table_name)
    # The plan has captured the bucket spec, and dropping an external table keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded_docs` on `doc_id`, preserving column order."""
    excluded_id_col = unique_column_name(docs, "unwanted_id")
    excluded_ids = excluded_docs.select(col("doc_id").alias(excluded_id_col))
    return docs.join(excluded_ids, col("doc_id") == col(excluded_id_col), "left_anti")
