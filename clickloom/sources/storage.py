"""Durable storage for intermediate results: checkpoints and Parquet tables with manifests.

All I/O uses the session's Hadoop file system, so any path that Spark can write to is supported.
"""

import json
import tempfile
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_MANIFEST_FILE = "_receipt.json"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`), which all executors must share.

    Only a local session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="clickloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/clickloom/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_compactly(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but as Parquet: much smaller and faster to scan, but loses partitioning."""
    return write_table(rows, new_scratch_dir(rows.sparkSession, "rows"))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def folder_depth(spark: SparkSession, folder: str) -> int:
    """Return the depth of `folder` relative to its file system root."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.makeQualified(hadoop_path).depth()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def _write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_manifest(spark: SparkSession, folder: str, **details: Any) -> None:
    """Write the manifest that marks `folder` as complete and stores metadata for readers."""
    _write_bytes(spark, f"{folder}/{_MANIFEST_FILE}", json.dumps(details).encode())


def invalidate_manifest(spark: SparkSession, folder: str) -> None:
    """Mark `folder` as incomplete before its contents are modified."""
    if is_complete(spark, folder):
        _write_bytes(spark, f"{folder}/{_MANIFEST_FILE}", b"")


def read_manifest(spark: SparkSession, folder: str) -> dict[str, Any] | None:
    """Return the manifest of `folder`, or None if it is missing, invalidated or truncated."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{_MANIFEST_FILE}")
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    finally:
        stream.close()


def require_manifest(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Return the manifest of `folder`, raising FileNotFoundError if there is no valid one."""
    manifest = read_manifest(spark, folder)
    if manifest is None:
        raise FileNotFoundError(f"{folder} is missing or only partly written")
    return manifest


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the last write to `folder` completed."""
    return read_manifest(spark, folder) is not None


def require_safe_overwrite(
    spark: SparkSession, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Raise FileExistsError if `folder` contains anything but previous output of the same kind."""
    allowed_prefixes = (
        "part-",
        "_",
        ".part-",
        "._",
        ".spark-",
        *(f"{column}=" for column in partition_by),
    )
    if unexpected := [
        name
        for name in list_names(spark, folder)
        if not name.startswith(allowed_prefixes)
    ]:
        raise FileExistsError(
            f"{folder} is not an earlier output: it holds {unexpected[0]}"
        )


def write_table(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    *,
    count_rows: bool = False,
    **details: Any,
) -> DataFrame:
    """Write `rows` as Parquet, overwriting any previous table, and return the written table.

    The manifest is written last, so readers reject a table whose write was interrupted. It stores
    the schema, `details` and, if `count_rows` is set, the row count.
    """
    spark = rows.sparkSession
    require_safe_overwrite(spark, folder, partition_by)
    invalidate_manifest(spark, folder)
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(folder, mode="overwrite", partitionBy=list(partition_by))
    written_df = _read_parquet(spark, folder, rows.schema)
    if count_rows:
        details["rows"] = written_df.count()
    write_manifest(spark, folder, schema=rows.schema.jsonValue(), **details)
    return written_df


def read_table_schema(spark: SparkSession, folder: str) -> StructType:
    """Return the schema that `write_table` stored in the manifest, even if the table is empty."""
    return StructType.fromJson(require_manifest(spark, folder)["schema"])


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read a table committed by `write_table`."""
    return _read_parquet(spark, folder, read_table_schema(spark, folder))


def _read_parquet(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    quoted_columns = ["`" + name.replace("`", "``") + "`" for name in schema.names]
    return spark.read.schema(schema).parquet(folder).select(*quoted_columns)
