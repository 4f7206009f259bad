"""Tests for table storage: completeness checks, replays and interrupted writes."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error
from clickloom.sources import storage


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert storage.new_scratch_dir(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_read_raises_after_failed_overwrite(spark, tmp_path):
    table_dir = f"{tmp_path}/table"
    storage.write_table(spark.range(3), table_dir)
    with pytest.raises(SparkRuntimeException):
        storage.write_table(
            spark.range(3).filter(raise_error("stop").isNull()), table_dir
        )
    with pytest.raises(FileNotFoundError):
        storage.read_table(spark, table_dir)


@pytest.mark.parametrize("write", [storage.write_table])
def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write(spark.range(3), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def get_input_folders(df) -> set[str]:
    return {"/".join(path.split("/")[-3:-1]) for path in df.inputFiles()}
