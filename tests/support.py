"""Shared test assertions and brute-force reference implementations."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table().to_pandas()


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that `result` matches the schema and rows of `sql`, with a tolerance for doubles."""
    with connect_duckdb(data_dir) as connection:
        connection.register(
            "result", result.toArrow() if isinstance(result, DataFrame) else result
        )
        actual = connection.sql("FROM result ORDER BY ALL").to_arrow_table()
        expected = connection.sql(f"FROM ({sql}) ORDER BY ALL").to_arrow_table()
    assert actual.schema == expected.schema
    assert len(actual) == len(expected) > 0
    for field in expected.schema:
        values = expected[field.name].to_pylist()
        if field.type == "double":
            values = [
                x if x is None else pytest.approx(x, rel=1e-9, abs=1e-12)
                for x in values
            ]
        assert actual[field.name].to_pylist() == values, field.name


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time in nanoseconds of every file under `directory`."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive example with every negative one."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return (np.sum(margins > 0) + np.sum(margins == 0) / 2) / margins.size


def score_gap_by_app(
    scored: pd.DataFrame, train: pd.DataFrame, score_col: str = "score"
) -> float:
    """Return the mean click score for apps with above-average conversion in `train`, minus that for the rest."""
    conversion_rates = train.groupby("app").is_attributed.mean()
    is_high_conversion = scored.app.isin(
        conversion_rates.index[conversion_rates > train.is_attributed.mean()]
    )
    return (
        scored[score_col][is_high_conversion].mean()
        - scored[score_col][~is_high_conversion].mean()
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute `df` and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest output partition."""
    return max(partition.size() for partition in df._jdf.javaRDD().glom().collect())
