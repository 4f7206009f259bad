"""Test that jobs return the same result after losing shuffle files, as on executor failure."""

import pytest
from pyspark.sql import DataFrameWriter

from clickloom.llm import queries
from clickloom.sources.storage import new_scratch_dir, write_table
from clickloom.sources.tables import load_table
from tests.support import collect_sorted

JOBS = [
    queries.jaccard_join,
    queries.suffix_array_dedup,
    queries.html_extraction,
    queries.training_shards,
    queries.best_fit_packing,
]


@pytest.fixture(scope="module")
def tables_in_parts(spark, tiny_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("parts")
    for name in ("documents", "pages"):
        df = load_table(spark, tiny_tables, name)
        df.repartition(6).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


class ShuffleLossInjector:
    """Unregisters the output of every third map task and counts how many are recomputed."""

    def __init__(self, spark):
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        self.tracker = spark_env.mapOutputTracker()
        self.executor = spark_env.blockManager().blockManagerId()
        self.lost = []

    def shuffles(self) -> dict:
        entries = self.tracker.shuffleStatuses().iterator()
        statuses = {}
        while entries.hasNext():
            entry = entries.next()
            statuses[entry._1()] = entry._2()
        return statuses

    def writer(self, df) -> DataFrameWriter:
        """Run all but the final stage of `df`, drop some map outputs, and return a writer."""
        existing_shuffles = self.shuffles()
        shuffled_df = df.checkpoint(eager=False)
        for shuffle_id, status in self.shuffles().items():
            if shuffle_id not in existing_shuffles:
                for map_index in range(shuffle_id % 3, len(status.mapStatuses()), 3):
                    status.removeMapOutput(map_index, self.executor)
                    assert status.mapStatuses()[map_index] is None
                    self.lost.append((status, map_index))
        self.tracker.incrementEpoch()
        return DataFrameWriter(shuffled_df)

    def recomputed(self) -> int:
        return sum(
            status.mapStatuses()[map_index] is not None
            for status, map_index in self.lost
        )


@pytest.mark.parametrize("job", JOBS)
def test_result_is_unchanged_after_partial_shuffle_loss(
    spark, tables_in_parts, as_if_large, monkeypatch, job
):
    baseline_df = job(spark, tables_in_parts)
    expected = collect_sorted(baseline_df)
    injector = ShuffleLossInjector(spark)
    monkeypatch.setattr(type(baseline_df), "write", property(injector.writer))
    result_df = write_table(
        job(spark, tables_in_parts), new_scratch_dir(spark, "result")
    )
    assert collect_sorted(result_df) == expected
    assert injector.recomputed() > 0
