from pyspark.sql.functions import col

from clickloom.operators.joins import Lookup, attach
from clickloom.operators.skew import ROWS_PER_TASK_KEY
from clickloom.session import default_settings
from tests.support import max_partition_rows, collect_sorted


def test_large_lookups_sharing_a_shuffle_have_bounded_partition_size(
    spark, as_if_large
):
    df = spark.range(4000)
    lookups = [
        Lookup(df.withColumn(f"times_{n}", col("id") * n), ["id"], 4000) for n in (2, 3)
    ]
    with default_settings(spark, {ROWS_PER_TASK_KEY: "200"}):
        joined_df = attach(df, *lookups)
    assert max_partition_rows(joined_df) < 300
    assert collect_sorted(joined_df) == [(n, 2 * n, 3 * n) for n in range(4000)]
