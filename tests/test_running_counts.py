from pyspark.sql.functions import col, lit, when

from clickloom.operators.counts import COUNT_KEYS, build_count_lookup
from clickloom.operators.skew import ROWS_PER_TASK_KEY, find_hot_keys
from clickloom.session import default_settings
from tests.support import max_partition_rows, collect_sorted


def clicks(spark, start, end):
    """Generate clicks where every third row has a null IP and the rest have unique IPs."""
    constant_columns = {name: col("id") % 1 for name in ("app", "os", "channel")}
    click_time = lit("2017-11-07 10:00:00").cast("timestamp_ntz")
    ip = when(col("id") % 3 > 0, col("id"))
    return spark.range(start, end).withColumns(
        {**constant_columns, "click_time": click_time, "ip": ip}
    )


def test_large_count_lookup_has_bounded_partition_size(spark, as_if_large):
    clicks_df = clicks(spark, 0, 3000)
    feature_name = "ip_app_count"
    with default_settings(spark, {ROWS_PER_TASK_KEY: "150"}):
        counts_df = build_count_lookup(
            clicks_df, feature_name, *find_hot_keys(clicks_df, COUNT_KEYS[feature_name])
        ).table
    assert max_partition_rows(counts_df) < 150
    assert collect_sorted(counts_df.groupBy(feature_name).count()) == [
        (1, 2000),
        (1000, 1),
    ]
