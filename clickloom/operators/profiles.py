"""Data profiling reports for exploring click logs before modeling."""

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lit,
    row_number,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from clickloom.functions.labels import is_labelled
from clickloom.functions.times import hour_start
from clickloom.operators.logs import (
    key_set_name,
    key_subsets,
    split_logs,
    stack_key_sets,
    union_rows,
)
from clickloom.operators.skew import (
    find_hot_keys,
    partition_non_hot_keys,
    get_rows_per_task,
)
from clickloom.schema import LABEL
from clickloom.session import create_small_dataframe
from clickloom.sources.storage import materialize, materialize_compactly


def columns_of_type(df: DataFrame, *types: type) -> list[str]:
    """Return the names of the columns that match any of the given Spark types."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def with_placeholder_rows(
    df: DataFrame, group_column: str, names: Iterable[str]
) -> DataFrame:
    """Add a null-filled row for each of `names`, so grouping by `group_column` keeps empty groups."""
    placeholders = create_small_dataframe(
        df.sparkSession, [(name,) for name in names], f"{group_column} string"
    )
    return df.unionByName(placeholders, allowMissingColumns=True)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the `occurrences` of each `value` per `column_name`, including nulls, in one shuffle."""
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("occurrences"))
    )


def profile_integer_columns(df: DataFrame) -> DataFrame:
    """Report the range, null count and exact distinct count of every integer column."""
    columns = columns_of_type(df, IntegralType)
    null_occurrences = when(isnull("value"), col("occurrences"))
    return (
        with_placeholder_rows(value_counts(df, columns), "column_name", columns)
        .groupBy("column_name")
        .agg(
            zeroifnull(F.sum("occurrences")).alias("row_count"),
            zeroifnull(F.sum(null_occurrences)).alias("null_count"),
            count("value").alias("distinct_values"),
            F.min("value").cast("bigint").alias("min_value"),
            F.max("value").cast("bigint").alias("max_value"),
        )
    )


def conversion_rates(clicks: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Compute clicks, downloads and download rate for every value of each categorical predictor."""
    return (
        clicks.unpivot([LABEL], list(predictors), "predictor", "category")
        .groupBy("predictor", "category")
        .agg(
            count("*").alias("click_count"),
            count_if(is_labelled()).alias("labelled"),
            count_if(col(LABEL) == 1).alias("downloads"),
        )
        .withColumn("download_rate", try_divide("downloads", "labelled"))
    )


def compute_drift(combined_log: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Report train/test drift per predictor: unseen test values and total variation distance."""
    train_total, test_total = (lit(log.count()) for log in split_logs(combined_log))
    train_count = col("in_train")
    test_count = col("in_test")
    is_unseen = train_count == 0
    frequency_diff = F.abs(
        try_divide(train_count, train_total) - try_divide(test_count, test_total)
    )
    counts = (
        combined_log.unpivot(["split"], list(predictors), "predictor", "value")
        .groupBy("predictor", "value")
        .agg(
            count_if(col("split") == "train").alias("in_train"),
            count_if(col("split") == "test").alias("in_test"),
        )
    )
    return (
        with_placeholder_rows(counts, "predictor", predictors)
        .groupBy("predictor")
        .agg(
            count_if(train_count > 0).alias("train_values"),
            count_if(test_count > 0).alias("test_values"),
            count_if(is_unseen).alias("unseen_values"),
            zeroifnull(F.sum(when(is_unseen, test_count))).alias("unseen_clicks"),
            (F.sum(frequency_diff) / 2).alias("distance"),
        )
        # Rounding can push the distance between disjoint distributions just past 1.
        .withColumn(
            "distance", when(col("distance") > 1, 1.0).otherwise(col("distance"))
        )
    )


def profile_key_subsets(clicks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report group counts and sizes when grouping clicks by each non-empty subset of `columns`.

    List the highest-cardinality column first: subsets without it are rolled up from a much smaller
    table, and subsets with it are all aggregated after a single shuffle on that column.
    """
    partition_column, *other_columns = columns
    base_counts = materialize_compactly(
        clicks.groupBy(*columns).agg(count("*").alias("clicks"))
    )
    rollup_counts = base_counts.groupBy(*other_columns).agg(
        F.sum("clicks").alias("clicks")
    )
    subsets = key_subsets(columns)

    def compute_group_sizes(
        df: DataFrame, has_partition_column: bool, *partition_keys: str
    ) -> DataFrame:
        key_sets = {
            name: keys
            for name, keys in subsets.items()
            if (partition_column in keys) == has_partition_column
        }
        expanded_df, keys = stack_key_sets(df, key_sets)
        sizes = expanded_df.groupBy(*partition_keys, *keys).agg(
            F.sum("clicks").alias("clicks")
        )
        return sizes.select(key_set_name(key_sets), "clicks")

    # Each input row creates one group per subset, and four groups cost about as much as a sorted click.
    weight = len(subsets) // 8 + 1
    keyed_df = base_counts.withColumn("_owner", col(partition_column))
    (hot_keys,) = find_hot_keys(
        keyed_df,
        ["_owner"],
        limit=get_rows_per_task(base_counts.sparkSession) // weight,
    )
    hot_keys = replace(hot_keys, rows=hot_keys.rows * weight)
    non_hot_df, hot_df = partition_non_hot_keys(keyed_df, [["_owner"]], hot_keys)
    group_size_dfs = [compute_group_sizes(non_hot_df, True, "_owner")]
    if hot_df is not None:
        group_size_dfs.append(compute_group_sizes(hot_df, True))
    if other_columns:
        group_size_dfs.append(compute_group_sizes(rollup_counts, False))
    return (
        with_placeholder_rows(union_rows(group_size_dfs), "key_columns", subsets)
        .groupBy("key_columns")
        .agg(
            count("clicks").alias("group_count"),
            count_if(col("clicks") == 1).alias("single_click_groups"),
            F.max("clicks").alias("largest_group"),
        )
    )


def find_nonconverting_ips(clicks: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the `top_n` IP addresses with the most labelled clicks and no downloads."""
    labelled_clicks = clicks.filter(col("ip").isNotNull() & is_labelled())
    order_by = [desc("click_count"), asc("ip")]
    suspect_ips = materialize(
        labelled_clicks.groupBy("ip")
        .agg(count("*").alias("click_count"), F.max(LABEL).alias("converted"))
        .filter(col("converted") == 0)
        .orderBy(*order_by)
        .limit(top_n)
        .withColumn("suspect_rank", row_number().over(Window.orderBy(*order_by)))
    )
    # Distinct counts are expensive, so compute them only for the `top_n` suspect IPs.
    suspect_clicks = labelled_clicks.join(broadcast(suspect_ips), "ip")
    distinct_counts = suspect_clicks.groupBy("suspect_rank", "ip", "click_count").agg(
        count_distinct("app").alias("apps"), count_distinct("channel").alias("channels")
    )
    hourly_peaks = (
        suspect_clicks.groupBy("ip", hour_start(col("click_time")))
        .agg(count("click_time").alias("clicks"))
        .groupBy("ip")
        .agg(F.max("clicks").alias("peak_hour_clicks"))
    )
    report = distinct_counts.join(broadcast(hourly_peaks), "ip").select(
        *distinct_counts.columns, "peak_hour_clicks"
    )
    return report.orderBy("suspect_rank")
