"""Bounded-size sketches of click data for approximate reach, counts, quantiles and AUC."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    log,
    percentile_approx,
    pmod,
    posexplode,
    rint,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
    zeroifnull,
)

from clickloom.functions.labels import class_counts, is_labelled
from clickloom.operators.joins import Lookup, attach
from clickloom.operators.logs import key_set_name, stack_key_sets
from clickloom.operators.metrics import auc_of_histogram
from clickloom.operators.ordering import with_global_row_number
from clickloom.operators.skew import key_hash
from clickloom.sources.storage import read_table, require_manifest, write_table

# A reach sketch keeps 2 ** 13 hashes (64 kB): exact up to that size, then ~1.1% standard error.
_HLL_PRECISION_BITS = 13

# Scores are binned by log-odds, clipped to +-16, so a day has at most 2 ** 18 + 1 bins.
_MAX_LOG_ODDS = 16
_BINS_PER_LOG_ODDS = 8192


def build_daily_reach_sketches(clicks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `click_count` and a mergeable Theta `sketch` of IPs per key and `click_date`."""
    return clicks.groupBy(
        *keys, col("click_time").cast("date").alias("click_date")
    ).agg(
        count("*").alias("click_count"),
        theta_sketch_agg(col("ip").cast("bigint"), _HLL_PRECISION_BITS).alias("sketch"),
    )


def merge_reach_sketches(daily_sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate distinct IPs per key from any subset of `build_daily_reach_sketches` rows."""
    return daily_sketches.groupBy(*keys).agg(
        F.sum("click_count").alias("click_count"),
        theta_sketch_estimate(theta_union_agg("sketch", _HLL_PRECISION_BITS)).alias(
            "approx_ips"
        ),
    )


@dataclass(frozen=True)
class CountSketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005) as a table of `layer`, `cell`, `total`.

    The table has at most `depth * width` rows, regardless of key cardinality.
    """

    table: DataFrame
    keys: Sequence[str]
    depth: int
    width: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], error: float, confidence: float = 0.99
    ) -> "CountSketch":
        """Build a sketch accurate to within `error` * row count with probability `confidence`."""
        depth = math.ceil(-math.log(1 - confidence))
        width = math.ceil(math.e / error)
        buckets = array(*_hash_buckets(df, keys, depth, width))
        table = (
            df.select(posexplode(buckets).alias("layer", "cell"))
            .groupBy("layer", "cell")
            .agg(count("*").alias("total"))
        )
        return cls(table, list(keys), depth, width)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CountSketch":
        """Load a sketch written by `save`."""
        manifest = require_manifest(spark, path)
        return cls(
            read_table(spark, path),
            manifest["keys"],
            manifest["depth"],
            manifest["width"],
        )

    def save(self, path: str) -> None:
        """Write the sketch table along with its keys, depth and width."""
        write_table(
            self.table, path, keys=self.keys, depth=self.depth, width=self.width
        )

    def estimate(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the estimated count of each row's key. The sketch never underestimates."""
        layers = range(self.depth)
        bucket_columns = [f"_cell_{i}" for i in layers]
        count_columns = [f"_total_{i}" for i in layers]
        lookups = []
        for layer, bucket_column, count_column in zip(
            layers, bucket_columns, count_columns
        ):
            table = self.table.filter(col("layer") == layer).select("cell", "total")
            lookups.append(
                Lookup(
                    table.toDF(bucket_column, count_column), [bucket_column], self.width
                )
            )
        bucketed = df.withColumns(
            dict(
                zip(
                    bucket_columns, _hash_buckets(df, self.keys, self.depth, self.width)
                )
            )
        )
        min_count = array_min(
            array(*[zeroifnull(count_column) for count_column in count_columns])
        )
        return (
            attach(bucketed, *lookups)
            .withColumn(output_column, min_count)
            .drop(*bucket_columns, *count_columns)
        )


def _hash_buckets(
    df: DataFrame, keys: Sequence[str], depth: int, width: int
) -> list[Column]:
    hashed_key = key_hash(df, keys)
    return [
        pmod(xxhash64(lit(layer), hashed_key), width).cast("int")
        for layer in range(depth)
    ]


def find_heavy_hitters(
    clicks: DataFrame, key_sets: Mapping[str, Sequence[str]], k: int = 1000
) -> DataFrame:
    """Return each key set's groups with at least 1 / `k` of all clicks, and their `clicks` counts.

    The first pass counts clicks in a fixed number of hash buckets. A heavy hitter's bucket always
    meets the threshold, and at most `k` buckets per key set can, so the second pass aggregates only
    the clicks in those buckets. Almost all infrequent keys are filtered out before the shuffle.
    """
    stacked, keys = stack_key_sets(clicks, key_sets)
    (bucket,) = _hash_buckets(stacked, keys, 1, 100 * k)
    stacked = stacked.withColumn("cell", bucket)
    click_count = count("*").alias("clicks")
    is_heavy = col("clicks") * k >= clicks.count()
    heavy_buckets = stacked.groupBy("key_set", "cell").agg(click_count).filter(is_heavy)
    candidates = stacked.join(
        broadcast(heavy_buckets), ["key_set", "cell"], "left_semi"
    )
    heavy_hitters = candidates.groupBy(*keys).agg(click_count).filter(is_heavy)
    return heavy_hitters.select(key_set_name(key_sets), "*").drop("key_set")


def approx_percentiles(
    df: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    percents: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Return an approximate `percentile` per group and `pct`, along with the group's `size`.

    Partial aggregation avoids shuffling a large group to a single task. Each percentile is an
    observed value from its group, with a relative rank error of at most `rank_error`.
    """
    fractions = [percent / 100 for percent in percents]
    percentiles = percentile_approx(value_column, fractions, math.ceil(1 / rank_error))
    return (
        df.filter(col(value_column).isNotNull())
        .groupBy(*group_keys)
        .agg(count("*").alias("size"), percentiles.alias("found"))
        .select(*group_keys, "size", posexplode("found").alias("index", "percentile"))
        .withColumn("pct", lit(list(percents))[col("index")])
        .drop("index")
    )


def daily_score_histograms(scored: DataFrame) -> DataFrame:
    """Count `positives` and `negatives` per `click_date` and score `bin`, additive across days.

    Bins have equal width in log-odds, which preserves resolution for the low scores of rare events.
    """
    epsilon = 1 / (1 + math.exp(_MAX_LOG_ODDS))
    score = least(greatest("score", lit(epsilon)), lit(1 - epsilon))
    bin_index = rint(log(score / (1 - score)) * _BINS_PER_LOG_ODDS).cast("int")
    is_valid = is_labelled() & col("click_time").isNotNull() & col("score").isNotNull()
    return (
        scored.filter(is_valid)
        .groupBy(
            col("click_time").cast("date").alias("click_date"), bin_index.alias("bin")
        )
        .agg(*class_counts())
    )


def daily_auc(histograms: DataFrame) -> DataFrame:
    """Compute `day_auc` and cumulative `running_auc` per date from `daily_score_histograms`."""
    dates = with_global_row_number(
        histograms.select("click_date").distinct(), ["click_date"], "day_no"
    )
    num_days = dates.count()
    daily = attach(histograms, Lookup(dates, ["click_date"], num_days))
    daily = daily.withColumnRenamed("bin", "score")

    # Forward-fill each bin's running totals until the next date with data for that bin.
    bin_window = Window.partitionBy("score").orderBy("day_no")
    count_columns = ("positives", "negatives")
    running_totals = daily.select(
        "score",
        *[F.sum(name).over(bin_window).alias(name) for name in count_columns],
        sequence("day_no", lead("day_no", 1, num_days).over(bin_window) - 1).alias(
            "day_no"
        ),
    ).withColumn("day_no", explode("day_no"))

    running_auc = auc_of_histogram(running_totals, ["day_no"])
    return (
        auc_of_histogram(daily, ["day_no", "click_date"])
        .join(running_auc.select("day_no", col("auc").alias("running_auc")), "day_no")
        .select(
            "click_date", *count_columns, col("auc").alias("day_auc"), "running_auc"
        )
    )
