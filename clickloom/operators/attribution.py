"""Audit download labels using last-click attribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, when, zeroifnull

from clickloom.functions.times import to_epoch_micros, micros_to_seconds
from clickloom.operators.joins import (
    Lookup,
    attach,
    semi_join_lookup,
    materialize_lookup,
)
from clickloom.operators.skew import key_hash
from clickloom.operators.timeline import TIES_INCLUDED, Timeline, Total, scan_timelines
from clickloom.schema import LABEL
from clickloom.sources.storage import materialize_compactly


def attribute_downloads(click_log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per download in a labelled click log, matched to its last eligible click.

    `candidates` counts the clicks with the same `keys` at or before `attributed_time`. The latest
    one determines `last_row_id`, `last_channel`, `delay_secs` and `same_channel`. Ties go to the
    download's own row, then to the highest row ID. Key matching is null-safe, but null timestamps
    never match.

    To avoid a range join, downloads and clicks are unioned into one timeline per key, where the
    running click count at a download is its number of candidates. The count increases at every
    timestamp with clicks, so it also identifies the latest such timestamp and can be used as an
    equi-join key.
    """
    click = struct("row_id", "channel")
    downloads = click_log.filter(col(LABEL) == 1).select(
        *keys,
        to_epoch_micros(col("attributed_time")).alias("time"),
        to_epoch_micros(col("click_time")).alias("own_time"),
        click.alias("own"),
    )
    # Prefilter to keys with a download. Hash collisions keep extra rows but don't affect results.
    hashed_key = key_hash(click_log, keys).alias("_key")
    download_keys = materialize_lookup(
        downloads.select(hashed_key).distinct(), ["_key"]
    )
    clicks = semi_join_lookup(
        click_log.dropna(subset="click_time").select("*", hashed_key), download_keys
    )
    clicks_by_time = clicks.groupBy(
        *keys, to_epoch_micros(col("click_time")).alias("time")
    ).agg(count("*").alias("clicks"), F.max(click).alias("last"))

    events = materialize_compactly(
        clicks_by_time.unionByName(downloads, allowMissingColumns=True)
    )
    running_count = Timeline(keys, {"candidates": Total(col("clicks"), TIES_INCLUDED)})
    events = materialize_compactly(scan_timelines(events, col("time"), running_count))
    join_keys = [*keys, "candidates"]
    clicks_by_time = events.dropna(subset="clicks").select(
        *join_keys, "last", col("time").alias("at")
    )
    attributed = attach(
        events.filter(isnull("clicks")).drop("last"), Lookup(clicks_by_time, join_keys)
    )

    labelled_click = col("own")
    last_click = when(col("own_time") == col("at"), labelled_click).otherwise(
        col("last")
    )
    return attributed.select(
        "own.*",
        zeroifnull("candidates").alias("candidates"),
        last_click["row_id"].alias("last_row_id"),
        last_click["channel"].alias("last_channel"),
        micros_to_seconds(col("time") - col("at")).alias("delay_secs"),
        when(
            last_click.isNotNull(),
            last_click["channel"].eqNullSafe(labelled_click["channel"]),
        ).alias("same_channel"),
    )
