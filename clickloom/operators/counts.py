"""Count features: clicks per IP address by hour, by app, and by app and OS."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct, size

from clickloom.functions.times import to_epoch_micros
from clickloom.operators.joins import Lookup, with_group_totals
from clickloom.operators.skew import HotKeys, aggregate_by_size
from clickloom.operators.timeline import TIES_INCLUDED, Timeline, Total, scan_timelines
from clickloom.sources.storage import materialize

# Grouping keys for each count feature. All of them count clicks with a non-null channel, so despite
# its conventional name, `n_channels` is not a distinct count.
COUNT_KEYS = {
    "n_channels": ("ip", "day", "hour"),
    "ip_app_count": ("ip", "app"),
    "ip_app_os_count": ("ip", "app", "os"),
}

DISTINCT_CHANNEL_KEYS = {
    "hour_channels": COUNT_KEYS["n_channels"],
    "ip_app_channels": COUNT_KEYS["ip_app_count"],
    "ip_app_os_channels": COUNT_KEYS["ip_app_os_count"],
}


def build_count_lookup(
    clicks: DataFrame, feature_name: str, hot_keys: HotKeys | None = None
) -> Lookup:
    """Build the lookup for one count feature, with one row per group, ready to be written.

    If `hot_keys` is provided, a large log is aggregated in tasks of bounded size.
    """
    keys = COUNT_KEYS[feature_name]
    resolved_hot_keys = HotKeys(keys) if hot_keys is None else hot_keys
    return Lookup(
        aggregate_by_size(
            clicks, resolved_hot_keys, count("channel").alias(feature_name)
        ),
        keys,
    )


def build_count_lookups(
    clicks: DataFrame, feature_names: Sequence[str]
) -> dict[str, Lookup]:
    """Build a lookup per feature, rolling app counts up from OS counts if both are requested."""
    lookups = {name: build_count_lookup(clicks, name) for name in feature_names}
    coarse, fine = "ip_app_count", "ip_app_os_count"
    if coarse in lookups and fine in lookups:
        fine_df = materialize(lookups[fine].table)
        coarse_df = fine_df.groupBy(*COUNT_KEYS[coarse]).agg(F.sum(fine).alias(coarse))
        lookups |= {
            coarse: Lookup(coarse_df, COUNT_KEYS[coarse]),
            fine: Lookup(fine_df, COUNT_KEYS[fine]),
        }
    return lookups


def with_counts(clicks: DataFrame) -> DataFrame:
    """Add the three count features, computed over all of `clicks`, including later clicks."""
    return with_group_totals(clicks, count("channel"), COUNT_KEYS)


def with_running_counts(clicks: DataFrame) -> DataFrame:
    """Add the three count features as of each click's timestamp, including ties."""
    running_count = Total(col("channel").isNotNull().cast("int"), TIES_INCLUDED)
    timelines = [
        Timeline(keys, {name: running_count}) for name, keys in COUNT_KEYS.items()
    ]
    return scan_timelines(clicks, to_epoch_micros(col("click_time")), *timelines)


def with_distinct_channels(clicks: DataFrame) -> DataFrame:
    """Add the distinct channel count for each of the click's three groups."""
    return with_group_totals(
        clicks,
        count_distinct("channel"),
        DISTINCT_CHANNEL_KEYS,
        over=lambda window: size(collect_set("channel").over(window)).cast("bigint"),
    )
