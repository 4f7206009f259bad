"""Arithmetic on timezone-naive timestamps (`TIMESTAMP_NTZ`).

Click times are wall-clock times. Several built-ins (`date_trunc`, `date_format`, `timestamp_diff`)
convert through the session time zone and shift timestamps that fall in a daylight-saving gap. The
functions here are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    dayofmonth,
    expr,
    hour,
    lit,
    make_dt_interval,
    pmod,
    substring_index,
    unix_date,
)

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert `timestamp` to microseconds since 1970-01-01 00:00:00."""
    date = timestamp.cast("date")
    # Casting an interval to bigint truncates to whole seconds, so scale it by one million first.
    micros_of_day = ((timestamp - date.cast("timestamp_ntz")) * MICROS_PER_SECOND).cast(
        "bigint"
    )
    return unix_date(date).cast("bigint") * MICROS_PER_DAY + micros_of_day


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of `to_epoch_micros`."""
    return (
        expr("TIMESTAMP_NTZ '1970-01-01'") + expr("INTERVAL '0.000001' SECOND") * micros
    )


def floor_micros(micros: Column, period_micros: int) -> Column:
    """Round `micros` down to a multiple of `period_micros`."""
    return micros - pmod(micros, lit(period_micros))


def hour_start(timestamp: Column) -> Column:
    """Truncate `timestamp` to the start of the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def micros_to_seconds(micros: Column) -> Column:
    """Convert a non-negative duration from microseconds to seconds, rounding down."""
    return call_function("div", micros, lit(MICROS_PER_SECOND))


def format_timestamp(timestamp: Column) -> Column:
    """Format `timestamp` as `yyyy-MM-dd HH:mm:ss`, truncating fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)


def time_features(timestamp: Column) -> dict[str, Column]:
    """Extract `hour` (0-23) and `day` (of the month) from a timestamp or timestamp string."""
    timestamp = timestamp.cast("timestamp_ntz")
    return {"hour": hour(timestamp), "day": dayofmonth(timestamp)}
