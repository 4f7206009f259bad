"""Strict parsing of string fields.

Spark's casts accept padding, signs, fractions and partial timestamps. In a click log these indicate
corrupt data, so the parsers here return null for anything not in the expected format.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def parse_strict_integer(field: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a bigint; null if invalid or too large."""
    return when(field.rlike(_INTEGER_PATTERN), field.try_cast("bigint"))


def parse_strict_timestamp(field: Column) -> Column:
    """Parse a timestamp in exactly `yyyy-MM-dd HH:mm:ss` format (years 0001-9999), else null."""
    return when(field.rlike(_TIMESTAMP_PATTERN), field.try_cast("timestamp_ntz"))


def parse_strict_label(field: Column) -> Column:
    """Parse '0' or '1' as an integer, returning null for any other value."""
    return when(field == "0", 0).when(field == "1", 1)


def is_decimal(field: Column) -> Column:
    """Check whether the field consists of digits with an optional minus sign and fraction."""
    return field.rlike(_DECIMAL_PATTERN)


def format_token(value: Column) -> Column:
    """Format a categorical value as a string token, using 'nan' for null."""
    return coalesce(value.cast("string"), lit("nan"))
