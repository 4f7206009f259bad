"""Downcast columns to the smallest type that fits, and report size savings and precision loss."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    octet_length,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StringType

from clickloom.operators.logs import union_rows
from clickloom.operators.profiles import (
    columns_of_type,
    value_counts,
    with_placeholder_rows,
)

# Signed integer types keyed by width in bytes, narrowest first.
INTEGER_TYPES = {1: "tinyint", 2: "smallint", 4: "int", 8: "bigint"}

# The largest finite 32-bit float.
FLOAT32_MAX = 3.4028234663852886e38


def _max_signed_int(width: int) -> int:
    return 2 ** (8 * width - 1) - 1


def integer_width(min_value: Column, max_value: Column) -> Column:
    """Return the smallest byte width whose range strictly contains both values (127 needs two)."""
    candidate_widths = [
        when(
            (min_value > -_max_signed_int(width) - 1)
            & (max_value < _max_signed_int(width)),
            width,
        )
        for width in INTEGER_TYPES
    ]
    return coalesce(*candidate_widths, lit(max(INTEGER_TYPES)))


def _nan_to_null(column: str) -> Column:
    """Replace NaN with null, because Spark orders NaN above every number."""
    return when(~isnan(column), col(column))


def _fits_float32(column: str) -> Column:
    """Return an aggregate that checks whether a double column is strictly within float32 range."""
    return coalesce(F.max(F.abs(_nan_to_null(column))) < FLOAT32_MAX, lit(False))


def _aggregate_per_column(
    df: DataFrame, agg_exprs: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Compute the aggregates of all columns in one scan and return one row per `column_name`."""
    entries = [
        struct(lit(name).alias("column_name"), *exprs)
        for name, exprs in agg_exprs.items()
    ]
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))


def downcast_numeric_columns(
    df: DataFrame, *, integers: bool = True, floats: bool = False
) -> DataFrame:
    """Cast numeric columns to the smallest type that fits their range, computed in one scan.

    Integer downcasts are lossless. Downcasting doubles loses precision, so it is opt-in.
    All-null columns and columns of other types are left unchanged.
    """
    integer_columns = columns_of_type(df, IntegralType) if integers else []
    double_columns = columns_of_type(df, DoubleType) if floats else []
    if not integer_columns and not double_columns:
        return df
    widths = [
        when(count(name) > 0, integer_width(F.min(name), F.max(name))).alias(name)
        for name in integer_columns
    ]
    stats = df.agg(
        *widths, *[_fits_float32(name).alias(name) for name in double_columns]
    ).collect()[0]
    target_types = {
        name: INTEGER_TYPES[stats[name]] for name in integer_columns if stats[name]
    }
    target_types |= {name: "float" for name in double_columns if stats[name]}
    return df.withColumns(
        {name: col(name).cast(dtype) for name, dtype in target_types.items()}
    )


def describe_integer_types(df: DataFrame) -> DataFrame:
    """Report the current type, range and non-null count of every integer column."""
    dtypes = dict(df.dtypes)
    agg_exprs = {
        name: [
            lit(dtypes[name]).alias("narrow_type"),
            F.min(name).cast("bigint").alias("min_value"),
            F.max(name).cast("bigint").alias("max_value"),
            count(name).alias("filled_rows"),
        ]
        for name in columns_of_type(df, IntegralType)
    }
    return _aggregate_per_column(df, agg_exprs)


def float_precision_loss(df: DataFrame) -> DataFrame:
    """Report each double column's target type and rounding error under `downcast_numeric_columns`."""
    agg_exprs = {}
    for name in columns_of_type(df, DoubleType):
        value = _nan_to_null(name)
        fits_float = _fits_float32(name)
        abs_error = F.abs(value - value.cast("float").cast("double"))
        agg_exprs[name] = [
            when(fits_float, "float").otherwise("double").alias("narrow_type"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            when(fits_float, count_if(abs_error > 0))
            .otherwise(0)
            .alias("changed_rows"),
            when(fits_float, F.max(abs_error)).otherwise(0.0).alias("max_abs_error"),
        ]
    return _aggregate_per_column(df, agg_exprs)


def _estimate_numeric_sizes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    integer_columns = columns_of_type(df, IntegralType)
    agg_exprs = {}
    for name in columns:
        if name in integer_columns:
            width = integer_width(F.min(name), F.max(name))
        else:
            width = when(_fits_float32(name), 4).otherwise(8)
        row_count = count("*")
        agg_exprs[name] = [
            (row_count * 8).alias("bytes_before"),
            (row_count * width).alias("bytes_after"),
        ]
    return _aggregate_per_column(df, agg_exprs)


def _estimate_string_sizes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    value_bytes = octet_length("value")
    code_bytes = F.sum("occurrences") * integer_width(lit(0), count("value"))
    return (
        with_placeholder_rows(value_counts(df, columns), "column_name", columns)
        .groupBy("column_name")
        .agg(
            zeroifnull(F.sum(value_bytes * col("occurrences"))).alias("bytes_before"),
            (zeroifnull(F.sum(value_bytes)) + zeroifnull(code_bytes)).alias(
                "bytes_after"
            ),
        )
    )


def estimate_column_sizes(df: DataFrame) -> DataFrame:
    """Estimate bytes before and after conversion per numeric and string column, plus a 'total' row.

    Numeric columns start at 8 bytes per row and are downcast. String columns are dictionary-encoded
    as their distinct values plus a small code per row, so savings may be negative when nearly all
    values are unique.
    """
    estimates = []
    if numeric_columns := columns_of_type(df, IntegralType, FloatType, DoubleType):
        estimates.append(_estimate_numeric_sizes(df, numeric_columns))
    if string_columns := columns_of_type(df, StringType):
        estimates.append(_estimate_string_sizes(df, string_columns))
    if not estimates:
        raise ValueError("the table has no number or text column")
    bytes_before = F.sum("bytes_before")
    bytes_after = F.sum("bytes_after")
    return (
        union_rows(estimates)
        .rollup("column_name")
        .agg(
            bytes_before.alias("bytes_before"),
            bytes_after.alias("bytes_after"),
            try_divide(100.0 * (bytes_before - bytes_after), bytes_before).alias(
                "saved_percent"
            ),
        )
        .fillna("total", "column_name")
    )
