"""Column profiling, downcasting and dictionary encoding jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickloom.functions.times import format_timestamp
from clickloom.operators import narrowing
from clickloom.operators.encoding import Dictionaries
from clickloom.operators.logs import union_rows
from clickloom.operators.profiles import profile_integer_columns
from clickloom.session import run_concurrently
from clickloom.sources.storage import new_scratch_dir, write_table
from clickloom.sources.tables import load_table

_LOGS = ("train_clicks", "test_clicks")
_TIMES = ("click_time", "attributed_time")

INTEGER_VALUES_SQL = """
SELECT 'train_clicks' AS table_name, column_name, value FROM train_clicks
UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (row_id, ip, app, device, os, channel, is_attributed))
UNION ALL
SELECT 'test_clicks', column_name, value FROM test_clicks
UNPIVOT INCLUDE NULLS (value FOR column_name IN (click_id, ip, app, device, os, channel))
"""

COLUMN_RANGES_SQL = f"""
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value
FROM ({INTEGER_VALUES_SQL}) GROUP BY ALL
"""


def _union_log_reports(reports: list[DataFrame]) -> DataFrame:
    named_reports = zip(_LOGS, reports)
    return union_rows(
        [df.select(lit(name).alias("table_name"), "*") for name, df in named_reports]
    )


def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the range, null count and cardinality of each integer column in both logs."""
    return _union_log_reports(
        [profile_integer_columns(load_table(spark, data_dir, name)) for name in _LOGS]
    )


NARROW_INTEGER_TYPES_SQL = f"""
SELECT table_name, column_name,
       CASE WHEN min_value IS NULL AND column_name = 'is_attributed' THEN 'int'
            WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
            WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
            WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type,
       min_value, max_value, row_count - null_count AS filled_rows
FROM ({COLUMN_RANGES_SQL})
"""


def narrow_integer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both logs with the smallest integer types that fit, then profile the written tables."""
    output_dir = new_scratch_dir(spark, "narrowed")

    def downcast_and_profile(name: str) -> DataFrame:
        written_df = write_table(
            narrowing.downcast_numeric_columns(load_table(spark, data_dir, name)),
            f"{output_dir}/{name}",
        )
        return narrowing.describe_integer_types(written_df)

    return _union_log_reports(run_concurrently(spark, downcast_and_profile, _LOGS))


NARROW_FLOAT_TYPES_SQL = f"""
WITH numbers AS (
    SELECT column_name, if(isnan(value), NULL, value) AS number,
           abs(number - TRY_CAST(number AS FLOAT)::DOUBLE) AS error
    FROM lineitem UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (l_quantity, l_extendedprice, l_discount, l_tax))
)
SELECT column_name, if(max(abs(number)) < {narrowing.FLOAT32_MAX}, 'float', 'double') AS narrow_type,
       min(number) AS min_value, max(number) AS max_value,
       if(narrow_type = 'float', count(*) FILTER (error > 0), 0) AS changed_rows,
       if(narrow_type = 'float', max(error), 0) AS max_abs_error
FROM numbers GROUP BY column_name
"""


def narrow_float_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write `lineitem` with 32-bit floats where values fit, and report the precision loss.

    Uses `lineitem` because the click logs have no floating-point columns.
    """
    df = load_table(spark, data_dir, "lineitem")
    downcast_df = narrowing.downcast_numeric_columns(df, integers=False, floats=True)
    write_table(downcast_df, new_scratch_dir(spark, "narrowed"))
    return narrowing.float_precision_loss(df)


def _load_log_with_string_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the train log with timestamps formatted as strings, as in the CSV files."""
    clicks = load_table(spark, data_dir, "train_clicks")
    return clicks.withColumns({name: format_timestamp(col(name)) for name in _TIMES})


ENCODE_TEXT_CATEGORIES_SQL = """
SELECT row_id,
       if(click_time IS NULL, NULL,
          dense_rank() OVER (ORDER BY strftime(click_time, '%Y-%m-%d %H:%M:%S')) - 1)::INT
           AS click_time_code,
       if(attributed_time IS NULL, NULL,
          dense_rank() OVER (ORDER BY strftime(attributed_time, '%Y-%m-%d %H:%M:%S')) - 1)::INT
           AS attributed_time_code
FROM train_clicks
"""


def encode_text_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a sorted dictionary per string column of the train log and return the encoded rows."""
    clicks = _load_log_with_string_times(spark, data_dir).select("row_id", *_TIMES)
    dictionaries = Dictionaries.of(clicks, _TIMES).save(
        new_scratch_dir(spark, "dictionaries")
    )
    return dictionaries.encode(clicks).drop(*_TIMES)


FOOTPRINT_REPORT_SQL = f"""
WITH sizes AS (
    SELECT column_name, 8 * row_count AS bytes_before,
           row_count * CASE WHEN min_value > -128 AND max_value < 127 THEN 1
                            WHEN min_value > -32768 AND max_value < 32767 THEN 2
                            WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 4
                            ELSE 8 END AS bytes_after
    FROM ({COLUMN_RANGES_SQL}) WHERE table_name = 'train_clicks'
    UNION ALL
    SELECT column_name, 19 * filled,
           19 * texts + row_count * CASE WHEN texts < 127 THEN 1 WHEN texts < 32767 THEN 2
                                         WHEN texts < 2147483647 THEN 4 ELSE 8 END
    FROM (SELECT column_name, count(*) AS row_count, count(value) AS filled,
                 count(DISTINCT date_trunc('second', value)) AS texts
          FROM train_clicks
          UNPIVOT INCLUDE NULLS (value FOR column_name IN (click_time, attributed_time))
          GROUP BY column_name)
)
SELECT coalesce(column_name, 'total') AS column_name, sum(bytes_before)::BIGINT AS bytes_before,
       sum(bytes_after)::BIGINT AS bytes_after,
       100 * sum(bytes_before - bytes_after) / nullif(sum(bytes_before), 0) AS saved_percent
FROM sizes GROUP BY ROLLUP (sizes.column_name)
"""


def footprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of each train log column before and after downcasting and encoding."""
    return narrowing.estimate_column_sizes(_load_log_with_string_times(spark, data_dir))
