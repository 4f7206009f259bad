"""Validation, staging and export of CSV click files."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.plans.staging import StagingArea
from clickloom.sources import csv_lines
from clickloom.sources.csv_files import read_csv, write_csv
from clickloom.sources.storage import new_scratch_dir, write_table
from clickloom.sources.tables import load_table

FILE_HEADERS_SQL = """
SELECT file_name, min(line_no) AS header_no, arg_min(line_text, line_no) AS header,
       string_split(header, ',') AS names, count(*) - 1 AS data_lines,
       CASE WHEN 'is_attributed' IN names THEN 'train' WHEN 'click_id' IN names THEN 'test' END
           AS split
FROM click_file_lines GROUP BY file_name
"""

VALIDATED_LINES_SQL = f"""
WITH cut AS (
    SELECT *, string_split(line_text, ',') AS fields,
           [nullif(fields[list_position(names, name)], '')
            FOR name IN ['ip', 'app', 'device', 'os', 'channel']] AS codes,
           nullif(fields[list_position(names, 'click_time')], '') AS time,
           if(split = 'test', fields[list_position(names, 'click_id')], NULL) AS id,
           if(split = 'train', nullif(fields[list_position(names, 'is_attributed')], ''), NULL)
               AS label
    FROM click_file_lines JOIN ({FILE_HEADERS_SQL}) USING (file_name)
    WHERE line_no > header_no
)
SELECT *, CASE
    WHEN line_text = '' THEN 'empty_line'
    WHEN split IS NULL
        OR NOT list_has_all(names, ['ip', 'app', 'device', 'os', 'channel', 'click_time'])
        THEN 'bad_header'
    WHEN len(fields) <> len(names) THEN 'field_count'
    WHEN len([x FOR x IN list_append(codes, id) IF x IS NOT NULL AND
              (NOT regexp_full_match(x, '-?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)]) > 0
        THEN 'bad_id'
    WHEN time < '0001'
        OR strftime(TRY_CAST(time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM time
        OR length(time) <> 19
        THEN 'bad_time'
    WHEN label NOT IN ('0', '1') THEN 'bad_label'
END AS reason
FROM cut
"""

CSV_HEADER_CHECK_SQL = f"""
SELECT file_name, split,
       coalesce(array_to_string([name FOR name IN needed IF name NOT IN names], ','), '')
           AS missing_columns,
       coalesce(array_to_string(
           [name FOR name IN names
            IF name NOT IN needed AND name NOT IN ('is_attributed', 'click_id')],
           ','), '') AS extra_columns,
       split IS NOT NULL AND missing_columns = '' AS readable, data_lines
FROM (SELECT *, ['ip', 'app', 'device', 'os', 'channel', 'click_time'] AS needed
      FROM ({FILE_HEADERS_SQL}))
"""


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each input file's header matches the train or test schema."""
    return csv_lines.check_headers(load_table(spark, data_dir, "click_file_lines"))


STAGE_CLICK_FILES_SQL = f"""
SELECT file_name, line_no, split, id::BIGINT AS click_id, codes[1]::BIGINT AS ip,
       codes[2]::BIGINT AS app, codes[3]::BIGINT AS device, codes[4]::BIGINT AS os,
       codes[5]::BIGINT AS channel, time::TIMESTAMP AS click_time, label::INT AS is_attributed
FROM ({VALIDATED_LINES_SQL}) WHERE reason IS NULL
"""


def stage_click_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, parse and downcast the input lines, and return the staged clicks."""
    staging = StagingArea(spark, new_scratch_dir(spark, "staging"))
    staging.load(load_table(spark, data_dir, "click_file_lines"))
    return staging.clicks()


CSV_QUARANTINE_SQL = f"""
SELECT file_name, line_no, reason, line_text FROM ({VALIDATED_LINES_SQL}) WHERE reason IS NOT NULL
"""


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines with their file name, line number and rejection reason."""
    parsed = csv_lines.parse_lines(load_table(spark, data_dir, "click_file_lines"))
    return write_table(
        csv_lines.rejected_lines(parsed), new_scratch_dir(spark, "quarantine")
    )


CSV_INFER_SCHEMA_SQL = f"""
WITH files AS ({FILE_HEADERS_SQL}),
declared AS (
    SELECT file_name, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name
    FROM files
),
found AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS field
    FROM (SELECT *, string_split(line_text, ',') AS fields FROM click_file_lines)
    JOIN files USING (file_name)
    WHERE line_no > header_no AND line_text NOT IN ('', header) AND len(fields) = len(names)
)
SELECT file_name, column_no, column_name,
       CASE WHEN count(*) FILTER (field <> '') = 0 THEN 'void'
            WHEN bool_and(regexp_full_match(field, '-?[0-9]+')
                          AND TRY_CAST(field AS BIGINT) IS NOT NULL) FILTER (field <> '')
                THEN 'bigint'
            WHEN bool_and(regexp_full_match(field, '-?[0-9]+([.][0-9]+)?')) FILTER (field <> '')
                THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (field <> '') AS filled_values, count(*) FILTER (field = '') AS null_values
FROM declared LEFT JOIN found USING (file_name, column_no)
GROUP BY file_name, column_no, column_name
"""


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each input file's column types from all of its values."""
    return csv_lines.infer_column_types(load_table(spark, data_dir, "click_file_lines"))


CSV_EXPORT_ROUND_TRIP_SQL = "SELECT * FROM train_clicks"


def csv_export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the train log to CSV twice, overwriting the first export, and read it back."""
    clicks = load_table(spark, data_dir, "train_clicks")
    output_dir = new_scratch_dir(spark, "export")
    for _ in range(2):
        write_csv(clicks, output_dir)
    return read_csv(spark, output_dir, clicks.schema)
