"""Predefined jobs. Each takes a SparkSession and the click data directory and returns a DataFrame.

Jobs write any output to a new directory under `spark.checkpoint.dir`. Constants ending in `_SQL`
hold the equivalent DuckDB query for the adjacent job, which the tests use as a reference.
"""
