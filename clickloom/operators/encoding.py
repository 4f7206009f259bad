"""Dictionary encoding: dense integer codes in sorted order, for columns of any cardinality."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from clickloom.operators.joins import Lookup, attach
from clickloom.operators.ordering import with_global_row_number
from clickloom.operators.profiles import value_counts
from clickloom.sources.storage import read_table, require_manifest, write_table


@dataclass(frozen=True)
class Dictionaries:
    """Value-to-code mappings for several columns of compatible types.

    `table` has `column_name`, `value`, `occurrences` and `code`. `sizes` maps each column to its
    number of codes. Codes are consecutive from 0 in ascending value order. Nulls are not encoded.
    """

    table: DataFrame
    sizes: Mapping[str, int]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Dictionaries":
        """Build dictionaries from the distinct values of `columns` in `df`."""
        return cls.from_counts(value_counts(df, columns), columns)

    @classmethod
    def from_counts(cls, counts: DataFrame, columns: Sequence[str]) -> "Dictionaries":
        """Build dictionaries from a DataFrame with the `value_counts` output schema."""
        non_null_df = counts.filter(col("value").isNotNull())
        numbered_df = with_global_row_number(
            non_null_df, ["column_name", "value"], "code"
        )
        code_ranges = (
            numbered_df.groupBy("column_name").agg(F.min("code"), count("*")).collect()
        )
        offset = lit(0)
        for column, start, _ in code_ranges:
            offset = when(col("column_name") == column, start).otherwise(offset)
        sizes = dict.fromkeys(columns, 0) | {
            column: size for column, _, size in code_ranges
        }
        return cls(numbered_df.withColumn("code", col("code") - offset), sizes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Dictionaries":
        """Load dictionaries written by `save`."""
        return cls(read_table(spark, path), require_manifest(spark, path)["sizes"])

    def save(self, path: str) -> "Dictionaries":
        """Write the dictionaries as one table and return an instance backed by that table."""
        return Dictionaries(
            write_table(self.table, path, sizes=dict(self.sizes)), self.sizes
        )

    def dictionary(self, column: str) -> DataFrame:
        """Return one column's dictionary, with columns `<column>` and `<column>_code`."""
        code_type = "int" if self.sizes[column] < 2**31 - 1 else "bigint"
        return self.table.filter(col("column_name") == column).select(
            col("value").alias(column),
            col("code").cast(code_type).alias(f"{column}_code"),
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add `<column>_code` for every column; it is null for nulls and unknown values."""
        sizes = self.sizes.items()
        return attach(
            df, *[Lookup(self.dictionary(name), [name], size) for name, size in sizes]
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Restore the original columns from their codes."""
        lookups = [
            Lookup(self.dictionary(name), [f"{name}_code"], size)
            for name, size in self.sizes.items()
        ]
        return attach(encoded_df, *lookups)
