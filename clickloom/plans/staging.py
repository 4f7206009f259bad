"""Stage raw CSV lines as typed, downcast click tables and quarantine invalid lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.operators.logs import split_logs, union_rows
from clickloom.operators.narrowing import downcast_numeric_columns
from clickloom.schema import CODE_COLUMNS, LABEL
from clickloom.session import run_concurrently
from clickloom.sources import storage
from clickloom.sources.csv_lines import accepted_lines, parse_lines, rejected_lines

_DECLARED_TYPES = dict.fromkeys(("line_no", "click_id", *CODE_COLUMNS), "bigint") | {
    LABEL: "int"
}


@dataclass(frozen=True)
class StagingArea:
    """A directory containing the `train`, `test` and `quarantine` tables."""

    spark: SparkSession
    folder: str

    def is_complete(self) -> bool:
        """Return whether all three tables were written by the same completed load."""
        return storage.is_complete(self.spark, self.folder)

    def load(self, lines: DataFrame) -> None:
        """Validate `lines` and overwrite the tables. Invalid lines or files don't fail the load."""
        parsed = parse_lines(lines)
        train, test = split_logs(accepted_lines(parsed))
        table_builders = {
            "train": lambda: downcast_numeric_columns(train),
            "test": lambda: downcast_numeric_columns(test),
            "quarantine": lambda: rejected_lines(parsed),
        }
        storage.invalidate_manifest(self.spark, self.folder)
        run_concurrently(
            self.spark,
            lambda name: storage.write_table(
                table_builders[name](), f"{self.folder}/{name}"
            ),
            table_builders,
        )
        storage.write_manifest(self.spark, self.folder)

    def table(self, name: str) -> DataFrame:
        """Read a staged table with its stored schema."""
        storage.require_manifest(self.spark, self.folder)
        return storage.read_table(self.spark, f"{self.folder}/{name}")

    def clicks(self) -> DataFrame:
        """Union the train and test clicks, upcast to a schema that is stable across loads."""
        casts = {
            name: col(name).cast(data_type)
            for name, data_type in _DECLARED_TYPES.items()
        }
        return union_rows(
            [self.table(name).withColumns(casts) for name in ("train", "test")]
        )
