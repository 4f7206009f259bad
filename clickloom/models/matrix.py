"""Encode clicks as a feature matrix, consistently for training and scoring."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, transform

from clickloom.operators.encoding import Dictionaries
from clickloom.schema import CATEGORICAL, LABEL
from clickloom.sources.storage import require_manifest, write_manifest

# Sentinel for missing numeric values. Codes, counts, gaps, rates and shares are never negative.
MISSING_VALUE = -1.0

# Columns that leak the label or only identify a row.
_NON_FEATURE_COLUMNS = {LABEL, "attributed_time", "row_id", "click_id", "id", "split"}


def _fill_missing(number: Column) -> Column:
    return coalesce(nanvl(number.cast("double"), lit(None)), lit(MISSING_VALUE))


@dataclass(frozen=True)
class Predictors:
    """Ordered predictor `names` and the subset that is categorical rather than numeric."""

    names: tuple[str, ...]
    categorical: tuple[str, ...]

    @classmethod
    def of(
        cls, names: Sequence[str], categorical: Sequence[str] = CATEGORICAL
    ) -> "Predictors":
        """Build predictors from `names`, marking those that appear in `categorical`."""
        if invalid_names := _NON_FEATURE_COLUMNS.intersection(names):
            raise ValueError(f"not usable as predictors: {sorted(invalid_names)}")
        return cls(tuple(names), tuple(name for name in names if name in categorical))


@dataclass(frozen=True)
class MatrixCoding:
    """Predictors and the category encodings fitted on the training data."""

    predictors: Predictors
    dictionaries: Dictionaries

    @classmethod
    def of_all_values(
        cls, train_df: DataFrame, predictors: Predictors
    ) -> "MatrixCoding":
        """Assign a code to every categorical value in `train_df`."""
        return cls(predictors, Dictionaries.of(train_df, predictors.categorical))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MatrixCoding":
        """Load an encoding written by `save`."""
        manifest = require_manifest(spark, path)
        predictors = Predictors.of(manifest["predictors"], manifest["categorical"])
        return cls(predictors, Dictionaries.load(spark, f"{path}/codes"))

    def save(self, path: str) -> None:
        """Write the category codes and the predictor list to `path`."""
        self.dictionaries.save(f"{path}/codes")
        write_manifest(
            self.dictionaries.table.sparkSession,
            path,
            predictors=self.predictors.names,
            categorical=self.predictors.categorical,
        )

    def _code(self, name: str) -> Column:
        return coalesce(f"{name}_code", lit(self.dictionaries.sizes[name]))

    def columns(self) -> dict[str, Column]:
        """Return the feature columns in predictor order, for rows encoded by `dictionaries.encode`.

        A categorical predictor with k codes becomes `<name>_code`, with null and unseen values
        mapped to k. Other predictors keep their name and are cast to double. No value is ever null.
        """
        features = {}
        for name in self.predictors.names:
            if name in self.predictors.categorical:
                features[f"{name}_code"] = self._code(name)
            else:
                features[name] = _fill_missing(col(name))
        return features

    def array(self) -> Column:
        """Return the values of `columns` as a single array of doubles.

        Filling missing values with `transform` keeps the generated code small and much faster.
        """
        names = self.predictors.names
        categorical = self.predictors.categorical
        values = [
            self._code(name) if name in categorical else col(name) for name in names
        ]
        return transform(
            F.array(*[value.cast("double") for value in values]), _fill_missing
        )

    def apply(self, df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        """Encode `df` and select `id_columns`, the feature columns and the label."""
        features = [column.alias(name) for name, column in self.columns().items()]
        return self.dictionaries.encode(df).select(*id_columns, *features, LABEL)
