"""Column expressions for labels and scores."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, isnan, when

from clickloom.schema import LABEL

DEFAULT_THRESHOLD = 0.5


def is_labelled(label_col: str = LABEL) -> Column:
    """Return true for rows labelled 0 or 1."""
    return col(label_col).isin(0, 1)


def class_counts(label_col: str = LABEL) -> list[Column]:
    """Return `positives` and `negatives` count aggregates, ignoring labels other than 0 and 1."""
    return [
        count_if(col(label_col) == 1).alias("positives"),
        count_if(col(label_col) == 0).alias("negatives"),
    ]


def predicted_label(score: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Return 1 if `score` is strictly above `threshold`, else 0. Null and NaN scores give 0."""
    return when((score > threshold) & ~isnan(score), 1).otherwise(0)
