"""Column expressions and DataFrame transforms for half-open text spans, without Python UDFs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    transform,
)

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def merge_spans(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (`start`, `end`) rows into sorted `spans` per `doc_id`."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    cumulative_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        intervals.withColumn("apart", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("run", F.sum(col("apart").cast("int")).over(cumulative_window))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    spans = sort_array(collect_list(struct("start", "end")))
    return merged.groupBy("doc_id").agg(spans.cast(SPANS_SCHEMA).alias("spans"))


def spans_or_empty(spans: Column | str) -> Column:
    """Return `spans`, or an empty array if it is null."""
    return coalesce(spans, array().cast(SPANS_SCHEMA))


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of `spans`, which must not overlap."""
    zero = lit(0).cast("bigint")
    return aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`.

    If inlined in a higher-order function's lambda, it would be re-evaluated for every element.
    """
    return transform(array(value), lambda bound: func(bound))[0]
