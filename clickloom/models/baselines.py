"""Non-tree baselines for benchmarking the model, with results reproducible on any cluster."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    lit,
    rint,
    try_divide,
    zeroifnull,
)

from clickloom.functions.labels import class_counts, is_labelled
from clickloom.functions.vectors import array_literal
from clickloom.models.matrix import MatrixCoding, Predictors
from clickloom.models.stopping import RoundAuc, auc_per_round, earliest_stopping_round
from clickloom.operators.history import with_history
from clickloom.operators.joins import Lookup, attach, can_broadcast, materialize_lookup
from clickloom.operators.sampling import labelled_tail_condition
from clickloom.schema import CATEGORICAL
from clickloom.sources.storage import (
    materialize_compactly,
    new_scratch_dir,
    write_table,
)

# Round to nine decimals so that floating-point summation order doesn't break ties.
_ROUNDING_SCALE = 1e9


def with_past_rate_score(
    clicks: DataFrame, keys: Sequence[str] = ("app",)
) -> DataFrame:
    """Score labelled clicks by the mean label of earlier ones with the same key, or 0 if none."""
    history_df = with_history(clicks.filter(is_labelled()), keys, past_rate=True)
    return history_df.select(*clicks.columns, zeroifnull("past_rate").alias("score"))


def with_balanced_rate_score(
    train: DataFrame, clicks: DataFrame, keys: Sequence[str] = ("app", "channel")
) -> DataFrame:
    """Score `clicks` by the class-balanced download rate of their key in `train`.

    Keys with no known rate score 0.5.
    """
    counts_lookup = materialize_lookup(train.groupBy(*keys).agg(*class_counts()), keys)
    total_exprs = [
        zeroifnull(F.sum(name)).cast("double") for name in ("positives", "negatives")
    ]
    total_positives, total_negatives = counts_lookup.table.agg(*total_exprs).collect()[
        0
    ]
    weighted_pos = col("positives") * total_negatives
    weighted_neg = col("negatives") * total_positives
    score = coalesce(try_divide(weighted_pos, weighted_pos + weighted_neg), lit(0.5))
    return attach(clicks, counts_lookup).select(*clicks.columns, score.alias("score"))


@dataclass(frozen=True)
class AdditiveSettings:
    """Hyperparameters for `boost_categories`. `penalty` regularizes updates for rare categories."""

    predictors: tuple[str, ...] = CATEGORICAL
    learning_rate: float = 0.2
    penalty: float = 1.0
    max_rounds: int = 30
    patience: int = 10

    def predictor(self, iteration: int) -> str:
        """Return the predictor to update in the given 1-based round, in round-robin order."""
        return self.predictors[(iteration - 1) % len(self.predictors)]


def _with_next_margin(
    counts_df: DataFrame,
    iteration: int,
    code: str,
    codes: int,
    settings: AdditiveSettings,
) -> DataFrame:
    """Add `margin_<iteration>`: the previous margin plus a damped Newton step per `code` value."""
    margin = col(f"margin_{iteration - 1}")
    prob = 1 / (1 + exp(-margin))
    num_clicks = col("positives") + col("negatives")
    gradient = F.sum(col("positives") - num_clicks * prob)
    hessian = settings.penalty + F.sum(num_clicks * prob * (1 - prob))
    steps = counts_df.filter(~col("is_valid")).groupBy(code)
    steps = steps.agg((settings.learning_rate * gradient / hessian).alias("step"))

    if can_broadcast(counts_df.sparkSession, codes * settings.max_rounds):
        step_by_code = dict(steps.collect())
        step = array_literal(
            [step_by_code.get(c, 0.0) for c in range(codes)], "double"
        )[col(code)]
        return counts_df.withColumn(f"margin_{iteration}", margin + step)
    updated_df = attach(counts_df, Lookup(steps, [code]))
    updated_df = updated_df.withColumn(
        f"margin_{iteration}", margin + zeroifnull("step")
    )
    return write_table(
        updated_df.drop("step"), new_scratch_dir(counts_df.sparkSession, "margins")
    )


@dataclass(frozen=True)
class _Steps:
    """Additive model small enough to serialize with each task, so margins need not be stored.

    `taken` has one entry per completed round: the code column name and the step for each code.
    """

    start: float
    taken: tuple[tuple[str, np.ndarray], ...] = ()

    def margins(self, batch: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
        """Iterate over the initial margins of `batch` and its margins after each round."""
        updates = (steps.take(batch[code].to_numpy()) for code, steps in self.taken)
        return accumulate(updates, initial=np.full(len(batch), self.start))

    def rounded_margins(self, table: pa.Table, first_round: int) -> np.ndarray:
        """Return scaled, rounded margins for AUC, one row per round starting at `first_round`."""
        return np.rint(
            np.array(list(islice(self.margins(table), first_round, None)))
            * _ROUNDING_SCALE
        )

    def extended(
        self, counts_df: DataFrame, code: str, codes: int, settings: AdditiveSettings
    ) -> "_Steps":
        """Return a new model with one more damped Newton step per `code` value."""

        def sum_gradient_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((3, codes))
            for batch in batches:
                *_, margin = self.margins(batch)
                prob = 1 / (1 + np.exp(-margin))
                positives = batch["positives"].to_numpy()
                num_clicks = positives + batch["negatives"].to_numpy()
                terms = (
                    num_clicks,
                    positives - num_clicks * prob,
                    num_clicks * prob * (1 - prob),
                )
                sums += [
                    np.bincount(batch[code].to_numpy(), term, codes) for term in terms
                ]
            seen_codes = np.flatnonzero(sums[0])
            yield pa.record_batch(
                [seen_codes, *sums[1:, seen_codes]], ["code", "gradient", "curvature"]
            )

        train_df = counts_df.filter(~col("is_valid"))
        partial_sums_df = train_df.mapInArrow(
            sum_gradient_stats, "code bigint, gradient double, curvature double"
        )
        step = (
            settings.learning_rate
            * F.sum("gradient")
            / (settings.penalty + F.sum("curvature"))
        )
        step_by_code = dict(partial_sums_df.groupBy("code").agg(step).collect())
        steps = np.array([step_by_code.get(c, 0.0) for c in range(codes)])
        return _Steps(self.start, (*self.taken, (code, steps)))


def boost_categories(
    clicks: DataFrame, id_column: str, settings: AdditiveSettings = AdditiveSettings()
) -> list[RoundAuc]:
    """Boost an additive logistic model and return its AUC history, empty if a class is missing.

    Each round updates one predictor, in round-robin order. The last 10% of labelled clicks form
    the validation set. Clicks with identical predictor values always have the same margin, so they
    are pre-aggregated.
    """
    is_valid = labelled_tail_condition(clicks, id_column, 10).alias("is_valid")
    predictors = Predictors.of(settings.predictors, categorical=settings.predictors)
    coding = MatrixCoding.of_all_values(clicks, predictors)
    code_columns = [code.alias(name) for name, code in coding.columns().items()]
    labelled_df = coding.dictionaries.encode(clicks.filter(is_labelled()))
    counts_df = materialize_compactly(
        labelled_df.groupBy(is_valid, *code_columns).agg(*class_counts())
    )

    totals = counts_df.groupBy("is_valid").sum("positives", "negatives").collect()
    counts_by_split = {
        split: (positives, negatives) for split, positives, negatives in totals
    }
    if len(counts_by_split) < 2 or not all(map(all, counts_by_split.values())):
        return []
    positives, negatives = counts_by_split[False]
    model = _Steps(math.log(positives / negatives))
    cardinalities = {
        f"{name}_code": size + 1 for name, size in coding.dictionaries.sizes.items()
    }
    is_broadcastable = can_broadcast(
        clicks.sparkSession, max(cardinalities.values()) * settings.max_rounds
    )
    if not is_broadcastable:
        counts_df = counts_df.withColumn("margin_0", lit(model.start))

    history = []
    while (
        stop_round := earliest_stopping_round(
            history, settings.patience, settings.max_rounds
        )
    ) > len(history):
        # Training cannot stop before `stop_round`, so evaluate all rounds up to it together.
        rounds = range(len(history) + 1, stop_round + 1)
        round_columns = [
            f"{settings.predictor(iteration)}_code" for iteration in rounds
        ]
        if is_broadcastable:
            for code in round_columns:
                model = model.extended(counts_df, code, cardinalities[code], settings)
            read_margins = partial(model.rounded_margins, first_round=rounds.start)
            history += auc_per_round(counts_df, rounds.start, read_margins)
            continue
        for iteration, code in zip(rounds, round_columns):
            counts_df = _with_next_margin(
                counts_df, iteration, code, cardinalities[code], settings
            )
        counts_df = materialize_compactly(counts_df)
        margins = array(
            *[
                rint(col(f"margin_{round_num}") * _ROUNDING_SCALE)
                for round_num in rounds
            ]
        )
        history += auc_per_round(counts_df.withColumn("margins", margins), rounds.start)
        counts_df = counts_df.drop(*[f"margin_{iteration - 1}" for iteration in rounds])
    return history
