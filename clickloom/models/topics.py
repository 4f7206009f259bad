"""Topic models that embed categorical values based on their co-occurrence counts.

All functions take `documents` with the output schema of `corpus.count_cooccurrences`: one row per
column pair, `key_value` and `token`, with its `occurrences`. Null is a valid key and a valid token.
Topic indices are not comparable across fits, so training and scoring must use the same fit.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    broadcast,
    col,
    desc,
    exp,
    lit,
    log,
    posexplode,
    rint,
    when,
    zeroifnull,
    zip_with,
)

from clickloom.functions.vectors import hashed_uniform
from clickloom.models.topic_solver import (
    IterationSchedule,
    TopicCounts,
    solve_topic_counts,
    sum_per_topic,
)
from clickloom.operators.corpus import PAIR_COLUMNS, Pair
from clickloom.operators.joins import Lookup, attach, join_on_keys, materialize_lookup
from clickloom.operators.ordering import with_global_row_number
from clickloom.schema import SEED
from clickloom.session import run_concurrently, create_small_dataframe
from clickloom.sources.storage import (
    materialize,
    materialize_compactly,
    read_table,
    require_manifest,
    new_scratch_dir,
    write_table,
)

# Just enough noise to break symmetry, so topics depend on the data rather than the initialization.
_INIT_NOISE = 0.1

_KEYS, _TOKENS = range(2)


@dataclass(frozen=True)
class TopicSettings:
    """Settings for LDA fitted by variational Bayes, with both priors set to 1 / `topics`."""

    topics: int = 5
    seed: int = SEED
    passes: int = 10
    refinements: int = 10

    def __post_init__(self) -> None:
        if min(self.topics, self.passes, self.refinements) < 1:
            raise ValueError("topics, passes and refinements must be at least 1")

    @property
    def schedule(self) -> IterationSchedule:
        """The solver's iteration schedule for these settings."""
        return IterationSchedule(self.topics, self.passes, self.refinements)


@dataclass(frozen=True)
class TopicModel:
    """Topic model for one column pair, storing per-topic click `counts` for each `token`."""

    tokens: DataFrame
    settings: TopicSettings

    @classmethod
    def untrained(cls, spark: SparkSession, settings: TopicSettings) -> "TopicModel":
        """Create a model with an empty vocabulary, to be trained incrementally with `updated`."""
        columns = [
            col("id").alias("token"),
            _zero_vector(settings.topics).alias("counts"),
        ]
        return cls(spark.range(0).select(*columns), settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TopicModel":
        """Load a model written by `save`."""
        settings = TopicSettings(**require_manifest(spark, path)["settings"])
        return cls(read_table(spark, path), settings)

    def save(self, path: str) -> None:
        """Write the vocabulary, topic counts and settings to `path`."""
        write_table(self.tokens, path, settings=asdict(self.settings))

    def weights(self) -> DataFrame:
        """Return each `token` with its probability under each topic in the `weights` array."""
        topics = range(self.settings.topics)
        prior = self.settings.schedule.prior
        smoothed = [col("counts")[topic] + prior for topic in topics]
        totals = self.tokens.agg(*map(F.sum, smoothed)).collect()[0]
        weights = array(*[count / total for count, total in zip(smoothed, totals)])
        return self.tokens.select("token", weights.alias("weights"), "counts")

    def terms(self) -> DataFrame:
        """Return one row per `topic` and `token`, with its `weight` and total `occurrences`."""
        total_clicks = sum(
            col("counts")[topic] for topic in range(self.settings.topics)
        )
        return self.weights().select(
            posexplode("weights").alias("topic", "weight"),
            "token",
            rint(total_clicks).cast("bigint").alias("occurrences"),
        )

    def embed(self, documents: DataFrame) -> DataFrame:
        """Infer topic proportions (`shares`) for new documents without updating the model.

        Out-of-vocabulary tokens are counted in `unknown_tokens` and otherwise ignored. A document
        with no `known_tokens` gets a uniform distribution.
        """
        documents = materialize(documents)
        vocabulary = materialize_lookup(
            self.tokens.withColumn("known", lit(True)), ["token"]
        )
        schedule = replace(self.settings.schedule, passes=1)
        fitted_counts = col("counts")
        by_row = _solve_single_pair(
            documents, vocabulary, fitted_counts, fitted_counts, schedule
        ).rows

        known_count = F.sum(when(col("known"), col("occurrences")).otherwise(0))
        unknown_count = F.sum("occurrences") - known_count
        coverage = (
            attach(documents, vocabulary)
            .groupBy("key_value")
            .agg(
                known_count.alias("known_tokens"), unknown_count.alias("unknown_tokens")
            )
        )
        counts = by_row.select(col("row").alias("key_value"), "counts")
        embedded = join_on_keys(coverage, counts, ["key_value"])
        return embedded.withColumn("shares", _topic_proportions(schedule)).drop(
            "counts"
        )

    def updated(self, documents: DataFrame) -> "TopicModel":
        """Return a model updated with `documents`, adding unseen tokens to the vocabulary.

        The current posterior is the prior for the new documents (Broderick et al., 2013), so
        earlier documents are never reprocessed.
        """
        topics = self.settings.topics
        documents = materialize(documents)
        zero_counts = _zero_vector(topics).alias("counts")
        tokens = (
            documents.select("token", "occurrences", zero_counts)
            .unionByName(self.tokens.withColumn("occurrences", lit(0)))
            .groupBy("token")
            .agg(F.sum("occurrences").alias("new"), sum_per_topic("counts", topics))
        )
        random_counts = _random_initial_counts(col("new"), col("token"), self.settings)
        initial_counts = zip_with("counts", random_counts, lambda old, new: old + new)
        by_column = _solve_single_pair(
            documents,
            materialize_lookup(tokens, ["token"]),
            initial_counts,
            col("counts"),
            self.settings.schedule,
        ).columns
        merged = (
            self.tokens.unionByName(
                by_column.select(col("column").alias("token"), "counts")
            )
            .groupBy("token")
            .agg(sum_per_topic("counts", topics))
        )
        return TopicModel(merged, self.settings)


@dataclass(frozen=True)
class TopicFit:
    """A fitted `model` and the `embedding` of its documents (topic `shares` per `key_value`)."""

    model: TopicModel
    embedding: DataFrame

    def perplexity(self, documents: DataFrame) -> DataFrame:
        """Return one row with the perplexity of the `scored_clicks` (known key and token)."""
        topics = range(self.model.settings.topics)
        lookups = [
            Lookup(self.embedding, ["key_value"]),
            Lookup(self.model.weights(), ["token"]),
        ]
        matched = attach(documents, *lookups).dropna(subset=["shares", "weights"])
        probability = sum(
            col("shares")[topic] * col("weights")[topic] for topic in topics
        )
        total_clicks = F.sum("occurrences")
        perplexity = exp(-F.sum(col("occurrences") * log(probability)) / total_clicks)
        return matched.agg(zeroifnull(total_clicks), perplexity).toDF(
            "scored_clicks", "perplexity"
        )


def _zero_vector(topics: int) -> Column:
    return array_repeat(lit(0.0), topics)


def _topic_proportions(schedule: IterationSchedule) -> Column:
    smoothed = [
        zeroifnull(col("counts")[t]) + schedule.prior for t in range(schedule.topics)
    ]
    total = sum(smoothed)
    return array(*[count / total for count in smoothed])


def _random_initial_counts(
    clicks: Column, value: Column, settings: TopicSettings
) -> Column:
    """Distribute `clicks` almost uniformly across topics, using seeded hash-based noise."""
    weights = [
        1 + _INIT_NOISE * hashed_uniform(lit(settings.seed), lit(topic), value)
        for topic in range(settings.topics)
    ]
    scale = clicks / sum(weights)
    return array(*[weight * scale for weight in weights])


def _solve_single_pair(
    documents: DataFrame,
    tokens: Lookup,
    initial_counts: Column,
    base_counts: Column,
    schedule: IterationSchedule,
) -> TopicCounts:
    """Solve one column pair with keys as rows. Both count expressions are evaluated on `tokens`."""
    matrix = lit(0).alias("matrix")
    column = col("token").alias("column")
    cells = documents.select(
        matrix, col("key_value").alias("row"), column, "occurrences"
    )
    columns = tokens.table.select(
        matrix, column, initial_counts.alias("start"), base_counts.alias("base")
    )
    column_lookup = Lookup(columns, ["matrix", "column"], tokens.size)
    return solve_topic_counts(cells, column_lookup, [tokens.size], schedule)


def _fit_matrices(
    documents: DataFrame,
    num_matrices: int,
    settings: TopicSettings,
    both_ways: bool = False,
) -> DataFrame:
    """Return fitted `counts` per `matrix` and `value`; `is_token` distinguishes tokens from keys.

    With `both_ways`, the transposed matrices are numbered after the originals, in the same order.
    """
    side_and_value = posexplode(array("key_value", "token")).alias("side", "value")
    marginals = materialize(
        documents.select("matrix", "occurrences", side_and_value)
        .groupBy("matrix", "side", "value")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    sizes = Counter()
    for matrix, side, size in marginals.groupBy("matrix", "side").count().collect():
        sizes[matrix, side] = size
    shapes = [
        (sizes[matrix, _KEYS], sizes[matrix, _TOKENS]) for matrix in range(num_matrices)
    ]

    key = col("key_value")
    token = col("token")
    value = col("value")
    shifts = [0]
    transposed_id = col("matrix") + num_matrices
    if both_ways:
        if any(num_keys == num_tokens for num_keys, num_tokens in shapes):
            # A square matrix always uses keys as rows, so its transpose can't share its cells.
            transposed = documents.withColumns(
                {"matrix": transposed_id, "key_value": token, "token": key}
            )
            return _fit_matrices(
                documents.union(transposed), 2 * num_matrices, settings
            )
        marginals = marginals.union(
            marginals.withColumns({"matrix": transposed_id, "side": 1 - col("side")})
        )
        shapes += [shape[::-1] for shape in shapes]
        shifts.append(num_matrices)

    # Use keys as columns when there are fewer keys than tokens, e.g. apps versus IP addresses.
    keys_as_columns = lit([num_keys < num_tokens for num_keys, num_tokens in shapes])[
        col("matrix")
    ]
    cells = documents.select(
        "matrix",
        when(keys_as_columns, token).otherwise(key).alias("row"),
        when(keys_as_columns, key).otherwise(token).alias("column"),
        "occurrences",
    )
    columns = marginals.filter((col("side") == _KEYS) == keys_as_columns).select(
        "matrix",
        value.alias("column"),
        _random_initial_counts(col("occurrences"), value, settings).alias("start"),
        _zero_vector(settings.topics).alias("base"),
    )
    column_lookup = Lookup(columns, ["matrix", "column"], sum(map(min, shapes)))
    vocab_sizes = [num_tokens for _, num_tokens in shapes]
    by_row, by_column = solve_topic_counts(
        cells, column_lookup, vocab_sizes, settings.schedule, shifts
    )
    return (
        by_row.select("matrix", keys_as_columns, "row", "counts")
        .union(by_column.select("matrix", ~keys_as_columns, "column", "counts"))
        .toDF("matrix", "is_token", "value", "counts")
    )


def fit_topics(
    documents: DataFrame,
    pairs: Sequence[Pair],
    settings: TopicSettings = TopicSettings(),
    *,
    both_ways: bool = False,
) -> dict[Pair, TopicFit]:
    """Fit one model per pair. The models are independent, but share every scan and shuffle.

    `both_ways` also fits the reverse of each pair, using the same counts with keys and tokens
    swapped. The shared counts are stored, shuffled and packed only once.
    """
    spark = documents.sparkSession
    pair_rows = [(*pair, index) for index, pair in enumerate(pairs)]
    pair_ids = create_small_dataframe(
        spark, pair_rows, "key_column string, token_column string, matrix int"
    )
    documents = materialize_compactly(
        documents.join(broadcast(pair_ids), list(PAIR_COLUMNS)).drop(*PAIR_COLUMNS)
    )
    counts = _fit_matrices(documents, len(pairs), settings, both_ways)
    if both_ways:
        pairs = [*pairs, *(pair[::-1] for pair in pairs)]
    # Sort by matrix so that Parquet predicate pushdown can skip other models' rows on read.
    counts = write_table(
        counts.sortWithinPartitions("matrix"), new_scratch_dir(spark, "topics")
    )

    value = col("value")
    shares = _topic_proportions(settings.schedule).alias("shares")
    fits = {}
    for matrix, pair in enumerate(pairs):
        pair_counts = counts.filter(col("matrix") == matrix)
        tokens = pair_counts.filter("is_token").select(value.alias("token"), "counts")
        embedding = pair_counts.filter("NOT is_token").select(
            value.alias("key_value"), shares
        )
        fits[pair] = TopicFit(TopicModel(tokens, settings), embedding)
    return fits


def _fit_single_topic(documents: DataFrame) -> TopicFit:
    """Fit a unigram baseline, in which each token's weight is exactly its share of clicks."""
    settings = TopicSettings(topics=1)
    unsmoothed = array(F.sum("occurrences") - settings.schedule.prior).alias("counts")
    embedding = (
        documents.select("key_value").distinct().withColumn("shares", lit([1.0]))
    )
    return TopicFit(
        TopicModel(documents.groupBy("token").agg(unsmoothed), settings), embedding
    )


def compare_topic_counts(
    train: DataFrame,
    test: DataFrame,
    pair: Pair,
    candidates: Sequence[int],
    settings: TopicSettings = TopicSettings(),
) -> DataFrame:
    """Fit on `train` and report perplexity on `test` for each candidate number of `topics`."""
    spark = train.sparkSession
    train, test = run_concurrently(spark, materialize, [train, test])

    def evaluate(topics: int) -> Row:
        if topics == 1:
            fit = _fit_single_topic(train)
        else:
            fit = fit_topics(train, [pair], replace(settings, topics=topics))[pair]
        return fit.perplexity(test).collect()[0]

    results = dict(zip(candidates, run_concurrently(spark, evaluate, candidates)))
    best = min(
        candidates, key=lambda topics: (results[topics].perplexity or math.inf, topics)
    )
    rows = [(topics, *result, topics == best) for topics, result in results.items()]
    schema = "topics int, scored_clicks bigint, perplexity double, is_best boolean"
    return create_small_dataframe(spark, rows, schema)


def embed_with_deterministic_init(
    documents: DataFrame, topics: int = 5, iterations: int = 20
) -> DataFrame:
    """Compute topic `shares` for one pair's keys, initializing without a seed or hash function.

    Tokens are ranked by click count and assigned to topics round-robin; each starts with double
    weight in its assigned topic. Expectation maximization then runs for exactly `iterations` steps,
    so the result can be reproduced in other tools.
    """
    schedule = IterationSchedule(
        topics, iterations, refinements=1, restart=False, variational=False
    )
    documents = materialize(documents)
    totals = documents.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))
    ranked = with_global_row_number(
        totals, [desc("occurrences"), asc_nulls_last("token")], "rank"
    )
    weights = [
        when(col("rank") % topics == t, 2.0).otherwise(1.0) for t in range(topics)
    ]
    initial_counts = array(*[weight - schedule.prior for weight in weights])
    tokens = Lookup(ranked, ["token"], ranked.count())
    by_row = _solve_single_pair(
        documents, tokens, initial_counts, _zero_vector(topics), schedule
    ).rows
    return by_row.select(
        col("row").alias("key_value"), _topic_proportions(schedule).alias("shares")
    )
