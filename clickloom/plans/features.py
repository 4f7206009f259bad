"""Build the 15 named feature sets and assemble them into the 70-predictor feature mart.

Counts and embeddings use no labels, but are computed over train and test together, so they include
future clicks. Use `counts.with_running_counts` and `TopicModel.embed` to avoid this look-ahead.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickloom.functions.vectors import vector_to_columns
from clickloom.models.matrix import Predictors
from clickloom.models.topics import TopicSettings, fit_topics
from clickloom.operators import corpus
from clickloom.operators.counts import COUNT_KEYS, build_count_lookups
from clickloom.operators.joins import Lookup
from clickloom.schema import CODE_COLUMNS, TIME_FEATURES
from clickloom.session import run_concurrently
from clickloom.sources.feature_store import FeatureStore

PREDICTORS_WITHOUT_TOPICS = Predictors.of([*CODE_COLUMNS, *TIME_FEATURES, *COUNT_KEYS])


@dataclass(frozen=True)
class FeatureSettings:
    """The columns to embed, the tokenization mode (see `corpus`) and the LDA settings."""

    embedded: tuple[str, ...] = corpus.EMBEDDED_COLUMNS
    tokens: Literal["values", "sequence"] = "values"
    lda: TopicSettings = TopicSettings()

    def __post_init__(self) -> None:
        if self.tokens not in ("values", "sequence"):
            raise ValueError("tokens must be 'values' or 'sequence'")

    @property
    def topic_sets(self) -> dict[str, corpus.Pair]:
        """Column pairs keyed by topic feature set name, `lda_<key>_<token>`."""
        return {
            f"lda_{key}_{token}": (key, token)
            for key, token in corpus.column_pairs(self.embedded)
        }

    @property
    def groups(self) -> dict[str, Sequence[str]]:
        """Predictors grouped by feature type, in order of increasing compute cost."""
        topic_columns = [
            f"{name}_{topic}"
            for name in self.topic_sets
            for topic in range(self.lda.topics)
        ]
        return {
            "codes": CODE_COLUMNS,
            "time": TIME_FEATURES,
            "counts": tuple(COUNT_KEYS),
            "topics": topic_columns,
        }

    @property
    def aspects(self) -> dict[str, Sequence[str]]:
        """Predictors grouped by entity. Topic features are grouped with their key column."""
        features_by_entity = {
            "address": ["ip", *COUNT_KEYS],
            "app": ["app"],
            "channel": ["channel"],
            "handset": ["device", "os"],
            "time": list(TIME_FEATURES),
        }
        for name, (key, _) in self.topic_sets.items():
            entity_features = next(
                names for names in features_by_entity.values() if key in names
            )
            entity_features += [f"{name}_{topic}" for topic in range(self.lda.topics)]
        return features_by_entity

    @property
    def predictors(self) -> Predictors:
        """All predictors in the feature mart, in order."""
        return Predictors.of([name for names in self.groups.values() for name in names])


def build_count_sets(
    clicks: DataFrame, store: FeatureStore, *, resume: bool = False
) -> list[str]:
    """Save the three count sets and return the names written. `resume` skips completed sets."""
    pending = [name for name in COUNT_KEYS if not (resume and store.has(name))]
    for name, counts in build_count_lookups(clicks, pending).items():
        store.save(name, counts)
    return pending


def build_topic_sets(
    combined_clicks: DataFrame,
    store: FeatureStore,
    settings: FeatureSettings = FeatureSettings(),
    *,
    resume: bool = False,
) -> list[str]:
    """Save one set of topic proportions per column pair and return the names written."""
    pending = {
        name: pair
        for name, pair in settings.topic_sets.items()
        if not (resume and store.has(name))
    }
    if not pending:
        return []
    pairs = list(pending.values())
    is_symmetric = settings.tokens == "values" and all(
        pair[::-1] in pairs for pair in pairs
    )
    if is_symmetric:
        pairs = [(key, token) for key, token in pairs if key < token]
    if settings.tokens == "sequence":
        documents = corpus.sequence_cooccurrences(
            corpus.assign_sequence_tokens(combined_clicks, pairs)
        )
    else:
        documents = corpus.count_cooccurrences(combined_clicks, pairs)
    fit_results = fit_topics(documents, pairs, settings.lda, both_ways=is_symmetric)

    def save_topic_set(name: str) -> None:
        key, _ = pending[name]
        topic_columns = vector_to_columns(col("shares"), settings.lda.topics, name)
        table = fit_results[pending[name]].embedding.select(
            col("key_value").alias(key), *topic_columns
        )
        store.save(name, Lookup(table.hint("rebalance"), [key]))

    run_concurrently(store.spark, save_topic_set, pending)
    return list(pending)


def build_feature_sets(
    combined_clicks: DataFrame,
    store: FeatureStore,
    settings: FeatureSettings = FeatureSettings(),
    *,
    resume: bool = False,
) -> list[str]:
    """Save all feature sets and return the names written.

    `combined_clicks` is the combined train and test log, with time features already added.
    """
    builders = [
        lambda: build_count_sets(combined_clicks, store, resume=resume),
        lambda: build_topic_sets(combined_clicks, store, settings, resume=resume),
    ]
    count_sets, topic_sets = run_concurrently(
        store.spark, lambda build: build(), builders
    )
    return count_sets + topic_sets


def with_features(
    clicks: DataFrame,
    store: FeatureStore,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Join all stored features to `clicks`. Sample beforehand to avoid joining unused rows."""
    return store.attach(clicks, [*COUNT_KEYS, *settings.topic_sets])
