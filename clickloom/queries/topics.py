"""Topic embeddings of IPs, apps, operating systems and channels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickloom.functions.vectors import vector_to_columns
from clickloom.models import topics
from clickloom.models.topics import TopicModel, TopicSettings, fit_topics
from clickloom.operators import corpus
from clickloom.operators.joins import Lookup, attach, join_on_keys
from clickloom.operators.logs import union_rows
from clickloom.operators.profiles import value_counts
from clickloom.plans.features import FeatureSettings, build_topic_sets
from clickloom.queries.logs import COMBINED_LOG_SQL, timed_log
from clickloom.sources.feature_store import FeatureStore
from clickloom.sources.storage import materialize, new_scratch_dir
from clickloom.sources.tables import load_logs

_IP_APP_PAIR = ("ip", "app")


def _build_documents(clicks: DataFrame) -> DataFrame:
    return corpus.count_cooccurrences(clicks, [_IP_APP_PAIR])


def _ip_topic_columns(*extra_cols: str) -> list[Column | str]:
    topic_cols = vector_to_columns(col("shares"), TopicSettings().topics, "topic")
    return [col("key_value").alias("ip"), *extra_cols, *topic_cols]


def _fit_and_reload_model(clicks: DataFrame) -> TopicModel:
    model_dir = new_scratch_dir(clicks.sparkSession, "topic-model")
    fit_topics(_build_documents(clicks), [_IP_APP_PAIR])[_IP_APP_PAIR].model.save(
        model_dir
    )
    return TopicModel.load(clicks.sparkSession, model_dir)


def _build_stacked_topic_sets(
    clicks: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Build, save, reload and union the topic feature sets, adding each key's click count."""
    store = FeatureStore(
        clicks.sparkSession, new_scratch_dir(clicks.sparkSession, "features")
    )
    build_topic_sets(clicks, store, settings)

    topic_cols = [f"topic_{topic}" for topic in range(settings.lda.topics)]
    join_keys = ["key_column", "key_value"]
    feature_sets = []
    for name, pair in settings.topic_sets.items():
        table = store.load(name).table.toDF("key_value", *topic_cols)
        feature_sets.append(
            table.withColumns(dict(zip(corpus.PAIR_COLUMNS, map(lit, pair))))
        )
    token_counts = value_counts(clicks, settings.embedded).toDF(*join_keys, "tokens")
    joined = join_on_keys(union_rows(feature_sets), token_counts, join_keys)
    return joined.select(*corpus.PAIR_COLUMNS, "key_value", "tokens", *topic_cols)


def topic_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save topic feature sets for all 12 ordered pairs of ip, app, os and channel."""
    return _build_stacked_topic_sets(timed_log(spark, data_dir), FeatureSettings())


def topic_sequence_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the 12 topic feature sets, treating each key's sequence as a single token."""
    feature_sets = _build_stacked_topic_sets(
        timed_log(spark, data_dir), FeatureSettings(tokens="sequence")
    )
    return feature_sets.withColumnRenamed("tokens", "sequence_length")


def topic_model_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the (ip, app) topic model, and return each app's weight in each topic."""
    terms = _fit_and_reload_model(timed_log(spark, data_dir)).terms()
    return terms.select("topic", col("token").alias("app"), "weight", "occurrences")


def topic_embed_new_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the test log's IPs using a saved model fit on the train log."""
    train, test = load_logs(spark, data_dir)
    embeddings = _fit_and_reload_model(train).embed(_build_documents(test))
    return embeddings.select(*_ip_topic_columns("known_tokens", "unknown_tokens"))


def topic_sequence_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed IPs, treating each IP's full app sequence as a single token."""
    tokens = materialize(
        corpus.assign_sequence_tokens(timed_log(spark, data_dir), [_IP_APP_PAIR])
    )
    fit = fit_topics(corpus.sequence_cooccurrences(tokens), [_IP_APP_PAIR])[
        _IP_APP_PAIR
    ]
    embeddings = attach(tokens, Lookup(fit.embedding, ["key_value"], tokens.count()))
    return embeddings.select(*_ip_topic_columns("keys_sharing"))


def topic_count_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 1, 2, 5 and 10 topics on the train log and compare how well they predict test apps."""
    train, test = map(_build_documents, load_logs(spark, data_dir))
    return topics.compare_topic_counts(train, test, _IP_APP_PAIR, (1, 2, 5, 10))


TOPIC_REPEATABLE_EMBEDDING_SQL = f"""
WITH RECURSIVE cells AS (SELECT ip, app, count(*) AS clicks FROM ({COMBINED_LOG_SQL}) GROUP BY ALL),
ranked AS (
    SELECT app, row_number() OVER (ORDER BY sum(clicks) DESC, app NULLS LAST) - 1 AS rank
    FROM cells GROUP BY app
),
initial AS (
    SELECT app, topic,
           if(rank % 5 = topic, 2, 1) / sum(if(rank % 5 = topic, 2, 1)) OVER (PARTITION BY topic)
               AS weight
    FROM (SELECT *, unnest(range(5)) AS topic FROM ranked)
),
state AS (
    SELECT 0 AS done, ip, cells.app, clicks, topic, 0.2::DOUBLE AS share, weight
    FROM cells JOIN initial ON cells.app IS NOT DISTINCT FROM initial.app
    UNION ALL
    SELECT done + 1, ip, app, clicks, topic,
           (0.2 + sum(part) OVER (PARTITION BY ip, topic)) / (1 + sum(part) OVER (PARTITION BY ip)),
           (0.2 + sum(part) OVER (PARTITION BY app, topic))
               / (0.2 * (SELECT count(*) FROM ranked) + sum(part) OVER (PARTITION BY topic))
    FROM (SELECT *,
                 clicks * share * weight / sum(share * weight) OVER (PARTITION BY ip, app) AS part
          FROM state WHERE done < 20)
)
SELECT ip, {", ".join(f"max(share) FILTER (topic = {t}) AS topic_{t}" for t in range(5))}
FROM state WHERE done = 20 GROUP BY ip
"""


def topic_repeatable_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed IPs by their apps with deterministic initialization, reproducible on any cluster."""
    embeddings = topics.embed_with_deterministic_init(
        _build_documents(timed_log(spark, data_dir))
    )
    return embeddings.select(*_ip_topic_columns())
