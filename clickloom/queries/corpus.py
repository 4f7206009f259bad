"""Co-occurrence queries: sequences, vocabularies, bags of words and nearest neighbours."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import corpus, similarity
from clickloom.queries.logs import COMBINED_LOG_SQL, timed_log

KEY_TOKEN_PAIRS_SQL = f"WITH clicks AS ({COMBINED_LOG_SQL}) " + " UNION ALL ".join(
    f"SELECT '{key}' AS key_column, '{token}' AS token_column, {key} AS key_value, "
    f"coalesce({token}::VARCHAR, 'nan') AS token, (split = 'test', id) AS place FROM clicks"
    for key, token in corpus.column_pairs()
)

COOCCURRENCE_SEQUENCES_SQL = f"""
SELECT ip, count(*) AS tokens,
       string_agg(coalesce(app::VARCHAR, 'nan'), ' ' ORDER BY split = 'test', id) AS app_sequence
FROM ({COMBINED_LOG_SQL}) GROUP BY ip
"""


def cooccurrence_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IP's clicked apps as a space-separated string in log order."""
    sequences = corpus.build_sequence_texts(timed_log(spark, data_dir), "ip", "app")
    return sequences.withColumnRenamed("sequence", "app_sequence")


SEQUENCE_CORPUS_SQL = f"""
WITH documents AS (
    SELECT key_column, token_column, key_value, count(*) AS sequence_length, min(place) AS place,
           string_agg(token, ' ' ORDER BY place) AS sequence
    FROM ({KEY_TOKEN_PAIRS_SQL}) GROUP BY key_column, token_column, key_value
),
shared AS (
    SELECT *, min(place) OVER alike AS first_place, count(*) OVER alike AS keys_sharing
    FROM documents WINDOW alike AS (PARTITION BY key_column, token_column, sequence)
)
SELECT key_column, token_column, key_value, sequence_length,
       dense_rank() OVER (PARTITION BY key_column, token_column ORDER BY first_place) - 1
           AS token_id,
       keys_sharing
FROM shared
"""


def sequence_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each key's sequence as one token and count the keys sharing it, for all 12 pairs."""
    return corpus.assign_sequence_tokens(
        timed_log(spark, data_dir), corpus.column_pairs()
    )


TOKEN_VOCABULARY_SQL = f"""
SELECT token_column, token,
       row_number() OVER (PARTITION BY token_column ORDER BY token) - 1 AS token_id, occurrences
FROM (SELECT token_column, coalesce(value::VARCHAR, 'nan') AS token, count(*) AS occurrences
      FROM ({COMBINED_LOG_SQL})
      UNPIVOT INCLUDE NULLS (value FOR token_column IN (ip, app, os, channel))
      GROUP BY ALL)
"""


def token_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense token ID to each distinct value of the embedded columns."""
    return corpus.vocabulary(timed_log(spark, data_dir)).table


BAG_OF_WORDS_SQL = f"""
SELECT key_column, token_column, key_value, token_id, count(*) AS occurrences
FROM ({KEY_TOKEN_PAIRS_SQL}) JOIN ({TOKEN_VOCABULARY_SQL}) USING (token_column, token)
GROUP BY ALL
"""


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse bag-of-words documents for all 12 topic models."""
    return corpus.build_bags_of_words(timed_log(spark, data_dir))


SIMILAR_APPS_BY_AUDIENCE_SQL = f"""
WITH audiences AS (
    SELECT app, ip, count(*) OVER (PARTITION BY app) AS size
    FROM (SELECT DISTINCT app, ip FROM ({COMBINED_LOG_SQL}) WHERE app IS NOT NULL AND ip IS NOT NULL)
),
pairs AS (
    SELECT a.app, b.app AS other_app, count(*) AS shared_ips,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM audiences a JOIN audiences b ON a.ip = b.ip AND a.app <> b.app
    GROUP BY a.app, b.app, a.size, b.size
)
SELECT app, row_number() OVER (PARTITION BY app ORDER BY jaccard DESC, other_app)::INT
                AS neighbor_rank,
       other_app, shared_ips, jaccard
FROM pairs QUALIFY neighbor_rank <= 5
"""


def similar_apps_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each app's five nearest neighbours by Jaccard similarity of their IP sets."""
    return similarity.similar_by_audience(timed_log(spark, data_dir), "app", "ip")


def approx_similar_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each IP's five approximate nearest neighbours by app click distribution."""
    return similarity.similar_by_profile(timed_log(spark, data_dir), "ip", "app")
