"""Predefined jobs that run the text operators on a folder of tables with default settings.

The tables are `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url, html),
`benchmark` (item_id, text) and `labels` (doc_id, toxic).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    crc32,
    length,
    sha2,
    size,
    sort_array,
)

from clickloom.llm.contamination import detect_contamination
from clickloom.llm.licenses import scan_licenses
from clickloom.llm.near_duplicates import near_duplicate_groups
from clickloom.llm.packing import pack_documents
from clickloom.llm.pages import extract_main_text
from clickloom.llm.quality import assess_quality
from clickloom.llm.repeats import remove_repeated_bytes
from clickloom.llm.spans import total_span_length
from clickloom.llm.token_counts import section_token_counts
from clickloom.llm.token_shards import read_token_shards, write_token_shards
from clickloom.llm.tokenizer import Tokenizer
from clickloom.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from clickloom.sources.storage import new_scratch_dir
from clickloom.sources.tables import load_table


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the detected licenses and the best containment score for each document."""
    return scan_licenses(load_table(spark, folder, "documents")).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        size("matches").cast("bigint").alias("n_matches"),
        array_max("matches.containment").alias("best_containment"),
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of direct matches."""
    return near_duplicate_groups(load_table(spark, folder, "documents"))


JACCARD_JOIN_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y ON x.s = y.s AND x.doc_id <> y.doc_id GROUP BY ALL
    ) JOIN sizes p ON p.doc_id = a JOIN sizes q ON q.doc_id = b
    WHERE 100 * shared >= 75 * (p.n + q.n - shared)
), reach AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id,
    (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contaminated word count and a digest of the matched benchmark IDs."""
    docs, benchmark = (
        load_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return detect_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_DECONTAMINATION_SQL = r"""
WITH words AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), sizes AS (
    SELECT DISTINCT least(len(w), 10) AS n FROM words WHERE is_item AND len(w) > 0
), runs AS (
    SELECT is_item, id, n, unnest(range(1, len(w) - n + 2)) AS start,
        unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS run
    FROM words JOIN sizes ON NOT is_item OR n = least(len(w), 10)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.n)) AS word
    FROM runs d JOIN runs i USING (run) WHERE i.is_item AND NOT d.is_item
), totals AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    totals.n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN totals USING (id) WHERE NOT is_item
"""


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per line, tokenizing each document once as a whole."""
    return section_token_counts(
        load_table(spark, folder, "documents"), Tokenizer.from_file()
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes duplicated from earlier documents and hash the remainder."""
    return remove_repeated_bytes(load_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        total_span_length("spans").alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's article as plain text."""
    articles = extract_main_text(load_table(spark, folder, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return articles.select("page_id", "url", "text", n_chars, "n_blocks", "n_repeated")


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as shuffled token shards, then read back and list every record."""
    shards_dir = new_scratch_dir(spark, "token-shards")
    write_token_shards(
        load_table(spark, folder, "documents"), shards_dir, Tokenizer.from_file()
    )
    records = read_token_shards(spark, shards_dir)
    return records.withColumn("tokens_sha256", sha2("tokens", 256)).drop("tokens")


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position in packed training sequences of 512 to 8,192 tokens."""
    return pack_documents(load_table(spark, folder, "documents"), Tokenizer.from_file())


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it is suitable for training."""
    return assess_quality(load_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 25% holdout's labels."""
    docs = load_table(spark, folder, "documents")
    model = fit_toxicity(docs, training_labels(spark, folder))
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labels of the training split. The rest are held out for evaluation."""
    return load_table(spark, folder, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2
