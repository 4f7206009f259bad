"""Extract the main text of web pages by removing boilerplate repeated across a host.

The pages of a host are concatenated into one stream of word and markup tokens. A suffix array finds
the token n-grams that occur on multiple distinct pages, and blocks covered by those n-grams are
boilerplate. Repetition cannot distinguish an article from comments and ads, which also vary from
page to page, so the page's markup is used to select the article from the remaining blocks.

Hosts that are too large for one task use a distributed path that yields the same counts: each slice
of pages counts its n-grams by 64-bit hash, and the counts are summed over the whole host.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    shiftleft,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from clickloom.llm.arrays import (
    SLICE_ROWS,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    splitmix64,
    slice_batches,
)
from clickloom.llm.articles import PageLayout
from clickloom.llm.documents import (
    group_count,
    stored,
    materialize_bucketed,
    sanitize_text,
    with_canonical_ids,
)
from clickloom.llm.markup import TextBlock, Page
from clickloom.llm.sharing import find_shared_keys
from clickloom.llm.suffix_arrays import group_equal_windows
from clickloom.llm.words import TokenizedTexts, shingle_hashes, tokenize_whitespace
from clickloom.operators.joins import attach, semi_join_lookup, materialize_lookup
from clickloom.operators.logs import union_rows
from clickloom.session import spread
from clickloom.sources.storage import materialize

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
_SHARDS_PER_TASK = 2
_SHARDS_PER_BUCKET = 4
_RESULT_SCHEMA = "text string, n_blocks bigint, n_repeated bigint"

# The n-gram hashes take more space than the pages, so each pass shuffles only a subset of them.
_NUM_PASSES = 4

# A parsed page's `doc_id` packs its partition ID, slice index and row index within the slice.
_ROW_INDEX_BITS = SLICE_ROWS.bit_length()
_SLICE_BITS = 24


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for boilerplate detection.

    A block is repeated when shared n-grams of length `min_tokens` cover `min_coverage` of it. Most
    blocks are removed if they occur on more pages than their page's article does. Because articles
    quote each other, prose is removed only if it is part of the host's template: it must occur on
    at least `template_share` of the host's pages and on at least `template_pages` pages. Page
    counts always cover the whole host. `shard_pages` and `shard_bytes` limit the size of a host
    processed by a single task and do not affect the result.
    """

    min_tokens: int = 8
    min_coverage: float = 0.7
    template_share: float = 0.8
    template_pages: int = 6
    shard_pages: int = 512
    shard_bytes: int = 16 << 20


def extract_main_text(
    pages: DataFrame, rules: BoilerplateRules = BoilerplateRules()
) -> DataFrame:
    """Return the ID, URL and article `text` for each input row (`page_id`, `url`, `html`).

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single
    space. `n_blocks` counts the visible blocks and `n_repeated` those removed as boilerplate.

    Null, empty and article-less pages produce empty text. Duplicate pages are counted once, so
    they keep their article. Pages without a URL are treated as one host. Null and duplicate IDs are
    passed through.
    """
    host = regexp_extract(lower(sanitize_text("url")), _HOST_PATTERN, 1)
    df = pages.select(
        "page_id", "url", sanitize_text("html").alias("html"), host.alias("host")
    )
    page_load = greatest(
        octet_length("html") / rules.shard_bytes, lit(1 / rules.shard_pages)
    )
    host_loads = materialize(
        df.groupBy("host").agg(F.sum(page_load.cast("decimal(18, 9)")).alias("load"))
    )
    is_small_host = col("load") <= 1
    n_shards = host_loads.filter(is_small_host).agg(F.sum("load")).first()[0] or 0
    n_tasks = group_count(df, n_shards, _SHARDS_PER_TASK)
    large_hosts = materialize_lookup(host_loads.filter(~is_small_host), ["host"])
    if large_hosts.size == 0:
        return _extract_small_hosts(df, n_tasks, rules)
    df = attach(df, large_hosts)
    small_host_results = _extract_small_hosts(
        df.filter(col("load").isNull()).drop("load"), n_tasks, rules
    )
    buckets = group_count(
        df, large_hosts.table.agg(F.sum("load")).first()[0], _SHARDS_PER_BUCKET
    )
    return small_host_results.union(
        _extract_large_hosts(df.filter(~is_small_host).drop("load"), buckets, rules)
    )


def _schema_with_page_ids(df: DataFrame, columns_ddl: str) -> StructType:
    """Build a schema from the `page_id` and `url` fields of `df`, followed by `columns_ddl`."""
    id_fields = df.select("page_id", "url").schema.toNullable()
    return StructType([*id_fields, *StructType.fromDDL(columns_ddl)])


def _extract_small_hosts(
    df: DataFrame, n_tasks: int, rules: BoilerplateRules
) -> DataFrame:
    """Extract articles, processing each host as a single shard with its own suffix array."""

    def extract(shard: pa.Table) -> pa.Table:
        return _extract_shard(shard, rules)

    with_task = df.withColumn("task", pmod(xxhash64("host"), n_tasks).cast("int"))
    by_host = with_task.repartitionById(n_tasks, "task").groupBy("task", "host")
    return by_host.applyInArrow(extract, _schema_with_page_ids(df, _RESULT_SCHEMA))


def _extract_shard(shard: pa.Table, rules: BoilerplateRules) -> pa.Table:
    pages = [Page(html.as_py()) for html in shard["html"]]
    distinct_pages: dict[tuple[str, ...], int] = {}
    distinct_indices = []
    for page in pages:
        blocks = tuple(
            _serialize_block(block, rules.min_tokens) for block in page.blocks
        )
        distinct_indices.append(distinct_pages.setdefault(blocks, len(distinct_pages)))

    page_counts = _count_pages_per_block(list(distinct_pages), rules)
    offsets = sizes_to_offsets([len(blocks) for blocks in distinct_pages])
    articles = [
        _article(
            page,
            page_counts[offsets[index] : offsets[index + 1]],
            len(distinct_pages),
            rules,
        )
        for page, index in zip(pages, distinct_indices)
    ]
    return pa.table(_build_result_columns(shard, articles))


def _extract_large_hosts(
    df: DataFrame, buckets: int, rules: BoilerplateRules
) -> DataFrame:
    """Extract articles using n-gram counts aggregated over each host's distinct pages.

    Parsed pages are bucketed by slice and cogrouped with the counts, so they are never reshuffled.
    """
    columns_ddl = "host string, text string, outline string, digest binary, size bigint, doc_id bigint"
    parsed = spread(df, "page_id", "url").mapInArrow(
        partial(_parse_pages, rules=rules), _schema_with_page_ids(df, columns_ddl)
    )
    # Page IDs may be null or duplicated, so use a surrogate key. It is stable once materialized.
    partition_prefix = shiftleft(
        spark_partition_id().cast("bigint"), _SLICE_BITS + _ROW_INDEX_BITS
    )
    parsed = parsed.withColumn("doc_id", partition_prefix + col("doc_id"))
    parsed = parsed.withColumn("slice", shiftright("doc_id", _ROW_INDEX_BITS))
    parsed = materialize_bucketed(parsed, "parsed-pages", "slice", buckets)
    pages = with_canonical_ids(parsed)
    distinct_pages = pages.filter(col("doc_id") == col("leader"))
    host_sizes = materialize_lookup(
        distinct_pages.groupBy("host").agg(count("*").alias("host_pages")), ["host"]
    )

    n_tokens = parsed.agg(F.sum("size")).first()[0]
    pass_results = []
    for pass_index in range(_NUM_PASSES):
        key_fn = partial(_get_keys_for_pass, width=rules.min_tokens, turn=pass_index)
        shared_ngrams = find_shared_keys(
            distinct_pages.select("doc_id", "text"), key_fn, n_tokens / _NUM_PASSES
        )
        pass_results.append(stored(shared_ngrams.drop("n_keys"), "shared-runs"))
    shared_ngrams = union_rows(pass_results).withColumnRenamed("doc_id", "leader")

    duplicates = pages.filter(shiftright("leader", _ROW_INDEX_BITS) != col("slice"))
    duplicate_page_ngrams = semi_join_lookup(
        shared_ngrams,
        materialize_lookup(duplicates.select("leader").distinct(), ["leader"]),
    )
    counts = [
        attach(parsed.select("slice", "host").distinct(), host_sizes),
        shared_ngrams.mapInArrow(
            _group_shared_ngrams_by_slice,
            "slice bigint, keys array<bigint>, holders array<bigint>",
        ),
        duplicate_page_ngrams.join(
            duplicates.select("slice", "leader").distinct(), "leader"
        ).drop("leader"),
    ]
    counts = union_rows(counts, fill_missing=True)
    counts = counts.withColumnsRenamed({"slice": "for_slice", "host": "for_host"})

    def extract(slice_pages: pa.Table, slice_counts: pa.Table) -> pa.Table:
        return _extract_slice(slice_pages, slice_counts, rules)

    by_slice = parsed.select(
        "slice", "page_id", "url", "text", "outline", "host"
    ).groupBy("slice")
    cogrouped = by_slice.cogroup(counts.groupBy("for_slice"))
    return cogrouped.applyInArrow(extract, _schema_with_page_ids(df, _RESULT_SCHEMA))


def _parse_pages(
    batches: Iterator[pa.RecordBatch], rules: BoilerplateRules
) -> Iterator[pa.RecordBatch]:
    """Parse HTML pages. Each `text` is a host token followed by one line of tokens per block."""
    for slice_index, batch in enumerate(slice_batches(batches, "html")):
        texts, outlines = [], []
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            page = Page(html)
            lines = (_serialize_block(block, rules.min_tokens) for block in page.blocks)
            texts.append(
                "\n".join([xxhash.xxh3_128_hexdigest(host.encode()), *lines]).encode()
            )
            outlines.append(page.outline())
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("page_id", "url", "host")},
                "text": pa.array(texts, pa.string()),
                "outline": pa.array(outlines, pa.string()),
                "digest": pa.array(
                    [xxhash.xxh3_128_digest(text) for text in texts], pa.binary()
                ),
                "size": pa.array([text.count(b" ") for text in texts], pa.int64()),
                "doc_id": (slice_index << _ROW_INDEX_BITS) + np.arange(len(batch)),
            }
        )


def _hash_ngrams(
    texts: pa.Array, width: int
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray, np.ndarray]:
    """Return the tokenized lines and each n-gram's page index, start offset and per-host hash."""
    lines = pc.split_pattern(texts, "\n")
    tokens = tokenize_whitespace(lines.flatten())
    page_offsets = tokens.offsets[
        sizes_to_offsets(pc.list_value_length(lines).to_numpy())
    ]
    n_ngrams = np.maximum(np.diff(page_offsets) - width, 0)
    page_indices = sizes_to_segment_ids(n_ngrams)
    starts = concat_ranges(page_offsets[:-1] + 1, n_ngrams)
    token_hashes = tokens.hashes()
    host_hashes = splitmix64(token_hashes[page_offsets[:-1]])
    return (
        tokens,
        page_indices,
        starts,
        shingle_hashes(token_hashes, page_offsets, width)[starts]
        ^ host_hashes[page_indices],
    )


def _get_keys_for_pass(
    texts: pa.Array, width: int, turn: int
) -> tuple[np.ndarray, np.ndarray]:
    _, page_indices, _, keys = _hash_ngrams(texts, width)
    # Assign keys with the same top 16 bits to the same pass so that those bits compress well.
    in_pass = (keys >> 48) % _NUM_PASSES == turn
    return page_indices[in_pass], keys[in_pass]


def _group_shared_ngrams_by_slice(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group each batch's shared n-grams by slice, deduplicating across the slice's pages."""
    for batch in batches:
        doc_ids = (
            batch["leader"].to_numpy().repeat(batch["keys"].value_lengths().to_numpy())
        )
        ngram_columns = {name: batch[name].flatten() for name in ("keys", "holders")}
        table = pa.table({"slice": doc_ids >> _ROW_INDEX_BITS, **ngram_columns})
        distinct = table.group_by(table.column_names, use_threads=False).aggregate([])
        by_slice = distinct.sort_by("holders").group_by("slice", use_threads=False)
        aggregated = by_slice.aggregate([(name, "list") for name in ngram_columns])
        yield from aggregated.rename_columns(
            {f"{name}_list": name for name in ngram_columns}
        ).to_batches()


def _extract_slice(
    pages: pa.Table, slice_counts: pa.Table, rules: BoilerplateRules
) -> pa.Table:
    """Extract articles from a slice of parsed `pages` using its n-gram and host page counts."""
    shared_keys, doc_freqs = (
        slice_counts[name].combine_chunks().flatten() for name in ("keys", "holders")
    )
    tokens, _, starts, keys = _hash_ngrams(
        pages["text"].combine_chunks(), rules.min_tokens
    )
    match_indices = (
        pc.index_in(pa.array(keys.view(np.int64)), shared_keys).fill_null(-1).to_numpy()
    )
    n_pages = doc_freqs.to_numpy()[match_indices[match_indices >= 0]]
    page_counts = _page_counts_at_coverage(
        tokens, starts[match_indices >= 0], n_pages, rules
    )
    host_pages = dict(
        zip(
            slice_counts["for_host"].to_pylist(), slice_counts["host_pages"].to_pylist()
        )
    )

    articles, end = [], 0
    columns = (pages[name].to_pylist() for name in ("text", "outline", "host"))
    for text, outline, host in zip(*columns):
        _, *lines = text.split("\n")
        start, end = end + 1, end + 1 + len(lines)
        page = Page.restored(outline, lines)
        articles.append(_article(page, page_counts[start:end], host_pages[host], rules))
    return pa.table(_build_result_columns(pages, articles))


def _article(
    page: Page, page_counts: np.ndarray, host_pages: int, rules: BoilerplateRules
) -> tuple:
    """Return a page's main text, block count and number of blocks removed as boilerplate."""
    template_pages = max(
        rules.template_pages, math.ceil(rules.template_share * host_pages)
    )
    text, n_repeated = PageLayout(page, page_counts, template_pages).main_text()
    return text, len(page.blocks), n_repeated


def _build_result_columns(
    pages: pa.Table | pa.RecordBatch, articles: list[tuple]
) -> dict:
    texts, n_blocks, n_repeated = zip(*articles)
    return {
        "page_id": pages["page_id"],
        "url": pages["url"],
        "text": pa.array(texts, pa.string()),
        "n_blocks": pa.array(n_blocks, pa.int64()),
        "n_repeated": pa.array(n_repeated, pa.int64()),
    }


def _serialize_block(block: TextBlock, min_tokens: int) -> str:
    """Prefix a block's text with its DOM path token. Pad short non-prose blocks to `min_tokens`."""
    padding = (
        1 if block.is_plain_prose else max(min_tokens - 1 - block.text.count(" "), 1)
    )
    return f"<{block.element.path:x}> " * padding + block.text


def _count_pages_per_block(
    pages: list[tuple[str, ...]], rules: BoilerplateRules
) -> np.ndarray:
    """For each block in the deduplicated `pages`, count the pages that share its n-grams."""
    tokens = tokenize_whitespace(
        pa.array([line for page in pages for line in page], pa.large_string())
    )
    page_offsets = tokens.offsets[sizes_to_offsets([len(page) for page in pages])]
    suffix_order, group_offsets = group_equal_windows(tokens.codes, rules.min_tokens)

    group_sizes = np.diff(group_offsets)
    group_ids = sizes_to_segment_ids(group_sizes)
    page_indices = sizes_to_segment_ids(np.diff(page_offsets))[suffix_order]
    is_candidate = (group_sizes[group_ids] > 1) & (
        suffix_order + rules.min_tokens <= page_offsets[page_indices + 1]
    )
    starts = suffix_order[is_candidate]
    group_ids = group_ids[is_candidate]
    page_indices = page_indices[is_candidate]
    n_pages = np.bincount(
        np.unique(group_ids * len(pages) + page_indices) // len(pages)
    )[group_ids]
    return _page_counts_at_coverage(tokens, starts, n_pages, rules)


def _page_counts_at_coverage(
    tokens: TokenizedTexts,
    starts: np.ndarray,
    n_pages: np.ndarray,
    rules: BoilerplateRules,
) -> np.ndarray:
    """Return, for each line, the highest page count reached by `min_coverage` of its tokens.

    A token's page count is the maximum `n_pages` of the n-grams at `starts` that cover it, or 1.
    """
    token_page_counts = np.ones(len(tokens.codes), np.int64)
    for offset in range(rules.min_tokens):
        token_page_counts[starts + offset] = np.maximum(
            token_page_counts[starts + offset], n_pages
        )
    sorted_counts = (
        np.sort(sizes_to_segment_ids(tokens.counts) << 32 | token_page_counts)
        & 0xFFFFFFFF
    )
    required_tokens = np.maximum(np.ceil(rules.min_coverage * tokens.counts), 1).astype(
        np.int64
    )
    return sorted_counts[tokens.offsets[1:] - required_tokens]
