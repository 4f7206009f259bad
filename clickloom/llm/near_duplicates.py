"""Exact Jaccard self-join on word shingles, computed as a blocked sparse matrix product.

If A is the document-shingle incidence matrix, A times its transpose holds all pairwise overlaps.
Bounds based only on set sizes prune nearly all of that product without losing any links:

- A column with one entry contributes to no overlap, and a row can only link if at least
  `min_percent` percent of its entries are in the remaining, shared columns.
- Linked rows with the same size and identical shared columns are collapsed into one weighted row.
  This handles exact duplicates and templated text, such as a form letter sent to a million names.
- Prefix filtering: with columns ordered by ascending frequency, two linked rows must share a column
  within their first `size - min_overlap + 1` entries (Chaudhuri et al., 2006).

The remaining rows are grouped into families by their most frequent prefix key. Each family is
multiplied with itself and with the smaller families that share a prefix key with it, in a grid of
bounded-size blocks. A block emits a link count and one spanning edge per row rather than all pairs.
Shingles are compared by their 64-bit hashes.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from clickloom.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, concat_ranges
from clickloom.llm.components import connected_components, local_connected_components
from clickloom.llm.documents import (
    deduplicate_by_id,
    stored,
    total_text_bytes,
    select_texts,
    with_canonical_ids,
    exclude_documents,
)
from clickloom.llm.sharing import find_shared_keys
from clickloom.llm.words import text_shingles
from clickloom.operators.joins import Lookup, attach, materialize_lookup

_BYTES_PER_WORD = 6

# A row counts as at least this many entries, so that one limit bounds a block's rows and entries.
_ENTRIES_PER_ROW = 512

# Sentinel key frequency (`crowd`) for a family whose rows are known to be in one component.
_CONNECTED = 1 << 62

# Use dense multiplication for columns that contribute to more than this fraction of a block's cells.
_DENSE_THRESHOLD = 1 / 256
_MAX_CELLS_PER_CHUNK = 1 << 21


@dataclass(frozen=True)
class SimilarityJoinSettings:
    """Shingle width, similarity threshold and approximate number of rows per block side.

    `block_rows` bounds per-task memory and does not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 75
    block_rows: int = 1024

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.block_rows) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError("sizes must be positive, and min_percent from 1 to 100")


def near_duplicate_groups(
    docs: DataFrame,
    settings: SimilarityJoinSettings = SimilarityJoinSettings(),
    *,
    count_links: bool = True
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and optionally `n_links` for each document.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its set
    of `shingle_words`-word shingles; a shorter text forms a single shingle. Two documents link if
    their Jaccard similarity is at least `min_percent` percent. `component_id` is the smallest ID in
    the connected component, and `n_links` counts direct links, including exact duplicates.

    Counting links requires an all-pairs comparison within each cluster of distinct near-duplicates.
    With `count_links=False`, rows known to be connected are not compared; the groups are the same.

    Null and blank texts have no shingles or links. Rows with a null ID are dropped, and duplicate
    IDs resolve to the lexicographically greatest text.
    """
    rows = _build_incidence_rows(deduplicate_by_id(select_texts(docs)), settings)
    members = stored(
        with_canonical_ids(rows.select("doc_id", "size", "digest")), "members"
    )
    canonical_docs = members.filter(col("doc_id") == col("leader")).select(
        "doc_id", "copies"
    )
    matrix = (
        rows.filter(col("prefix") > 0).drop("digest").join(canonical_docs, "doc_id")
    )
    block_links = _find_links(stored(matrix, "leading-rows"), settings, count_links)

    degrees = block_links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    linked_docs = degrees.join(_assign_components(block_links), "doc_id", "left")
    groups = attach(
        members,
        materialize_lookup(
            linked_docs.withColumnRenamed("doc_id", "leader"), ["leader"]
        ),
    )
    groups = groups.select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component", "leader").alias("component_id"),
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Keep only the document with the smallest ID in each group from `near_duplicate_groups`."""
    groups = near_duplicate_groups(docs, settings, count_links=False)
    duplicate_ids = groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    return exclude_documents(deduplicate_by_id(docs), duplicate_ids)


def _build_incidence_rows(
    texts: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Return each document's `size`, `digest` and `prefix` length, plus `keys` if it can link."""
    shingle_fn = partial(text_shingles, width=settings.shingle_words)
    rows = find_shared_keys(
        texts, shingle_fn, total_text_bytes(texts) / _BYTES_PER_WORD
    )
    size = col("n_keys")
    n_shared = F.size("keys").cast("bigint")
    # Shingles unique to a document are the rarest, so they occupy the start of its prefix.
    prefix_length = when(
        size > 0, n_shared - ceil(size * settings.min_percent / 100) + 1
    ).otherwise(0)
    is_collapsible = (size > 0) & (
        100 * n_shared >= settings.min_percent * (2 * size - n_shared)
    )
    digest_columns = [size, "keys", when(~is_collapsible, col("doc_id"))]
    digest = concat_ws(":", *[xxhash64(lit(seed), *digest_columns) for seed in (1, 2)])
    rows = rows.select(
        "doc_id",
        size.alias("size"),
        digest.alias("digest"),
        prefix_length.cast("int").alias("prefix"),
        when(prefix_length > 0, col("keys")).alias("keys"),
    )
    return stored(rows, "incidence")


def _find_links(
    matrix: DataFrame, settings: SimilarityJoinSettings, count_links: bool
) -> DataFrame:
    """Return `doc_id`, local component `root` and `links` count for each linked row per block."""
    collisions = _find_prefix_collisions(matrix)
    families = collisions.groupBy("doc_id").agg(
        F.max(struct("crowd", "key")).alias("family"),
        greatest(F.max("size") / _ENTRIES_PER_ROW, lit(1.0)).alias("load"),
    )
    families = stored(families, "families")
    link_dfs = []
    large_families = families.filter(col("family.crowd") > settings.block_rows)
    if not count_links and not large_families.isEmpty():
        link_dfs.append(
            _multiply_blocks(
                matrix, _assign_pivot_roles(large_families, settings), settings
            )
        )
        component = col("component")
        connected_family = struct(
            lit(_CONNECTED).alias("crowd"), component.alias("key")
        )
        family = (
            when(component.isNull(), col("family"))
            .otherwise(connected_family)
            .alias("family")
        )
        families = families.join(_assign_components(link_dfs[0]), "doc_id", "left")
        families = stored(families.select("doc_id", family, "load"), "families")
    link_dfs.append(
        _multiply_blocks(
            matrix, _assign_candidate_roles(collisions, families, settings), settings
        )
    )
    return reduce(DataFrame.union, link_dfs)


def _assign_components(block_links: DataFrame) -> DataFrame:
    edges = block_links.select(col("doc_id").alias("node"), col("root").alias("other"))
    return connected_components(edges).withColumnRenamed("node", "doc_id")


def _find_prefix_collisions(matrix: DataFrame) -> DataFrame:
    """Return prefix entries whose `key` is in multiple prefixes, with its frequency as `crowd`."""
    entries = matrix.select(
        "doc_id", "size", explode(F.slice("keys", 1, "prefix")).alias("key")
    )
    key_counts = (
        entries.groupBy("key").agg(count("*").alias("crowd")).filter(col("crowd") > 1)
    )
    collisions = attach(entries, Lookup(key_counts, ["key"])).filter(
        col("crowd").isNotNull()
    )
    return stored(collisions, "prefixes")


def _assign_pivot_roles(
    large_families: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Pair all rows of each large family (guests) with about one block of sampled pivots (hosts)."""
    n_blocks = ceil(col("family.crowd") / settings.block_rows)
    is_pivot = pmod(xxhash64("doc_id", "family"), n_blocks) == 0
    roles = large_families.withColumn("is_guest", explode(lit([False, True])))
    return roles.filter(col("is_guest") | is_pivot).withColumn("host", col("family"))


def _assign_candidate_roles(
    collisions: DataFrame, families: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Emit each row once as a host for its own family and once as a guest per candidate `host`.

    Hosts form the left side of the join and guests the right. Two families are paired if rows of
    compatible sizes share a prefix key. The family with the higher key frequency is the host.
    """
    size_ranges = collisions.join(families, "doc_id").groupBy("key", "family")
    size_ranges = size_ranges.agg(F.min("size"), F.max("size"))
    guest, host = col("family"), col("host")
    family_pairs = (
        size_ranges.toDF("key", "family", "least", "most")
        .join(size_ranges.toDF("key", "host", "host_least", "host_most"), "key")
        .filter((guest < host) | ((guest == host) & (host["crowd"] != _CONNECTED)))
        .filter(100 * col("most") >= settings.min_percent * col("host_least"))
        .filter(100 * col("host_most") >= settings.min_percent * col("least"))
        .select(guest, host)
        .distinct()
    )
    right_rows = families.join(family_pairs, "family").withColumn("is_guest", lit(True))
    left_rows = families.withColumns({"host": guest, "is_guest": lit(False)})
    return stored(left_rows.unionByName(right_rows), "roles")


def _multiply_blocks(
    matrix: DataFrame, roles: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Multiply each host's rows with its guests, hash-partitioning both sides into a block grid."""
    is_guest = col("is_guest")
    grid_dims = [
        ceil(F.sum(when(side, col("load"))) / settings.block_rows).alias(name)
        for name, side in (("height", ~is_guest), ("width", is_guest))
    ]
    grids = materialize_lookup(roles.groupBy("host").agg(*grid_dims).dropna(), ["host"])
    bucket = pmod(
        xxhash64("doc_id"), when(is_guest, col("width")).otherwise(col("height"))
    )
    n_replicas = when(is_guest, col("height")).otherwise(col("width"))
    block = when(is_guest, array("other", bucket)).otherwise(array(bucket, "other"))

    def multiply_block(rows: pa.Table) -> pa.Table:
        return _find_block_links(rows, settings.min_percent)

    block_links = (
        matrix.join(attach(roles, grids).dropna(), "doc_id")
        .withColumn("other", explode(sequence(lit(0), n_replicas - 1)))
        .withColumns({"block": block, "is_foreign": col("family") != col("host")})
        .select(
            "host",
            "block",
            "is_guest",
            "is_foreign",
            "doc_id",
            "size",
            "copies",
            "keys",
        )
        .groupBy("host", "block")
        .applyInArrow(multiply_block, "doc_id bigint, root bigint, links bigint")
    )
    return stored(block_links, "block-links")


def _find_block_links(rows: pa.Table, min_percent: int) -> pa.Table:
    ids, nodes = np.unique(rows["doc_id"].to_numpy(), return_inverse=True)
    sizes, copies, is_guest = (
        rows[name].to_numpy() for name in ("size", "copies", "is_guest")
    )
    left = np.flatnonzero(~is_guest)
    right = np.flatnonzero(is_guest)
    overlaps = overlap_counts(rows["keys"].take(left), rows["keys"].take(right))

    unions = sizes[left, None] + sizes[right] - overlaps
    src, dst = np.nonzero(100 * overlaps >= min_percent * unions)
    src, dst = left[src], right[dst]
    # Pairs within the host family appear in the grid in both orders, so keep only one.
    is_unique_pair = rows["is_foreign"].to_numpy()[dst] | (nodes[src] < nodes[dst])
    src = src[is_unique_pair]
    dst = dst[is_unique_pair]

    degrees = np.bincount(nodes[src], copies[dst], len(ids))
    degrees += np.bincount(nodes[dst], copies[src], len(ids))
    roots = ids[local_connected_components(len(ids), nodes[src], nodes[dst])]
    block_links = pa.table(
        {"doc_id": ids, "root": roots, "links": degrees.astype(np.int64)}
    )
    return block_links.filter(degrees > 0)


def overlap_counts(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes for two columns of integer sets.

    Each key contributes the outer product of its two incidence columns. Rare keys are accumulated
    cell by cell, while frequent keys use a dense matrix product.
    """
    keys = [pc.list_flatten(side).to_numpy() for side in (left, right)]
    unique_keys, columns = np.unique(np.concatenate(keys), return_inverse=True)
    left_csc = _CscMatrix(left, columns[: len(keys[0])], len(unique_keys))
    right_csc = _CscMatrix(right, columns[len(keys[0]) :], len(unique_keys))
    pair_counts = left_csc.sizes * right_csc.sizes
    overlaps = np.zeros((len(left), len(right)), np.int64)

    is_dense = pair_counts > overlaps.size * _DENSE_THRESHOLD
    for chunk in _chunk_columns(is_dense, len(left) + len(right)):
        overlaps += (left_csc.dense(chunk).T @ right_csc.dense(chunk)).astype(np.int64)
    for chunk in _chunk_columns(~is_dense & (pair_counts > 0), pair_counts):
        entry_columns = np.repeat(chunk, left_csc.sizes[chunk])
        cells = np.repeat(
            left_csc.rows(chunk) * len(right), right_csc.sizes[entry_columns]
        )
        cells += right_csc.rows(entry_columns)
        overlaps += np.bincount(cells, minlength=overlaps.size).reshape(overlaps.shape)
    return overlaps


def _chunk_columns(
    mask: np.ndarray, cells_per_column: np.ndarray | int
) -> list[np.ndarray]:
    """Split the columns selected by `mask` into chunks of about `_MAX_CELLS_PER_CHUNK` cells."""
    columns = np.flatnonzero(mask)
    chunk_ids = np.cumsum(mask * cells_per_column)[columns] // _MAX_CELLS_PER_CHUNK
    return (
        np.split(columns, np.flatnonzero(np.diff(chunk_ids)) + 1)
        if len(columns)
        else []
    )


class _CscMatrix:
    """The incidence matrix of one side of a block, in compressed sparse column (CSC) format."""

    def __init__(self, sets: pa.ChunkedArray, columns: np.ndarray, width: int):
        self.height = len(sets)
        self.sizes = np.bincount(columns, minlength=width)
        self._starts = sizes_to_offsets(self.sizes)
        self._rows = sizes_to_segment_ids(pc.list_value_length(sets).to_numpy())[
            np.argsort(columns)
        ]

    def rows(self, columns: np.ndarray) -> np.ndarray:
        """Return the row indices of the nonzero entries in `columns`, concatenated by column."""
        return self._rows[concat_ranges(self._starts[columns], self.sizes[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        """Return a dense binary matrix with one row for each of `columns`."""
        matrix = np.zeros((len(columns), self.height), np.float32)
        matrix[sizes_to_segment_ids(self.sizes[columns]), self.rows(columns)] = 1
        return matrix
