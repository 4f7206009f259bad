"""Nearest neighbour search based on co-occurrence.

Both searches multiply matrices in fixed-size tiles, so neither an IP address that clicks every
app nor a million IP addresses with identical profiles can overload a task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from clickloom.functions.vectors import hashed_uniform
from clickloom.operators.encoding import Dictionaries
from clickloom.operators.joins import Lookup
from clickloom.operators.ordering import with_global_row_number
from clickloom.schema import SEED
from clickloom.session import get_shuffle_partitions
from clickloom.sources.storage import materialize

# Number of profile items per MinHash signature, sampled with weight count ** _SIGNATURE_POWER.
_SIGNATURE_LENGTH = 4
_SIGNATURE_POWER = 3

# Number of items per slice when multiplying a block of profiles.
_SLICE_ITEMS = 2048

# Up to this many item pairs per member and tile pair are counted without a matrix multiplication.
_SPARSE_PAIRS = 256

# Approximate number of a member's tiles per task on each side of the self-join.
_TILES_PER_TASK = 8


def _best(
    pairs: DataFrame,
    key_column: str,
    score_column: str,
    neighbor_column: str,
    top_k: int,
) -> DataFrame:
    """Return the `top_k` rows per key. Spark also applies this limit before the shuffle."""
    rank = row_number().over(
        Window.partitionBy(key_column).orderBy(desc(score_column), neighbor_column)
    )
    return pairs.withColumn("neighbor_rank", rank).filter(col("neighbor_rank") <= top_k)


def _indicator_matrix(offsets: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(offsets), width), np.float32)
    matrix[offsets.value_parent_indices().to_numpy(), offsets.flatten().to_numpy()] = 1
    return matrix


def _pair_counts(left: pa.ListArray, right: pa.ListArray, tile: int) -> np.ndarray:
    """Return the co-occurrence matrix of two row-aligned arrays of offset lists."""
    is_sparse = (
        left.value_lengths().to_numpy() * right.value_lengths().to_numpy()
        <= _SPARSE_PAIRS
    )
    left_lists = left.filter(is_sparse)
    right_lists = right.filter(is_sparse).take(left_lists.value_parent_indices())
    left_offsets = (
        left_lists.flatten().take(right_lists.value_parent_indices()).to_numpy()
    )
    counts = np.bincount(
        left_offsets * tile + right_lists.flatten().to_numpy(), minlength=tile * tile
    )
    counts = counts.reshape(tile, tile)
    if not is_sparse.all():
        left_matrix, right_matrix = (
            _indicator_matrix(side.filter(~is_sparse), tile) for side in (left, right)
        )
        counts += (left_matrix.T @ right_matrix).astype(np.int64)
    return counts


def build_tile_pairs(memberships: DataFrame, num_items: int, tile: int) -> DataFrame:
    """Build each member's tile pairs (`base` <= `other_base`) from `member` and `item_code` rows.

    Members with many tiles are salted across a grid of tasks that grows with their tile count.
    """
    offset = col("item_code") % tile
    tiles = memberships.groupBy(
        "member", (col("item_code") - offset).alias("base")
    ).agg(collect_list(offset).alias("offsets"))
    right_aliases = {"base": "other_base", "offsets": "other_offsets"}
    if num_items <= tile:
        return tiles.withColumns({new: col(old) for old, new in right_aliases.items()})

    grid_size = ceil(count("*").over(Window.partitionBy("member")) / _TILES_PER_TASK)
    tiles = tiles.withColumn(
        "side", least(grid_size, lit(get_shuffle_partitions(tiles.sparkSession)))
    )
    salt = pmod(xxhash64("base"), "side")
    all_salts = sequence(lit(0), col("side") - 1)
    left = (
        tiles.withColumn("row", salt)
        .withColumn("column", explode(all_salts))
        .drop("side")
    )
    right = (
        tiles.withColumn("row", explode(all_salts))
        .withColumn("column", salt)
        .drop("side")
    )
    # Repartition explicitly, or Spark would reuse the existing partitioning by member.
    join_keys = ["member", "row", "column"]
    paired = left.repartition(*join_keys).join(
        right.withColumnsRenamed(right_aliases).repartition(*join_keys), join_keys
    )
    return paired.filter(col("base") <= col("other_base")).drop("row", "column")


def _count_shared_members(
    memberships: DataFrame, num_items: int, tile: int
) -> DataFrame:
    """Count the `shared` members of each overlapping item pair, with `code` < `other_code`."""

    def count_tile_pair(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = sum(
            _pair_counts(batch["offsets"], batch["other_offsets"], tile)
            for batch in batches
        )
        base, other_base = key[0].as_py(), key[1].as_py()
        rows, columns = np.nonzero(np.triu(counts, 1) if base == other_base else counts)
        codes = {"code": base + rows, "other_code": other_base + columns}
        yield pa.record_batch({**codes, "shared": counts[rows, columns]})

    salt = pmod(
        xxhash64("member"), 2 * get_shuffle_partitions(memberships.sparkSession)
    )
    return (
        build_tile_pairs(memberships, num_items, tile)
        .withColumn("part", salt)
        .drop("member")
        .groupBy("base", "other_base", "part")
        .applyInArrow(count_tile_pair, "code bigint, other_code bigint, shared bigint")
        .groupBy("code", "other_code")
        .agg(F.sum("shared").alias("shared"))
    )


def similar_by_audience(
    clicks: DataFrame,
    item_column: str,
    member_column: str,
    top_k: int = 5,
    tile: int = 512,
) -> DataFrame:
    """Find each item's `top_k` neighbours by exact Jaccard similarity of their member sets.

    Returns the item, `neighbor_rank`, `other_<item>`, `shared_<member>s` and `jaccard`.
    """
    pairs = clicks.select(
        col(item_column).alias("item"), col(member_column).alias("member")
    )
    memberships = materialize(pairs.dropna().distinct())
    item_dictionary = Dictionaries.of(memberships, ["item"])
    num_items = item_dictionary.sizes["item"]
    audience_sizes = item_dictionary.table.select("code", "value", "occurrences")
    if Lookup(audience_sizes, ["code"], num_items).is_small:
        audience_sizes = broadcast(audience_sizes)

    shared_count = col("shared")
    neighbor_column = f"other_{item_column}"
    symmetric_pairs = [
        struct(col(source).alias(item_column), col(target).alias(neighbor_column))
        for source, target in (("value", "other_value"), ("other_value", "value"))
    ]
    scored = (
        _count_shared_members(item_dictionary.encode(memberships), num_items, tile)
        .join(audience_sizes.toDF("code", "value", "size"), "code")
        .join(
            audience_sizes.toDF("other_code", "other_value", "other_size"), "other_code"
        )
        .withColumn(
            "jaccard", shared_count / (col("size") + col("other_size") - shared_count)
        )
        .select(inline(array(*symmetric_pairs)), shared_count, "jaccard")
    )
    return _best(scored, item_column, "jaccard", neighbor_column, top_k).select(
        item_column,
        "neighbor_rank",
        neighbor_column,
        shared_count.alias(f"shared_{member_column}s"),
        "jaccard",
    )


def _weighted_minhash(profile: Column, ordering: Column, seed: int) -> Column:
    """Compute a weighted MinHash signature. Similar profiles tend to share a signature prefix."""

    def hash_entry(entry: Column) -> Column:
        weight = F.pow(entry["clicks"], _SIGNATURE_POWER)
        weighted_hash = (
            -log(hashed_uniform(lit(seed), ordering, entry["item"])) / weight
        )
        return struct(weighted_hash, entry["item"].alias("item"))

    return F.slice(sort_array(transform(profile, hash_entry)), 1, _SIGNATURE_LENGTH)[
        "item"
    ]


def _pairwise_cosine_similarities(profiles: pa.ListArray) -> np.ndarray:
    """Compute cosine similarities between different profiles, slicing by item to bound memory."""
    entries = profiles.flatten()
    rows = profiles.value_parent_indices().to_numpy()
    clicks = entries.field("clicks").to_numpy().astype(float)
    squared_norms = np.bincount(rows, clicks**2)

    # An item that appears in a single profile contributes only to that profile's norm.
    item_codes = entries.field("item").dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(item_codes) > 1
    shared_indices = np.flatnonzero(is_shared[item_codes])
    slice_ids, columns = np.divmod(
        np.cumsum(is_shared)[item_codes[shared_indices]] - 1, _SLICE_ITEMS
    )
    dot_products = np.zeros((len(profiles), len(profiles)))
    for slice_id in np.unique(slice_ids):
        in_slice = slice_ids == slice_id
        matrix = np.zeros((len(profiles), columns[in_slice].max() + 1))
        matrix[rows[shared_indices[in_slice]], columns[in_slice]] = clicks[
            shared_indices[in_slice]
        ]
        dot_products += matrix @ matrix.T
    return dot_products / np.sqrt(np.outer(squared_norms, squared_norms))


def _find_neighbors_in_block(block: pa.Table, top_k: int) -> pa.Table:
    """Find each profile's `top_k` nearest neighbours within a block."""
    # Input order is not guaranteed, so sort to break ties deterministically.
    block = block.sort_by("key")
    keys = block["key"].to_numpy()
    similarities = _pairwise_cosine_similarities(block["profile"].combine_chunks())
    np.fill_diagonal(similarities, 0)
    nearest = np.argsort(-similarities, axis=1, kind="stable")[:, :top_k]
    rows, ranks = np.nonzero(np.take_along_axis(similarities, nearest, axis=1))
    neighbors = nearest[rows, ranks]
    return pa.table(
        {
            "key": keys[rows],
            "other": keys[neighbors],
            "cosine": similarities[rows, neighbors],
        }
    )


def similar_by_profile(
    clicks: DataFrame,
    key_column: str,
    item_column: str,
    top_k: int = 5,
    *,
    orderings: int = 8,
    block_size: int = 512,
    seed: int = SEED,
) -> DataFrame:
    """Find each key's approximate `top_k` neighbours by cosine similarity of clicks per item.

    Keys are sorted `orderings` times by a MinHash signature that tends to cluster similar profiles,
    then compared within blocks of `block_size`. Cost is linear in the number of keys; more
    orderings or larger blocks improve recall. Profiles are sparse and never truncated, and the
    reported similarities are exact.
    """
    pairs = clicks.select(
        col(key_column).cast("bigint").alias("key"), col(item_column).alias("item")
    )
    ordering = col("ordering")
    hashed_profiles = (
        pairs.dropna()
        .groupBy("key", "item")
        .agg(count("*").alias("clicks"))
        .repartition(get_shuffle_partitions(clicks.sparkSession), "key")
        .groupBy("key")
        .agg(collect_list(struct("item", "clicks")).alias("profile"))
        .withColumn("ordering", explode(lit(list(range(orderings)))))
        .withColumn("signature", _weighted_minhash(col("profile"), ordering, seed))
    )
    sort_keys = [ordering, "signature", xxhash64(ordering, "key")]
    candidates = (
        with_global_row_number(hashed_profiles, sort_keys, "place")
        .select(
            "key", "profile", ordering, floor(col("place") / block_size).alias("block")
        )
        .groupBy("ordering", "block")
        .applyInArrow(
            lambda block: _find_neighbors_in_block(block, top_k),
            "key bigint, other bigint, cosine double",
        )
        .groupBy("key", "other")
        .agg(F.max("cosine").alias("cosine"))
    )
    return _best(candidates, "key", "cosine", "other", top_k).select(
        col("key").alias(key_column),
        col("other").alias(f"other_{key_column}"),
        "neighbor_rank",
        "cosine",
    )
