"""Build topic-model corpora from click logs: each key value is a document of another column's values.

Two tokenization modes are supported. By default, each click contributes its co-occurring value as a
token, which lets a topic model find keys with similar behavior. In sequence mode, a key's entire
ordered list of values is a single token, so keys are similar only if their lists are identical.
"""

import math
from collections.abc import Callable, Sequence
from itertools import permutations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    isnull,
    lit,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clickloom.functions.fields import format_token
from clickloom.operators.encoding import Dictionaries
from clickloom.operators.joins import Lookup, attach, join_on_keys
from clickloom.operators.logs import CLICK_KEY, log_order, union_rows
from clickloom.operators.ordering import (
    RANGE_ID_COLUMN,
    repartition_by_range_id,
    assign_range_ids,
    with_group_row_number,
)
from clickloom.operators.skew import (
    find_hot_keys,
    get_hot_key_threshold,
    partition_non_hot_keys,
    get_rows_per_task,
)
from clickloom.sources.storage import materialize

# `device` is excluded: one model accounts for most clicks, so it says little about other columns.
EMBEDDED_COLUMNS = ("ip", "app", "os", "channel")
PAIR_COLUMNS = ("key_column", "token_column")

Pair = tuple[str, str]


def column_pairs(columns: Sequence[str] = EMBEDDED_COLUMNS) -> list[Pair]:
    """Return all ordered (key column, token column) pairs of distinct columns."""
    return list(permutations(columns, 2))


def _pair_literals(pair: Pair) -> list[Column]:
    return [lit(column).alias(name) for name, column in zip(PAIR_COLUMNS, pair)]


def count_cooccurrences(clicks: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Count the `occurrences` of each (`key_value`, `token`) per column pair, including nulls.

    Documents stay in long format and are never collected into a single row. A pair and its reverse
    have the same counts, so they are aggregated only once.
    """
    canonical_pairs = sorted({tuple(sorted(pair)) for pair in pairs})
    pair_structs = [
        struct(
            lit(index).alias("pair"),
            col(left).cast("bigint").alias("left"),
            col(right).cast("bigint").alias("right"),
        )
        for index, (left, right) in enumerate(canonical_pairs)
    ]
    counts = (
        clicks.select(inline(array(*pair_structs)))
        .groupBy("pair", "left", "right")
        .agg(count("*").alias("occurrences"))
    )

    def build_orientations(canonical: Pair) -> Column:
        """Return the requested orderings of a canonical pair, each with a `key_is_left` flag."""
        requested = [pair for pair in pairs if set(pair) == set(canonical)]
        flags = [lit(pair == canonical).alias("key_is_left") for pair in requested]
        return array(
            *[
                struct(*_pair_literals(pair), flag)
                for pair, flag in zip(requested, flags)
            ]
        )

    orientation = inline(array(*map(build_orientations, canonical_pairs))[col("pair")])
    key_is_left = col("key_is_left")
    left = col("left")
    right = col("right")
    return counts.select("*", orientation).select(
        *PAIR_COLUMNS,
        when(key_is_left, left).otherwise(right).alias("key_value"),
        when(key_is_left, right).otherwise(left).alias("token"),
        "occurrences",
    )


def vocabulary(clicks: DataFrame, columns: Sequence[str] = EMBEDDED_COLUMNS) -> Lookup:
    """Build a lookup from (`token_column`, `token`) to `occurrences` and a dense `token_id`."""
    tokens = clicks.select(
        *[format_token(col(column)).alias(column) for column in columns]
    )
    dictionaries = Dictionaries.of(tokens, columns)
    vocab_df = dictionaries.table.select(
        col("column_name").alias("token_column"),
        col("value").alias("token"),
        col("code").alias("token_id"),
        "occurrences",
    )
    return Lookup(vocab_df, ["token_column", "token"], sum(dictionaries.sizes.values()))


def build_bags_of_words(
    clicks: DataFrame, columns: Sequence[str] = EMBEDDED_COLUMNS
) -> DataFrame:
    """Count co-occurrences for all pairs of `columns`, with tokens encoded as vocabulary IDs."""
    vocab = vocabulary(clicks, columns)
    counts = count_cooccurrences(clicks, column_pairs(columns))
    counts = counts.withColumn("token", format_token(col("token")))
    bags = attach(
        counts if vocab.is_small else materialize(counts),
        Lookup(vocab.table.drop("occurrences"), vocab.keys, vocab.size),
    )
    return bags.select(*PAIR_COLUMNS, "key_value", "token_id", "occurrences")


def _concat_sequences(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Concatenate each group's `sequence` strings, sorted by `order_by`, and sum its `tokens`."""
    sequences = sort_array(collect_list(struct(*order_by, "sequence")))["sequence"]
    return df.groupBy(*keys).agg(
        F.sum("tokens").alias("tokens"), array_join(sequences, " ").alias("sequence")
    )


def build_sequence_texts(combined_log: DataFrame, key: str, token: str) -> DataFrame:
    """Return each key's token count (`tokens`) and its tokens joined in log order (`sequence`).

    Hot keys are concatenated per range partition in parallel, and the partial results are then
    merged. The output is still one string per key, which Spark limits to 2 GB;
    `assign_sequence_tokens` compares sequences without that limit.
    """
    clicks = combined_log.select(
        key,
        *CLICK_KEY,
        lit(1).alias("tokens"),
        format_token(col(token)).alias("sequence"),
    )
    non_hot_df, hot_df = partition_non_hot_keys(clicks, [[key]])
    sequences = _concat_sequences(non_hot_df, [key], *log_order())
    if hot_df is None:
        return sequences
    partial_sequences = _concat_sequences(
        repartition_by_range_id(assign_range_ids(hot_df, key, *log_order())),
        [key, RANGE_ID_COLUMN],
        *log_order(),
    )
    return sequences.unionByName(
        _concat_sequences(partial_sequences, [key], RANGE_ID_COLUMN)
    )


def _sequence_fingerprint(token: str) -> Column:
    """Return a 128-bit sequence fingerprint: the XOR of the hashes of each (position, value)."""
    halves = [
        bit_xor(xxhash64(lit(half), "position", isnull(token), token)).alias(half)
        for half in ("high", "low")
    ]
    return struct(*halves)


def _with_range_ids(combined_log: DataFrame, num_ranges: int) -> DataFrame:
    """Add a range ID column, `_stretch`, that increases in log order, without a shuffle."""
    df = combined_log.withColumn(
        "_place", coalesce(col("id").cast("double"), lit(-math.inf))
    )
    quantiles = df.approxQuantile(
        "_place", [n / num_ranges for n in range(1, num_ranges)], 0.25 / num_ranges
    )
    splits = sorted(
        {-math.inf, *([q for q in quantiles if math.isfinite(q)] or [0.0]), math.inf}
    )
    df = Bucketizer(splits=splits, inputCol="_place", outputCol="_stretch").transform(
        df
    )
    range_id = col("_stretch").cast("int") + when(log_order()[0], num_ranges).otherwise(
        0
    )
    return df.select(*combined_log.columns, range_id.alias("_stretch"))


def _with_key_positions(
    combined_log: DataFrame,
    key: Sequence[str],
    copies: int,
    repeat: Callable[[DataFrame], DataFrame],
) -> list[DataFrame]:
    """Expand each click into `copies` rows with `repeat` and add their `position` within `key`.

    Returns a DataFrame of non-hot keys, each numbered within a single task, and a second one of hot
    keys if there are any. For hot keys, the log is shuffled once by range ID, and positions are
    offset by the key's row count in preceding ranges.
    """
    spark = combined_log.sparkSession
    row_count = combined_log.count()
    threshold = min(get_hot_key_threshold(spark, row_count), get_rows_per_task(spark))
    (hot_keys,) = find_hot_keys(
        combined_log, key, copies=copies, repeat=repeat, limit=threshold
    )

    def position_within(*partition_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*log_order())
        return row_number().over(window).cast("bigint") - 1

    non_hot_df = partition_non_hot_keys(repeat(combined_log), [key], hot_keys)[0]
    non_hot_df = non_hot_df.withColumn("position", position_within(*key))
    if not hot_keys:
        return [non_hot_df]

    num_partitions = max(
        math.ceil(row_count / get_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
        2,
    )
    ranged_df = _with_range_ids(combined_log, num_partitions)
    range_counts = (
        hot_keys.separate(repeat(ranged_df))[1].groupBy(*key, "_stretch").count()
    )
    running_count = F.sum("count").over(Window.partitionBy(*key).orderBy("_stretch"))
    offsets = range_counts.select(
        *key, "_stretch", (running_count - col("count")).alias("_earlier")
    )
    hot_df = hot_keys.separate(
        repeat(ranged_df.repartitionById(num_partitions, "_stretch"))
    )[1]
    hot_df = join_on_keys(
        hot_df.withColumn("position", position_within("_stretch", *key)),
        offsets.repartitionById(num_partitions, "_stretch").hint("shuffle_hash"),
        key,
        plain=["_stretch"],
    )
    return [
        non_hot_df,
        hot_df.withColumn("position", col("position") + col("_earlier")),
    ]


def _fingerprint_keys(combined_log: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Compute the sequence length, fingerprint and `first` click's sort key per pair and key."""
    key_columns = list(dict.fromkeys(key for key, _ in pairs))
    token_columns = list(dict.fromkeys(token for _, token in pairs))
    key = ["key_number", "key_value"]
    key_values = array(*[col(name).cast("bigint") for name in key_columns])

    def explode_keys(clicks: DataFrame) -> DataFrame:
        return clicks.select("*", posexplode_outer(key_values).alias(*key))

    # Use two numeric minimums because a single minimum over structs would prevent hash aggregation.
    first_train_id = F.min(when(col("split") == "train", col("id")))
    first_click = struct(first_train_id.isNull(), coalesce(first_train_id, F.min("id")))
    fingerprints = [
        struct(
            lit(token).alias("token_column"),
            _sequence_fingerprint(token).alias("fingerprint"),
        )
        for token in token_columns
    ]
    agg_exprs = [
        count("*").alias("sequence_length"),
        first_click.alias("first"),
        array(*fingerprints).alias("fingerprints"),
    ]
    clicks = combined_log.select(
        *CLICK_KEY, *dict.fromkeys(key_columns + token_columns)
    )
    positioned_dfs = _with_key_positions(clicks, key, len(key_columns), explode_keys)
    return (
        union_rows([df.groupBy(*key).agg(*agg_exprs) for df in positioned_dfs])
        .withColumn("key_column", lit(key_columns)[col("key_number")])
        .select(
            "key_column",
            "key_value",
            "sequence_length",
            "first",
            inline("fingerprints"),
        )
        .filter(
            struct(*PAIR_COLUMNS).isin(
                *[struct(*_pair_literals(pair)) for pair in pairs]
            )
        )
    )


def assign_sequence_tokens(combined_log: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Assign a `token_id` to each key's sequence per pair; `keys_sharing` counts the token's keys.

    Token IDs follow the order in which each token's first key appears in the log. Sequences are
    compared by length and fingerprint, both simple aggregates, so they are never materialized.
    """
    fingerprints = materialize(_fingerprint_keys(combined_log, pairs))
    sequence_keys = [*PAIR_COLUMNS, "sequence_length", "fingerprint"]
    distinct_sequences = fingerprints.groupBy(*sequence_keys).agg(
        F.min("first").alias("first"), count("*").alias("keys_sharing")
    )
    tokens = with_group_row_number(
        distinct_sequences, PAIR_COLUMNS, ["first"], "token_id"
    ).drop("first")
    return attach(
        fingerprints, Lookup(tokens, sequence_keys, fingerprints.count())
    ).select(*PAIR_COLUMNS, "key_value", "sequence_length", "token_id", "keys_sharing")


def sequence_cooccurrences(tokens: DataFrame) -> DataFrame:
    """Convert `assign_sequence_tokens` output to one-token documents in `count_cooccurrences` format."""
    occurrences = lit(1).cast("bigint").alias("occurrences")
    return tokens.select(
        *PAIR_COLUMNS, "key_value", col("token_id").alias("token"), occurrences
    )
