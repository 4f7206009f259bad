"""Connected components, computed over an edge DataFrame or locally within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from clickloom.operators.joins import attach, materialize_lookup
from clickloom.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`node`, `other`), label each `node` with its `component`'s smallest node.

    The smallest node of each component is omitted from the output. Large-star and small-star steps
    alternate until the graph is a star forest (Kiveris et al., 2014), which takes a logarithmic
    number of steps even for a chain. Each step is an aggregation and a join, so adjacency lists are
    never collected.
    """
    edges = _canonicalize_edges(edges.select("node", "other"))
    while not _is_star_forest(edges):
        edges = _canonicalize_edges(
            _with_min_neighbour(edges, "other", edges).select("node", "lowest")
        )
        if _is_star_forest(edges):
            break
        edges_with_min = _with_min_neighbour(edges, "node", edges)
        edges = _canonicalize_edges(
            edges_with_min.select(explode(array("node", "other")), "lowest")
        )
    return edges.withColumnRenamed("other", "component")


def _canonicalize_edges(pairs: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger to its smaller node, and deduplicate."""
    pairs = pairs.toDF("a", "b").filter(col("a") != col("b"))
    edges = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("other")
    )
    return materialize(edges.distinct())


def _with_min_neighbour(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a `lowest` column with the minimum of the node in `node_col` and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("_end")).agg(
        F.min("other").alias("lowest")
    )
    joined_df = attach(
        df,
        materialize_lookup(
            min_neighbours.withColumnRenamed("_end", node_col), [node_col]
        ),
    )
    return joined_df.withColumn("lowest", coalesce("lowest", node_col))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("node", "other")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return degrees.filter((col("side") == 0) & (col("links") > 1)).count() == 0


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given edges between `src` and `dst`."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots
