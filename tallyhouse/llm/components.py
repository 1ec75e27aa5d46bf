"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from tallyhouse.folders import ScratchFolder
from tallyhouse.operators.skew import broadcast_or_salted_join


def connected_components(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own. The number of iterations grows logarithmically with the longest
    path, and a node's neighbours are only aggregated, never collected into a list.
    """
    edges = edges.toDF("a", "b").filter("a != b")
    edges = scratch.store(
        edges.select(
            greatest("a", "b").alias("node"), least("a", "b").alias("root")
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = scratch.store(
            _small_star(scratch.store(_large_star(edges, scratch)), scratch)
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select("node", lit(True).alias("points")).union(
        edges.select("root", lit(False))
    )
    return (
        endpoints.groupBy("node")
        .agg((bool_or("points") & (count("*") > 1)).alias("inner"))
        .filter("inner")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    return scratch.store(edges.groupBy("node").agg(F.min("root").alias("smallest")))


def _large_star(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = broadcast_or_salted_join(
        edges,
        _min_neighbours(edges, scratch).withColumnRenamed("node", "root"),
        "root",
        "left",
    )
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = broadcast_or_salted_join(edges, _min_neighbours(edges, scratch), "node")
    node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("smallest").alias("root")).distinct()
