"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpcast.cluster import checkpoint
from pumpcast.llm.lookups import lookup_join


def connected_components(pairs: DataFrame) -> DataFrame:
    """Find the connected components of the graph with edges between ids ``a`` and ``b``.

    Returns each ``node`` with the smallest id in its component as ``root``; the roots themselves are omitted.
    Each step is an aggregation and a salted join, so a node may have any number of neighbours.
    """
    pairs = pairs.filter(F.col("a") != F.col("b"))
    edges = checkpoint(
        pairs.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    )
    while not _is_star_forest(edges):
        large_star_edges = _with_min_neighbour(edges, "low").select(
            "high", F.coalesce("lowest", "low").alias("low")
        )
        edges = checkpoint(large_star_edges.distinct())
        new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
            F.col("low")
        )
        small_star_edges = _with_min_neighbour(edges, "high").select(
            new_high.alias("high"), F.col("lowest").alias("low")
        )
        edges = checkpoint(small_star_edges.distinct())
    return edges.toDF("node", "root")


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("high").alias("key")).agg(
        F.min("low").alias("value")
    )
    return lookup_join(
        edges,
        F.col(endpoint_col),
        min_neighbours,
        "lowest",
        spread=F.struct("high", "low"),
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).count() == 0
