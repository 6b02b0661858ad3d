"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgate.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of `edges` (a, b) with the least node it is connected to: node, component.

    Each round first links every node's larger neighbours to its least
    neighbour, then its smaller ones, until the edges are stars around the least
    node of each component. Rounds grow with the logarithm of the longest chain.
    Every step aggregates before it shuffles, so a node may have any number of
    neighbours.
    """
    edges = saved(_directed(edges))
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if mark == before:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
                edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
            )
        before = mark
        edges = saved(_small_star(_large_star(edges)))


def _directed(edges: DataFrame) -> DataFrame:
    """Distinct edges from the smaller to the larger node."""
    return edges.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the least of the node and its neighbours."""
    least = edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("least"))
    linked = edges.join(least, edges["a"] == least["node"], "left")
    return _directed(linked.select(F.coalesce("least", "a").alias("a"), "b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link the smaller neighbours of each node, and the node, to the least of them."""
    least = edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("least"))
    linked = edges.join(least, edges["b"] == least["node"])
    others = linked.select(F.col("least").alias("a"), F.col("a").alias("b"))
    return _directed(others.unionByName(least.select(F.col("least").alias("a"), F.col("node").alias("b"))))
