"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.common import discard, staged


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of each node to its smallest neighbour: the larger ones, or the node and the smaller ones."""
    turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = edges.unionByName(turned) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = near.join(least, "a")
    if larger:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(least.select("a", F.col("low").alias("b")))
    return moved.filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node that an edge (a, b) touches; component is the smallest id reachable.

    Alternates two joins that pull each neighbourhood towards its smallest node, until all edges
    point at component minima. Each round is staged, so a lost executor costs one round, and the
    rounds grow with the logarithm of the longest chain. Edges with a null end are ignored."""
    edges = staged(edges.select("a", "b").filter("a != b").distinct(), "edges")
    before = None
    while True:
        mark = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if mark == before or not mark[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = mark
        closer = staged(_stars(_stars(edges, larger=True), larger=False), "edges")
        discard(edges)
        edges = closer
