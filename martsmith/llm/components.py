"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.llm.tables import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(near: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (the larger or the smaller ones) to its smallest neighbour."""
    least = near.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    linked = near.join(least, "a").where(F.col("b") > F.col("a") if larger else F.lit(True))
    out = linked.select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not larger:
        out = out.unionByName(least.select("a", F.col("root").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """`(node, root)` for every node of the undirected edges `(a, b)`; the root is the smallest node.

    Alternates two steps until nothing changes: every node links its larger neighbours, then its
    smaller ones, to the smallest node it knows. Each keeps the graph connected as before and
    shrinks towards stars, in about log(nodes) rounds. Self-loops and repeated edges are harmless;
    edges with a null end are ignored.
    """
    edges = edges.select("a", "b").where("a <> b").distinct()
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        edges = stored(_to_smallest(_to_smallest(_both_ways(edges), True), False), "edges")
