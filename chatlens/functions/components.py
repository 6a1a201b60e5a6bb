"""Connected components of a graph that no single task can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest vertex around it."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.least("high", F.min("low")).alias("root"))
    return both.join(smallest, "high").where("low > high").select(F.col("low").alias("high"), F.col("root").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("root"))
    others = edges.join(smallest, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return others.unionByName(smallest.select("high", F.col("root").alias("low"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex, component`` for every vertex of ``edges(a, b)``; a component is
    named by its smallest vertex.

    Alternates large-star and small-star steps until every vertex hangs on its
    component's smallest one.  A chain of n vertices takes about log n rounds,
    no step gathers a vertex's neighbours in one place, and each round is
    written to the shared folder.  Edges with a null end or from a vertex to
    itself are ignored.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    edges, before = stored(edges, "components"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        edges = stored(_small_star(_large_star(edges)), "components")
    roots = edges.select(F.col("low").alias("vertex")).distinct()
    return edges.select(F.col("high").alias("vertex"), F.col("low").alias("component")).unionByName(
        roots.select("vertex", F.col("vertex").alias("component"))
    )
