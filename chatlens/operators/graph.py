"""Graph jobs over the author-to-owner interaction graph.

An edge links the author of a user-role message to the owner of the
conversation it was written in, when they differ.  Both algorithms iterate
DataFrame joins and aggregates and write what they have to the session's
checkpoint folder, so a lost executor costs at most a few rounds.  Hub accounts
(owners of the busiest threads) are reduced by partial aggregation before a
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.canonical import norm_role
from chatlens.functions.components import connected_components
from chatlens.session import stored
from chatlens.sources.telemetry import Telemetry

DAMPING = 0.85
ROUNDS_AT_ONCE = 8  # run as one query, which shuffles the edges once


def interaction_edges(t: Telemetry) -> DataFrame:
    """Distinct directed (src author, dst owner) pairs of cross-user messages."""
    m = t.canonical_message().where((norm_role() == "user") & F.col("author_user_id").isNotNull())
    pairs = m.groupBy("conversation_id", "author_user_id").agg(F.count(F.lit(1)).alias("_n"))
    conv = t.canonical_conversation().select(F.col("id").alias("conversation_id"), "user_id")
    return (
        pairs.join(conv, "conversation_id")
        .where(F.col("author_user_id") != F.col("user_id"))
        .select(F.col("author_user_id").alias("src"), F.col("user_id").alias("dst"))
        .distinct()
    )


def user_interaction_components(t: Telemetry) -> DataFrame:
    """Connected components of the undirected interaction graph: each vertex
    with the smallest id of its component and the component's size."""
    labels = connected_components(interaction_edges(t).select(F.col("src").alias("a"), F.col("dst").alias("b")))
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select(F.col("vertex").alias("user_id"), "component", "size")


def _passed_on(state: DataFrame, steps: DataFrame) -> DataFrame:
    """One round: every account hands its newest part on, and adds it to its total."""
    return (
        state.join(steps, F.col("id") == F.col("src"))
        .groupBy(F.col("dst").alias("id"))
        .agg(
            F.sum(F.when(F.col("stays"), F.col("start"))).alias("start"),
            F.sum(F.when(F.col("stays"), F.col("total") + F.col("newest")).otherwise(0.0)).alias("total"),
            F.sum(F.when(F.col("stays"), 0.0).otherwise(F.col("share") * F.col("newest"))).alias("newest"),
        )
    )


def user_interaction_rank(t: Telemetry, relative_error: float = 5e-7) -> DataFrame:
    """PageRank (damping 0.85) of the directed interaction graph, with the
    rank of vertices without out-edges spread evenly over all vertices.

    Every vertex gets the same amount from the damping and from vertices
    without out-edges.  In units of it the ranks are x = 1 + M x, where M(v, u)
    is 0.85 / outdegree(u) for an edge u -> v; scaled to a sum of 1, x is the
    PageRank vector.  Only relays, which have edges in and out, depend on each
    other.  With b for what they get from all others, theirs is the sum of
    b, M b, M M b and so on; one pass over all edges then gives every vertex's.

    No term is negative.  Where the newest one is at most e * b, all later ones
    add up to at most e times the whole sum, so the rounds end once e is below
    ``relative_error``.  The terms' sum shrinks by 0.85 or more each round."""
    edges = stored(interaction_edges(t), "edges")
    ends = edges.select(F.col("src").alias("id"), F.lit(1).alias("out")).unionByName(edges.select(F.col("dst").alias("id"), F.lit(0).alias("out")))
    vertices = ends.groupBy("id").agg(F.sum("out").alias("outdegree"), F.min("out").alias("least"))
    vertices = stored(vertices.select("id", "outdegree", F.expr("outdegree > 0 and least = 0").alias("relay")), "vertices")
    source = vertices.where("outdegree > 0").select(F.col("id").alias("src"), (DAMPING / F.col("outdegree")).alias("share"), F.col("relay").alias("from_relay"))
    edges = stored(edges.join(source, "src"), "shares")

    relays = vertices.where("relay").select("id")
    given = edges.where("not from_relay").groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("given"))
    start = relays.join(given, "id", "left").select("id", (1.0 + F.coalesce("given", F.lit(0.0))).alias("start"))
    state = stored(start.select("id", "start", F.lit(0.0).alias("total"), F.col("start").alias("newest")), "ranks")
    between = edges.where("from_relay").join(relays.withColumnRenamed("id", "dst"), "dst", "left_semi")
    stay = relays.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("share"), F.lit(True).alias("stays"))
    steps = stored(between.select("src", "dst", "share", F.lit(False).alias("stays")).unionByName(stay), "steps")
    while (state.agg(F.max(F.col("newest") / F.col("start"))).first()[0] or 0.0) > relative_error:
        for _ in range(ROUNDS_AT_ONCE):
            state = _passed_on(state, steps)
        state = stored(state, "ranks")

    whole = state.select(F.col("id").alias("src"), (F.col("total") + F.col("newest")).alias("whole"))
    received = edges.join(whole, "src", "left").select(F.col("dst").alias("id"), (F.col("share") * F.coalesce("whole", F.lit(1.0))).alias("part"))
    ranks = received.unionByName(vertices.select("id", F.lit(1.0).alias("part"))).groupBy("id").agg(F.sum("part").alias("rank"))
    ranks = stored(ranks, "ranks")
    everything = ranks.agg(F.sum("rank")).first()[0] or 1.0
    return ranks.select(F.col("id").alias("user_id"), (F.col("rank") / everything).alias("rank"))
