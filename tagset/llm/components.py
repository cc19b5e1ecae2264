"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagset.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of the edges ``a``, ``b``.

    Each round lets every node point to one neighbour, follows the pointers twice and
    merges the nodes that meet. The neighbour is the least by a hash that changes with
    the round, so that long chains shrink by a fixed share as well. All nodes of a
    component get the same value, which is one of them. Null ends are ignored; without
    edges the result is empty.
    """
    a, b = F.col("a"), F.col("b")
    apart = (a != b) & a.isNotNull() & b.isNotNull()
    labels = None
    turn = 0
    edges = stored(edges.where(apart).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct(), "edges")
    while labels is None or not edges.isEmpty():
        turn += 1
        order = lambda node: F.struct(F.xxhash64(node, F.lit(turn)).alias("rank"), node.alias("node"))
        ends = edges.select(a.alias("node"), b.alias("other")).union(edges.select(b, a))
        nearest = ends.groupBy("node").agg(F.min(order(F.col("other"))).alias("near"))
        points = stored(
            nearest.select("node", F.least("near", order(F.col("node"))).node.alias("target")),
            "pointers",
        )
        onward = points.select(F.col("node").alias("target"), F.col("target").alias("next"))
        merged = stored(
            points.join(onward, "target").select("node", F.col("next").alias("merged")), "merged"
        )
        into = lambda end: merged.select(F.col("node").alias(end), F.col("merged").alias(f"{end}_merged"))
        edges = stored(
            edges.join(into("a"), "a")
            .join(into("b"), "b")
            .select(F.col("a_merged").alias("a"), F.col("b_merged").alias("b"))
            .where(apart)
            .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
            .distinct(),
            "edges",
        )
        if labels is None:
            labels = merged.select("node", F.col("merged").alias("component"))
        else:
            step = merged.select(F.col("node").alias("component"), "merged")
            labels = labels.join(step, "component", "left").select(
                "node", F.coalesce("merged", "component").alias("component")
            )
    return stored(labels, "components")
