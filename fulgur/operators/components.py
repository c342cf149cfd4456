"""Connected components of a graph given as an edge table.

Large-star / small-star rounds (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014): every round is two aggregations and two
joins keyed by node, and the number of rounds grows with log^2 of the node
count, not with the graph's diameter.  Each round is checkpointed to the
shared scratch folder, so lineage stays short and a lost executor only
repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(e: DataFrame) -> DataFrame:
    both = (e.select(F.col("u").alias("a"), F.col("v").alias("b"))
            .unionByName(e.select(F.col("v").alias("a"), F.col("u").alias("b"))))
    low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return (both.join(low, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("u"), F.col("m").alias("v"))
            .where(F.col("u") != F.col("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    down = e.select(F.greatest("u", "v").alias("a"), F.least("u", "v").alias("b"))
    low = down.groupBy("a").agg(F.min("b").alias("m"))
    to_low = (down.join(low, "a").select(F.col("b").alias("u"), F.col("m").alias("v"))
              .where(F.col("u") != F.col("v")))
    return to_low.unionByName(low.select(F.col("a").alias("u"), F.col("m").alias("v"))).distinct()


def _is_stars(e: DataFrame) -> bool:
    """Converged when every edge (u, v), u > v, points at a root: a node with
    no smaller neighbour.  Then each component is a star around its minimum."""
    inner = e.select(F.col("u").alias("v")).distinct()
    return e.join(inner, "v", "left_semi").isEmpty()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node`` and ``component`` (the smallest node id of its component) for
    every node that appears in ``edges``; a self-edge adds a lone node.
    Node ids must be comparable."""
    nodes = (edges.select(F.col(src).alias("node"))
             .unionByName(edges.select(F.col(dst).alias("node"))).distinct())
    e = (edges.select(F.least(src, dst).alias("u"), F.greatest(src, dst).alias("v"))
         .where(F.col("u") != F.col("v")).distinct().checkpoint())
    while True:
        e = _small_star(_large_star(e)).checkpoint()
        if _is_stars(e):
            break
    linked = e.groupBy("u").agg(F.min("v").alias("component")).withColumnRenamed("u", "node")
    return (nodes.join(linked, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
