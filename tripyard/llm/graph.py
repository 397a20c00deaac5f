"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.scratch import saved


def _rewired(edges: DataFrame, upward: bool) -> DataFrame:
    """One star step: neighbours of a node are linked to the smallest node next to it.

    ``edges`` runs from a larger ``node`` to a smaller ``to``.  The upward
    step moves each node's larger neighbours, the other its smaller ones.
    Both sides of the join grow with the graph, so neither is broadcast.
    """
    if upward:
        both = edges.union(edges.select(F.col("to"), F.col("node")))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        moved = edges.select(F.col("to").alias("node"), F.col("node").alias("other"))
    else:
        least = edges.groupBy("node").agg(F.min("to").alias("least"))
        moved = edges.select("node", F.col("to").alias("other"))
    out = moved.join(least.hint("merge"), "node").select(F.col("other").alias("node"), F.col("least").alias("to"))
    if not upward:
        out = out.union(least.select("node", "least"))
    return out.where("node <> to").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one edge at most and none leads to a node that leads on."""
    ends = edges.select("node", F.lit(1).alias("out")).union(edges.select("to", F.lit(0)))
    ends = ends.groupBy("node").agg(F.sum("out").alias("out"), F.min("out").alias("least"))
    return ends.where("out > 1 or (out > 0 and least = 0)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``edges`` (columns ``a`` and ``b``, both long).

    A component is named by its smallest node.  Large-star and small-star
    steps alternate until every node points straight at its component's
    name.  The number of steps grows with the logarithm of the longest path,
    and edges never outnumber those of the input.  Edges with a null end are
    ignored.
    """
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
    now = saved(now.distinct(), "links")
    while not _settled(now):
        now = saved(_rewired(_rewired(now, True), False), "links")
    names = now.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return now.select("node", F.col("to").alias("component")).union(names)
