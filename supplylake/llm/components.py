"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylake.session import scratch_table


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hook(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the least node around it.

    With ``larger`` only the neighbours above the node move, else only those
    below it and the node itself.  Neither step splits or joins components.
    """
    sides = _both_ways(edges) if larger else edges
    least = sides.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    joined = sides.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: columns ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b`` of one orderable type; their order,
    repeats and links of a node to itself don't matter, and a link with a NULL
    end is none.  A component is named by its least node.

    Each round hooks neighbours to the least node around them, first from
    above and then from below, until every component is a star.  The number
    of rounds grows with the logarithm of the longest path, and no round holds
    the neighbours of a node in one place.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = scratch_table(ordered.distinct(), "components")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct().toDF("node", "component")
            )
        seen = state
        edges = scratch_table(_hook(_hook(edges, larger=True), larger=False), "components")
