"""Connected components of a graph given as a table of edges.

Each round points the neighbours of a node to the least of them, first the larger
ones, then the smaller ones. This shortens long chains by jumps, so the number of
rounds grows with the logarithm of the longest chain. Edges are checkpointed every
round: a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node that has an edge to another, with the least node of its component: ``node``, ``component``.

    ``edges`` has two columns of one ordered type; direction, repeats and edges from a node to itself do not matter.
    """
    first, second = (F.col(c) for c in edges.columns)
    edges = edges.where(first != second).select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    edges = edges.distinct().checkpoint()
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = None
    while (now := edges.agg(mark).first()[0]) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        down = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        moved = down.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = moved.union(least).distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
