"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscore.llm.storage import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Links the neighbours of each node to the smallest of them.

    ``larger`` moves the neighbours above the node, otherwise those below it
    and the node itself.  The smallest neighbour is a partial aggregate and
    the join can split a node with very many neighbours.
    """
    if larger:
        edges = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = edges.groupBy("high").agg(F.least("high", F.min("low")).alias("root"))
        moved = edges.join(least, "high").where(F.col("low") > F.col("high"))
        return moved.select(F.col("low").alias("high"), F.col("root").alias("low")).distinct()
    least = edges.groupBy("high").agg(F.min("low").alias("root"))
    moved = edges.join(least, "high").where(F.col("low") != F.col("root"))
    moved = moved.select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.union(least.select("high", F.col("root").alias("low"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach.

    ``edges`` holds two columns of 64-bit node ids; self-loops and nulls are
    ignored.  Returns ``node`` and ``component`` for every node that has an
    edge and isn't itself the smallest of its component.  Stars are joined
    until no edge changes, which takes a number of steps that grows with the
    logarithm of the graph's size; every step's edges are stored.
    """
    one, other = (F.col(c) for c in edges.columns[:2])
    edges = edges.where(one != other).select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low"))
    edges = stored(edges.distinct(), "edges")
    mark = None
    while True:
        edges = stored(_star(_star(edges, True), False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        mark = now
