"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import stored


def _hook(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node around it.

    ``edges`` has high > low. With ``both_ways`` a node passes its minimum to
    the larger neighbours, otherwise to the smaller ones and itself. Edges stay
    one row per neighbour, so a node with very many of them is an ordinary
    skewed join key, never one large row. The minima are stored before the join,
    as adaptive execution splits skewed keys only between two plain shuffles.
    """
    links = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if both_ways:
        links = links.union(edges.select(F.col("low"), F.col("high")))
    least = stored(links.groupBy("node").agg(F.least("node", F.min("other")).alias("least")), "least-neighbours")
    if both_ways:
        out = links.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        out = (links.join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
               .union(least.select("node", "least")))
    return out.where("high > low").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b) that isn't its component's smallest.

    Nodes are longs; a component is named by its smallest node. Rounds of
    hooking neighbours to the smallest one around shrink every component to a
    star; their number grows with the logarithm of the longest chain.
    """
    edges = (edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
             .where("high > low").distinct())
    edges = stored(edges, "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = state
        edges = stored(_hook(_hook(edges, True), False), "edges")
