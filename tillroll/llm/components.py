"""Connected components of a graph of links, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import written


def _lowest(pairs: DataFrame) -> DataFrame:
    """(a, low): the smallest of each node and its neighbours. Written, so that the join with it
    can split a node with very many links."""
    return written(pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low")), "lowest-neighbours")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for all nodes of ``links`` (a, b); component is its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, below the smallest
    node that it knows, until all links point to the smallest node of their component. The
    number of rounds grows with the logarithm of the longest path.
    """
    edges = written(links.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.selectExpr("b a", "a b"))
        hung = both.join(_lowest(both), "a").where("b > a").selectExpr("b a", "low b")
        edges = written(hung.distinct(), "links")
        low = _lowest(edges)
        hung = edges.join(low, "a").where("b <> low").selectExpr("b a", "low b").unionByName(low.selectExpr("a", "low b"))
        edges = written(hung.distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.selectExpr("a node", "b component").unionByName(edges.selectExpr("b node", "b component").distinct())
