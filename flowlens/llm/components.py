"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.tables import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select("low", "least")
    return least.union(moved).toDF("high", "low").distinct()


def _state(links: DataFrame) -> tuple:
    digest = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), digest).first())


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)`` but the roots; a root is its component's smallest node.

    Nodes are of any ordered type. Links may repeat, point either way or join a
    node to itself; a node with no link to another one is not returned. Links
    stay distributed: a round is two aggregations with their joins, and the
    number of rounds grows with the logarithm of the longest chain.
    """
    links = stored(links.toDF("a", "b").where("a <> b")
                   .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    state = _state(links)
    while True:
        links = stored(_small_star(_large_star(links)))
        before, state = state, _state(links)
        if state == before:
            return links.toDF("node", "root")
