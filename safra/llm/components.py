"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safra.llm.storage import saved


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (`b`) and itself to the smallest node among them."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = links.join(smallest, "a")
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("low").alias("b")) \
        .unionByName(smallest.select("a", F.col("low").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); component is its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest neighbour, then its smaller neighbours. Chains
    shorten exponentially, so that the number of rounds is logarithmic. Rows
    stay at most two per link; a hub's links are only joined and summed by key.
    """
    down = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "links")
    before = None
    while not down.isEmpty():
        state = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        raised = _to_smallest(both, larger_only=True).distinct()
        down = saved(_to_smallest(raised, larger_only=False).where("a <> b").distinct(), "links")
    return down.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionByName(down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
