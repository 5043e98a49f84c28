"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _least(edges: DataFrame) -> DataFrame:
    """Each left node's smallest neighbour, itself included."""
    return edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def components(edges: DataFrame) -> DataFrame:
    """node and component: the smallest node that edges (a, b) connect it with.

    Each round links every node's larger neighbours to its smallest one, then its
    smaller neighbours likewise, until nothing changes: some log(n) rounds. A node's
    neighbours never gather in one task: minima combine before the shuffle, and the
    join with a hub's edges is an ordinary one that Spark can split. Rounds are
    checkpointed, so a lost executor costs one round at most. Nulls and loops are
    ignored; a node without other edges is not returned.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = both.where("b > a").join(_least(both), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        least = _least(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least).where("a != b").distinct()
        edges = small.checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        state = now
