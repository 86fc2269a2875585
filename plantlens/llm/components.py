"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlens.llm.shared import store


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node with an edge; ``component`` is the smallest node reachable.

    ``edges`` holds ``a, b``.  Each round replaces the edges by stars: every node
    first links its larger neighbours to the smallest of its neighbourhood, then
    links its smaller ones to it.  The edges shrink towards one star per component,
    after a number of rounds that grows with the logarithm of the longest path.
    Minima are taken before shuffling, so a node with very many edges is no burden.
    """
    def star(links: DataFrame, larger: bool) -> DataFrame:
        """Point the larger (or smaller) neighbours of each node at the smallest node next to it."""
        if larger:
            links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        lowest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        joined = links.join(lowest, "a")
        moved = joined.where(F.col("b") > F.col("a")) if larger else joined
        pairs = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
        if not larger:
            pairs = pairs.unionByName(lowest.select("a", F.col("low").alias("b")))
        return pairs.where("a != b").distinct()

    now = store(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        now = store(star(star(now, larger=True), larger=False), "edges")
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
