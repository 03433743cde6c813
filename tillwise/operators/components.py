"""Groups of things that are joined through any number of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fixed


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Columns (node, root) for each node of ``links`` (columns a, b): the smallest it reaches.

    Every round ties each node's neighbours, and the node, to the smallest of
    them. That keeps groups whole and doubles the reach or more, so a chain of a
    million nodes takes some twenty rounds. A node with very many neighbours
    is one row on one side of the join, whose other side adaptive execution splits.
    """
    now = fixed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .where("a > b").distinct())
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = fixed(both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low")))
        after = fixed(both.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .unionByName(lowest.select("a", F.col("low").alias("b")))
                      .where("a > b").distinct())
        # Links that a round leaves as they are tie every node to the root of its group.
        if after.count() == now.count() and after.exceptAll(now).isEmpty():
            break
        now = after
    roots = now.select(F.col("b").alias("node")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root")))
