"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fixed
from .joins import attach


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node, to the smallest of them."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = fixed(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"),
                                      F.count(F.lit(1)).alias("n")))
    near = attach(both, low, "a", "n").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return (near.unionByName(low.select("a", F.col("low").alias("b")))
            .where("a > b").distinct())


def components(links: DataFrame) -> DataFrame:
    """Return (node, component_id) for every node of ``links`` (columns a, b).

    The component is the smallest node that links reach. Each round moves all
    neighbours of a node to the smallest one, which keeps components whole
    and roughly squares the reach, so the rounds grow with the logarithm of
    the longest path. It ends when every link points at a node that has no
    smaller neighbour. Links with a null end and links of a node to itself
    are ignored; without links the result is empty.
    """
    now = fixed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .where("a > b and a is not null and b is not null").distinct())
    while not _is_stars(now):
        now = fixed(_to_smallest(now))
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component_id")).unionByName(roots)


def _is_stars(links: DataFrame) -> bool:
    """Whether each node has one smaller neighbour, which itself has none."""
    tops = links.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
    if tops.where("n > 1").limit(1).count():
        return False
    ends = links.select(F.col("b").alias("a")).distinct()
    return not ends.join(links.select("a"), "a", "left_semi").limit(1).count()
