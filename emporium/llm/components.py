"""Connected components of a graph whose links never leave the cluster."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.storage import stored


def _ranked(node: Column) -> Column:
    return F.struct(F.xxhash64(node).alias("rank"), node.alias("node"))


def components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (bigint columns a, b) the smallest node it can reach.

    Each pass points every node at its lowest-ranked neighbour, ranks being
    hashes, and replaces the links by links between the nodes pointed at. A
    star shrinks to a point in two passes and a chain by a constant factor, so
    the passes grow with the logarithm of the longest chain. Self-links and
    repeated links are harmless. Returns node, component.
    """
    links = stored(links.select("a", "b").where("a != b").distinct(), "links")
    passes = []
    while not links.isEmpty():
        ends = links.union(links.select(F.col("b"), F.col("a")))
        lowest = F.min(_ranked(F.col("b")))
        parents = stored(ends.groupBy(F.col("a").alias("node")).agg(lowest.alias("low")).select("node", F.least("low", _ranked(F.col("node")))["node"].alias("parent")), "parents")
        passes.append(parents)
        of_a, of_b = parents.toDF("a", "pa"), parents.toDF("b", "pb")
        moved = links.join(of_a, "a").join(of_b, "b").where("pa != pb")
        links = stored(moved.select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(), "links")
    if not passes:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))

    def follow(later: DataFrame, earlier: DataFrame) -> DataFrame:
        onward = later.toDF("parent", "root")
        return earlier.join(onward, "parent", "left").select("node", F.coalesce("root", "parent").alias("parent"))

    roots = stored(reduce(follow, reversed(passes)), "roots")
    smallest = roots.groupBy("parent").agg(F.min("node").alias("component"))
    return roots.join(stored(smallest, "smallest"), "parent").select("node", "component")
