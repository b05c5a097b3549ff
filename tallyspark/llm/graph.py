"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import stored


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller end, without loops."""
    a, b = links.columns
    return (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
    )


def _size(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that ``links``, two columns of integers, ties to another.

    Returns one row ``node, component`` for each linked node; the component is its smallest
    node. Every round links each node's larger neighbours to the smallest one, then its
    smaller neighbours likewise, until nothing changes. The rounds grow with the logarithm
    of the longest chain, and the number of links never grows.
    """
    links = stored(_downward(links), "links")
    before, now = None, _size(links)
    while now != before:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("lowest"))
        large = both.join(stored(lowest, "lowest"), "node").where("other > node").select("other", "lowest")
        large = stored(_downward(large), "links")
        lowest = stored(large.groupBy("high").agg(F.min("low").alias("lowest")), "lowest")
        small = large.join(lowest, "high").select("low", "lowest").union(lowest)
        links = stored(_downward(small), "links")
        before, now = now, _size(links)
    ends = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return ends.union(links.select("low", "low").distinct())
