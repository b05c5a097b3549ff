"""Connected components: which nodes of a table of links hang together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.sources.sinks import written


def _links(ends: DataFrame) -> DataFrame:
    """Different links ``node, other`` with the larger end first."""
    node, other = (F.col(c) for c in ends.columns)
    return ends.where(node != other).select(F.greatest(node, other).alias("node"), F.least(node, other).alias("other")).distinct()


def _unfinished(links: DataFrame) -> bool:
    """Whether a node still has two smaller neighbours, or both a smaller and a larger one."""
    ends = links.select("node", F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(links.select("other", F.lit(0), F.lit(1)))
    ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not ends.where("up > 1 OR (up = 1 AND down = 1)").isEmpty()


def connected_components(ends: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node, component``.

    ``ends`` has two columns of one sortable type, a link's two ends; rows with a NULL link
    nothing. Each round ties the larger neighbours of every node to its smallest one, then the
    smaller neighbours likewise, until every component is a star around its smallest node. The
    rounds grow with the logarithm of the longest chain and the links never become more. A node
    with very many links is only ever aggregated or joined, so adaptive execution can split it.
    """
    links = written(_links(ends), "component-links")
    while _unfinished(links):
        both = links.union(links.select("other", "node"))
        first = both.groupBy("node").agg(F.least("node", F.min("other")).alias("first"))
        links = written(_links(both.join(first, "node").where("other > node").select("other", "first")), "component-links")
        first = links.groupBy("node").agg(F.min("other").alias("first"))
        links = written(_links(links.join(first, "node").select("other", "first").union(first)), "component-links")
    centres = links.select("other", "other").distinct()
    return links.union(centres).toDF("node", "component")
