"""Connected components of graphs that may be larger than any one machine.

Links are replaced, round by round, by links to smaller neighbours: first every node's
larger neighbours are linked to its smallest one, then its smaller neighbours are.  The
reach of a label doubles, so long chains settle in few rounds, and when nothing changes
every node links straight to the smallest node of its component.  Each round is written
to the shared folder, so a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstage.session import stored


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def link_components(links: DataFrame) -> DataFrame:
    """``links(a bigint, b bigint)`` to ``(node, component)`` for every node that has a link
    to another one; ``component`` is the smallest node reachable through links."""
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .distinct(), "links")
    before = _fingerprint(links)
    while before[0]:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = (both.where("other > node").join(smallest, "node")
                  .select(F.col("other").alias("high"), "low").distinct())
        lowest = larger.groupBy("high").agg(F.min("low").alias("lowest"))
        links = stored(larger.join(lowest, "high").where("low > lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
                       .union(lowest.select("high", "lowest")).distinct(), "links")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return (links.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(links.select("low", "low").distinct()))


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``edges(node bigint, key string)`` and ``nodes(node bigint)`` to ``(node, component)``
    where ``component`` is the smallest node linked to it through any chain of shared keys."""
    edges = edges.select("node", "key").distinct()
    smallest = edges.groupBy("key").agg(F.min("node").alias("smallest"))
    linked = link_components(edges.join(smallest, "key").select(F.col("node").alias("a"), F.col("smallest").alias("b")))
    return (nodes.select("node").distinct().join(linked, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
