"""Connected components of links between numbers, by rounds of large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.llm.shared import cut


def _lowest(pairs: DataFrame) -> DataFrame:
    """For each ``u`` the lowest of itself and its ``v``; kept, so that joins with it can split a hub's rows."""
    return cut(pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the lowest node reachable) for each node in ``links(a, b)``, two bigints.

    A large star ties a node's higher neighbours to its lowest one, a small star the lower
    ones and itself; the links end as one star for each component. A hub's links are never
    gathered: minima are pre-aggregated and joined back. Links of a node to itself and
    repeated links are allowed; links with a null are left out.
    """
    edges = cut(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                .where("a is not null and b is not null and u != v").distinct())
    before = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38, 0)"))).first()
        if found == before or not found[0]:
            return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
        before = found
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_lowest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = cut(large.distinct())
        lowest = _lowest(large)
        small = large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut(small.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct())
