"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.common import cut


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row ``(node, root)`` per node that has a link; ``root`` is its component's smallest node.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to its smallest one, then its smaller neighbours and itself. Both
    are a partial minimum and a join, so a hub with millions of links is spread
    over tasks, and the number of steps grows with the logarithm of the longest
    path. Links may repeat, go either way or join a node to itself.
    """
    link = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    link, before = cut(link), None
    while True:
        state = link.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return link.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                link.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        before = state
        both = link.unionByName(link.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = cut(larger.where("u > v").distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        link = cut(smaller.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
