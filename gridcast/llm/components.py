"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm import texts


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of `links`, whose columns are `a` and `b`.

    A component is named by its smallest node. Every round hangs each node's neighbours on the
    smallest one, first those above the node and then those below, until every component is a star
    (a logarithmic number of rounds). Rounds are grouped minima and joins over stored tables. Repeated
    links, links in both directions and links of a node to itself are fine; rows with a null are left out.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a is not null and b is not null")
    links = texts.stored(links.distinct())
    alone = links.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    stars = links.where("a > b")
    state = None
    while True:
        both = stars.union(stars.select(F.col("b"), F.col("a"))).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        above = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = above.groupBy("a").agg(F.min("b").alias("least"))
        below = above.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = texts.stored(below.union(least.select("a", F.col("least").alias("b"))).distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    centres = stars.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres).union(alone).groupBy("node").agg(F.min("component").alias("component"))
