"""Connected components of a link table, by rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.common import store


def _to_least(links: DataFrame) -> DataFrame:
    """Each node ``a`` with the least of itself and its linked ``b``."""
    return links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least reachable node) for every node of the links ``a``, ``b``.

    Each round links the greater neighbours of a node to its least one, then
    does the same with the lesser neighbours, until every component is a star
    around its least node.  Long chains shrink by a factor per round.  Links
    with a null end or between a node and itself are ignored.
    """
    now = store(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct()
            )
        before = state
        both = now.union(now.select("b", "a"))
        large = both.where("b > a").join(_to_least(both), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        least = _to_least(large)
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        now = store(small.union(least.select("a", "least")).distinct(), "links")
