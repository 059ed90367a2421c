"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.sources.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is linked to, directly or not) for every end of ``links`` (``a``, ``b``).

    Links are re-hung until each component is a star around its smallest node:
    in turn, every node passes its larger and its smaller neighbours on to its
    smallest one.  The steps needed grow with the logarithm of the longest
    chain.  Each step groups by node with partial minima and is written, so no
    component is ever gathered in one place.  Joins are merged rather than
    broadcast: every step would send a table through the driver.
    """
    edges = stage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "links")
    before = None
    while (now := fingerprint(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = (both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        moved = larger.join(least.hint("merge"), "a").select(
            F.when(F.col("b") != F.col("m"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("m").alias("b"))
        edges = stage(moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
