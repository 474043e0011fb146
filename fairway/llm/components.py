"""Connected components of a link table, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairway.llm.common import stage


def _star(links: DataFrame) -> DataFrame:
    """Link every node of ``high`` and its lower neighbours to the lowest of them."""
    lowest = links.groupBy("high").agg(F.min("low").alias("root"))
    hung = links.join(lowest, "high").where("low != root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return hung.unionByName(lowest.withColumnRenamed("root", "low"))


def _wide_star(links: DataFrame) -> DataFrame:
    """Link the higher neighbours of every node to the lowest node around it."""
    around = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    lowest = around.groupBy("high").agg(F.min("low").alias("least")).select(
        F.col("high").alias("low"), F.least("high", "least").alias("root"))
    return links.join(lowest, "low").select("high", F.col("root").alias("low"))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``node, root`` for every node that has a link to another node.

    ``root`` is the smallest node reachable.  Null ends and loops are ignored;
    repeated links count once; an empty table gives an empty table.  Wide and
    narrow star steps alternate until the links form stars around the roots,
    which takes a logarithmic number of rounds.  A hub with many links is
    summed before the shuffle, and its join may be split by the planner.
    """
    ends = [F.col(left), F.col(right)]
    links = links.where(ends[0] != ends[1]).select(F.greatest(*ends).alias("high"), F.least(*ends).alias("low"))
    links, before = stage(links.distinct(), "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
        links, before = stage(_star(_wide_star(links)).distinct(), "links"), now
