"""Connected groups of linked points: joins and aggregations, no graph in one place."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairway.session import scratch_root


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared scratch folder and read it back, which cuts its lineage."""
    path = f"{scratch_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_groups(links: DataFrame, left: Column, right: Column) -> DataFrame:
    """Return ``node, lowest`` for every node that ``links`` joins to another.

    ``lowest`` is the smallest node reachable.  The links keep pointing at
    smaller nodes: in every round, each node and its neighbours are linked to
    the smallest of them, first the larger neighbours and then the smaller ones.
    After a few rounds, their number growing with the logarithm of the longest
    chain, every node is linked to its lowest.
    """
    ends = links.select(left.alias("a"), right.alias("b")).where("a != b")
    down = staged(ends.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(), "links")
    size = None
    while True:
        around = down.unionByName(down.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = around.groupBy("node").agg(F.min("to").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = down.join(least.withColumnRenamed("node", "to"), "to").select("node", F.col("least").alias("to"))
        larger = staged(larger.distinct(), "links")
        lowest = larger.groupBy("node").agg(F.min("to").alias("lowest"))
        smaller = larger.join(lowest, "node").where("to != lowest").select(F.col("to").alias("node"), F.col("lowest").alias("to"))
        down = staged(smaller.unionByName(lowest.withColumnRenamed("lowest", "to")).distinct(), "links")
        # equal sums of the links' hashes mean that a round changed nothing
        now = tuple(down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())
        if now == size:
            break
        size = now
    roots = down.select(F.col("to").alias("node"), F.col("to").alias("lowest")).distinct()
    return down.select("node", F.col("to").alias("lowest")).unionByName(roots)
