"""Column helpers and staging shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.session import scratch_root

#: Runs of ASCII white space: space and the control characters tab to carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: A side of at most this many narrow rows (ids, numbers, short phrases) may be broadcast.
BROADCAST_ROWS = 200_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used.

    Inside a higher-order function a plain column expression would be worked
    out again for every element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def split_words(text: Column) -> Column:
    """The words between ASCII white space, unchanged; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    This cuts the lineage at files that outlive any executor, and gives the
    planner the real size for its choice of joins.
    """
    spark = df.sparkSession
    path = f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a staged table for broadcast if it has few rows; else leave it to be shuffled."""
    return F.broadcast(df) if df.count() <= limit else df


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on ``doc_id`` and ``text_key``, where a null id equals a null id."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_key"] == right["text_key"])
