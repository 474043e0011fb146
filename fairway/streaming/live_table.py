"""A table that a stream keeps up to date and that readers may query at any time.

The table is cut into parts, such as the hours of a feed.  A batch rewrites only
the parts that it touches, as a new version of them; readers take the newest
version of each part.  A version counts once it is complete, and a batch that is
repeated after a failure replaces its own version, so nothing is lost or doubled
and the table stays as large as its rows, however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_PLACE = [StructField("version", LongType()), StructField("part", LongType())]


def complete_folders(spark: SparkSession, path: str, column: str) -> list[int]:
    """Values of the folders ``<column>=<number>`` below ``path`` whose writing has ended."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{column}=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(int(f.getPath().getParent().getName().removeprefix(f"{column}=")) for f in found)


class LiveTable:
    """Rows of ``schema`` below ``path``; ``part`` is a number made from a row's columns."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, part: F.Column):
        self.spark, self.path, self.schema, self.part = spark, path.rstrip("/"), schema, part
        self._written: dict[int, list[int]] = {}

    def _folder(self, path: str):
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration()), folder

    def read(self, before: int | None = None) -> DataFrame:
        """All current rows, or those that were current before a version."""
        return self._current(before).select(*self.schema.names)

    def _current(self, before: int | None) -> DataFrame:
        versions = [v for v in complete_folders(self.spark, self.path, "version") if before is None or v < before]
        full = StructType(self.schema.fields + _PLACE)
        if not versions:
            return self.spark.createDataFrame([], full)
        rows = self.spark.read.schema(full).option("basePath", self.path).parquet(*(f"{self.path}/version={v}" for v in versions))
        newest = rows.groupBy("part").agg(F.max("version").alias("version"))
        return rows.join(F.broadcast(newest), ["part", "version"])  # one row a part

    def merge(self, rows: DataFrame, version: int, resolve: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Store ``resolve(current rows, rows)`` for all parts that ``rows`` touches.

        ``version`` is the number of the stream's batch.  ``rows`` is read twice.
        """
        touched = [r["part"] for r in rows.select(self.part.cast("long").alias("part")).distinct().collect()]
        if not touched:
            return
        current = self._current(version).where(F.col("part").isin(touched)).select(*self.schema.names)
        merged = resolve(current, rows.select(*self.schema.names)).withColumn("part", self.part.cast("long"))
        merged.repartition("part").write.mode("overwrite").partitionBy("part").parquet(f"{self.path}/version={version}")
        self._drop_replaced(touched, version)

    def _drop_replaced(self, touched: list[int], version: int) -> None:
        """Remove what this run wrote and has since replaced twice; readers may still use the version before the last."""
        for part in touched:
            versions = self._written.setdefault(part, [])
            if version not in versions:
                versions.append(version)
            while len(versions) > 2:
                files, folder = self._folder(f"{self.path}/version={versions.pop(0)}/part={part}")
                files.delete(folder, True)


def replace_groups(keys: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """New rows replace all current ones of the same ``keys``."""
    def resolve(current: DataFrame, new: DataFrame) -> DataFrame:
        return current.join(new.select(*keys).distinct(), keys, "left_anti").unionByName(new)
    return resolve


def greatest(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The row of greatest ``order`` for each ``key``."""
    return rows.groupBy(key).agg(F.max_by(F.struct(*rows.columns), F.struct(*order)).alias("_r")).select("_r.*")
