"""Loading the input tables of a folder with their declared schemas.

A folder holds one Parquet table per name: ``ais_reports``, ``ais_lines``,
``route_waypoints`` and ``route_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairway import schemas

SCHEMAS = {
    "ais_reports": schemas.AIS_REPORTS,
    "ais_lines": schemas.AIS_LINES,
    "route_waypoints": schemas.WAYPOINTS,
    "route_files": schemas.ROUTE_FILES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ais_reports")


def waypoints(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "route_waypoints")


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ais_lines")


def route_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "route_files")
