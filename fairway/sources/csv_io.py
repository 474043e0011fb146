"""Delimited-text sources and sinks, always with declared schemas.

* AIS archives: ``;``-separated files with a header line, one folder or file.
* Waypoint exports: ``route_name,waypoint_id,latitude,longitude`` with a
  header, replacing an earlier export.
* Replica exports: ``cell,latitude,longitude,route_name,waypoint_id`` part
  files, each with its header, never written over an existing folder.
* Match results: ``mmsi,cell,route_name,votes`` with a header, replacing an
  earlier result.

Text is UTF-8; a null is an empty field, and an empty string is written quoted
so the two stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairway import schemas

AIS_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def read_ais_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Typed position reports from a file or folder of AIS text with headers.

    Every file's header line is skipped; an empty field reads as null.
    """
    return (spark.read.schema(schemas.AIS_REPORTS)
            .option("header", True).option("sep", sep)
            .option("timestampFormat", AIS_TIME_FORMAT)
            .option("mode", "PERMISSIVE").option("encoding", "UTF-8")
            .csv(path))


def read_reports(spark: SparkSession, path: str, fmt: str = "parquet", sep: str = ";") -> DataFrame:
    """Position reports from Parquet or AIS text, with the declared schema."""
    if fmt == "parquet":
        return spark.read.schema(schemas.AIS_REPORTS).parquet(path)
    if fmt == "csv":
        return read_ais_csv(spark, path, sep)
    raise ValueError(f"unknown report format {fmt!r}")


# Text comes back as it was: spaces, quotes, line breaks, and empty apart from null.
_EXACT = {"header": True, "encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": False,
          "ignoreTrailingWhiteSpace": False}


def _write_csv(df: DataFrame, path: str, mode: str) -> None:
    df.write.mode(mode).options(**_EXACT, nullValue="", emptyValue='""').csv(path)


def _read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    # an unquoted empty field reads as this mark, which no text equals, and so becomes null
    return spark.read.schema(schema).options(**_EXACT, nullValue="\0", emptyValue="", multiLine=True, mode="PERMISSIVE").csv(path)


def write_waypoints(waypoints: DataFrame, path: str) -> None:
    """Export waypoints with a header, replacing whatever ``path`` held."""
    _write_csv(waypoints.select("route_name", "waypoint_id", "latitude", "longitude"),
               path, "overwrite")


def read_waypoints(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Waypoints from an export (text) or a Parquet table."""
    if fmt == "parquet":
        return spark.read.schema(schemas.WAYPOINTS).parquet(path)
    return _read_csv(spark, path, schemas.WAYPOINTS)


def write_replicas(replicas: DataFrame, path: str) -> None:
    """Write replicas as text part files with headers, cell first.

    Fails when ``path`` already exists and leaves it untouched.
    """
    _write_csv(replicas.select("cell", "latitude", "longitude", "route_name", "waypoint_id"),
               path, "errorifexists")


def read_replicas(spark: SparkSession, path: str) -> DataFrame:
    """Replicas from their part files, dropping the header of every file."""
    return _read_csv(spark, path, schemas.REPLICAS)


def write_matches(result: DataFrame, path: str) -> None:
    """Export a dominant-route result with a header, replacing an earlier one."""
    _write_csv(result.select("mmsi", "cell", "route_name", "votes"), path, "overwrite")


def read_matches(spark: SparkSession, path: str) -> DataFrame:
    return _read_csv(spark, path, schemas.MATCH_RESULT)
