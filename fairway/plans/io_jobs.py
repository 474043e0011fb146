"""Feed-line jobs and the text exports the matching jobs exchange.

Feed lines are filtered, typed and quarantined with column expressions.
Waypoint, replica and match exports are comma-separated text with a header;
each job writes its export below a fresh folder of the session's shared
scratch root and returns what reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairway.plans import tables
from fairway.plans.grid_jobs import replicas_for
from fairway.session import run_folder
from fairway.sources import feed
from fairway.sources.csv_io import read_replicas, read_waypoints, write_replicas, write_waypoints


def filter_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines with 11 fields that are not headers."""
    return feed.filter_lines(tables.feed_lines(spark, folder)).select(
        "file_name", "line_no", "line")


def parse_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines that parse, as typed fixes."""
    return feed.parse_fixes(tables.feed_lines(spark, folder))


def quarantine_rejects(lines: DataFrame, path: str) -> DataFrame:
    """Write every line that does not become a fix, with its reason, to ``path``."""
    rejects = feed.reject_lines(lines)
    rejects.write.mode("errorifexists").parquet(path)
    return lines.sparkSession.read.schema(rejects.schema).parquet(path)


def feed_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that do not parse, with the first failing check, via a quarantine table."""
    path = f"{run_folder(spark, 'quarantine')}/rejects"
    return quarantine_rejects(tables.feed_lines(spark, folder), path)


def waypoint_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The waypoint table exported as text with a header and read back typed."""
    path = f"{run_folder(spark, 'waypoints')}/export"
    write_waypoints(tables.waypoints(spark, folder), path)
    return read_waypoints(spark, path)


def replica_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Waypoint replicas saved as text part files with headers and loaded back."""
    reports = tables.reports(spark, folder)
    _, replicas = replicas_for(reports, tables.waypoints(spark, folder))
    path = f"{run_folder(spark, 'replicas')}/export"
    write_replicas(replicas, path)
    return read_replicas(spark, path)


# Reference SQL: feed lines with 11 fields that are not headers.
FILTER_FEED_LINES_SQL = """
SELECT file_name, line_no, line FROM ais_lines
WHERE len(string_split(line, ';')) = 11 AND string_split(line, ';')[1] <> 'mmsi'"""

# Reference SQL: the waypoint table itself.
WAYPOINT_CSV_ROUNDTRIP_SQL = """
SELECT route_name, waypoint_id, latitude, longitude FROM route_waypoints"""

# Feed lines split into fields, with the first failing check (null when valid).
FEED_LINES_CTE = r"""feed AS (
  SELECT file_name, line_no, line, f,
         CASE WHEN f[1] = 'mmsi' THEN 'header'
              WHEN len(f) <> 11 THEN 'field_count'
              WHEN NOT (regexp_full_match(f[1], '[0-9]+')
                        AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL) THEN 'mmsi'
              WHEN NOT (regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                        AND try_strptime(f[4], '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'time'
              WHEN NOT (regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?')
                        AND regexp_full_match(f[6], '-?[0-9]+(\.[0-9]+)?')) THEN 'position'
         END AS reason
  FROM (SELECT file_name, line_no, line, string_split(line, ';') AS f FROM ais_lines) s
), parsed AS (
  SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS mmsi,
         CAST(strptime(f[4], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS date_time_utc,
         CAST(f[5] AS DOUBLE) AS lon, CAST(f[6] AS DOUBLE) AS lat
  FROM feed WHERE reason IS NULL
)"""

# Reference SQL: valid feed lines as typed fixes.
PARSE_FEED_LINES_SQL = "WITH " + FEED_LINES_CTE + "\nSELECT * FROM parsed"

# Reference SQL: rejected feed lines and the first failing check.
FEED_LINE_REJECTS_SQL = ("WITH " + FEED_LINES_CTE
                         + "\nSELECT file_name, line_no, line, reason FROM feed WHERE reason IS NOT NULL")
