"""Jobs on vessels that meet, and on where traffic runs that no route explains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairway.operators import encounters, squares
from fairway.operators.fixes import complete_fixes
from fairway.operators.matching import away_from_waypoints
from fairway.plans import tables
from fairway.plans.oracle_sql import FIXES_CTE, WAYPOINTS_CTE, with_ctes


def vessel_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Which vessels under way came within 0.01 degrees and 5 minutes of each other, per day."""
    under_way = encounters.reports_under_way(tables.reports(spark, folder))
    return encounters.encounters(encounters.contacts(under_way))


def uncharted_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Busy squares away from every catalogued waypoint, and the connected areas they form."""
    fixes = complete_fixes(tables.reports(spark, folder)).where(encounters.in_area())
    uncharted = away_from_waypoints(fixes, tables.waypoints(spark, folder))
    return squares.connected_areas(squares.busy_squares(squares.square_traffic(uncharted)))


# Reference SQL: all pairs of reports whose times differ by 300 seconds at most.
VESSEL_ENCOUNTERS_SQL = """WITH r AS (
  SELECT DISTINCT mmsi, CAST(date_time_utc AS TIMESTAMP) AS t, lon, lat FROM ais_reports
  WHERE nav_status = 0 AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
), met AS (
  SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.t AS t, CAST(a.t AS DATE) AS day,
         sqrt((a.lon - b.lon) * (a.lon - b.lon) + (a.lat - b.lat) * (a.lat - b.lat)) AS d
  FROM r a JOIN r b ON b.t >= a.t - INTERVAL 300 SECOND AND b.t <= a.t + INTERVAL 300 SECOND AND a.mmsi < b.mmsi
)
SELECT mmsi_a, mmsi_b, day, count(*) AS contacts, min(d) AS closest, arg_min(t, (d, t)) AS closest_at
FROM met WHERE d <= 0.01 GROUP BY mmsi_a, mmsi_b, day"""

# Reference SQL: busy squares, joined into areas by following every chain of touching squares.
UNCHARTED_LANES_SQL = with_ctes(FIXES_CTE, WAYPOINTS_CTE).replace("WITH", "WITH RECURSIVE", 1) + """,
far AS (
  SELECT mmsi, CAST(floor(lon * 10) AS INTEGER) AS sx, CAST(floor(lat * 10) AS INTEGER) AS sy FROM fixes f
  WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND NOT EXISTS (
    SELECT 1 FROM wp WHERE sqrt((lon - longitude) * (lon - longitude) + (lat - latitude) * (lat - latitude)) <= 1e-1)
), squares AS (SELECT sx, sy, count(*) AS fixes, count(DISTINCT mmsi) AS vessels FROM far GROUP BY sx, sy),
busy AS (SELECT * FROM squares WHERE vessels > (SELECT avg(vessels) FROM squares)),
reached AS (
  SELECT sx, sy, sx AS ax, sy AS ay FROM busy
  UNION
  SELECT b.sx, b.sy, r.ax, r.ay FROM reached r JOIN busy b ON abs(b.sx - r.sx) <= 1 AND abs(b.sy - r.sy) <= 1
), areas AS (SELECT sx, sy, min((ax, ay)) AS a FROM reached GROUP BY sx, sy)
SELECT sx, sy, fixes, vessels, a[1] AS area_sx, a[2] AS area_sy FROM busy JOIN areas USING (sx, sy)"""
