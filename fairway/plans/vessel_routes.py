"""Which route each vessel is following, over the whole area.

Every complete fix votes for the route of its nearest waypoint within the
radius (0.1 degrees); the route with most votes wins, ties going to the lowest
route name.  The variants count per day, identify ships by registry number,
summarise traffic per route, list vessels that match nothing and measure how
far each report lies from the route its vessel follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.functions.geometry import utc_day
from fairway.operators import matching as M
from fairway.operators.areas import staged
from fairway.operators.fixes import complete_fixes, located_waypoints
from fairway.plans import tables
from fairway.plans.oracle_sql import FIXES_CTE, WAYPOINTS_CTE, with_ctes
from fairway.sources.csv_io import read_reports, read_waypoints


def vessel_votes(fixes: DataFrame, waypoints: DataFrame, vessel: str = "mmsi",
                 keys: list[str] | None = None, theta: float = M.DEFAULT_THETA) -> DataFrame:
    """Votes per (vessel, extra keys, route) over the whole area."""
    nearest = M.nearest_waypoint_any(fixes, waypoints, theta)
    return M.route_votes(nearest, [vessel] + (keys or []))


def follow_routes(fixes: DataFrame, waypoints: DataFrame, vessel: str = "mmsi",
                  keys: list[str] | None = None, theta: float = M.DEFAULT_THETA) -> DataFrame:
    """The route each vessel (per extra keys) most often lies nearest to."""
    k = [vessel] + (keys or [])
    return M.dominant_route(vessel_votes(fixes, waypoints, vessel, keys, theta), k)


def match_vessel_routes(spark: SparkSession, reports_path: str, waypoints_path: str,
                        reports_format: str = "parquet", theta: float = M.DEFAULT_THETA
                        ) -> DataFrame:
    """Entry point: route followed per vessel, from a report and a waypoint path."""
    reports = read_reports(spark, reports_path, reports_format)
    wp = read_waypoints(spark, waypoints_path, "parquet" if waypoints_path.endswith(".parquet")
                        else "csv")
    return follow_routes(complete_fixes(reports), wp, theta=theta)


def vessel_route(spark: SparkSession, folder: str) -> DataFrame:
    """Route followed by each vessel: most nearest-waypoint votes within 0.1 degrees."""
    return match_vessel_routes(spark, tables.table_path(folder, "ais_reports"),
                               tables.table_path(folder, "route_waypoints"))


def vessel_route_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Route followed by each vessel on each UTC calendar day."""
    fixes = complete_fixes(tables.reports(spark, folder)).withColumn(
        "day", utc_day(F.col("date_time_utc")))
    res = follow_routes(fixes, tables.waypoints(spark, folder), keys=["day"])
    return res.select("mmsi", "day", "route_name", "votes")


def vessel_route_by_imo(spark: SparkSession, folder: str) -> DataFrame:
    """Route followed by each ship, identified by its registry number."""
    fixes = complete_fixes(tables.reports(spark, folder), vessel="imo_nr") \
        .withColumnRenamed("imo_nr", "imo")
    return follow_routes(fixes, tables.waypoints(spark, folder), vessel="imo")


def route_vessel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Vessels following each catalogue route and their votes (zeros included)."""
    wp = tables.waypoints(spark, folder)
    followed = follow_routes(complete_fixes(tables.reports(spark, folder)), wp)
    per_route = followed.groupBy("route_name").agg(
        F.count(F.lit(1)).alias("vessels"), F.sum("votes").alias("votes"))
    names = wp.select("route_name").distinct()
    return (names.join(per_route, "route_name", "left")
                 .select("route_name",
                         F.coalesce("vessels", F.lit(0)).cast("long").alias("vessels"),
                         F.coalesce("votes", F.lit(0)).cast("long").alias("votes")))


def unmatched_vessels(spark: SparkSession, folder: str) -> DataFrame:
    """Vessels with complete reports, none of them within 0.1 degrees of a waypoint."""
    fixes = complete_fixes(tables.reports(spark, folder))
    counts = fixes.groupBy("mmsi").agg(F.count(F.lit(1)).alias("fixes"))
    matched = follow_routes(fixes, tables.waypoints(spark, folder)).select("mmsi")
    return counts.join(matched, "mmsi", "left_anti").select("mmsi", "fixes")


def route_match_share(spark: SparkSession, folder: str) -> DataFrame:
    """Winning route per vessel with its share of all the vessel's votes."""
    votes = vessel_votes(complete_fixes(tables.reports(spark, folder)),
                         tables.waypoints(spark, folder))
    s = M.vote_summary(votes, ["mmsi"])
    return s.withColumn("share", F.col("votes") / F.col("total_votes")).select(
        "mmsi", "route_name", "votes", "total_votes", "routes", "share")


def route_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Distance from every complete report of a matched vessel to the route it follows."""
    wp = located_waypoints(tables.waypoints(spark, folder))
    fixes = complete_fixes(tables.reports(spark, folder)).select(
        "mmsi", "date_time_utc", "lon", "lat")
    # broadcast, as a join by vessel would give all reports of a busy ferry to one task
    followed = M.broadcast_if_small(staged(follow_routes(fixes, wp).select("mmsi", "route_name"), "followed"))
    route_pts = wp.groupBy("route_name").agg(F.collect_list(F.struct(
        F.col("longitude").alias("x"), F.col("latitude").alias("y"))).alias("pts"))
    with_route = fixes.join(followed, "mmsi")
    measured = with_route.join(M.broadcast_if_small(route_pts, F.size("pts")), "route_name")
    return measured.select(
        "mmsi", "date_time_utc", "lon", "lat", "route_name",
        M.nearest_in_points(F.col("pts"), F.col("lon"), F.col("lat")).alias("distance"))


# Reference SQL: route followed per vessel (naive cross join and row_number).
VESSEL_ROUTE_SQL = with_ctes(FIXES_CTE, WAYPOINTS_CTE) + """,
near AS (
  SELECT fid, mmsi, route_name,
         row_number() OVER (PARTITION BY fid ORDER BY d, route_name, waypoint_id) AS rn
  FROM (SELECT fid, mmsi, route_name, waypoint_id,
               sqrt((lon - longitude) * (lon - longitude) + (lat - latitude) * (lat - latitude)) AS d
        FROM fixes, wp) p
  WHERE d <= 1e-1
), votes AS (
  SELECT mmsi, route_name, count(*) AS votes FROM near WHERE rn = 1 GROUP BY mmsi, route_name
)
SELECT mmsi, route_name, votes FROM (
  SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY votes DESC, route_name) AS rn FROM votes
) t WHERE rn = 1"""

# Reference SQL: per-vessel vote totals and share of the winning route.
ROUTE_MATCH_SHARE_SQL = with_ctes(FIXES_CTE, WAYPOINTS_CTE) + """,
near AS (
  SELECT fid, mmsi, route_name,
         row_number() OVER (PARTITION BY fid ORDER BY d, route_name, waypoint_id) AS rn
  FROM (SELECT fid, mmsi, route_name, waypoint_id,
               sqrt((lon - longitude) * (lon - longitude) + (lat - latitude) * (lat - latitude)) AS d
        FROM fixes, wp) p
  WHERE d <= 1e-1
), votes AS (
  SELECT mmsi, route_name, count(*) AS votes FROM near WHERE rn = 1 GROUP BY mmsi, route_name
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY votes DESC, route_name) AS rn,
         sum(votes) OVER (PARTITION BY mmsi) AS total_votes,
         count(*) OVER (PARTITION BY mmsi) AS routes
  FROM votes
)
SELECT mmsi, route_name, votes, CAST(total_votes AS BIGINT) AS total_votes, routes,
       votes / total_votes AS share
FROM ranked WHERE rn = 1"""

_NEAR = with_ctes(FIXES_CTE, WAYPOINTS_CTE) + """,
near AS (
  SELECT * FROM (
    SELECT fid, mmsi, date_time_utc, route_name,
           row_number() OVER (PARTITION BY fid ORDER BY d, route_name, waypoint_id) AS rn
    FROM (SELECT fid, mmsi, date_time_utc, route_name, waypoint_id,
                 sqrt((lon - longitude) * (lon - longitude) + (lat - latitude) * (lat - latitude)) AS d
          FROM fixes, wp) p
    WHERE d <= 1e-1) t
  WHERE rn = 1
), votes AS (
  SELECT mmsi, route_name, count(*) AS votes FROM near GROUP BY mmsi, route_name
), followed AS (
  SELECT mmsi, route_name, votes FROM (
    SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY votes DESC, route_name) AS rn
    FROM votes) t
  WHERE rn = 1
)"""

# Reference SQL: route followed per vessel and UTC day.
VESSEL_ROUTE_DAILY_SQL = _NEAR + """,
daily AS (
  SELECT mmsi, CAST(date_time_utc AS DATE) AS day, route_name, count(*) AS votes
  FROM near GROUP BY mmsi, day, route_name
)
SELECT mmsi, day, route_name, votes FROM (
  SELECT *, row_number() OVER (PARTITION BY mmsi, day ORDER BY votes DESC, route_name) AS rn
  FROM daily) t
WHERE rn = 1"""

# Reference SQL: route followed per ship registry number.
VESSEL_ROUTE_BY_IMO_SQL = with_ctes(WAYPOINTS_CTE) + """,
f AS (
  SELECT row_number() OVER () AS fid, imo_nr AS imo, lon, lat FROM ais_reports
  WHERE imo_nr IS NOT NULL AND date_time_utc IS NOT NULL AND true_heading IS NOT NULL
    AND lon IS NOT NULL AND NOT isnan(lon) AND lat IS NOT NULL AND NOT isnan(lat)
), near AS (
  SELECT * FROM (
    SELECT fid, imo, route_name,
           row_number() OVER (PARTITION BY fid ORDER BY d, route_name, waypoint_id) AS rn
    FROM (SELECT fid, imo, route_name, waypoint_id,
                 sqrt((lon - longitude) * (lon - longitude) + (lat - latitude) * (lat - latitude)) AS d
          FROM f, wp) p
    WHERE d <= 1e-1) t
  WHERE rn = 1
), votes AS (SELECT imo, route_name, count(*) AS votes FROM near GROUP BY imo, route_name)
SELECT imo, route_name, votes FROM (
  SELECT *, row_number() OVER (PARTITION BY imo ORDER BY votes DESC, route_name) AS rn
  FROM votes) t
WHERE rn = 1"""

# Reference SQL: vessels and votes per catalogue route.
ROUTE_VESSEL_COUNTS_SQL = _NEAR + """
SELECT n.route_name, count(f.mmsi) AS vessels, CAST(coalesce(sum(f.votes), 0) AS BIGINT) AS votes
FROM (SELECT DISTINCT route_name FROM route_waypoints) n
LEFT JOIN followed f ON f.route_name = n.route_name
GROUP BY n.route_name"""

# Reference SQL: vessels with complete fixes and no vote.
UNMATCHED_VESSELS_SQL = _NEAR + """
SELECT mmsi, count(*) AS fixes FROM fixes
WHERE mmsi NOT IN (SELECT mmsi FROM followed)
GROUP BY mmsi"""

# Reference SQL: distance from each fix of a matched vessel to its route.
ROUTE_DEVIATION_SQL = _NEAR + """
SELECT fx.mmsi, fx.date_time_utc, fx.lon, fx.lat, f.route_name,
       min(sqrt((fx.lon - w.longitude) * (fx.lon - w.longitude)
                + (fx.lat - w.latitude) * (fx.lat - w.latitude))) AS distance
FROM fixes fx JOIN followed f ON f.mmsi = fx.mmsi JOIN wp w ON w.route_name = f.route_name
GROUP BY fx.fid, fx.mmsi, fx.date_time_utc, fx.lon, fx.lat, f.route_name"""
