"""Jobs on voyages: passages along routes and time spent away from them."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairway.operators import forecasts, passages
from fairway.operators.areas import staged
from fairway.operators.fixes import complete_fixes
from fairway.plans import tables
from fairway.plans.oracle_sql import FIXES_CTE, WAYPOINTS_CTE, with_ctes
from fairway.plans.vessel_routes import ROUTE_DEVIATION_SQL, route_deviation
from fairway.session import run_folder

#: Passages that ended before this time are learned from, and those that began later are forecast.
FORECAST_FROM = dt.datetime(2026, 3, 22, tzinfo=dt.timezone.utc)


def route_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every voyage of a vessel from a route's first waypoint to its last."""
    return passages.route_passages(complete_fixes(tables.reports(spark, folder)), tables.waypoints(spark, folder))


def off_route_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each stretch of time in which a vessel was over 0.1 degrees from the route it follows."""
    return passages.off_route_episodes(route_deviation(spark, folder))


def forecast_passages(spark: SparkSession, found: DataFrame, start: dt.datetime, model: str) -> DataFrame:
    """Learn from the passages that ended before ``start``, save the model, and forecast the later ones.

    Returns ``mmsi, route_name, departed, actual_s, forecast_s, plain_s``.
    """
    found, cut = staged(found, "passages"), F.lit(start)
    forecasts.learn_durations(found.where(F.col("arrived") < cut), model)
    later = found.where(F.col("departed") >= cut).select("mmsi", "route_name", "departed", F.col("duration_s").alias("actual_s"))
    return forecasts.forecast_durations(spark, later, model)


def forecast_error(rows: DataFrame) -> DataFrame:
    """Mean error in seconds of the forecasts, and of the plain ones beside them."""
    off = lambda c: F.avg(F.abs(F.col(c) - F.col("actual_s")))
    return rows.agg(F.count(F.lit(1)).alias("passages"), off("forecast_s").alias("mean_error_s"), off("plain_s").alias("plain_error_s"))


def passage_time_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """How long each passage since 22 March takes, forecast at departure from the passages before."""
    work = run_folder(spark, "forecast")
    rows = staged(forecast_passages(spark, route_passages(spark, folder), FORECAST_FROM, f"{work}/model"), "forecasts")
    forecast_error(rows).write.parquet(f"{work}/error")
    logging.getLogger(__name__).info("passage forecasts: %s", spark.read.parquet(f"{work}/error").first())
    return rows.drop("plain_s")


# Reference SQL: each call at a route's start with the vessel's next call at either end, if that is at the end.
ROUTE_PASSAGES_SQL = with_ctes(FIXES_CTE, WAYPOINTS_CTE) + """,
ends AS (
  SELECT route_name, arg_min((longitude, latitude), waypoint_id) AS s, arg_max((longitude, latitude), waypoint_id) AS e
  FROM wp GROUP BY route_name
), near AS (
  SELECT mmsi, date_time_utc AS t, route_name, sqrt((lon - s[1]) * (lon - s[1]) + (lat - s[2]) * (lat - s[2])) AS ds,
         sqrt((lon - e[1]) * (lon - e[1]) + (lat - e[2]) * (lat - e[2])) AS de
  FROM fixes, ends
), events AS (
  SELECT mmsi, route_name, t, bool_or(ds <= 1e-1 AND ds <= de) AS at_start, bool_or(de <= 1e-1 AND de < ds) AS at_end
  FROM near WHERE ds <= 1e-1 OR de <= 1e-1 GROUP BY ALL
), paired AS (
  SELECT mmsi, route_name, t AS departed, at_start, lead(t) OVER w AS arrived, lead(at_end) OVER w AS reached
  FROM events WINDOW w AS (PARTITION BY mmsi, route_name ORDER BY t)
)
SELECT p.mmsi, p.route_name, p.departed, p.arrived, epoch(p.arrived) - epoch(p.departed) AS duration_s,
       count(DISTINCT f.date_time_utc) AS fixes, max(f.d) AS max_distance
FROM paired p JOIN (
  SELECT fid, mmsi, date_time_utc, route_name,
         min(sqrt((lon - longitude) * (lon - longitude) + (lat - latitude) * (lat - latitude))) AS d
  FROM fixes, wp GROUP BY ALL) f ON f.mmsi = p.mmsi AND f.route_name = p.route_name AND f.date_time_utc BETWEEN p.departed AND p.arrived
WHERE at_start AND reached
GROUP BY p.mmsi, p.route_name, p.departed, p.arrived"""

# Reference SQL: consecutive moments off the route, by the difference of two row numbers.
OFF_ROUTE_EPISODES_SQL = f"""WITH deviation AS ({ROUTE_DEVIATION_SQL}),
moments AS (SELECT mmsi, route_name, date_time_utc AS t, min(distance) AS d FROM deviation GROUP BY ALL),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY t) - row_number() OVER (PARTITION BY mmsi, d > 1e-1 ORDER BY t) AS run
  FROM moments
)
SELECT mmsi, route_name, min(t) AS started, max(t) AS ended, count(*) AS moments, max(d) AS max_distance, arg_min(t, (-d, t)) AS peak_at
FROM runs WHERE d > 1e-1 GROUP BY mmsi, route_name, run"""
