"""Voyages along routes, and the stretches that a vessel spends away from its route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairway.functions.geometry import planar_distance
from fairway.operators import matching as M
from fairway.operators.fixes import located_waypoints
from fairway.operators.ordered import with_count_before, with_next


def route_ends(waypoints: DataFrame) -> DataFrame:
    """The located waypoints of lowest and highest id of each route, as ``route_name, start, end`` with ``x`` and ``y`` each."""
    spot = F.struct(F.col("longitude").alias("x"), F.col("latitude").alias("y"))
    return located_waypoints(waypoints).groupBy("route_name").agg(
        F.min_by(spot, F.struct("waypoint_id", spot)).alias("start"), F.max_by(spot, F.struct("waypoint_id", spot)).alias("end"))


def calls(fixes: DataFrame, waypoints: DataFrame, theta: float = M.DEFAULT_THETA) -> DataFrame:
    """Times at which a vessel is at the start or the end of a route.

    Returns ``mmsi, route_name, date_time_utc, at_start, at_end``.  A fix within
    reach of both ends is at the nearer one, or at the start if both are as near.
    """
    size = theta * M.BIN_MARGIN
    # both ends are listed around each of them, so a fix near one measures both; near both, it is found twice
    both = F.struct("start", "end").alias("waypoint_id")
    ends = route_ends(waypoints).select("route_name", both, F.explode(F.array("start", "end")).alias("p"))
    cands = M.candidate_bins(ends.select("route_name", "waypoint_id", F.col("p.x").alias("longitude"), F.col("p.y").alias("latitude")), size)
    binned = fixes.withColumns({"_bx": M.bin_of(F.col("lon"), size), "_by": M.bin_of(F.col("lat"), size)})
    near = binned.join(M.broadcast_if_small(cands, F.size("cands")), ["_bx", "_by"]).select(
        "mmsi", "date_time_utc", "lon", "lat", F.inline("cands"))
    to = lambda end: planar_distance(F.col("lon"), F.col("lat"), F.col(f"waypoint_id.{end}.x"), F.col(f"waypoint_id.{end}.y"))
    measured = near.select("mmsi", "route_name", "date_time_utc", to("start").alias("s"), to("end").alias("e"))
    return measured.where((F.col("s") <= theta) | (F.col("e") <= theta)).groupBy("mmsi", "route_name", "date_time_utc").agg(
        F.bool_or(F.col("s") <= F.col("e")).alias("at_start"), F.bool_or(F.col("e") < F.col("s")).alias("at_end"))


def route_passages(fixes: DataFrame, waypoints: DataFrame, theta: float = M.DEFAULT_THETA) -> DataFrame:
    """Every voyage from a route's first waypoint to its last.

    A passage leads from the last time at the start to the next time at the end,
    so each call at an end is paired with the one after it alone.  Returns ``mmsi,
    route_name, departed, arrived, duration_s, fixes`` (distinct report times
    from start to end) and ``max_distance`` to the route.
    """
    call = F.struct("date_time_utc", "at_end")
    paired = with_next(calls(fixes, waypoints, theta), ["mmsi", "route_name"], "date_time_utc", call).where("at_start AND next.at_end")
    passages = paired.select("mmsi", "route_name", F.col("date_time_utc").alias("departed"), F.col("next.date_time_utc").alias("arrived"))
    # fixes meet the passages of their vessel and hour, so no vessel's history is paired with all its passages
    hour = lambda c: F.floor(F.unix_seconds(c) / 3600)
    hours = passages.withColumn("_hour", F.explode(F.sequence(hour(F.col("departed")), hour(F.col("arrived")))))
    under_way = fixes.select("mmsi", "date_time_utc", "lon", "lat", hour(F.col("date_time_utc")).alias("_hour"))
    during = under_way.join(hours, ["mmsi", "_hour"]).where(F.col("date_time_utc").between(F.col("departed"), F.col("arrived")))
    routes = M.route_points(waypoints)
    measured = during.join(M.broadcast_if_small(routes, F.size("pts")), "route_name").withColumn(
        "distance", M.nearest_in_points(F.col("pts"), F.col("lon"), F.col("lat")))
    # a moment may have several positions and repeated reports; summed up per moment first, times need no second look
    moments = measured.groupBy("mmsi", "route_name", "departed", "arrived", "date_time_utc").agg(F.max("distance").alias("distance"))
    summed = moments.groupBy("mmsi", "route_name", "departed", "arrived").agg(F.count(F.lit(1)).alias("fixes"), F.max("distance").alias("max_distance"))
    duration = (F.unix_micros("arrived") - F.unix_micros("departed")) / 1_000_000
    return summed.select("mmsi", "route_name", "departed", "arrived", duration.alias("duration_s"), "fixes", "max_distance")


def off_route_episodes(deviations: DataFrame, theta: float = M.DEFAULT_THETA) -> DataFrame:
    """Stretches of time in which a vessel is more than ``theta`` from the route it follows.

    ``deviations`` has ``mmsi, date_time_utc, route_name, distance``, with one
    route a vessel.  Returns ``mmsi, route_name, started, ended, moments,
    max_distance, peak_at``.  Moments off the route belong together if equally
    many moments on it come before them.
    """
    moments = deviations.groupBy("mmsi", "route_name", "date_time_utc").agg(F.min("distance").alias("distance"))
    numbered = with_count_before(moments, ["mmsi", "route_name"], "date_time_utc", F.col("distance") <= theta)
    peak = F.min(F.struct((-F.col("distance")).alias("d"), "date_time_utc"))
    episodes = numbered.where(F.col("distance") > theta).groupBy("mmsi", "route_name", "before").agg(
        F.min("date_time_utc").alias("started"), F.max("date_time_utc").alias("ended"), F.count(F.lit(1)).alias("moments"), peak.alias("p"))
    return episodes.select("mmsi", "route_name", "started", "ended", "moments", (-F.col("p.d")).alias("max_distance"), F.col("p.date_time_utc").alias("peak_at"))
