"""Live jobs on the fleet: where each vessel is, and how far it is from the route it follows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from fairway.operators import matching as M
from fairway.operators.fixes import located_waypoints
from fairway.operators.nearest_index import nearest_index
from fairway.streaming.feed import run_stream, stream_fixes
from fairway.streaming.jobs import hour_points
from fairway.streaming.live_table import LiveTable, greatest, replace_groups

_LINE = ["date_time_utc", "received_at", "file_name", "line_no"]

POSITION_SCHEMA = StructType([
    StructField("mmsi", LongType()), StructField("date_time_utc", TimestampType()), StructField("lon", DoubleType()),
    StructField("lat", DoubleType()), StructField("route_name", StringType()), StructField("distance", DoubleType()),
    StructField("received_at", TimestampType()), StructField("file_name", StringType()), StructField("line_no", IntegerType()),
])

DEVIATION_SCHEMA = StructType([
    StructField("window_start", TimestampType()), StructField("mmsi", LongType()), StructField("date_time_utc", TimestampType()),
    StructField("route_name", StringType()), StructField("distance", DoubleType()),
])

_GROUP = ["window_start", "mmsi"]


def _positions(spark: SparkSession, table_path: str) -> LiveTable:
    # a fleet has few enough vessels for one part
    return LiveTable(spark, table_path, POSITION_SCHEMA, F.lit(0))


def fleet_positions_stream(lines: DataFrame, waypoints: DataFrame, table_path: str, checkpoint: str,
                           trigger: str = "1 second", available_now: bool = False):
    """Keep one row per vessel: its latest position on the feed and the route nearest to it.

    ``lines`` has ``received_at``, ``file_name`` and ``line_no``, which decide, in
    this order, between lines of one time.  A late line never replaces a newer
    position.
    """
    table = _positions(lines.sparkSession, table_path)
    index = nearest_index(located_waypoints(waypoints))

    def store(batch: DataFrame, batch_id: int) -> None:
        routed = M.nearest_route(greatest(batch, "mmsi", _LINE), waypoints, index).persist()
        try:
            table.merge(routed, batch_id, lambda current, new: greatest(current.unionByName(new), "mmsi", _LINE))
        finally:
            routed.unpersist()

    fixes = stream_fixes(lines, keep=_LINE[1:])
    writer = fixes.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return run_stream(writer, available_now, trigger)


def read_positions(spark: SparkSession, table_path: str) -> DataFrame:
    """``mmsi, date_time_utc, lon, lat, route_name, distance`` of every vessel."""
    return _positions(spark, table_path).read().drop(*_LINE[1:])


def deviations(points: DataFrame, waypoints: DataFrame, index: DataFrame) -> DataFrame:
    """Distance of every fix to the route that its vessel follows in its window.

    ``points`` has ``window_start, mmsi, date_time_utc, lon, lat``; the points of
    one time are one fix and the nearest of them counts.  ``index`` is that of the
    located waypoints.  Each fix votes for its nearest route, and the vessel
    follows the one with most votes.
    """
    fix = [*_GROUP, "date_time_utc"]
    nearest = M.nearest_route(points, waypoints, index).groupBy(*fix).agg(F.min(F.struct("distance", "route_name")).alias("n"))
    followed = M.dominant_route(M.route_votes(nearest.select(*_GROUP, "n.route_name"), _GROUP), _GROUP).drop("votes")
    routes = M.route_points(waypoints)
    measured = points.join(followed, _GROUP).join(M.broadcast_if_small(routes, F.size("pts")), "route_name")
    distance = M.nearest_in_points(F.col("pts"), F.col("lon"), F.col("lat"))
    return measured.groupBy(*fix, "route_name").agg(F.min(distance).alias("distance")).select(*DEVIATION_SCHEMA.names)


def _hour(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / 3600)


def _deviations(spark: SparkSession, table_path: str) -> LiveTable:
    return LiveTable(spark, table_path, DEVIATION_SCHEMA, _hour(F.col("window_start")))


def route_deviation_stream(lines: DataFrame, waypoints: DataFrame, table_path: str, checkpoint: str, trigger: str = "1 second",
                           available_now: bool = False, watermark: str | None = None):
    """Per hour and vessel, keep how far each fix lies from the route followed in that hour.

    The state of an hour and vessel is its distinct points.  When lines arrive,
    all rows of their hour and vessel are made anew, so earlier rows are
    corrected if the vessel turns out to follow another route.
    """
    table = _deviations(lines.sparkSession, table_path)
    index = nearest_index(located_waypoints(waypoints))

    def store(batch: DataFrame, batch_id: int) -> None:
        points = batch.select("group.*", F.inline("points")).repartition(*_GROUP)
        rows = deviations(points.persist(), waypoints, index).persist()
        try:
            table.merge(rows, batch_id, replace_groups(_GROUP))
        finally:
            rows.unpersist()
            points.unpersist()

    # A plan that reads a persisted batch twice finds it only once if Spark knows the columns by which the batch is partitioned,
    # and updates the state again for the second copy.  Inside a struct it doesn't know them.
    groups = hour_points(lines, watermark).select(F.struct(*_GROUP).alias("group"), "points")
    writer = groups.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    return run_stream(writer, available_now, trigger)


def read_deviations(spark: SparkSession, table_path: str) -> DataFrame:
    """``window_start, mmsi, date_time_utc, route_name, distance`` of every fix."""
    return _deviations(spark, table_path).read()
