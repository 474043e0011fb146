"""Trajectories: the ordered point sequences that similarity scoring compares.

A vessel trajectory is the distinct located positions of one vessel, in time
order; a route trajectory is the distinct replica points of one route in one
grid cell, in waypoint order.  Every cell that holds route replicas is given
every vessel trajectory, and route and vessel trajectories of the same cell
are paired for scoring.

Scoring does not build whole vessel tracks: the elastic measures stream the
points, and the lock-step measures read only as many leading points as the
longest route track has.  :func:`build_trajectories` and :func:`trajectory_pairs`
return whole tracks, one row each, for those who ask for them.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairway.functions.geometry import located
from fairway.operators.matching import broadcast_if_small

# Whole minutes after the batch anchor beyond which a report starts a new batch.
BATCH_MINUTES = 300

# Executors get the batch walk by value and need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def track_points(reports: DataFrame) -> DataFrame:
    """Distinct located ``(mmsi, date_time_utc, lon, lat)`` of the reports."""
    return (reports.where(located())
                   .select("mmsi", "date_time_utc", "lon", "lat")
                   .dropDuplicates())


def replica_cells(replicas: DataFrame) -> Column:
    """Sorted ids of the cells holding at least one replica (scalar subquery)."""
    return replicas.agg(F.array_sort(F.collect_set("cell")).alias("c")).scalar()


def route_points(replicas: DataFrame) -> DataFrame:
    """Distinct replica points per cell and route."""
    return (replicas.select("cell", "route_name", "waypoint_id",
                            F.col("longitude").alias("x"), F.col("latitude").alias("y"))
                    .dropDuplicates())


def cell_points(reports: DataFrame, replicas: DataFrame) -> DataFrame:
    """Every track point in every cell holding replicas, plus that cell's route points.

    Returns ``cell, kind, traj_id, date_time_utc, waypoint_id, x, y`` with
    ``kind`` 'vessel' (``traj_id`` the mmsi) or 'route' (``traj_id`` the route).
    """
    vessels = (track_points(reports)
               .withColumn("_cells", replica_cells(replicas))
               .select(F.explode("_cells").alias("cell"), F.lit("vessel").alias("kind"),
                       F.col("mmsi").cast("string").alias("traj_id"), "date_time_utc",
                       F.lit(None).cast("int").alias("waypoint_id"),
                       F.col("lon").alias("x"), F.col("lat").alias("y")))
    routes = route_points(replicas).select(
        "cell", F.lit("route").alias("kind"), F.col("route_name").alias("traj_id"),
        F.lit(None).cast("timestamp").alias("date_time_utc"), "waypoint_id", "x", "y")
    return vessels.unionByName(routes)


def _ordered_points(order: Column) -> Column:
    """``collect_list`` of points sorted by ``order`` then x then y, as ``struct(x, y)``."""
    pts = F.array_sort(F.collect_list(F.struct(order.alias("k"), "x", "y")))
    return F.transform(pts, lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y")))


def ordered_track_points(reports: DataFrame, keys: tuple[str, ...] = ("mmsi",)) -> DataFrame:
    """Distinct located points as ``keys, at, x, y``, with ``at`` the time in microseconds."""
    return (reports.where(located())
                   .select(*keys, F.unix_micros("date_time_utc").alias("at"), F.col("lon").alias("x"),
                           F.col("lat").alias("y"))
                   .dropDuplicates())


def vessel_tracks(reports: DataFrame, longest: int | None = None) -> DataFrame:
    """One time-ordered track per vessel: ``mmsi, points``.

    ``longest`` keeps that many leading points of each; later ones are dropped
    before the shuffle.
    """
    pts = ordered_track_points(reports)
    if longest is not None:
        place = F.row_number().over(Window.partitionBy("mmsi").orderBy("at", "x", "y"))
        pts = pts.withColumn("_place", place).where(F.col("_place") <= longest)
    return pts.groupBy("mmsi").agg(_ordered_points(F.col("at")).alias("points"))


def route_tracks(replicas: DataFrame) -> DataFrame:
    """One waypoint-ordered track per (cell, route): ``cell, route_name, points``."""
    return (route_points(replicas).groupBy("cell", "route_name")
            .agg(_ordered_points(F.col("waypoint_id").cast("long")).alias("points")))


def vessel_trajectories(reports: DataFrame, replicas: DataFrame, longest: int | None = None
                        ) -> DataFrame:
    """Each vessel track copied to every cell holding replicas: ``cell, mmsi, points``."""
    return (vessel_tracks(reports, longest).withColumn("_cells", replica_cells(replicas))
            .select(F.explode("_cells").alias("cell"), "mmsi", "points"))


def build_trajectories(reports: DataFrame, replicas: DataFrame) -> DataFrame:
    """Vessel and route trajectories per cell: ``cell, kind, traj_id, points, n_points``."""
    v = vessel_trajectories(reports, replicas).select(
        "cell", F.lit("vessel").alias("kind"), F.col("mmsi").cast("string").alias("traj_id"),
        "points")
    r = route_tracks(replicas).select(
        "cell", F.lit("route").alias("kind"), F.col("route_name").alias("traj_id"), "points")
    return v.unionByName(r).withColumn("n_points", F.size("points").cast("int"))


def trajectory_pairs(reports: DataFrame, replicas: DataFrame, leading: bool = False) -> DataFrame:
    """Every route trajectory with every vessel trajectory of the same cell.

    The route side (at most routes times cells rows) is broadcast after its
    size is checked; the vessel side streams.  ``leading`` cuts vessel tracks to
    the length of the longest route track, which is all that lock-step measures
    read.  Returns ``cell, route_name, mmsi, a, b`` with ``a`` the route and
    ``b`` the vessel.
    """
    routes = route_tracks(replicas).select("cell", "route_name", F.col("points").alias("a"))
    longest = (routes.agg(F.max(F.size("a"))).first()[0] or 0) if leading else None
    vessels = vessel_trajectories(reports, replicas, longest).select(
        "cell", "mmsi", F.col("points").alias("b"))
    side = broadcast_if_small(routes, F.size("a"))
    return vessels.join(side, "cell").select("cell", "route_name", "mmsi", "a", "b")


def comparison_count(pairs: DataFrame) -> DataFrame:
    """Number of trajectory pairs compared: one row, ``comparisons``."""
    return pairs.agg(F.count(F.lit(1)).alias("comparisons"))


def _walk_batches(span: int, key: str):
    """Walk the sorted times of each key, from one batch start to the next."""
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = start = None
        number = -1
        for part in parts:
            if not len(part):
                continue
            keys, times, found = part[key].to_numpy(), part["at"].to_numpy(), []
            edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            for a, b in zip([0, *edges], [*edges, len(part)], strict=True):
                if keys[a] != current:
                    current, start, number = keys[a], None, -1
                own = times[a:b]
                i = 0 if start is None else np.searchsorted(own, start + span)
                while i < len(own):
                    start, number = own[i], number + 1
                    found.append((current, start, number))
                    i = np.searchsorted(own, start + span)
            yield pd.DataFrame(found, columns=[key, "at", "batch_no"])
    return run


def _batch_span(minutes: int) -> int:
    """Microseconds after its start in which a report still joins a batch."""
    return (minutes + 1) * 60 * 1_000_000


def batch_starts(reports: DataFrame, minutes: int = BATCH_MINUTES, key: str = "mmsi") -> DataFrame:
    """Start (epoch microseconds) and number of each key's time batches: ``key, at, batch_no``.

    The first report starts batch 0; the first later report more than
    ``minutes`` whole minutes after the start of the current batch starts the next.
    The distinct times of a key stream through in order, so no history is held.
    """
    times = reports.select(key, F.unix_micros("date_time_utc").alias("at")).dropna().distinct()
    schema = f"{key} {times.schema[key].dataType.simpleString()}, at long, batch_no int"
    return times.repartition(key).sortWithinPartitions(key, "at").mapInPandas(_walk_batches(_batch_span(minutes), key), schema)


def time_batches(reports: DataFrame, minutes: int = BATCH_MINUTES, key: str = "mmsi"
                 ) -> DataFrame:
    """Every report with the number of its time batch (0, 1, 2, ...) within its key.

    Time is cut into slots as long as a batch can be.  Batches start at least a
    slot apart, so a report's batch started in its own slot or the one before,
    and it meets at most two starts.  Reports without a key or time are in no
    batch and give no row.
    """
    span = _batch_span(minutes)
    slot = F.floor(F.col("_start") / span)
    starts = (batch_starts(reports, minutes, key).withColumnRenamed("at", "_start")
              .withColumn("_slot", F.explode(F.array(slot, slot + 1))))
    t = F.unix_micros("date_time_utc")
    own = (t >= F.col("_start")) & (t < F.col("_start") + span)
    return (reports.withColumn("_slot", F.floor(t / span)).join(broadcast_if_small(starts), [key, "_slot"])
            .where(own).select(*reports.columns, "batch_no"))
