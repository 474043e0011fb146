"""Matching position fixes to route waypoints.

Two plans do the work:

* **Within a radius** (``theta``).  Both sides are binned by
  ``floor(coordinate / s)`` with ``s`` a hair above ``theta``, so a pair within
  ``theta`` is always in the same or an adjacent bin.  Each waypoint is copied
  to its 3 by 3 neighbouring bins and the copies are collected into one
  candidate array per bin (and per cell where cells matter).  A fix lies in
  exactly one bin, so an equi-join on the bin gives each fix one row per cell
  with its candidates; the nearest candidate is found inside the row with
  higher-order functions.  No fix-waypoint pair is shuffled, and no id is
  needed to group a fix's pairs back together.
* **No radius.**  A fix looks up the square of the map that it lies in and
  measures the few waypoints that can be nearest there
  (:mod:`fairway.operators.nearest_index`).

The candidate side is broadcast only after its size is counted; above the
limit the join is left to a shuffle join on the bin, where adaptive execution
splits hot bins (ports, a ferry's berth).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairway.functions.geometry import planar_distance
from fairway.operators.fixes import located_waypoints
from fairway.operators.grid import Grid
from fairway.operators.nearest_index import SQUARE, nearest_index, squares_of

# Default join radius in degrees (inclusive).
DEFAULT_THETA = 0.1
# Bins are this much wider than the radius so rounding cannot lose a boundary pair.
BIN_MARGIN = 1.0 + 1e-6
# Positions are clamped to this magnitude before binning, so absurd values
# cannot overflow the bin index; no waypoint lies anywhere near it.
_BIN_CLAMP = 1e12
# Largest candidate table (array elements) that is broadcast.
BROADCAST_LIMIT = 4_000_000


def bin_of(col: Column, size: float) -> Column:
    clamped = F.least(F.greatest(col, F.lit(-_BIN_CLAMP)), F.lit(_BIN_CLAMP))
    return F.floor(clamped / F.lit(size))


def broadcast_if_small(df: DataFrame, weight: Column | None = None,
                       limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Broadcast ``df`` when its size (rows, or the sum of ``weight``) is within ``limit``.

    The count runs on the small side only.  Above the limit the frame is
    returned as it is and the planner picks a shuffle join.
    """
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    size = df.agg(measure.alias("n")).first()["n"] or 0
    return F.broadcast(df) if size <= limit else df


def candidate_bins(waypoints: DataFrame, bin_size: float, keys: tuple[str, ...] = ()) -> DataFrame:
    """Collect waypoints into one candidate array per bin and value of ``keys``.

    Each point is copied to its own and the eight adjacent bins.  Returns
    ``_bx, _by, keys, cands`` with ``cands`` an array of
    ``struct(x, y, route_name, waypoint_id)``.
    """
    fields = [F.col("longitude").alias("x"), F.col("latitude").alias("y"),
              F.col("route_name"), F.col("waypoint_id")]
    bx = bin_of(F.col("longitude"), bin_size)
    by = bin_of(F.col("latitude"), bin_size)
    return (
        waypoints
        .withColumn("_bx", F.explode(F.sequence(bx - 1, bx + 1)))
        .withColumn("_by", F.explode(F.sequence(by - 1, by + 1)))
        .groupBy("_bx", "_by", *keys)
        .agg(F.collect_list(F.struct(*fields)).alias("cands"))
    )


def replica_bins(replicas: DataFrame, bin_size: float) -> DataFrame:
    """Candidates per bin as ``_bx, _by, groups``, each waypoint once for all its cells.

    The copies of a waypoint lie at the same spot, so one measurement serves
    them all.  Waypoints copied to the same cells form one group,
    ``struct(cells, cands)``; only bins on a cell border hold several.
    """
    spots = replicas.groupBy("route_name", "waypoint_id", "longitude", "latitude").agg(
        F.array_sort(F.collect_list("cell")).alias("cells"))
    return candidate_bins(spots, bin_size, ("cells",)).groupBy("_bx", "_by").agg(
        F.collect_list(F.struct("cells", "cands")).alias("groups"))


def _with_bins(fixes: DataFrame, bin_size: float) -> DataFrame:
    return (fixes.withColumn("_bx", bin_of(F.col("lon"), bin_size))
                 .withColumn("_by", bin_of(F.col("lat"), bin_size)))


def _scored(cands: Column) -> Column:
    """Candidates as ``struct(distance, route_name, waypoint_id)``.

    The field order makes the smallest struct the nearest candidate, ties going
    to the lowest route name (code-point order) and then the lowest waypoint id.
    """
    return F.transform(cands, lambda c: F.struct(
        planar_distance(F.col("lon"), F.col("lat"), c["x"], c["y"]).alias("distance"),
        c["route_name"].alias("route_name"), c["waypoint_id"].alias("waypoint_id")))


def _within(scored: Column, theta: float) -> Column:
    return F.filter(scored, lambda p: p["distance"] <= F.lit(theta))


def _present(best: Column) -> Column:
    """Unpack a struct that may be null into columns, dropping the row when null.

    A generator evaluates ``best`` once; a filter on it would be pushed into
    the join condition and evaluated a second time.
    """
    return F.inline(F.array_compact(F.array(best)))


def _join_candidates(fixes: DataFrame, cands: DataFrame, keys: list[str],
                     size: Column | None = None) -> DataFrame:
    side = broadcast_if_small(cands, F.size("cands") if size is None else size)
    return fixes.join(side, on=keys)


def _near_replicas(fixes: DataFrame, replicas: DataFrame, theta: float, cells: str,
                   grid: Grid | None) -> DataFrame:
    """Fixes with the replicas around them: ``groups``, or ``cell, cands`` for home cells."""
    if theta <= 0:
        raise ValueError("theta must be positive")
    size = theta * BIN_MARGIN
    binned = _with_bins(fixes, size)
    if cells == "replica":
        waypoints = F.aggregate("groups", F.lit(0), lambda n, g: n + F.size(g["cands"]))
        return _join_candidates(binned, replica_bins(replicas, size), ["_bx", "_by"], waypoints)
    if cells != "home":
        raise ValueError("cells is 'replica' or 'home'")
    if grid is None:
        raise ValueError("cells='home' needs the grid")
    binned = binned.withColumn("cell", grid.cell(F.col("lon"), F.col("lat")))
    return _join_candidates(binned, candidate_bins(replicas, size, ("cell",)), ["_bx", "_by", "cell"])


def distance_join(fixes: DataFrame, replicas: DataFrame, theta: float = DEFAULT_THETA,
                  cells: str = "replica", grid: Grid | None = None) -> DataFrame:
    """All (fix, replica) pairs within ``theta``, once per replica cell.

    ``cells="replica"`` labels a pair with the replica's cell, so a waypoint
    copied to k cells can pair k times with one fix.  ``cells="home"`` pairs a
    fix only with replicas of the cell it lies in (needs ``grid``).  Returns
    the fix columns plus ``cell, route_name, waypoint_id, distance``.
    """
    near, keep = _near_replicas(fixes, replicas, theta, cells, grid), fixes.columns
    if cells == "replica":
        near = near.select(*keep, F.inline("groups"))
    # measured as rows, which Spark compiles, and not inside the array
    label = "cells" if cells == "replica" else "cell"
    distance = planar_distance(F.col("lon"), F.col("lat"), F.col("x"), F.col("y"))
    found = near.select(*keep, label, F.inline("cands")).select(
        *keep, label, "route_name", "waypoint_id", distance.alias("distance")).where(F.col("distance") <= theta)
    if cells == "replica":
        found = found.select("*", F.explode("cells").alias("cell"))
    return found.select(*keep, "cell", "route_name", "waypoint_id", "distance")


def _nearest_by_cell(theta: float) -> Column:
    """``struct(cell, best)`` for each cell with a replica within ``theta``, from ``groups``."""
    nearest = F.transform("groups", lambda g: F.struct(
        g["cells"].alias("cells"), F.array_min(_within(_scored(g["cands"]), theta)).alias("best")))

    def by_cell(found: Column) -> Column:
        cells = F.array_distinct(F.flatten(F.transform(found, lambda g: g["cells"])))
        of = lambda c: F.filter(found, lambda g: F.array_contains(g["cells"], c))
        return F.transform(cells, lambda c: F.struct(
            c.alias("cell"), F.array_min(F.transform(of(c), lambda g: g["best"])).alias("best")))

    # the one-element array binds the measured groups, so that they are measured once
    return F.flatten(F.transform(F.array(F.filter(nearest, lambda g: g["best"].isNotNull())), by_cell))


def nearest_waypoint(fixes: DataFrame, replicas: DataFrame, theta: float = DEFAULT_THETA,
                     cells: str = "replica", grid: Grid | None = None) -> DataFrame:
    """For every fix row and replica cell, the nearest replica within ``theta``.

    Ties go to the lowest route name, then the lowest waypoint id.  Each input
    row is its own fix, so a repeated report gives a repeated row; fixes with
    no replica in range give nothing.  Returns the fix columns plus
    ``cell, route_name, waypoint_id, distance``.
    """
    near, keep = _near_replicas(fixes, replicas, theta, cells, grid), fixes.columns
    if cells == "replica":
        found = near.select(*keep, F.inline(_nearest_by_cell(theta))).select(*keep, "cell", "best.*")
    else:
        best = F.array_min(_within(_scored(F.col("cands")), theta))
        found = near.select(*keep, "cell", _present(best))
    return found.select(*keep, "cell", "route_name", "waypoint_id", "distance")


def nearest_waypoint_any(fixes: DataFrame, waypoints: DataFrame,
                         theta: float = DEFAULT_THETA) -> DataFrame:
    """For every fix row, the nearest located waypoint within ``theta``, over the whole area.

    Returns the fix columns plus ``route_name, waypoint_id, distance``; fixes
    with no waypoint in range give nothing.
    """
    if theta <= 0:
        raise ValueError("theta must be positive")
    size = theta * BIN_MARGIN
    cands = candidate_bins(located_waypoints(waypoints), size)
    joined = _join_candidates(_with_bins(fixes, size), cands, ["_bx", "_by"])
    best = F.array_min(_within(_scored(F.col("cands")), theta))
    return (joined.select(*fixes.columns, _present(best))
                  .select(*fixes.columns, "route_name", "waypoint_id", "distance"))


def away_from_waypoints(fixes: DataFrame, waypoints: DataFrame, theta: float = DEFAULT_THETA) -> DataFrame:
    """Fix rows with no located waypoint within ``theta``."""
    size = theta * BIN_MARGIN
    cands = candidate_bins(located_waypoints(waypoints), size)
    joined = _with_bins(fixes, size).join(broadcast_if_small(cands, F.size("cands")), ["_bx", "_by"], "left")
    near = F.exists("cands", lambda c: planar_distance(F.col("lon"), F.col("lat"), c["x"], c["y"]) <= F.lit(theta))
    return joined.where(~F.coalesce(near, F.lit(False))).select(*fixes.columns)


def route_votes(nearest: DataFrame, keys: list[str]) -> DataFrame:
    """Count the nearest-waypoint rows per ``keys`` and route.

    The count is combined map-side before the shuffle, so a vessel holding a
    large share of all reports costs no more than any other.
    """
    return nearest.groupBy(*keys, "route_name").agg(F.count(F.lit(1)).alias("votes"))


def dominant_route(votes: DataFrame, keys: list[str]) -> DataFrame:
    """The route with most votes per ``keys``; ties go to the lowest route name."""
    best = F.min(F.struct((-F.col("votes")).alias("neg_votes"), F.col("route_name")))
    return (votes.groupBy(*keys).agg(best.alias("_w"))
                 .select(*keys, F.col("_w.route_name").alias("route_name"),
                         (-F.col("_w.neg_votes")).alias("votes")))


def vote_summary(votes: DataFrame, keys: list[str]) -> DataFrame:
    """Winner, its votes, all votes and the number of routes voted for, per ``keys``."""
    best = F.min(F.struct((-F.col("votes")).alias("neg_votes"), F.col("route_name")))
    return (votes.groupBy(*keys)
                 .agg(best.alias("_w"), F.sum("votes").alias("total_votes"),
                      F.count(F.lit(1)).alias("routes"))
                 .select(*keys, F.col("_w.route_name").alias("route_name"),
                         (-F.col("_w.neg_votes")).alias("votes"),
                         F.col("total_votes").cast("long").alias("total_votes"),
                         F.col("routes").cast("long").alias("routes")))


def match_message(mmsi: Column, route_name: Column) -> Column:
    """One sentence naming the vessel and the route it is close to."""
    return F.format_string("The vessel with MMSI %d is close to %s", mmsi, route_name)


# ---------------------------------------------------------------------------
# Without a radius.
# ---------------------------------------------------------------------------

def route_points(waypoints: DataFrame) -> DataFrame:
    """Located waypoints as ``route_name, pts``, one row per route."""
    return located_waypoints(waypoints).groupBy("route_name").agg(F.collect_list(F.struct(
        F.col("longitude").alias("x"), F.col("latitude").alias("y"))).alias("pts"))


def nearest_in_points(pts: Column, lon: Column, lat: Column) -> Column:
    """Least planar distance from (lon, lat) to an array of ``struct(x, y)``."""
    return F.array_min(F.transform(pts, lambda p: planar_distance(lon, lat, p["x"], p["y"])))


def distance_matrix(fixes: DataFrame, waypoints: DataFrame) -> DataFrame:
    """Every (fix, located waypoint) pair with its distance; no pair is dropped."""
    points = located_waypoints(waypoints).select(
        "route_name", "waypoint_id", F.col("longitude").alias("_x"), F.col("latitude").alias("_y"))
    return fixes.crossJoin(broadcast_if_small(points)).select(
        *fixes.columns, "route_name", "waypoint_id",
        planar_distance(F.col("lon"), F.col("lat"), F.col("_x"), F.col("_y")).alias("distance"))


def route_distances(fixes: DataFrame, waypoints: DataFrame) -> DataFrame:
    """Distance from every fix row to every route: the least over its waypoints."""
    routes = broadcast_if_small(route_points(waypoints), F.size("pts"))
    return fixes.crossJoin(routes).select(
        *fixes.columns, "route_name",
        nearest_in_points(F.col("pts"), F.col("lon"), F.col("lat")).alias("distance"))


def nearest_indexed(fixes: DataFrame, index: DataFrame) -> DataFrame:
    """For every fix row and key of a :func:`nearest_index`, the nearest waypoint, with no radius.

    Ties go to the lowest route name, then the lowest waypoint id.  Returns the
    fix columns plus the index's keys and ``distance, route_name, waypoint_id``.
    """
    keys = [c for c in index.columns if c not in (*SQUARE, "cands")]
    listed = fixes.select("*", F.inline(squares_of(F.col("lon"), F.col("lat"))))
    joined = listed.join(broadcast_if_small(index, F.size("cands")), SQUARE)
    return joined.select(*fixes.columns, *keys, F.inline(F.array(F.array_min(_scored(F.col("cands"))))))


def nearest_route(fixes: DataFrame, waypoints: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """The closest route to every fix row, with no radius; ties go to the lowest route name.

    Each fix measures only the waypoints that can be nearest where it lies.  Pass
    the ``index`` of the located waypoints to use it for several sets of fixes.
    Without any located waypoint, route and distance are null.
    """
    located = located_waypoints(waypoints)
    if located.isEmpty():
        return fixes.select("*", F.lit(None).cast("string").alias("route_name"), F.lit(None).cast("double").alias("distance"))
    found = nearest_indexed(fixes, nearest_index(located) if index is None else index)
    return found.select(*fixes.columns, "route_name", "distance")


def nearest_route_approx(fixes: DataFrame, waypoints: DataFrame,
                         tolerance: float = 0.01) -> DataFrame:
    """A route within ``tolerance`` of the nearest, and the exact distance to it.

    Positions are snapped to a lattice of pitch ``tolerance / 2``; the nearest
    route is found once per occupied lattice point (their number saturates with
    the area, not the report count), then every fix measures its exact
    distance to that one route.  Snapping moves a point by at most
    ``pitch / sqrt(2)``, so the named route is at most ``sqrt(2) * pitch``
    farther than the true nearest.
    """
    pitch = tolerance / 2.0
    q = fixes.select(F.round(F.col("lon") / F.lit(pitch)).cast("long").alias("_qx"),
                     F.round(F.col("lat") / F.lit(pitch)).cast("long").alias("_qy"))
    lattice = (q.distinct()
                .withColumn("lon", F.col("_qx") * F.lit(pitch))
                .withColumn("lat", F.col("_qy") * F.lit(pitch)))
    chosen = nearest_route(lattice, waypoints).select("_qx", "_qy", "route_name")
    wp = located_waypoints(waypoints)
    route_pts = wp.groupBy("route_name").agg(F.collect_list(F.struct(
        F.col("longitude").alias("x"), F.col("latitude").alias("y"))).alias("pts"))
    snapped = fixes.withColumn("_qx", F.round(F.col("lon") / F.lit(pitch)).cast("long")) \
                   .withColumn("_qy", F.round(F.col("lat") / F.lit(pitch)).cast("long"))
    with_route = snapped.join(chosen, ["_qx", "_qy"], "inner")
    measured = with_route.join(broadcast_if_small(route_pts, F.size("pts")), "route_name")
    return measured.select(*fixes.columns, "route_name",
                           nearest_in_points(F.col("pts"), F.col("lon"), F.col("lat"))
                           .alias("distance"))
