"""Live tables of the fleet: late lines, corrections, restarts, and what readers see."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fairway.streaming import fleet
from fairway.streaming.feed import feed_file_stream
from fairway.streaming.live_table import LiveTable, replace_groups

WAYPOINTS = [("N", 1, 1.0, 0.0), ("N", 2, 1.0, 1.0), ("S", 1, 0.0, 0.0), ("S", 2, 0.0, 1.0), ("S", 3, None, 1.0)]


def _waypoints(spark):
    return spark.createDataFrame(WAYPOINTS, "route_name string, waypoint_id int, latitude double, longitude double")


def _deliver(folder, number, lines):
    """A made-up feed file; later numbers are received later."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"ais_{number}.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write("".join(f"{mmsi};;;2026-03-01 {time};{lon};{lat};;;;;\n" for mmsi, time, lon, lat in lines))
    os.utime(path, (1_700_000_000 + number,) * 2)


def _rows(df):
    return {(r.mmsi, r.date_time_utc.strftime("%H:%M")): (r.route_name, round(r.distance, 6)) for r in df.collect()}


def test_positions_keep_the_newest(spark, tmp_path):
    feed, table = f"{tmp_path}/feed", f"{tmp_path}/positions"

    def run():
        fleet.fleet_positions_stream(feed_file_stream(spark, feed, received=True), _waypoints(spark), table, f"{tmp_path}/ck", available_now=True)
        return _rows(fleet.read_positions(spark, table))

    _deliver(feed, 1, [(1, "10:00:00", 0, 0.1), (1, "09:00:00", 0, 0.9), (2, "08:00:00", 1, 0.5)])
    assert run() == {(1, "10:00"): ("S", 0.1), (2, "08:00"): ("N", 0.5)}
    _deliver(feed, 2, [(1, "09:30:00", 0, 1), (2, "08:00:00", 1, 0.7), (2, "08:00:00", 1, 0.8), (3, "01:00:00", 9, 0)])
    _deliver(feed, 3, [("x", "12:00:00", 0, 1)])
    expected = {(1, "10:00"): ("S", 0.1), (2, "08:00"): ("N", 0.2), (3, "01:00"): ("S", 8.0)}
    assert run() == expected and run() == expected


def test_deviation_is_corrected(spark, tmp_path):
    feed, table = f"{tmp_path}/feed", f"{tmp_path}/deviations"

    def run():
        fleet.route_deviation_stream(feed_file_stream(spark, feed), _waypoints(spark), table, f"{tmp_path}/ck", available_now=True)
        return _rows(fleet.read_deviations(spark, table))

    _deliver(feed, 1, [(1, "10:00:00", 0, 0.1), (1, "11:00:00", 0, 0.1), (2, "10:00:00", 0, 0.5)])
    assert run() == {(1, "10:00"): ("S", 0.1), (1, "11:00"): ("S", 0.1), (2, "10:00"): ("N", 0.5)}
    # two fixes in the north turn the first hour over; a second line of one fix is nearer
    _deliver(feed, 2, [(1, "10:20:00", 0, 0.8), (1, "10:40:00", 0, 0.9), (1, "10:40:00", 0, 0.95)])
    assert run() == {(1, "10:00"): ("N", 0.9), (1, "10:20"): ("N", 0.2), (1, "10:40"): ("N", 0.05), (1, "11:00"): ("S", 0.1), (2, "10:00"): ("N", 0.5)}


def test_deviation_updates_its_state_once_a_batch(spark, tmp_path):
    feed = f"{tmp_path}/feed"
    _deliver(feed, 1, [(1, "10:00:00", 0, 0.1), (1, "10:10:00", 0, 0.2), (1, "11:00:00", 0, 0.1), (2, "10:00:00", 0, 0.5)])
    query = fleet.route_deviation_stream(feed_file_stream(spark, feed), _waypoints(spark), f"{tmp_path}/t", f"{tmp_path}/ck", available_now=True)
    updated = [state.numRowsUpdated for progress in query.recentProgress for state in progress.stateOperators]
    assert sum(updated) == 3  # hours of a vessel


def test_live_table_stays_small_and_repeats_a_version(spark, tmp_path):
    schema = spark.createDataFrame([], "k long, v long, at timestamp").schema
    table = LiveTable(spark, f"{tmp_path}/t", schema, F.col("k") % 2)
    at = dt.datetime(2026, 3, 1)
    assert table.read().count() == 0
    for version in (0, 1, 2, 2, 3, 4):
        rows = spark.createDataFrame([(1, version, at), (10 + version, 0, at)], schema)
        table.merge(rows, version, replace_groups(["k"]))
    assert sorted((r.k, r.v) for r in table.read().collect()) == [(1, 4), (10, 0), (11, 0), (12, 0), (13, 0), (14, 0)]
    kept = [p for p in (tmp_path / "t").glob("version=*/part=1") if p.is_dir()]
    assert len(kept) == 2
    os.remove(tmp_path / "t" / "version=4" / "_SUCCESS")  # as if the last version had not been finished
    assert {r.v for r in LiveTable(spark, f"{tmp_path}/t", schema, F.col("k") % 2).read().where("k = 1").collect()} == {3}
