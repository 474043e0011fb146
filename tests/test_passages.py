"""Passages and episodes: against SQL over the tables, and small voyages by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from fairway.operators import passages
from fairway.plans import passage_jobs, vessel_routes
from tests.conftest import assert_same_as_sql, data_dir

START = dt.datetime(2026, 3, 1)
WAYPOINTS = [("R", 1, 0.0, 0.0), ("R", 2, 0.0, 1.0), ("R", 3, 0.0, 2.0), ("S", 1, 0.0, 2.0), ("S", 2, 0.0, 2.15)]


@pytest.mark.parametrize("job,sql", [(passage_jobs.route_passages, passage_jobs.ROUTE_PASSAGES_SQL), (passage_jobs.off_route_episodes, passage_jobs.OFF_ROUTE_EPISODES_SQL)],
                         ids=["route_passages", "off_route_episodes"])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_jobs_match_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_as_sql(spark, job(spark, folder), folder, sql)


def test_passages_by_hand(spark):
    # hours and longitudes of a made-up vessel: it waits at the start, sails over midnight, turns back, and sails once more
    track = [(0, 0.0), (20, 0.05), (22, 0.5), (22, 0.6), (30, 1.2), (40, 1.95), (41, 2.0), (60, 0.0), (61, 0.4), (62, 0.0), (800, 2.09)]
    fixes = spark.createDataFrame([(1, START + dt.timedelta(hours=h), x, 0.0) for h, x in track + track[:3]], "mmsi long, date_time_utc timestamp, lon double, lat double")
    waypoints = spark.createDataFrame(WAYPOINTS, "route_name string, waypoint_id int, latitude double, longitude double")
    rows = sorted(passages.route_passages(fixes, waypoints).where("route_name = 'R'").collect())
    hours = lambda t: (t - START).total_seconds() / 3600
    assert [(hours(r.departed), hours(r.arrived), r.duration_s, r.fixes, round(r.max_distance, 6)) for r in rows] == [
        (20, 40, 72000.0, 4, 0.5), (62, 800, 738 * 3600.0, 2, 0.09)]
    # 2.09 is nearer to the end of S, 2.05 would be nearer to its start
    near = {(hours(r.date_time_utc), r.at_start, r.at_end) for r in passages.calls(fixes, waypoints).where("route_name = 'S'").collect()}
    assert near == {(40, True, False), (41, True, False), (800, False, True)}


def test_episodes_cross_midnight(spark):
    off = [0, 1, 1, 0, 0, 1, 1, 1]
    rows = [(1, START + dt.timedelta(hours=9 * i), "R", 0.1 + 0.1 * d * (1 + (i == 6))) for i, d in enumerate(off)] + [(1, START + dt.timedelta(hours=9), "R", 0.3)]
    found = sorted(passages.off_route_episodes(spark.createDataFrame(rows, "mmsi long, date_time_utc timestamp, route_name string, distance double")).collect())
    at = lambda t: (t - START).total_seconds() / 3600 / 9
    assert [(at(r.started), at(r.ended), r.moments, round(r.max_distance, 6), at(r.peak_at)) for r in found] == [(1, 2, 2, 0.2, 1), (5, 7, 3, 0.3, 6)]


def test_forecasts_learn_from_the_past_only(spark, tmp_path):
    day = lambda n: dt.datetime(2026, 3, n)
    past = [(1, "R", 1, 100.0), (1, "R", 2, 300.0), (2, "R", 3, 600.0), (2, "S", 4, 50.0)]
    late = [(1, "R", 11, 9999.0), (3, "R", 11, 9999.0), (2, "T", 12, 9999.0), (2, "S", 12, 9999.0)]
    rows = [(m, r, day(d), day(d) + dt.timedelta(seconds=s), s) for m, r, d, s in past + late] + [(1, "R", day(9), day(11), 172800.0)]
    found = spark.createDataFrame(rows, "mmsi long, route_name string, departed timestamp, arrived timestamp, duration_s double")
    told = passage_jobs.forecast_passages(spark, found, day(10), f"{tmp_path}/model")
    # of vessel 1, two passages of 200 s in the middle count two thirds; the median of route R is 300 s
    assert {(r.mmsi, r.route_name): (round(r.forecast_s, 6), r.plain_s) for r in told.collect()} == {
        (1, "R"): (round(700 / 3, 6), 300.0), (3, "R"): (300.0, 300.0), (2, "T"): (200.0, 200.0), (2, "S"): (50.0, 50.0)}
    nothing = passage_jobs.forecast_passages(spark, found, day(1), f"{tmp_path}/empty").collect()
    assert len(nothing) == len(rows) and {r.forecast_s for r in nothing} == {None}


def test_forecasts_beat_the_plain_one(spark, tmp_path):
    found = passage_jobs.route_passages(spark, data_dir("sf0.1"))
    error = passage_jobs.forecast_error(passage_jobs.forecast_passages(spark, found, passage_jobs.FORECAST_FROM, f"{tmp_path}/model")).first()
    assert error.passages > 500 and error.mean_error_s < 0.7 * error.plain_error_s


def test_a_busy_vessel_is_spread_over_tasks(spark):
    """Reports meet the route that their vessel follows without being brought together by vessel."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = vessel_routes.route_deviation(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
