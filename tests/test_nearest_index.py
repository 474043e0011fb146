"""The nearest waypoint through the index, against all pairs.  All rows are made up."""

from __future__ import annotations

import math
import random

from fairway.operators.matching import nearest_route

WAYPOINT = "route_name string, waypoint_id int, longitude double, latitude double, cell int"


def _nearest(lon, lat, points):
    """Least (distance, route, waypoint) with the arithmetic of the library."""
    return min((math.sqrt((lon - p[2]) * (lon - p[2]) + (lat - p[3]) * (lat - p[3])), p[0], p[1]) for p in points)


def test_without_waypoints_every_fix_keeps_its_row(spark):
    fixes = spark.createDataFrame([(1.0, 2.0), (1.0, 2.0)], "lon double, lat double")
    found = nearest_route(fixes, spark.createDataFrame([("a", 1, None, 2.0, 0)], WAYPOINT)).collect()
    assert [tuple(r) for r in found] == [(1.0, 2.0, None, None)] * 2
