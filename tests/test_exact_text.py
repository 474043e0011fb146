"""Text that must come back unchanged, and searches over catalogues of any size.  All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from fairway.sources import csv_io, feed

NAMES = [" lead", "tail ", "", None, 'quo"te', "two\nlines", "a,b", "\\", "Sørvik–Ulvholm", '"']


def test_names_survive_the_export(spark, tmp_path):
    rows = [(n, i, 59.5, float(i)) for i, n in enumerate(NAMES)]
    table = spark.createDataFrame(rows, "route_name string, waypoint_id int, latitude double, longitude double")
    csv_io.write_waypoints(table, f"{tmp_path}/out")
    back = csv_io.read_waypoints(spark, f"{tmp_path}/out").collect()
    assert {r.waypoint_id: r.route_name for r in back} == dict(enumerate(NAMES)) and len(back) == len(NAMES)


@pytest.mark.parametrize("end", ["\r", "\n", " "])
def test_white_space_makes_a_field_invalid(spark, end):
    row = spark.range(1).select(
        feed.typed_mmsi(F.lit("1" + end)), feed.typed_decimal(F.lit("2.0" + end)), feed.typed_time(F.lit("2026-03-01 00:00:00" + end)))
    assert tuple(row.first()) == (None, None, None)
