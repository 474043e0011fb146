"""Streaming jobs: exactly-once ingest across restarts, and stream equals batch."""

from __future__ import annotations

import os
import tempfile

from fairway.sources import feed as parse
from fairway.sources.csv_io import write_replicas
from fairway.streaming.feed import feed_file_stream, read_latest

HEADER = "mmsi;imo_nr;length;date_time_utc;lon;lat;sog;cog;true_heading;nav_status;message_nr"


def _line(mmsi, ts, lon, lat):
    return f"{mmsi};;;{ts};{lon};{lat};;;;;"


# Made-up feed files for the test: two vessels, a header, a bad date, a
# retransmitted line and a line with too few fields.
FILES = {
    "ais_1.csv": [HEADER, _line(1, "2026-03-01 00:00:05", "0.10", "0.10"),
                  _line(1, "2026-03-01 00:10:00", "0.20", "0.20"),
                  _line(2, "2026-02-30 00:00:00", "0.1", "0.1"), "1;2;3"],
    "ais_2.csv": [HEADER, _line(2, "2026-03-01 00:30:00", "0.95", "0.90"),
                  _line(1, "2026-03-01 00:10:00", "0.20", "0.20")],
    "ais_3.csv": [HEADER, _line(1, "2026-03-01 01:00:00", "0.50", "0.50"),
                  _line(2, "2026-03-01 01:30:00", "0.91", "0.92")],
}


def _write(folder, names):
    os.makedirs(folder, exist_ok=True)
    for i, name in enumerate(names):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
            out.write("".join(line + "\n" for line in FILES[name]))
        os.utime(os.path.join(folder, name), (1_700_000_000 + i, 1_700_000_000 + i))


def _batch_lines(spark):
    rows = [(f"feed/{n}", i + 1, line) for n, lines in FILES.items()
            for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_file_stream_numbers_lines(spark):
    work = tempfile.mkdtemp(prefix="fairway-stream-")
    _write(f"{work}/feed", sorted(FILES))
    out = f"{work}/lines"
    q = (feed_file_stream(spark, f"{work}/feed").writeStream.format("parquet")
         .option("path", out).option("checkpointLocation", f"{work}/ck")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted(tuple(r) for r in _batch_lines(spark).collect())


def _replicas(spark, work):
    rows = [(0, 0.1, 0.1, "North", 1), (0, 0.5, 0.5, "North", 2), (0, 0.2, 0.2, "South", 1),
            (4, 0.9, 0.9, "East", 1), (4, 0.2, 0.2, "East", 2)]
    df = spark.createDataFrame(rows, "cell int, latitude double, longitude double, "
                                     "route_name string, waypoint_id int")
    write_replicas(df, f"{work}/replicas")
    return df


def test_a_line_is_split_and_typed_once(spark):
    rows = [(_line(7, "2026-03-01 00:00:05", "0.10", "0.20"),), (_line(7, "2026-03-01 00:00:05", "0.10", "0.20") + ";",),
            (_line(7, "2026-02-30 00:00:05", "0.10", "0.20"),), (_line(7, "2026-03-01 00:00:05", "", "0.20"),), ("mmsi" + ";" * 10,), ("",), (None,)]
    fixes = parse.parse_fixes(spark.createDataFrame(rows, "line string"), keep=[])
    assert [(r["mmsi"], r["lon"], r["lat"]) for r in fixes.collect()] == [(7, 0.1, 0.2)]
    plan = fixes._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("split("), plan.count("gettimestamp(")) == (1, 1)


def test_latest_versions_are_read_without_shuffling_rows(spark):
    path = tempfile.mkdtemp(prefix="fairway-stream-")
    rows = lambda text: spark.createDataFrame(text, "k int, value string")
    rows([(1, "old"), (1, "older"), (2, "kept"), (None, "old")]).write.parquet(f"{path}/batch_id=0")
    rows([(1, "new"), (None, "new")]).write.parquet(f"{path}/batch_id=3")
    latest = read_latest(spark, path, rows([]).schema, ["k"])
    assert sorted((str(r["k"]), r["value"]) for r in latest.collect()) == [("1", "new"), ("2", "kept"), ("None", "new")]
    plan = latest._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "rightHint=(strategy=broadcast)" in plan
