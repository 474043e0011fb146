"""Shared fixtures: one local Spark session and DuckDB views over the input tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import shutil
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from fairway.session import build_session

TABLES = ["ais_reports", "ais_lines", "route_waypoints", "route_files"]


def data_dir(name: str) -> str:
    """Folder of one scale (``sf0.001`` ...) or the ``odd`` tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "6g"})
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="fairway-test-")
        session.sparkContext.setCheckpointDir(folder)
        session.conf.set("spark.checkpoint.dir", folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def few_odd_reports(tmp_path_factory) -> str:
    """The odd tables with all odd reports, and every thirtieth of the others."""
    source, folder = data_dir("odd"), tmp_path_factory.mktemp("odd")
    for table in ("route_waypoints", "route_files", "ais_lines"):
        shutil.copy(os.path.join(source, f"{table}.parquet"), folder)
    reports = f"read_parquet('{source}/ais_reports.parquet')"
    duckdb.sql(f"""
        SELECT * EXCLUDE (n, k) FROM (
            SELECT *, count(*) OVER (PARTITION BY mmsi, date_time_utc) AS n,
                   row_number() OVER (ORDER BY mmsi, date_time_utc) AS k FROM {reports})
        WHERE k % 30 = 0 OR (n > 1 AND k % 3 = 0) OR lon IS NULL OR lat IS NULL OR length IS NULL
        """).write_parquet(f"{folder}/ais_reports.parquet")
    return str(folder)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute("SET memory_limit = '4GB'")
    con.execute(f"SET temp_directory = '{tempfile.gettempdir()}/duckdb-spill'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(result) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in result), key=repr)


def assert_same_as_sql(spark: SparkSession, df, folder: str, sql: str, digits: int = 9) -> None:
    """Compare a Spark result with DuckDB SQL as multisets, inside DuckDB.

    The Spark result is written to Parquet in a new temporary folder; doubles
    are rounded on both sides, then ``EXCEPT ALL`` runs in both directions, so
    large results never pass through Python.
    """
    with tempfile.TemporaryDirectory(prefix="fairway-result-") as out:
        df.write.mode("overwrite").parquet(f"{out}/got")
        con = duck(folder)
        con.execute(f"CREATE VIEW got_raw AS SELECT * FROM read_parquet('{out}/got/*.parquet')")
        con.execute(f"CREATE VIEW exp_raw AS {sql}")

        def rounded(view: str) -> str:
            cols = con.execute(f"DESCRIBE {view}").fetchall()
            parts = []
            for name, typ, *_ in cols:
                q = f'"{name}"'
                if typ in ("DOUBLE", "FLOAT"):
                    parts.append(f"round({q}, {digits})")
                elif typ.startswith("TIMESTAMP"):
                    parts.append(f"CAST({q} AS TIMESTAMP)")
                else:
                    parts.append(q)
            return f"SELECT {', '.join(parts)} FROM {view}"

        got, exp = rounded("got_raw"), rounded("exp_raw")
        n_got = con.execute("SELECT count(*) FROM got_raw").fetchone()[0]
        n_exp = con.execute("SELECT count(*) FROM exp_raw").fetchone()[0]
        extra = con.execute(f"({got}) EXCEPT ALL ({exp}) LIMIT 5").fetchall()
        missing = con.execute(f"({exp}) EXCEPT ALL ({got}) LIMIT 5").fetchall()
        assert n_got == n_exp and not extra and not missing, (n_got, n_exp, missing, extra)


def assert_same_rows(got, expected) -> None:
    """Compare two results as multisets of normalised rows."""
    g, e = Counter(rows_of(got)), Counter(rows_of(expected))
    missing = list((e - g).elements())[:5]
    extra = list((g - e).elements())[:5]
    assert not missing and not extra, (sum(g.values()), sum(e.values()), missing, extra)
