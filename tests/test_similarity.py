"""Similarity measures and trajectory jobs against brute force and reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from fairway.operators import similarity as S
from fairway.operators import trajectories as T


def dtw_naive(a, b):
    n, m = len(a), len(b)
    inf = float("inf")
    d = [[inf] * (m + 1) for _ in range(n + 1)]
    d[0][0] = 0.0
    for i in range(1, n + 1):
        for j in range(1, m + 1):
            dx, dy = a[i - 1][0] - b[j - 1][0], a[i - 1][1] - b[j - 1][1]
            d[i][j] = math.sqrt(dx * dx + dy * dy) + min(d[i - 1][j], d[i][j - 1], d[i - 1][j - 1])
    return d[n][m]


def lcs_naive(a, b, eps):
    n, m = len(a), len(b)
    t = [[0] * (m + 1) for _ in range(n + 1)]
    for i in range(1, n + 1):
        for j in range(1, m + 1):
            dx, dy = a[i - 1][0] - b[j - 1][0], a[i - 1][1] - b[j - 1][1]
            if math.sqrt(dx * dx + dy * dy) <= eps:
                t[i][j] = t[i - 1][j - 1] + 1
            else:
                t[i][j] = max(t[i - 1][j], t[i][j - 1])
    return float(t[n][m])


def elastic_scores(bx, by, ax, ay, lengths, measure, eps=S.LCS_EPS, cuts=()):
    """Scores of one trajectory, given to the kernel in parts that end at ``cuts``."""
    sweep = S.Sweep(ax, ay, lengths, measure, eps)
    for a, b in zip([0, *cuts], [*cuts, len(bx)], strict=True):
        sweep.add(bx[a:b], by[a:b])
    return sweep.scores()


def test_kernel_equals_textbook_recurrence():
    rng = np.random.default_rng(7)
    for _ in range(150):
        b = rng.random((int(rng.integers(1, 30)), 2)) * 0.3
        routes = [rng.random((int(rng.integers(1, 10)), 2)) * 0.3
                  for _ in range(int(rng.integers(1, 5)))]
        ax = np.concatenate([r[:, 0] for r in routes])
        ay = np.concatenate([r[:, 1] for r in routes])
        lengths = [len(r) for r in routes]
        cuts = sorted(rng.integers(0, len(b) + 1, int(rng.integers(0, 4))).tolist())
        dtw = elastic_scores(b[:, 0], b[:, 1], ax, ay, lengths, "dtw", cuts=cuts)
        lcs = elastic_scores(b[:, 0], b[:, 1], ax, ay, lengths, "lcs", 0.05, cuts)
        for k, r in enumerate(routes):
            assert dtw[k] == dtw_naive(r.tolist(), b.tolist())
            assert lcs[k] == lcs_naive(r.tolist(), b.tolist(), 0.05)


@pytest.mark.parametrize("measure", ["dtw", "lcs"])
def test_kernel_takes_many_short_tracks_together(measure):
    rng = np.random.default_rng(11)
    (x, y), (ax, ay), lengths = rng.random((2, 700)) * 0.3, rng.random((2, 30)) * 0.3, [10, 0, 5, 15]
    starts = sorted({1, 2, 512, 699, *rng.integers(1, 700, 150).tolist()})
    sweep = S.Sweep(ax, ay, lengths, measure)
    found = [*sweep.add(x, y, starts), sweep.scores()]
    for scores, a, b in zip(found, [0, *starts], [*starts, 700], strict=True):
        assert scores.tolist() == elastic_scores(x[a:b], y[a:b], ax, ay, lengths, measure).tolist()


def test_kernel_edge_cases():
    one = np.array([0.0]), np.array([0.0])
    empty = np.array([]), np.array([])
    assert elastic_scores(*one, *one, [1], "dtw")[0] == 0.0
    assert elastic_scores(*one, *empty, [0], "dtw")[0] == math.inf
    assert elastic_scores(*empty, *empty, [0], "dtw")[0] == 0.0
    assert elastic_scores(*empty, *one, [1], "lcs")[0] == 0.0
    # Equal sequences: DTW 0, LCS the full length; symmetric in a and b.
    x, y = np.array([0.0, 0.1, 0.2]), np.array([1.0, 1.1, 1.3])
    assert elastic_scores(x, y, x, y, [3], "dtw")[0] == 0.0
    assert elastic_scores(x, y, x, y, [3], "lcs", 0.0)[0] == 3.0
    x2, y2 = np.array([0.05, 0.3]), np.array([1.0, 1.2])
    assert elastic_scores(x, y, x2, y2, [2], "dtw")[0] == \
        elastic_scores(x2, y2, x, y, [3], "dtw")[0]


def test_warping_measures_a_shared_waypoint_once():
    """Two routes over the same three waypoints, there and back, one of them with a stop."""
    x, y = np.array([0.0, 1.0, 2.0, 2.0, 1.0, 1.0, 0.0]), np.array([0.0, 0.5, 0.0, 0.0, 0.5, 0.5, 0.0])
    bx, by = np.array([0.1, 1.2, 1.9]), np.array([0.0, 0.4, 0.1])
    both = S.Sweep(x, y, [3, 4], "dtw")
    assert len(both.run.ax) == 3 + 1  # and one place for the border
    both.add(bx, by)
    alone = [S.Sweep(x[a:b], y[a:b], [b - a], "dtw") for a, b in ((0, 3), (3, 7))]
    for sweep in alone:
        sweep.add(bx, by)
    assert both.scores().tolist() == [sweep.scores()[0] for sweep in alone]


def test_lockstep_columns(spark):
    rows = [([(0.0, 0.0), (1.0, 0.0), (5.0, 5.0)], [(0.0, 3.0), (1.0, 4.0)]),
            ([(0.0, 0.0)], [(0.0, 0.0), (9.0, 9.0)])]
    df = spark.createDataFrame(rows, "a array<struct<x:double,y:double>>, "
                                     "b array<struct<x:double,y:double>>")
    got = df.select(S.lockstep_mean().alias("m"), S.lockstep_l2().alias("l2")).collect()
    assert got[0]["m"] == pytest.approx(3.5) and got[0]["l2"] == pytest.approx(5.0)
    assert got[1]["m"] == 0.0 and got[1]["l2"] == 0.0


def test_time_batches_example(spark):
    base = dt.datetime(2026, 3, 1)
    offsets = [(0, 0), (300, 59), (301, 0), (500, 0), (602, 0), (602, 0)]
    rows = [(1, base + dt.timedelta(minutes=m, seconds=s), 0.0, 0.0) for m, s in offsets]
    rows.append((2, base, None, None))
    df = spark.createDataFrame(list(reversed(rows)),
                               "mmsi long, date_time_utc timestamp, lon double, lat double")
    got = sorted((r["mmsi"], r["date_time_utc"], r["batch_no"])
                 for r in T.time_batches(df).collect())
    assert [b for m, _, b in got if m == 1] == [0, 0, 1, 1, 2, 2]
    assert [b for m, _, b in got if m == 2] == [0]


def _batches_naive(times):
    anchor, batch, out = None, -1, {}
    for t in sorted(set(times)):
        if anchor is None or (t - anchor).total_seconds() // 60 > 300:
            anchor, batch = t, batch + 1
        out[t] = batch
    return out


def test_kernel_is_sent_no_null_lists(spark, monkeypatch):
    """Spark goes through the null lists of an Arrow batch after every row, which takes far longer than the scoring."""
    real = S._kernel

    def checked(*args):
        score = real(*args)

        def run(batches):
            def seen():
                for batch in batches:
                    assert not any(batch[c].null_count for c in ("ax", "ay", "lengths"))
                    yield batch
            yield from score(seen())
        return run

    monkeypatch.setattr(S, "_kernel", checked)
    points = spark.createDataFrame([(v, t, t / 10, 50.0) for v in (1, 2) for t in range(3)], "mmsi long, at long, x double, y double")
    routes = spark.createDataFrame([("A", [(0.0, 50.0), (0.2, 50.0)])], "route_name string, points array<struct<x: double, y: double>>")
    found = S.score_points(points, ["mmsi"], routes, "lcs").collect()
    assert {(r.mmsi, r.route_name, r.lcs, r.n_points) for r in found} == {(1, "A", 2.0, 3), (2, "A", 2.0, 3)}
