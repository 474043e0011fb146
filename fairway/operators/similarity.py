"""Trajectory similarity measures.

Lock-step measures compare the i-th points of two trajectories and are plain
column expressions (``slice``, ``zip_with``, ``aggregate``) that stay in the
JVM.  Dynamic time warping and longest common subsequence are dynamic
programmes over all point pairs.  The points of the vessels stream through a
NumPy kernel (``mapInArrow``) in time order; only the last column of the DP matrix
is carried from one Arrow batch to the next, so a track of any length needs the
memory of one batch.  For warping the kernel sweeps the anti-diagonals, which keeps
the textbook recurrence and the order of its floating-point operations.  For the
common subsequence only matching points count, and a column is one number of bits.

Different routes are stacked into one vector and swept together.  Equal route
tracks (one route in several cells, say) are scored once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from fairway.operators.areas import staged
from fairway.operators.matching import broadcast_if_small

# Default matching tolerance of the longest common subsequence, in degrees.
LCS_EPS = 0.05

# Route points that are swept together; a larger catalogue is spread over more tasks.
BUNDLE_POINTS = 4096

# Fewest kernel tasks per core: each row is CPU work far out of proportion to
# its bytes, so size-based coalescing would pack small inputs into one task.
KERNEL_TASKS_PER_CORE = 2

# Shares of the tracks per task, so that no task gets many more than another.
SHARES_PER_TASK = 8

# Points that the warping kernel sweeps at a time; their distances should fit a core's cache.
PART_POINTS = 512

# The kernel is shipped to the Python workers by value, so executors need
# NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _k(a: str, b: str) -> Column:
    return F.least(F.size(a), F.size(b))


def _pointwise(a: str, b: str, f) -> Column:
    k = _k(a, b)
    return F.zip_with(F.slice(a, 1, k), F.slice(b, 1, k), f)


def _sq(p: Column, q: Column) -> Column:
    dx = p["x"] - q["x"]
    dy = p["y"] - q["y"]
    return dx * dx + dy * dy


def lockstep_mean(a: str = "a", b: str = "b") -> Column:
    """Mean distance between the i-th points over the first ``min(n, m)`` points.

    Summed in sequence order; NaN when either trajectory is empty.
    """
    dists = _pointwise(a, b, lambda p, q: F.sqrt(_sq(p, q)))
    total = F.aggregate(dists, F.lit(0.0), lambda acc, d: acc + d)
    k = _k(a, b)
    return F.when(k > 0, total / k).otherwise(F.lit(float("nan")))


def lockstep_l2(a: str = "a", b: str = "b") -> Column:
    """Root of the summed squared distances between the i-th points."""
    sq = _pointwise(a, b, _sq)
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, d: acc + d))


# ---------------------------------------------------------------------------
# Elastic measures.
# ---------------------------------------------------------------------------

class Sweep:
    """The DP of trajectories ``b``, one after the other, against several stacked trajectories ``a``.

    ``ax``/``ay`` concatenate the ``a`` trajectories, whose lengths are
    ``lengths``.  The points of ``b`` may come in any number of parts.  DTW:
    ``D[0][0] = 0``, other borders infinite, ``D[i][j] = d(i, j) + min(up, left,
    diagonal)``, result ``D[n][m]``.  LCS: borders 0, ``L[i][j] = diagonal + 1``
    when ``d(i, j) <= eps``, else ``max(up, left)``, result ``L[n][m]``.
    """

    def __init__(self, ax, ay, lengths, measure: str, eps: float = LCS_EPS):
        ax, ay = np.asarray(ax, np.float64), np.asarray(ay, np.float64)
        self.run = _Warping(ax, ay, np.asarray(lengths, np.int64)) if measure == "dtw" else _Matches(ax, ay, np.asarray(lengths, np.int64), eps)

    def add(self, bx: np.ndarray, by: np.ndarray, starts=()) -> np.ndarray:
        """Take the next points; those at ``starts`` begin a new ``b``.  One row of scores for each ``b`` that this ends."""
        starts = np.asarray(starts, np.int64)
        found = []
        for at in range(0, len(bx), self.run.part):
            own = starts[(starts >= at) & (starts < at + self.run.part)] - at
            found.append(self.run.add(bx[at:at + self.run.part], by[at:at + self.run.part], own))
        return np.concatenate(found) if found else np.empty((0, len(self.run.lengths)))

    def scores(self) -> np.ndarray:
        """One score per ``a`` trajectory, for the points of the current ``b`` so far."""
        return self.run.scores()


class _Warping:
    """DTW along the anti-diagonals of the matrix, one step for all ``a`` trajectories.

    Row 0 of each trajectory is the border.  A new ``b`` begins with a column that
    is the border too, so many short ones are swept as fast as a long one.
    """

    def __init__(self, ax, ay, lengths):
        self.lengths = lengths
        self.last = np.cumsum(lengths + 1) - 1
        self.row = np.concatenate([np.arange(0), *(np.arange(n + 1) for n in lengths)]).astype(np.int64)
        self.border = np.flatnonzero(self.row == 0)
        inside = self.row > 0
        # routes share waypoints, and a distance to a shared one is measured once; the last place is for row 0
        spots, spot = np.unique(np.stack([ax, ay], axis=1), axis=0, return_inverse=True)
        self.ax, self.ay = np.append(spots, [[0.0, 0.0]], axis=0).T.copy()
        self.spot = np.full(len(self.row), len(spots))
        self.spot[inside] = spot.ravel()
        self.longest = int(self.row.max(initial=0))
        self.of_row = [np.flatnonzero(self.row == i) for i in range(self.longest + 1)]
        self.column = np.where(inside, np.inf, 0.0)
        self.room, self.at = np.empty((0, len(self.row))), np.empty((0, len(self.row)), np.int64)
        self.part = max(PART_POINTS, min(self.longest, 4_000_000 // max(1, len(self.row))))

    def _distances(self, bx, by) -> np.ndarray:
        """Row ``t`` has, for every row ``i`` of the matrix, the distance to column ``t - i``."""
        steps = len(bx) + self.longest
        if len(self.room) < steps:
            self.room = np.empty((steps, len(self.row)))
            self.at = (np.arange(steps)[:, None] + self.longest - self.row) * len(self.ax) + self.spot
        apart = np.full((len(bx) + 2 * self.longest, len(self.ax)), np.inf)
        dx, dy = apart[self.longest:self.longest + len(bx)], by[:, None] - self.ay
        np.subtract(bx[:, None], self.ax, out=dx)
        dx *= dx
        dy *= dy
        dx += dy
        np.sqrt(dx, out=dx)
        return np.take(apart.ravel(), self.at[:steps], out=self.room[:steps], mode="clip")

    def add(self, bx, by, starts) -> np.ndarray:
        place = np.arange(1, len(bx) + 1)
        place += np.searchsorted(starts, place - 1, side="right")
        columns = np.full((2, len(bx) + len(starts) + 1), np.inf)
        columns[:, place] = bx, by
        begins = place[starts] - 1
        d = self._distances(*columns)
        d[:, self.border] = np.inf
        minimum, add = np.minimum, np.add
        least, begun = np.empty(max(0, len(self.row) - 1)), set(begins.tolist())
        d[0, self.border] = self.column[self.border]
        own, above = list(d[:, 1:]), list(d[:, :-1])
        for t in range(1, len(d)):
            minimum(own[t - 1], above[t - 1], least)
            if t > 1:
                minimum(least, above[t - 2], least)
            add(own[t], least, own[t])
            if t in begun:
                d[t, self.border] = 0.0
            if t <= self.longest:
                d[t, self.of_row[t]] = self.column[self.of_row[t]]
        self.column = d[columns.shape[1] - 1 + self.row, np.arange(len(self.row))]
        return d[begins[:, None] - 1 + self.lengths, self.last]

    def scores(self) -> np.ndarray:
        return self.column[self.last]


class _Matches:
    """LCS with a bit per point of the ``a`` trajectories, so that a point of ``b`` takes a few operations on one number.

    A bit is 0 where the subsequence grows by one from a row of the matrix to the
    next.  A bit between two trajectories, always 0, keeps a carry from passing on.
    Points of ``b`` that match nothing change nothing.
    """

    part = 2048

    def __init__(self, ax, ay, lengths, eps):
        self.lengths, self.eps = lengths, eps
        first = np.cumsum(lengths + 1) - lengths - 1
        self.first, self.size = first, int((lengths + 1).sum()) // 8 + 1
        place = np.arange(len(ax)) + np.repeat(np.arange(len(lengths)), lengths)
        order = np.argsort(ax, kind="stable")
        self.ax, self.ay = ax[order], ay[order]
        self.bits = [1 << int(p) for p in place[order]]
        self.fresh = self.open = sum(self.bits)

    def _matching(self, bx, by) -> tuple[list[int], list[int]]:
        """Matching pairs: the point of ``b``, ascending, and the place of the other in ``bits``."""
        reach = self.eps + 1e-9
        low, high = np.searchsorted(self.ax, bx - reach), np.searchsorted(self.ax, bx + reach, side="right")
        n = high - low
        b = np.repeat(np.arange(len(bx)), n)
        a = np.arange(len(b)) + np.repeat(low - np.cumsum(n) + n, n)
        dx, dy = self.ax[a] - bx[b], self.ay[a] - by[b]
        match = np.sqrt(dx * dx + dy * dy) <= self.eps
        return b[match].tolist(), a[match].tolist()

    def add(self, bx, by, starts) -> np.ndarray:
        masks: dict[int, int] = {}
        for b, a in zip(*self._matching(bx, by), strict=True):
            masks[b] = masks.get(b, 0) | self.bits[a]
        ended, following, now = [], iter([*starts.tolist(), len(bx)]), self.open
        start = next(following)
        for b, mask in masks.items():
            while b >= start:
                ended.append(now)
                now, start = self.fresh, next(following)
            hit = now & mask
            now = ((now + hit) | (now ^ hit)) & self.fresh
        while start < len(bx):
            ended.append(now)
            now, start = self.fresh, next(following)
        self.open = now
        return self._lengths(ended)

    def _lengths(self, states: list[int]) -> np.ndarray:
        packed = np.frombuffer(b"".join(s.to_bytes(self.size, "little") for s in states), np.uint8).reshape(len(states), self.size)
        left = np.unpackbits(packed, axis=1, bitorder="little")
        if not len(self.lengths):
            return np.empty((len(states), 0))
        return (self.lengths - np.add.reduceat(left, self.first, axis=1, dtype=np.int64)).astype(np.float64)

    def scores(self) -> np.ndarray:
        return self._lengths([self.open])[0]


def _changes(rows: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Places of the rows whose keys differ from those of the row before."""
    differ = np.zeros(max(0, len(rows) - 1), bool)
    for key in keys:
        a, b = rows[key][1:], rows[key][:-1]
        other = pc.coalesce(pc.not_equal(a, b), pc.not_equal(a.is_null(), b.is_null()))
        differ |= other.to_numpy(zero_copy_only=False)
    return np.flatnonzero(differ) + 1


def _kernel(measure: str, eps: float, keys: list[str]):
    """Scores from rows in which a bundle of routes comes first, then the points of track after track."""
    def scored(names: pa.RecordBatch, bundle: int, scores: np.ndarray, n_points) -> pa.RecordBatch:
        ends = np.arange(len(scores) + 1) * scores.shape[1]
        return pa.RecordBatch.from_arrays(
            [*(names[k] for k in keys), pa.array(np.full(len(scores), bundle, np.int64)),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(scores.ravel(), pa.float64())), pa.array(n_points, pa.int32())],
            [*keys, "bundle", "scores", "n_points"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sweep = bundle = last = None
        n_points = 0
        for batch in batches:
            heads = np.flatnonzero(batch["x"].is_null().to_numpy(zero_copy_only=False))
            for a, b in zip([-1, *heads], [*heads, len(batch)], strict=True):
                if a >= 0:
                    if n_points:
                        yield scored(last, bundle, sweep.scores()[None], [n_points])
                    ax, ay, lengths = (batch[c][int(a)].values.to_numpy() for c in ("ax", "ay", "lengths"))
                    sweep, bundle, last, n_points = Sweep(ax, ay, lengths, measure, eps), batch["bundle"][int(a)].as_py(), None, 0
                if b == a + 1:
                    continue
                points = batch.slice(a + 1, b - a - 1)
                names = points.select(keys)
                x, y = (points[c].to_numpy(zero_copy_only=False) for c in ("x", "y"))
                # the row before the first one tells whether its track goes on
                before = 0 if last is None else 1
                named = pa.RecordBatch.from_arrays([pa.concat_arrays([last[k], names[k]]) for k in keys], keys) if before else names
                starts = _changes(named, keys)
                scores = sweep.add(x, y, starts - before)
                if len(starts):
                    counts = np.diff(starts - before, prepend=0)
                    counts[0] += n_points
                    yield scored(named.take(pa.array(starts - 1)), bundle, scores, counts)
                    n_points = 0
                n_points += len(x) - (starts[-1] - before if len(starts) else 0)
                last = names.slice(len(names) - 1)
        if n_points:
            yield scored(last, bundle, sweep.scores()[None], [n_points])
    return run


def stacked_routes(routes: DataFrame) -> DataFrame:
    """Route tracks in bundles, ready to be scored: ``bundle, ax, ay, lengths, names``.

    ``routes`` has ``points``, an array of ``struct(x, y)``, and columns that name
    it.  Equal tracks are stacked once; ``names`` has the names of each.  The
    bundles are written to the checkpoint folder.
    """
    names = [F.col(c) for c in routes.columns if c != "points"]
    different = staged(routes.groupBy("points").agg(F.collect_list(F.struct(*names)).alias("names")), "route-tracks")
    n_points = different.agg(F.sum(F.size("points"))).first()[0] or 0
    bundle = F.pmod(F.xxhash64("points"), F.lit(n_points // BUNDLE_POINTS + 1)).alias("bundle")
    stacked = different.groupBy(bundle).agg(F.collect_list(F.struct("points", "names")).alias("r"))
    each = lambda field: F.flatten(F.transform("r", lambda r: r["points"][field]))
    bundles = stacked.select("bundle", each("x").alias("ax"), each("y").alias("ay"),
                             F.transform("r", lambda r: F.size(r["points"])).alias("lengths"), F.col("r.names").alias("names"))
    return broadcast_if_small(staged(bundles, "route-bundles"), F.size("ax"))


def score_points(points: DataFrame, keys: list[str], routes: DataFrame, measure: str,
                 eps: float = LCS_EPS) -> DataFrame:
    """DTW or LCS of every track with every route track.

    ``points`` has ``keys`` (which name the track), ``at`` (a number that orders
    it), ``x`` and ``y``; ties in ``at`` are ordered by x, then y.  ``routes`` has
    ``points``, an array of ``struct(x, y)``, and columns that name it.  Returns
    the keys, those columns, ``<dtw|lcs>`` and ``n_points``, the track's length.
    """
    return score_stacked(points, keys, stacked_routes(routes), measure, eps)


def score_stacked(points: DataFrame, keys: list[str], bundles: DataFrame, measure: str, eps: float = LCS_EPS) -> DataFrame:
    """As :func:`score_points`, with routes that :func:`stacked_routes` prepared.

    Tracks are dealt into shares, and each share meets a bundle once, however
    many tracks it has.
    """
    if measure not in ("dtw", "lcs"):
        raise ValueError("measure is 'dtw' or 'lcs'")
    spark = points.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism * KERNEL_TASKS_PER_CORE, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shares = tasks * SHARES_PER_TASK
    heads = spark.range(shares).withColumnRenamed("id", "share").crossJoin(bundles.drop("names"))
    dealt = points.withColumn("share", F.pmod(F.xxhash64(*keys), F.lit(shares))).crossJoin(bundles.select("bundle"))
    rows = heads.unionByName(dealt, allowMissingColumns=True)
    ordered = rows.repartition(tasks, "share", "bundle").sortWithinPartitions("share", "bundle", F.col("ax").isNull(), *keys, "at", "x", "y")
    # Spark measures an Arrow batch after every row and then goes through all null lists again, but not through empty ones
    lists = [F.coalesce(c, F.array().cast(ordered.schema[c].dataType)).alias(c) for c in ("ax", "ay", "lengths")]
    schema = StructType([*points.select(*keys).schema.fields, StructField("bundle", LongType()),
                         StructField("scores", ArrayType(DoubleType())), StructField("n_points", IntegerType())])
    scores = ordered.select(*keys, "bundle", *lists, "x", "y").mapInArrow(_kernel(measure, eps, keys), schema)
    names = bundles.select("bundle", F.posexplode("names").alias("_place", "_names")).select("bundle", "_place", F.inline("_names"))
    found = scores.join(names, "bundle").withColumn(measure, F.get("scores", F.col("_place")))
    return found.select(*keys, *(c for c in names.columns if c not in ("bundle", "_place")), measure, "n_points")


def best_route(scores: DataFrame, keys: list[str], measure: str) -> DataFrame:
    """The route with the least DTW or greatest LCS per ``keys``; ties go to the lowest name."""
    sign = 1.0 if measure == "dtw" else -1.0
    best = F.min(F.struct((F.col(measure) * sign).alias("rank"), "route_name")).alias("b")
    return scores.groupBy(*keys).agg(best).select(*keys, "b.route_name", (F.col("b.rank") * sign).alias(measure))
