"""Whitening of embeddings: leading principal components, scaled to unit variance.

The covariance matrix is never built.  A pass over the vectors multiplies it
with a narrow block of directions: every task centres its vectors and sums
``X'(XQ)`` over them, and Spark adds up the sums.  A Chebyshev polynomial of the
covariance, worked out by its three-term recurrence with one pass a degree,
damps all directions of small variance in the block.  QR and a Rayleigh-Ritz
step then turn the block to the best estimates of the components, until their
residuals certify them to double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairway.llm.common import stage

#: Directions carried along beside the wanted ones; they speed up the damping.
GUARD = 16
#: Passes in one polynomial, at most.
DEGREE = 6
#: Growth of the strongest direction in one polynomial that leaves the weakest wanted one its digits.
GROWTH = 1e12
#: Largest residual, as a share of the greatest variance, of a certified component.
RESIDUAL = 1e-13
#: Components of a smaller share of the greatest variance have no variance but rounding.
NO_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with sums ``sums``; unit ``components`` (one a column) and their ``variances``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    passes: int


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector has only finite numbers and the most common length.

    Of equally common lengths the greatest counts.  An empty vector is never usable.
    """
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    kept = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)
    lengths = kept.groupBy(F.size(column).alias("length")).count()
    usual = lengths.agg(F.max(F.struct("count", "length"))).first()[0]
    return kept.where(F.size(column) == (usual["length"] if usual else 0))


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Distance to the mean; of whole numbers, the only rounding is that of the result."""
    return (n * x - sums) / n if x.dtype.kind == "i" else x - sums / n


def _summed(vectors: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray], number: str) -> np.ndarray:
    """The sum of ``part(matrix)`` over all blocks of vectors.

    A task adds up its own blocks and Spark adds those of the tasks, entry by
    entry, so the size of the result alone reaches the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch, column)).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"part": pa.array([total.tolist()], pa.list_(pa.int64() if number == "long" else pa.float64()))})

    sums = vectors.select(column).mapInArrow(run, f"part array<{number}>").select(F.posexplode("part").alias("at", "value"))
    rows = sums.groupBy("at").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(rows, key=lambda r: r["at"])])


def fit(vectors: DataFrame, components: int = 32, column: str = "embedding") -> Whitening:
    """Learn the leading components of ``vectors``, which should be usable and staged.

    At most ``components`` are found, by falling variance; directions without
    variance are left out, so equal vectors have none.  Sums of whole numbers
    are exact.
    """
    whole = "double" not in vectors.schema[column].dataType.simpleString()
    sums = _summed(vectors, column, lambda x: np.append(x.sum(axis=0), len(x)), "long" if whole else "double")
    if not len(sums):
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0, 0)
    n, sums = int(sums[-1]), sums[:-1]
    size, passes = len(sums), 0
    total = float(_summed(vectors, column, lambda x: np.square(_centred(x, n, sums)).sum(keepdims=True), "double")[0]) / n

    def spread(block: np.ndarray) -> np.ndarray:
        """The covariance times ``block``: one pass over all vectors."""
        nonlocal passes
        passes += 1

        def part(x: np.ndarray) -> np.ndarray:
            centred = _centred(x, n, sums)
            return centred.T @ (centred @ block)
        return _summed(vectors, column, part, "double").reshape(block.shape) / n

    wanted, width = min(components, size), min(components + GUARD, size)
    block = np.linalg.qr(np.random.default_rng(size).normal(size=(size, width)))[0]
    lowest, best = np.inf, np.inf
    while True:
        spread_block = spread(block)
        values, turn = np.linalg.eigh((block.T @ spread_block + spread_block.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, spread_block = block @ turn, spread_block @ turn
        residual = np.linalg.norm(spread_block - block * values, axis=0)[:wanted].max()
        if width == size or residual <= RESIDUAL * values[0]:
            break
        if passes > 100 and residual >= best:
            raise ArithmeticError(f"components not certified: residual {residual / values[0]:.1e} after {passes} passes")
        best = min(best, residual)
        lowest = min(lowest, values[-1])
        middle, half = _damped(lowest, values[(wanted + width) // 2], values[0])
        block = _filtered(spread, block, spread_block, middle, half, (values[0] - middle) / half)
    kept = values[:wanted] > NO_VARIANCE * max(values[0], 0)
    return Whitening(n, sums, block[:, :wanted][:, kept], values[:wanted][kept], total, passes)


def _damped(low: float, high: float, greatest: float) -> tuple[float, float]:
    """Middle and half width of the range of variances to damp."""
    return (high + low) / 2, max((high - low) / 2, 1e-6 * greatest)


def _filtered(spread, block: np.ndarray, spread_block: np.ndarray, middle: float, half: float, top: float) -> np.ndarray:
    """An orthonormal basis of the Chebyshev polynomial of the covariance times ``block``.

    ``top`` is where the greatest variance lies if the damped range is -1 to 1.
    The recurrence is scaled so that its direction keeps its length.
    """
    degree = max(1, min(DEGREE, int(np.log(GROWTH) / np.arccosh(top))))
    first = scale = 1 / top
    before, now = block, (spread_block - middle * block) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (spread(now) - middle * now) * (2 * following / half) - scale * following * before
        scale = following
    return np.linalg.qr(now)[0]


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Add ``whitened`` (one number a component) and ``deviation`` to usable vectors.

    ``deviation`` is the squared distance to the mean times ``n`` squared, which
    is a whole number for whole vectors; null where it exceeds 64 bits.
    """
    whole = "double" not in vectors.schema[column].dataType.simpleString()
    number = pa.int64() if whole else pa.float64()
    fields = [f for f in vectors.schema.fields if f.name not in ("whitened", "deviation")]
    names = [f.name for f in fields]
    scaled = model.components / np.sqrt(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch, column)
            found = _centred(x, model.n, model.sums) @ scaled
            off = model.n * x - model.sums
            fits = np.square(off.astype(float)).sum(axis=1) < 9.2e18 if whole else np.ones(len(x), bool)
            starts = np.arange(0, found.size + 1, found.shape[1], dtype=np.int32) if found.shape[1] else np.zeros(len(x) + 1, np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.ListArray.from_arrays(starts, found.ravel()),
                 pa.array(np.square(off).sum(axis=1), number, mask=~fits)], names=[*names, "whitened", "deviation"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return vectors.select(*names).mapInArrow(run, f"{kept}, whitened array<double>, deviation {'long' if whole else 'double'}")


def identity_error(whitened: DataFrame) -> float:
    """Largest entry of the covariance of ``whitened`` minus the identity, over all rows."""
    def part(w: np.ndarray) -> np.ndarray:
        ones = np.column_stack([w, np.ones(len(w))])
        return ones.T @ ones
    sums = _summed(whitened, "whitened", part, "double")
    if len(sums) < 2:
        return 0.0
    sums = sums.reshape(int(np.sqrt(len(sums))), -1) / sums[-1]
    covariance = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whitened_components(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Whiten ``vec_id, embedding`` and return one row per vector and component.

    Returns ``vec_id, component`` (from 1, by falling variance), ``n`` (vectors
    learned from), ``deviation``, ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error``.  Vectors that are null, hold
    null, NaN or infinite entries or have an unusual length are left out;
    repeated rows count and return as often as they come; other columns are
    ignored.  An empty table, and one of equal vectors, give no rows.
    """
    staged = stage(usable(vectors.select("vec_id", "embedding")), "vectors")
    model = fit(staged, components)
    found = stage(whiten(staged, model).drop("embedding"), "whitened")
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances)) if model.n else F.array(F.lit(0.0))
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(identity_error(found)).alias("identity_error"))
