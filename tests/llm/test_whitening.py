"""Whitened vectors against an eigendecomposition of the whole covariance matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fairway.llm.whitening import fit, usable, whiten, whitened_components

SCHEMA = "vec_id long, embedding array<{}>, component string, whitened double"


def _table(spark, vectors, number="long"):
    rows = [(i, None if v is None else [None if c is None else c for c in v], "x", 0.5) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA.format(number)).repartition(3)


def _expected(x, k):
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n if x.dtype.kind == "i" else x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    return centred @ vectors[:, ::-1][:, :k] / np.sqrt(values[::-1][:k]), values[::-1] / values.sum(), np.square(n * x - sums).sum(axis=1)


@pytest.mark.parametrize("size,k", [(40, 8), (12, 12), (3, 32)])
def test_components_equal_full_decomposition(spark, size, k):
    draw = np.random.default_rng(size)
    x = np.floor(draw.normal(size=(120, size)) * draw.uniform(5, 40, size)).astype(int) + 1_000_000
    rows = whitened_components(_table(spark, x.tolist()), k).toPandas().sort_values(["vec_id", "component"])
    k = min(k, size)
    whitened, shares, deviation = _expected(x, k)
    got = rows["whitened"].to_numpy().reshape(-1, k)
    assert np.allclose(got * np.sign((got * whitened).sum(axis=0)), whitened, atol=1e-9)
    assert np.allclose(rows["explained"].to_numpy()[:k], shares[:k], rtol=1e-10)
    assert (rows["deviation"].to_numpy()[::k] == deviation).all() and set(rows["n"]) == {120}
    assert rows["identity_error"].max() < 1e-9


def test_strong_and_equal_variances(spark):
    """One direction a million times the others, which are all alike."""
    draw = np.random.default_rng(1)
    x = np.linalg.qr(draw.normal(size=(200, 40)))[0] * np.r_[1000.0, np.ones(39)]
    staged = _table(spark, x.tolist(), "double").cache()
    model = fit(staged, 8)
    assert model.variances.shape == (8,) and np.allclose(model.components.T @ model.components, np.eye(8))
    whitened = np.array([r.whitened for r in whiten(staged, model).collect()])
    assert np.allclose(whitened.T @ whitened / 200, np.eye(8), atol=1e-8)


def test_odd_vectors(spark):
    odd = [None, [1.0, None], [math.nan, 1.0], [1.0, math.inf], [], [1.0], [1.0, 2.0], [1.0, 2.0], [3.0, 2.0]]
    table = _table(spark, odd, "float")
    assert sorted(r.vec_id for r in usable(table).collect()) == [6, 7, 8]
    rows = whitened_components(table).collect()  # the second direction has no variance
    assert sorted((r.vec_id, r.component) for r in rows) == [(6, 1), (7, 1), (8, 1)]
    assert whitened_components(table.where("vec_id IN (6, 7)")).count() == 0
    assert whitened_components(table.where("vec_id < 4")).count() == 0
