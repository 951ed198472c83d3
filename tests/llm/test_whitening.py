"""Singular values and components against a dense eigenvalue solver, and whitening of small tables."""

import math

import numpy as np
import pytest

from courtsync.llm.bidiagonal import principal
from courtsync.llm.whitening import whitened

RNG = np.random.default_rng(4)
TURN = np.linalg.qr(RNG.normal(size=(24, 24)))[0]


@pytest.mark.parametrize("rows", [
    RNG.normal(size=(90, 24)), RNG.normal(size=(90, 24)) * np.logspace(0, -7, 24), np.diag([3.0] * 5 + [2.0] * 9 + [1.0] * 10) @ TURN,
    np.outer(RNG.normal(size=90), RNG.normal(size=24)), np.eye(24), np.zeros((24, 24)), RNG.normal(size=(3, 1))])
def test_principal_equals_a_dense_solver(rows):
    r = np.linalg.qr(rows, mode="r")
    square, k = r.T @ r, min(16, r.shape[1])
    values, vectors = principal(r, k)
    size = max(values[0], 1e-300)
    assert np.allclose(values, np.linalg.eigvalsh(square)[::-1], atol=1e-13 * size)
    assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-11)
    assert np.allclose(square @ vectors, vectors * values[:k], atol=1e-12 * size)


def test_whitened_table_equals_direct_whitening(spark):
    mixed = RNG.normal(size=(60, 5)) @ RNG.normal(size=(5, 5))
    rows = [(k, v.tolist(), "x") for k, v in enumerate(mixed)] + [(100 + k, mixed[0].tolist(), "x") for k in range(40)]
    odd = [(900, None, "x"), (901, [1.0, None, 0.0, 0.0, 0.0], "x"), (902, [math.nan] * 5, "x"), (903, [math.inf] * 5, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n string").repartition(7)
    got = whitened(table, "vec_id", "embedding").toPandas().sort_values(["id", "component"])
    x = np.floor(64 * np.array([r[1] for r in rows])).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    assert len(got) == 5 * len(rows) and set(got.n) == {n}
    assert got.deviation[got.component == 1].tolist() == ((n * x - sums) ** 2).sum(1).tolist()
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    want = (x - sums / n) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    assert np.allclose(np.abs(got.whitened.to_numpy(float).reshape(-1, 5)), np.abs(want), atol=1e-8)
    assert np.allclose(got.explained[:5], values[::-1] / values.sum())
    assert got.identity_error.max() < 1e-9


def test_components_without_variance_have_no_whitened_value(spark):
    rows = [(k, [float(k), 1.0, 2.0]) for k in range(6)] + [(9, [3.0, 1.0, 2.0])]
    got = whitened(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id", "embedding").toPandas()
    assert got.whitened[got.component == 1].notna().all() and got.whitened[got.component > 1].isna().all()
    assert math.isclose(got.explained.max(), 1.0) and got.identity_error.max() < 1e-9


def test_single_vector_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    one = whitened(spark.createDataFrame([(1, [0.5, 0.5])] * 3, schema), "vec_id", "embedding").toPandas()
    assert len(one) == 6 and one.whitened.isna().all() and (one.deviation == 0).all()
    assert whitened(spark.createDataFrame([(1, None)], schema), "vec_id", "embedding").count() == 0
