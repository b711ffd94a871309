"""Whitening against numpy's own solvers, on rows made up here with odd ones among them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronoseq.llm.whitening import bidiagonal, squared_singular_values, twisted_vectors, whiten

SCHEMA = "vec_id long, embedding array<float>, component string, x int"


def reference(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    fit = np.unique(vectors, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    return fit, values[::-1], directions[:, ::-1]


@pytest.mark.parametrize("a", [np.random.default_rng(1).normal(size=(90, 17)), np.eye(6), np.ones((5, 5)), np.zeros((3, 3)),
                               np.diag([5.0, 5, 5, 1, 1, 0]), np.diag([3, 3 + 1e-12, 1e-7, 2.0]), np.array([[2.0]])])
def test_singular_values_and_vectors(a):
    diagonal, off, v = bidiagonal(np.linalg.qr(a, mode="r"))
    squares = squared_singular_values(diagonal, off)
    assert np.allclose(squares, np.linalg.svd(a, compute_uv=False) ** 2, rtol=1e-12, atol=1e-20)
    found = squares[squares > 1e-20]
    w = v @ twisted_vectors(diagonal, off, found)
    assert np.allclose(w.T @ w, np.eye(len(found)), atol=1e-11) and np.allclose(a.T @ (a @ w), w * found, atol=1e-12 * max(1, squares[0]))


def test_whitened_rows_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(300, 9)) @ rng.normal(size=(9, 9)) / 9).astype(np.float32)
    rows = [(i, v.tolist(), "taken", 1) for i, v in enumerate(data)] + [(5, data[5].tolist(), None, 1), (None, data[0].tolist(), "", 0)]
    bad = [(900, None, "", 1), (901, [None] + [1.0] * 8, "", 1), (902, [float("nan")] * 9, "", 1), (903, [float("inf")] * 9, "", 1), (904, [], "", 1), (905, [9.0], "", 1)]
    got = whiten(spark.createDataFrame(rows + bad, SCHEMA).repartition(7)).toPandas()
    x = np.floor(256 * data.astype(float)).astype(np.int64)
    fit, values, directions = reference(x)
    assert len(got) == 4 * len(rows) and set(got.n) == {len(fit)} and got.identity_error.max() < 1e-10
    for k in range(4):
        part = got[(got.component == k + 1) & got.vec_id.notna()].drop_duplicates("vec_id").sort_values("vec_id")
        want = (x - fit.mean(axis=0)) @ directions[:, k] / np.sqrt(values[k])
        assert min(np.abs(part.whitened - want).max(), np.abs(part.whitened + want).max()) < 1e-9
        assert np.allclose(part.explained, values[k] / values.sum(), rtol=1e-9)
        assert part.deviation.tolist() == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_few_directions_and_empty_tables(spark):
    flat = spark.createDataFrame([(i, [float(i % 3), 1.0], "", 0) for i in range(9)], SCHEMA)
    got = whiten(flat).collect()
    assert len(got) == 9 and {r.component for r in got} == {1} and all(abs(r.explained - 1) < 1e-12 for r in got)
    assert whiten(flat.where(F.col("vec_id") % 3 == 0)).count() == whiten(flat.where("false")).count() == 0
