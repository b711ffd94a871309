"""Whitening of embeddings: principal directions with unit variance, from a blockwise QR factorisation.

The centred vectors are never multiplied with each other. Tasks reduce their rows to a triangle ``R`` by
QR, triangles are reduced again, and one triangle of the vectors' width reaches Spark's driver. There ``R``
is brought to bidiagonal form, its singular values are found by the differential qd algorithm with shifts,
and each direction by a twisted factorisation at its singular value. Both keep small values as accurate as
large ones, which the squares of a covariance matrix would not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoseq.session import scratch_dir

#: Triangles that reach Spark's driver at most, each of the vectors' width.
TRIANGLES = 32
EPS = np.finfo(float).eps


def bidiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper off-diagonal of ``B`` and the orthogonal ``V`` with ``A V = U B``, by reflections."""
    a, width = a.astype(float), a.shape[1]
    v = np.eye(width)

    def mirror(x: np.ndarray) -> np.ndarray:
        w = x.copy()
        w[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(w)
        return w / size if size else w

    for k in range(width):
        w = mirror(a[k:, k])
        a[k:, k:] -= np.outer(2 * w, w @ a[k:, k:])
        if k + 1 < width:
            w = mirror(a[k, k + 1:])
            a[k:, k + 1:] -= np.outer(a[k:, k + 1:] @ w, 2 * w)
            v[:, k + 1:] -= np.outer(v[:, k + 1:] @ w, 2 * w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential qd transform; None if the shift is above the smallest value left."""
    d, new_q, new_e = q[0] - shift, [], []
    for k, off in enumerate(e):
        if d < 0:
            return None
        pivot = d + off
        new_q.append(pivot)
        if pivot:
            new_e.append(off * (q[k + 1] / pivot))
            d = d * (q[k + 1] / pivot) - shift
        else:
            new_e.append(0.0)
            d = q[k + 1] - shift
    return None if d < 0 else (new_q + [d], new_e)


def squared_singular_values(diagonal: np.ndarray, off: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, largest first, by dqds.

    The matrix is cut wherever an off-diagonal entry no longer counts, and each part is reduced from its end.
    """
    found, parts = [], [((diagonal ** 2).tolist(), (off ** 2).tolist(), 0.0)]
    while parts:
        q, e, total = parts.pop()
        cut = next((k for k in reversed(range(len(e))) if e[k] <= EPS ** 2 * (total + q[k] + q[k + 1])), None)
        if cut is not None:
            parts += [(q[:cut + 1], e[:cut], total), (q[cut + 1:], e[cut + 1:], total)]
            continue
        if len(q) == 1:
            found.append(total + q[0])
            continue
        # Smaller value of the last two rows: close to the smallest of all when the end has nearly settled.
        a, b, c = q[-2], q[-1], e[-1]
        half = (a + b + c) / 2
        shift = a * b / (half + np.sqrt(max(half * half - a * b, 0.0)))
        for s in (shift * (1 - 4 * EPS), shift / 2, shift / 16, 0.0):
            step = _qd_step(q, e, s)
            if step:
                parts.append((*step, total + s))
                break
    return np.sort(np.array(found))[::-1]


def twisted_vectors(diagonal: np.ndarray, off: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Unit right singular vectors of the bidiagonal matrix at the given squared singular values, as columns.

    ``B'B`` less the value is factorised from the top and from the bottom; where both meet with the least
    remainder, the vector is read off by multiplications alone. Vectors of values too close to tell apart
    start at different meeting points and are made orthogonal.
    """
    q, e, b, n = diagonal ** 2, off ** 2, diagonal[:-1] * off, len(diagonal)
    tiny = EPS * max(float(q.max()), 1e-300)
    out = np.zeros((n, len(squares)))
    for j, value in enumerate(squares):
        top, bottom, down, up = np.empty(n), np.empty(n), np.empty(n), np.empty(n)
        top[0], bottom[-1] = -value, q[-1] - value
        for k in range(n - 1):
            down[k] = (q[k] + top[k]) or tiny
            top[k + 1] = top[k] * (e[k] / down[k]) - value
        for k in range(n - 2, -1, -1):
            up[k + 1] = (e[k] + bottom[k + 1]) or tiny
            bottom[k] = (bottom[k + 1] * (q[k] / up[k + 1]) if e[k] else q[k]) - value
        close = out[:, [i for i in range(j) if abs(squares[i] - value) <= 1e-6 * squares[0]]]
        best = 0.0
        for meet in np.argsort(np.abs(top + bottom + value), kind="stable"):
            z = np.zeros(n)
            z[meet] = 1
            for k in range(meet - 1, -1, -1):
                z[k] = -b[k] / down[k] * z[k + 1]
            for k in range(meet, n - 1):
                z[k + 1] = -b[k] / up[k + 1] * z[k]
            z /= np.linalg.norm(z)
            for _ in range(2 if close.size else 0):
                z -= close @ (close.T @ z)
            left = np.linalg.norm(z)
            if left > best:
                best, out[:, j] = left, z / left
            if left > 0.5:
                break
    return out


def _triangle(width: int, mean: np.ndarray | float):
    """Reduce a task's rows, less the mean, to the triangle of their QR factorisation."""

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.empty((0, width))
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            r = np.linalg.qr(np.vstack([r, rows - mean]), mode="r")
        if len(r):
            yield pa.RecordBatch.from_arrays([pa.array(list(r), pa.list_(pa.float64()))], ["row"])

    return reduced


def integer_vectors(vector: Column, scale: int = 256) -> Column:
    """Each entry times ``scale``, rounded down; NULL where the vector or an entry is NULL or not finite."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))  # NaN is above infinity
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long")))


def whiten(df: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4,
           scale: int = 256) -> DataFrame:
    """Coordinates of each vector on the first ``components`` principal directions, with unit variance.

    Vectors are taken as integers (``integer_vectors``). Mean, directions and variances are fitted on all
    different vectors, each counted once, so copies have no weight. One row per vector and direction: the
    id, ``component`` from 1, ``n`` vectors fitted, ``deviation`` (squared distance from the mean times
    ``n`` squared, exact; NULL where it exceeds a long), ``whitened``, ``explained`` (the direction's share
    of all variance) and ``identity_error`` (how far the covariance of the fitted vectors' coordinates is
    from the identity, measured over all of them).

    Rows without a usable vector are left out, and so are vectors shorter than the longest, as entries
    are missing. Directions without variance have no coordinates: a table with fewer than two different
    vectors gives no rows. Repeated and NULL ids are kept; other columns are ignored.
    """
    scratch_dir(df.sparkSession)
    rows = df.select(F.col(id_col).alias("vec_id"), integer_vectors(F.col(vector_col), scale).alias("x")).where("x IS NOT NULL")
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    rows = rows.where(F.size("x") == width)
    fit = rows.select("x").distinct().checkpoint(eager=True)
    n, *sums = fit.agg(F.count(F.lit(1)), *[F.sum(F.col("x")[k]) for k in range(width)]).first()
    mean = np.array(sums, float) / max(n, 1)

    directions, variances, total = np.zeros((width, 0)), np.zeros(0), 0.0
    if n > 1 and width:
        triangles = fit.mapInArrow(_triangle(width, mean), "row array<double>").repartition(TRIANGLES)
        last = triangles.mapInArrow(_triangle(width, 0.0), "row array<double>").collect()
        r = np.zeros((width, width))
        reduced = np.linalg.qr(np.array([row[0] for row in last]), mode="r")
        r[:len(reduced)] = reduced
        diagonal, off, v = bidiagonal(r)
        squares = squared_singular_values(diagonal, off)
        total = float(squares.sum())
        found = squares[:components]
        found = found[found > (EPS * width) ** 2 * squares[0]]
        directions, variances = v @ twisted_vectors(diagonal, off, found), found / n
    k = len(variances)
    to_white = directions / np.sqrt(variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = (batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width) - mean) @ to_white
            yield pa.RecordBatch.from_arrays([pa.array(range(k * k)), pa.array((white.T @ white).ravel())], ["cell", "part"])

    error = 0.0
    if k:
        cells = fit.mapInArrow(products, "cell long, part double").groupBy("cell").agg(F.sum("part")).collect()
        covariance = np.zeros(k * k)
        for cell, part in cells:
            covariance[cell] = part / n
        error = float(np.abs(covariance.reshape(k, k) - np.eye(k)).max())

    explained = variances * n / total if total else variances

    @F.pandas_udf("struct<deviation long, whitened array<double>>")
    def placed(vectors: pd.Series) -> pd.DataFrame:
        x = np.stack(vectors.to_numpy()) if len(vectors) else np.zeros((0, width), np.int64)
        fits = ((n * x.astype(float) - np.array(sums, float)) ** 2).sum(axis=1) < 2.0 ** 62
        exact = ((n * x - np.array(sums, np.int64)) ** 2).sum(axis=1)
        return pd.DataFrame({"deviation": pd.array(exact, "Int64").copy() if fits.all() else
                             pd.Series(exact, dtype="Int64").where(fits), "whitened": list((x - mean) @ to_white)})

    shares = F.array(*[F.lit(float(s)) for s in explained]).cast("array<double>")
    at = F.posexplode("p.whitened").alias("_at", "whitened")
    return rows.select("vec_id", placed("x").alias("p")).select("vec_id", "p.deviation", at).select(
        "vec_id", (F.col("_at") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("_at")).alias("explained"), F.lit(error).alias("identity_error"))
