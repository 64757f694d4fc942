"""Whitening of embeddings along their principal components.

The covariance is summed up in the tasks; only that matrix, whose size depends on
the length of a vector alone, reaches the driver. There it is split into its
components by spectral divide and conquer: the polar factor of the covariance
less a shift has the eigenvalues 1 and -1, so it gives the projectors on the
components above and below the shift, and both halves are split again. Polar
factors come from the dynamically weighted Halley iteration (QDWH), which needs
QR and Cholesky factorisations only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlewatch.runtime import materialize

_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a square matrix by the QDWH iteration."""
    n = len(a)
    scale = np.linalg.norm(a)
    x, low = a / scale, _EPS / n
    for _ in range(20):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        alpha = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        beta = (alpha - 1) ** 2 / 4
        gamma = alpha + beta - 1
        if gamma > 100:
            q, _ = np.linalg.qr(np.vstack([np.sqrt(gamma) * x, np.eye(n)]))
            new = beta / gamma * x + (alpha - beta / gamma) / np.sqrt(gamma) * q[:n] @ q[n:].T
        else:
            lower = np.linalg.cholesky(np.eye(n) + gamma * x.T @ x)
            solved = np.linalg.solve(lower.T, np.linalg.solve(lower, x.T)).T
            new = beta / gamma * x + (alpha - beta / gamma) * solved
        moved = np.linalg.norm(new - x)
        x, low = new, min(low * (alpha + beta * square) / (1 + gamma * square), 1.0)
        if 1 - low < 10 * _EPS and moved < np.cbrt(_EPS):
            break
    return x


def _bases(h: np.ndarray, draw: np.random.Generator) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first columns span the components of ``h`` above its mean eigenvalue."""
    n = len(h)
    shift = np.trace(h) / n
    spread = np.linalg.norm(h - shift * np.eye(n)) / n
    while True:
        sign = polar_factor(h - shift * np.eye(n))
        if np.linalg.norm(sign @ sign - np.eye(n)) < 1e-10 * n:
            break
        # An eigenvalue at the shift itself belongs to neither side.
        shift += spread * draw.uniform(-0.1, 0.1)
    above = (np.eye(n) + (sign + sign.T) / 2) / 2
    size = int(np.rint(np.trace(above)))
    basis = draw.standard_normal((n, n))
    for _ in range(2):
        basis, _ = np.linalg.qr(np.hstack([above @ basis[:, :size], basis[:, size:] - above @ basis[:, size:]]))
    return basis, size


def components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and the unit eigenvectors as columns."""
    draw = np.random.default_rng(0)
    nothing = 4 * _EPS * np.linalg.norm(covariance)
    values, vectors = [], []
    pending = [((covariance + covariance.T) / 2, np.eye(len(covariance)))]
    while pending:
        h, basis = pending.pop()
        if np.linalg.norm(h - np.diag(h.diagonal())) <= nothing:
            values.append(h.diagonal())
            vectors.append(basis)
            continue
        rotated, size = _bases(h, draw)
        for part in (rotated[:, :size], rotated[:, size:]):
            inner = part.T @ h @ part
            pending.append(((inner + inner.T) / 2, basis @ part))
    values, vectors = np.concatenate(values), np.hstack(vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray]) -> dict[tuple[int, int], float]:
    """Entries of ``of(x)`` summed over all ``vectors``, where ``x`` has some of them as rows.

    ``of`` gives a matrix whose size does not depend on the number of rows.
    """

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], ["i", "j", "value"])

    kind = "long" if of is _count_and_sum else "double"
    parts = vectors.mapInArrow(add, f"i long, j long, value {kind}")
    return {(i, j): value for i, j, value in parts.groupBy("i", "j").agg(F.sum("value")).collect()}


def _count_and_sum(x: np.ndarray) -> np.ndarray:
    return np.concatenate([[len(x)], x.sum(axis=0)])[None, :]


def _covariance(vectors: DataFrame, n: int, to_centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    def products(x: np.ndarray) -> np.ndarray:
        centred = to_centred(x)
        return centred.T @ centred

    entries = _sums(vectors, products)
    size = max(i for i, _ in entries) + 1
    return np.array([[entries[i, j] for j in range(size)] for i in range(size)]) / n


@dataclass(frozen=True)
class Whitening:
    """What ``fit_whitening`` found: count and sums of the vectors, and the leading components."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Coordinates of the rows of ``x`` with mean zero, variance one and no correlation."""
        return (x - self.sums / self.n) @ self.vectors / np.sqrt(self.variances)


def fixed_point(vectors: DataFrame, steps: int = 256) -> DataFrame:
    """``vec_id, x``: usable vectors in whole ``1 / steps``, rounded down.

    Vectors that are null or empty or have a null or non-finite entry go, and so do
    those of another length than most (of equally frequent lengths, the largest counts).
    """
    entry = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    usable = vectors.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", entry))
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    common = lengths.first()
    x = F.transform("vector", lambda c: F.floor(c.cast("double") * steps))
    return usable.where(F.size("vector") == (common.length if common else 0)).select("vec_id", x.alias("x"))


def fit_whitening(points: DataFrame, count: int) -> Whitening | None:
    """Learn the ``count`` leading components from the distinct ``x`` of ``points``.

    Components along which nothing varies are left out. None if there are no points.
    """
    distinct = materialize(points.select("x").distinct(), "whitening_points")
    totals = _sums(distinct, _count_and_sum)
    if not totals:
        return None
    n, sums = totals[0, 0], np.array([totals[0, j] for j in range(1, len(totals))])
    mean = sums / n
    covariance = _covariance(distinct, n, lambda x: x - mean)
    values, vectors = components(covariance)
    trace = np.trace(covariance)
    varied = int((values[:count] > len(values) * _EPS * trace).sum())
    fitted = Whitening(n, sums, values[:varied], vectors[:, :varied], values[:varied] / max(trace, _EPS), 0.0)
    if not varied:
        return fitted
    centre = _sums(distinct, lambda x: fitted.whiten(x).sum(axis=0)[None, :])
    shift = np.array([centre[0, j] for j in range(varied)]) / n
    white = _covariance(distinct, n, lambda x: fitted.whiten(x) - shift)
    error = float(np.abs(white - np.eye(varied)).max())
    return Whitening(n, sums, fitted.variances, fitted.vectors, fitted.explained, error)


def whiten(vectors: DataFrame, count: int = 4) -> DataFrame:
    """Whitened coordinates of every usable row of ``vectors`` (``vec_id``, ``vector``).

    Returns one row per vector and component, ``count`` components at most:
    ``vec_id``; ``component`` from 1, by falling variance; ``n``, the number of
    distinct vectors learned from; ``deviation``, the sum of the squares of ``n``
    times the vector less the sum of all; the ``whitened`` coordinate; the share of
    the variance ``explained``; and ``identity_error``, the largest deviation of
    the covariance of the result from the identity. See ``fixed_point`` for the
    vectors that are left out. Repeated rows count once in the fit and are returned
    each. Without any variance, and for an empty table, the result is empty.
    """
    points = fixed_point(vectors)
    fitted = fit_whitening(points, count)
    schema = "vec_id long, deviation long, whitened array<double>"

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x"))
            apart = fitted.n * x - fitted.sums
            if x.shape[1] * float(np.abs(apart).max()) ** 2 >= 2.0**63:
                raise OverflowError("a deviation exceeds the range of a long")
            white = pa.array(list(fitted.whiten(x)), pa.list_(pa.float64()))
            columns = [batch.column("vec_id"), pa.array((apart * apart).sum(axis=1)), white]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "deviation", "whitened"])

    if fitted is None:
        points, fitted = points.limit(0), Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    shares = F.array(*(F.lit(float(e)) for e in fitted.explained)).cast("array<double>")
    rows = points.mapInArrow(project, schema).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, "at").alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )
