"""Whitening against numpy's own eigenvectors. All vectors are made up for the tests."""

import numpy as np
import pytest

from idlewatch.llm.whitening import components, polar_factor, whiten


@pytest.mark.parametrize("rank,size", [(1, 1), (2, 2), (3, 40), (64, 64), (90, 60)])
def test_components_are_eigenvectors(rank, size):
    a = np.random.default_rng(rank).normal(size=(size, rank))
    covariance = a @ a.T
    values, vectors = components(covariance)
    scale = np.linalg.norm(covariance)
    assert np.allclose(values, np.linalg.eigvalsh(covariance)[::-1], atol=1e-13 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-13)
    assert np.allclose(covariance @ vectors, vectors * values, atol=1e-12 * scale)


@pytest.mark.parametrize("matrix", [np.zeros((3, 3)), np.eye(5), np.diag([1.0, 2, 3]), [[0, 1, 0], [1, 0, 0], [0, 0, 0]]])
def test_equal_eigenvalues_and_one_at_the_shift(matrix):
    matrix = np.array(matrix, dtype=float)
    values, vectors = components(matrix)
    assert np.allclose(vectors @ np.diag(values) @ vectors.T, matrix)


def test_polar_factor_is_orthogonal():
    a = np.random.default_rng(0).normal(size=(30, 30))
    u = polar_factor(a)
    left, _, right = np.linalg.svd(a)
    assert np.allclose(u, left @ right)


def test_whitened_rows_follow_from_the_distinct_vectors(spark):
    draw = np.random.default_rng(3)
    data = draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6))
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(data)]
    rows += [(1000 + i, data[0].tolist(), "x", 1) for i in range(50)] + [rows[5]]
    odd = [None, [], [1.0], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6]
    rows += [(2000 + i, v, "x", 1) for i, v in enumerate(odd)]
    schema = "vec_id long, vector array<double>, component string, n int"
    got = whiten(spark.createDataFrame(rows, schema).repartition(5), count=4).collect()

    fixed = np.floor(256 * data)
    n, total = len(data), fixed.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fixed.T, bias=True))
    assert len(got) == 351 * 4
    for row in got:
        x = fixed[row.vec_id if row.vec_id < 1000 else 0]
        assert (row.n, row.deviation) == (n, int(((n * x - total) ** 2).sum()))
        expected = (x - total / n) @ vectors[:, -row.component] / np.sqrt(values[-row.component])
        assert abs(row.whitened) == pytest.approx(abs(expected), abs=1e-9)
        assert row.explained == pytest.approx(values[-row.component] / values.sum())
        assert row.identity_error < 1e-9


def test_no_rows_and_no_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, vector array<double>")
    assert whiten(same).collect() == [] == whiten(same.limit(0)).collect()
