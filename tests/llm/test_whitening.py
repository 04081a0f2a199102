"""Whitening against exact and plain numpy computations on small rows."""

import random
from fractions import Fraction

import numpy as np
import pytest

from vulnframe.llm import whitening as w

SCHEMA = "vec_id long, embedding array<float>, id string, v string, n string"


def table(spark, vectors):
    """Vectors with further columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, v, "x", "x", "x") for i, v in enumerate(vectors)], SCHEMA)


def exact_polynomial(matrix):
    """Faddeev and LeVerrier's recurrence in fractions."""
    d = len(matrix)
    a = [[Fraction(int(v)) for v in row] for row in matrix]
    m, c = [[Fraction(0)] * d for _ in range(d)], [Fraction(1)]
    for k in range(1, d + 1):
        m = [[sum(a[i][t] * m[t][j] for t in range(d)) + (c[-1] if i == j else 0) for j in range(d)] for i in range(d)]
        c.append(-sum(a[i][t] * m[t][i] for i in range(d) for t in range(d)) / k)
    return [int(v) for v in reversed(c)]


@pytest.mark.parametrize("d", [1, 2, 7])
def test_polynomial_is_exact(spark, d):
    rng = random.Random(d)
    x = np.array([[rng.randrange(-10**6, 10**6) for _ in range(d)] for _ in range(5)], object)
    matrix = x.T @ x  # singular where d is above 5
    assert w.characteristic_polynomial(spark, matrix) == exact_polynomial(matrix)


def test_repeated_and_zero_roots():
    # (x - 3)^2 (x - 7) x
    c = [0, -63, 51, -13, 1]
    assert [r / 2**w.POINT for r in w.largest_roots(c, 8)] == [7, 3, 3]
    axes = w.components(np.diag([3, 7, 0, 3]).astype(object), w.largest_roots(c, 8))
    assert np.allclose(axes @ axes.T, np.eye(3), atol=1e-15) and abs(axes[0][1]) == 1


def whitened_by_numpy(vectors, k):
    x = np.floor(np.array(vectors, np.float32).astype(float) * 1024) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    return (x - x.mean(axis=0)) @ axes[:, :k] / np.sqrt(values[:k]), values / values.sum()


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(1)
    good = (rng.normal(size=(300, 12)) * np.arange(1, 13) / 10 + 3).tolist()
    good += good[:40]
    odd = [None, [], [1.0] * 11 + [None], [1.0] * 11 + [float("nan")], [float("inf")] * 12, [1.0] * 5]
    got = w.whiten(table(spark, odd + good)).orderBy("vec_id").collect()
    assert [r.vec_id for r in got] == list(range(len(odd), len(odd) + len(good)))
    want, explained = whitened_by_numpy(good, 8)
    have = np.array([r.whitened for r in got])
    assert np.allclose(np.abs(have), np.abs(want), atol=1e-8)
    assert np.allclose(have.T @ have / len(have), np.eye(8), atol=1e-10) and 0 <= got[0].identity_error < 1e-10
    assert np.allclose(got[0].explained, explained[:8], rtol=1e-12)
    x = [[int(np.floor(float(np.float32(c)) * 1024)) + 100_000 for c in v] for v in good]
    sums = [sum(c) for c in zip(*x)]
    assert [int(r.deviation) for r in got] == [sum((len(x) * c - s) ** 2 for c, s in zip(v, sums)) for v in x]


def test_large_entries_stay_exact(spark):
    got = w.whiten(table(spark, [[1e12, 0.0], [-1e12, 1.0], [0.0, 5.0]])).collect()
    assert len(got) == 3 and got[0].identity_error < 1e-9
    x = [[int(np.floor(float(np.float32(c)) * 1024)) + 100_000 for c in v] for v in ([1e12, 0], [-1e12, 1], [0, 5])]
    sums = [sum(c) for c in zip(*x)]
    assert {int(r.deviation) for r in got} == {sum((3 * c - s) ** 2 for c, s in zip(v, sums)) for v in x}


@pytest.mark.parametrize("vectors, lengths", [([], []), ([None], []), ([[1.0, 2.0]], [0]), ([[1.0, 2.0]] * 3, [0] * 3),
                                              ([[1.0, 2.0], [2.0, 4.0]], [1, 1])])
def test_vectors_without_variance_have_no_components(spark, vectors, lengths):
    assert [len(r.whitened) for r in w.whiten(table(spark, vectors)).collect()] == lengths
