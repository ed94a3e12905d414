"""Whitened vectors and eigenpairs against a dense solution."""

import numpy as np
import pytest

from aulaspark.llm.contour_eigen import count_above, largest_eigenpairs, tridiagonal
from aulaspark.llm.whitening import whiten

SCHEMA = "vec_id long, n array<float>, label int"


def symmetric(values, seed=1):
    q, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    return (q * np.array(values)) @ q.T


@pytest.mark.parametrize("values", [
    [5.0], [3, 1], [9, 8, 7, 6, 5, 4], [4, 4, 4, 4, 4, 1, 0], [2, 0, 0, 0, 0, 0], [1e6, 1, 1e-3, 1e-6, 0], [1, 1 - 1e-9, 0.5, 0.5 - 1e-12, 0.1],
    list(np.linspace(1, 2, 80)), [1.5, 1.2, 1.1, *np.linspace(0.97, 1, 61)], [0.0, 0.0, 0.0], [3e-12, 1e-12, 5e-13],
])
def test_largest_eigenpairs_match_a_dense_solver(values):
    a = symmetric(values)
    a = (a + a.T) / 2
    for count in (1, 4, 40, len(values)):
        found, vectors = largest_eigenpairs(a, count)
        expected = np.sort(values)[::-1][:count]
        norm = max(1e-300, np.abs(a).max())
        assert np.allclose(found, expected, rtol=0, atol=1e-13 * len(a) * norm)
        assert np.abs(a @ vectors - vectors * found).max() <= 1e-12 * norm
        assert np.allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-12)


def test_inertia_counts():
    form = tridiagonal(symmetric([1, 2, 2, 3, 5, 8.5]))
    assert [count_above(form, x) for x in (0, 1.5, 2.5, 4, 9)] == [6, 5, 3, 2, 0]


def test_whitened_vectors_match_a_dense_fit(spark):
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(600, 12)) * np.linspace(1, 0.1, 12)).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(data)]
    rows += [(1000 + i, rows[5][1], None) for i in range(300)] + [(None, rows[6][1], 2)]
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, []]
    other = [[1.0, 2.0], [3.0, -1.0], [3.0, -1.0]]
    rows += [(2000 + i, v, 0) for i, v in enumerate(odd)] + [(3000 + i, v, 0) for i, v in enumerate(other)] + [(4000, [7.0], 0)]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(4), embedding="n").collect()

    x = np.unique(np.floor(data.astype(float) * 256).astype(int), axis=0)
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    main = {(r.vec_id, r.component): r for r in found if r.vec_id is None or r.vec_id < 2000}
    assert len(main) == 4 * (600 + 300 + 1) and len(found) == len(main) + 2 * 3 + 1
    for i, row in enumerate(data):
        own = np.floor(row.astype(float) * 256).astype(int)
        for k in range(1, 5):
            r = main[i, k]
            expected = (own - sums / n) @ vectors[:, -k] / np.sqrt(values[-k])
            assert r.n == n and r.deviation == int(((n * own - sums) ** 2).sum())
            assert abs(abs(r.whitened) - abs(expected)) < 1e-9 and abs(r.explained / (values[-k] / values.sum()) - 1) < 1e-9
            assert r.identity_error < 1e-9
    assert main[1007, 2].whitened == main[5, 2].whitened
    short = {(r.vec_id, r.component): r for r in found if r.vec_id is not None and r.vec_id >= 3000}
    # Two distinct vectors vary in one direction only, a single one in none.
    assert abs(abs(short[3000, 1].whitened) - 1) < 1e-12 and short[3000, 2].whitened is None
    assert short[4000, 1].whitened is None and short[4000, 1].deviation == 0 and short[4000, 1].identity_error is None


def test_extreme_and_no_vectors(spark):
    rows = [(1, [3e38, 1.0]), (2, [-3e38, 1.0]), (3, [0.0, -0.0])]
    found = {r.vec_id: r for r in whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).filter("component = 1").collect()}
    assert found[1].deviation is None and abs(found[1].whitened + found[2].whitened) < 1e-9
    assert whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
