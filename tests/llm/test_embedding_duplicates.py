"""Links between vectors against all pairs, with unusable vectors among them."""

import numpy as np

from aulaspark.llm import embedding_duplicates as forest


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(forest, "LEAF_VECTORS", 100)
    monkeypatch.setattr(forest, "TILE_VECTORS", 64)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 16))
    vectors = [*np.repeat(centres, 10, axis=0) + 0.12 * rng.normal(size=(600, 16)), centres[0], centres[0] * 2, centres[0]]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    # Length does not matter, even where its square is no double.
    rows[-1] = (rows[-1][0], [x * 1e200 for x in rows[-1][1]], rows[-1][2])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    found = forest.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    got = {r.vec_id: (r.n_links, r.component_id) for r in found.collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    same = np.arange(len(unit)) % 2
    near = (unit @ unit.T >= 0.93) & (same[:, None] == same)
    label = np.arange(len(unit))
    for _ in range(50):
        label = np.array([label[row].min() for row in near])
    expected = {i: (int(near[i].sum()) - 1, int(label[i])) for i in range(len(unit))}
    expected |= {r[0]: (0, r[0]) for r in rows[len(unit) :]}
    agree = sum(got[i] == expected[i] for i in expected)
    assert len(got) == len(expected) and agree >= 0.98 * len(expected)


def test_each_length_is_compared_with_its_own_kind(spark):
    rows = [(i, [1.0, 0.1 * i, 0.0][: 2 + i % 2], 1) for i in range(4)] + [(9, [1.0, 0.0], 1), (10, [1.0, 0.0], 2)]
    found = forest.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {0: (2, 0), 1: (1, 1), 2: (2, 0), 3: (1, 1), 9: (2, 0), 10: (0, 10)}


def test_trees_compare_a_falling_share_of_pairs_and_find_close_ones():
    rng = np.random.default_rng(9)
    shares = []
    for n in (4000, 32_000):
        data = rng.normal(size=(n, 64))
        # The second half are noisy copies at about the least similarity.
        data[n // 2 :] = data[: n // 2] + 0.38 * rng.normal(size=(n // 2, 64))
        data /= np.linalg.norm(data, axis=1, keepdims=True)
        close = np.flatnonzero((data[: n // 2] * data[n // 2 :]).sum(axis=1) >= forest.LEAST_COSINE)
        assert len(close) > 200
        depth, met, compared = int(np.log2(n / 500)), np.zeros(n // 2, bool), 0
        for _ in range(forest.TREES):
            for _, rows in forest.leaves(forest.plant(data, depth, rng), data, np.arange(n)):
                inside = np.zeros(n, bool)
                inside[rows] = True
                met |= inside[: n // 2] & inside[n // 2 :]
                compared += len(rows) ** 2
        shares.append(compared / n**2)
        assert met[close].mean() > 0.98
    assert shares[1] < 0.35 * shares[0] < 1


def test_no_vectors(spark):
    assert forest.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
