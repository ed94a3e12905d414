"""Connected components against a plain union of links."""

import random

import pytest

from aulaspark.operators.components import connected_components


def plain(links):
    root = {}

    def find(i):
        while root.setdefault(i, i) != i:
            i = root[i]
        return i

    for a, b in links:
        if a != b:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {i: find(i) for i in root}


random.seed(1)
GRAPHS = {
    "none": [], "itself": [(3, 3)], "pair": [(2, 9), (9, 2), (9, 9)], "star": [(i, 0) for i in range(1, 50)],
    "star around its largest": [(99, i) for i in range(50)], "chain": [(i * 37 % 200, (i + 1) * 37 % 200) for i in range(150)],
    "random": [(random.randrange(300), random.randrange(300)) for _ in range(170)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_components(spark, name):
    found = connected_components(spark.createDataFrame(GRAPHS[name], "a long, b long")).collect()
    assert len(found) == len(dict(found)) and dict(found) == plain(GRAPHS[name])
