"""States of the case counts against SQL, and safe counts against a plain version."""

import random
from collections import Counter

import pytest

from aulaspark.plans import publication
from tests.compare import assert_same_rows, duck


def test_case_count_history(spark, odd_dir):
    assert_same_rows(publication.case_count_history(spark, odd_dir), duck(odd_dir), publication.CASE_COUNT_HISTORY_SQL)


@pytest.mark.parametrize("n", [0, 4, 600])
def test_no_small_group_is_published(spark, n):
    random.seed(n)
    pick = lambda *values: random.choice(values)
    people = [(pick("2015", "2016", None), pick("01", "02", "17", None), pick("0101", "0102", "1701"), pick("MUJER", "MUJER", "HOMBRE", None)) for _ in range(n)]
    frame = spark.createDataFrame(people, "school_year string, COD_PROVINCIA string, COD_CANTON string, TXT_SEXO string")
    left, expected = people, Counter()
    for level, keep in enumerate([(0, 1, 2, 3), (0, 1, 3), (0, 3), (0,)], 1):
        key = lambda p: (level, *[p[i] if i in keep else None for i in range(4)])
        sizes = Counter(map(key, left))
        expected |= Counter({k: c for k, c in sizes.items() if c >= 5})
        left = [p for p in left if sizes[key(p)] < 5]
    found = publication.safe_counts(frame).collect()
    assert len(found) == len(expected) and {tuple(r)[:5]: r.n_people for r in found} == dict(expected)
