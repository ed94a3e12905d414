"""The count model against a dense fit, and where it has no answer."""

import numpy as np
import pytest

from aulaspark.operators.count_model import count_effect
from aulaspark.plans import estimates, panel

SCHEMA = "unit string, year int, y int, enrol int, post int"


def dense_fit(rows):
    """Poisson regression with a column per unit, year and flag."""
    units, years = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    y, enrol = (np.array([r[i] for r in rows], float) for i in (2, 3))
    x = np.array([[r[0] == u for u in units] + [r[1] == t for t in years[1:]] + [r[4]] for r in rows], float)
    w = np.zeros(x.shape[1])
    w[: len(units)] = np.log(y.sum() / enrol.sum())
    for _ in range(200):
        mean = enrol * np.exp(x @ w)
        step = np.linalg.lstsq((x * mean[:, None]).T @ x, x.T @ (y - mean), rcond=1e-13)[0]
        w += step * min(1, 1 / max(np.abs(step).max(), 1e-300))
    mean = enrol * np.exp(x @ w)
    root = np.sqrt(mean)
    own = x[:, -1] - x[:, :-1] @ np.linalg.lstsq(x[:, :-1] * root[:, None], x[:, -1] * root, rcond=1e-13)[0]
    slopes = [(own * (y - mean))[[r[0] == u for r in rows]].sum() for u in units]
    return w[-1], np.sqrt(len(units) / (len(units) - 1) * np.square(slopes).sum()) / (mean @ own**2)


def made_up(seed, n_units=40, level=0.02):
    rng = np.random.default_rng(seed)
    rows = []
    for u in range(n_units):
        first, size = rng.integers(2014, 2024), int(rng.integers(50, 3000))
        for t in range(2014, 2020):
            if rng.random() < 0.9:
                rate = level * np.exp(0.1 * (t - 2014) + 0.3 * (t >= first))
                rows.append((f"s{u}", t, int(rng.poisson(size * rate)), size, int(t >= first)))
    return rows


def used(rows):
    keep = [{r[i] for r in rows if r[2] > 0} for i in (0, 1)]
    return [r for r in rows if r[0] in keep[0] and r[1] in keep[1]]


@pytest.mark.parametrize("seed, level", [(1, 0.02), (2, 0.001), (3, 0.0005)])
def test_equals_a_dense_fit(spark, seed, level):
    rows = made_up(seed, level=level)
    odd = [("s0", 2015, None, 10, 0), ("s1", 2015, 5, 0, 1), ("s2", 2016, 4, None, 1), ("none", 2015, 0, 9, 0), ("s3", 2030, 0, 9, 1)]
    effect, units = count_effect(spark.createDataFrame(rows + odd, SCHEMA), "unit", "year", "y", "enrol", "post")
    assert tuple(effect) == pytest.approx(dense_fit(used(rows)), abs=1e-6)
    assert {(r["unit"], r["n"]) for r in units.select("unit", "n").collect()} == {
        (u, sum(r[0] == u for r in used(rows))) for u in {r[0] for r in used(rows)}
    }


def test_exposure_of_a_whole_unit_changes_nothing(spark):
    rows = made_up(4)
    larger = [(u, t, y, e * 1000 if u == "s5" else e, p) for u, t, y, e, p in rows]
    a, b = (count_effect(spark.createDataFrame(r, SCHEMA), "unit", "year", "y", "enrol", "post")[0] for r in (rows, larger))
    assert tuple(a) == pytest.approx(tuple(b), abs=1e-9)


def test_years_that_one_side_never_counts_in_leave_the_effect_alone(spark):
    # Only "z" counts dropouts in 2030, so the year's effect grows without end
    # against the others, and their empty rows of that year say nothing.
    rows = made_up(5)
    apart = [("z", 2030, 7, 100, 0)] + [(f"s{u}", 2030, 0, 100, 0) for u in range(3)]
    a, b = (count_effect(spark.createDataFrame(r, SCHEMA), "unit", "year", "y", "enrol", "post")[0] for r in (rows, rows + apart))
    assert a.estimate == pytest.approx(b.estimate, abs=1e-9)


@pytest.mark.parametrize("rows", [
    [],
    [("a", 2015, 3, 10, 0), ("a", 2016, 4, 10, 1)],
    # The flag is set in the same year everywhere, as the year effect is.
    [(u, t, 3 + t % 2, 10, int(t > 2015)) for u in "abc" for t in (2014, 2015, 2016)],
    # No dropouts at all once the flag is set: the best effect is infinite.
    [("a", 2014, 3, 10, 0), ("a", 2015, 0, 10, 1), ("b", 2014, 2, 10, 0), ("b", 2015, 4, 10, 0)],
])
def test_no_single_best_effect(spark, rows):
    effect, _ = count_effect(spark.createDataFrame(rows, SCHEMA), "unit", "year", "y", "enrol", "post")
    assert tuple(effect) == (None, None)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_dropout_count_model(spark, request, which):
    data_dir = request.getfixturevalue(which)
    frame = panel.analysis_frame(spark, data_dir).filter("y >= 0 and enrol > 0").select("unit", "year", "y", "enrol", "post_first", "D")
    rows = used([tuple(r) for r in frame.collect()])
    got = estimates.dropout_count_model(spark, data_dir).first()
    assert got["n_rows"] == len(rows)
    assert (got["n_units"], got["n_treated"]) == (len({r[0] for r in rows}), len({r[0] for r in rows if r[5] == 1}))
    if len({r[0] for r in rows}) <= 400:
        assert (got["estimate"], got["std_error"]) == pytest.approx(dense_fit(rows), abs=1e-6)
    assert got["pct_change"] == pytest.approx(100 * (np.exp(got["estimate"]) - 1))
