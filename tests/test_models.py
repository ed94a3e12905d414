"""Least squares, event study and summaries against worked values and a
dense NumPy fit with explicit unit dummies."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aulaspark.operators import describe, quantiles, regression

# Four made-up schools over three years: two first report a case in 2018.
DROPOUTS = {"T1": (4, 5, 9), "T2": (6, 6, 12), "C1": (2, 3, 4), "C2": (1, 3, 3)}


@pytest.fixture(scope="module")
def tiny_frame(spark):
    rows = []
    for unit, ys in DROPOUTS.items():
        treated = unit.startswith("T")
        for year, y in zip((2016, 2017, 2018), ys):
            rows.append((unit, year, y, 100, y / 100.0, 1 if treated else 0,
                         2018 if treated else None, year - 2018))
    schema = "unit string, year int, y long, enrol long, rate double, D int, first_case_year int, time_aux int"
    return spark.createDataFrame(rows, schema)


def test_group_summary_and_correlation_fixture(tiny_frame):
    rows = {r["D"]: r for r in describe.group_summary(tiny_frame, "D", "y", "unit").collect()}
    assert rows[0]["mean_y"] == pytest.approx(2.666667, abs=1e-6)
    assert rows[0]["sd_y"] == pytest.approx(1.032796, abs=1e-6)
    assert rows[1]["mean_y"] == pytest.approx(7.0)
    assert rows[1]["sd_y"] == pytest.approx(2.966479, abs=1e-6)
    from aulaspark.operators.correlation import correlation_matrix

    corr = {(r["x"], r["z"]): r["corr"] for r in correlation_matrix(tiny_frame, ["y", "D", "enrol"]).collect()}
    assert corr[("y", "D")] == pytest.approx(0.730153, abs=1e-6)
    assert corr[("D", "y")] == corr[("y", "D")]
    assert corr[("y", "y")] == 1.0
    assert corr[("enrol", "enrol")] is None and corr[("y", "enrol")] is None


def test_collinear_term_is_aliased(tiny_frame):
    frame = tiny_frame.withColumn("twice_d", F.col("D") * 2)
    fit = regression.least_squares(frame, F.col("y"), [("D", F.col("D")), ("twice_d", F.col("twice_d"))])
    assert fit.aliased == [False, False, True]
    assert fit.estimate[2] is None and fit.std_error[2] is None


def _dense_event_study(rows, ks):
    units = sorted({r["unit"] for r in rows})
    levels = sorted({r["time_aux"] for r in rows})
    y = np.array([r["rate"] for r in rows])
    cols = [[1.0 if (r["time_aux"] == k and r["D"] == 1) else 0.0 for r in rows] for k in ks]
    x = np.array(cols).T
    unit_d = np.array([[1.0 if r["unit"] == u else 0.0 for u in units] for r in rows])
    fe_d = np.array([[1.0 if r["time_aux"] == lv else 0.0 for lv in levels[1:]] for r in rows])
    full = np.hstack([unit_d, fe_d, x])
    coef, *_ = np.linalg.lstsq(full, y, rcond=None)
    resid = y - full @ coef
    # Keep regressors that are not in the span of the fixed effects and earlier ones.
    kept, basis = [], np.hstack([unit_d, fe_d])
    for j in range(x.shape[1]):
        trial = np.hstack([basis, x[:, [j]]])
        if np.linalg.matrix_rank(trial, tol=1e-8) > np.linalg.matrix_rank(basis, tol=1e-8):
            kept.append(j)
            basis = trial
    design = np.hstack([unit_d, fe_d, x[:, kept]])
    q, r_ = np.linalg.qr(design)
    keep_cols = np.abs(np.diag(r_)) > 1e-9
    design = design[:, keep_cols]
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    resid = y - design @ coef
    bread = np.linalg.pinv(design.T @ design)
    meat = np.zeros((design.shape[1], design.shape[1]))
    idx = np.array([units.index(r["unit"]) for r in rows])
    for g in range(len(units)):
        s = design[idx == g].T @ resid[idx == g]
        meat += np.outer(s, s)
    n, g_count = len(rows), len(units)
    k_adj = len(kept) + len(levels)
    vcov = (g_count / (g_count - 1)) * ((n - 1) / (n - k_adj)) * bread @ meat @ bread
    m = len(kept)
    return kept, coef[-m:], np.sqrt(np.diag(vcov)[-m:])


def test_exact_quantiles_by_selection_match_numpy(spark):
    probs = [0.0, 0.25, 0.5, 0.75, 1.0, 0.333]
    spread = [float((i * 7919) % 1000) / 7.0 for i in range(5000)]
    for values in (spread + [3.0] * 50, spread[:1000] + [3.0] * 4000, [1.0], [2.0] * 9):
        df = spark.createDataFrame([(v,) for v in [*values, None, math.nan]], "x double").repartition(5)
        got = quantiles.exact_quantiles(df, "x", probs, accuracy=100)
        want = [float(np.quantile(values, p)) for p in probs]
        assert got == pytest.approx(want, abs=1e-12)


def test_wide_correlation_matches_numpy(spark):
    rng = np.random.default_rng(7)
    data = rng.normal(size=(300, 10))
    data[:, 3] = 2.0
    data[:, 5] = data[:, 1] * 3 + 1
    names = [f"x{i}" for i in range(10)]
    df = spark.createDataFrame([tuple(map(float, r)) for r in data], ", ".join(f"{n} double" for n in names))
    from aulaspark.operators.correlation import correlation_matrix

    got = {(r["x"], r["z"]): r["corr"] for r in correlation_matrix(df, names).collect()}
    want = np.corrcoef(data, rowvar=False)
    for i in range(10):
        for j in range(10):
            if i == 3 or j == 3:
                assert got[(names[i], names[j])] is None
            else:
                assert got[(names[i], names[j])] == pytest.approx(want[i, j], abs=1e-9)


def test_grouped_fits_match_separate_fits(spark):
    """Fits grouped by a model column equal one fit per model: intercept and
    centring per model, classical errors, and a term that is collinear in
    one model only (aliased there, estimated in the other)."""
    rng = np.random.default_rng(7)
    rows = []
    for m, n in (("a", 40), ("b", 25)):
        for i in range(n):
            x1 = float(rng.normal(10, 3))
            x2 = 2.0 * x1 if m == "a" else float(rng.normal(-4, 2))
            y = 1.5 + 0.7 * x1 - 0.3 * x2 + float(rng.normal(0, 1)) + (5.0 if m == "b" else 0.0)
            rows.append((m, x1, x2, y))
    rows.append(("b", None, 1.0, 2.0))  # an incomplete row, dropped
    df = spark.createDataFrame(rows, "m string, x1 double, x2 double, y double")
    terms = [("x1", F.col("x1")), ("x2", F.col("x2"))]
    grouped = regression.least_squares_by(df, "m", F.col("y"), terms, units="m", materialize=False)
    assert sorted(grouped) == ["a", "b"]
    for m in ("a", "b"):
        one = regression.least_squares(df.filter(F.col("m") == m), F.col("y"), terms, units="m",
                                       materialize=False)
        got = grouped[m]
        assert got.aliased == one.aliased
        assert got.n == one.n and got.rank == one.rank
        assert got.rss == pytest.approx(one.rss, rel=1e-9)
        for a, b in zip(got.estimate + got.std_error, one.estimate + one.std_error):
            assert (a is None) == (b is None)
            if a is not None:
                assert a == pytest.approx(b, rel=1e-8, abs=1e-10)
    assert grouped["a"].aliased == [False, False, True]
    assert grouped["b"].aliased == [False, False, False]
