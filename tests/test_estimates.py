"""Jobs without reference SQL: approximate counts and quartiles against
exact ones, the event-study variants against dense NumPy fits."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aulaspark.plans import linking


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_distinct_victims_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    approx = {r["COD_AMIE"]: r["approx_victims"]
              for r in linking.approx_distinct_victims_per_school(spark, data_dir).collect()}
    pairs = linking.linked_pairs(spark, data_dir)
    exact = {r["COD_AMIE"]: r["n"] for r in pairs.groupBy("COD_AMIE").agg(F.count_distinct("ID_VICTIMA").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _within(values, groups):
    out = np.array(values, dtype=float)
    for g in set(groups):
        idx = np.array([x == g for x in groups])
        out[idx] -= out[idx].mean(axis=0)
    return out


def _dense_two_way(rows, ks, second):
    units = [r["unit"] for r in rows]
    levels = sorted({r[second] for r in rows})
    y = np.array([r["rate"] for r in rows])
    fe = np.array([[1.0 if r[second] == lv else 0.0 for lv in levels[1:]] for r in rows])
    x = np.array([[1.0 if (r["time_aux"] == k and r["D"] == 1) else 0.0 for k in ks] for r in rows])
    yw = _within(y[:, None], units)[:, 0]
    few = _within(fe, units)
    xw = _within(x, units)
    kept, basis = [], few
    for j in range(len(ks)):
        trial = np.hstack([basis, xw[:, [j]]])
        if np.linalg.matrix_rank(trial, tol=1e-8) > np.linalg.matrix_rank(basis, tol=1e-8):
            kept.append(j)
            basis = trial
    design = np.hstack([few, xw[:, kept]])
    coef, *_ = np.linalg.lstsq(design, yw, rcond=None)
    resid = yw - design @ coef
    rss = float(resid @ resid)
    coef0, *_ = np.linalg.lstsq(few, yw, rcond=None)
    rss0 = float(((yw - few @ coef0) ** 2).sum())
    tss = float(((y - y.mean()) ** 2).sum())
    return kept, coef[-len(kept):] if kept else [], rss, rss0, tss
