"""Least squares on Spark: cross-products are aggregates, the solve is tiny.

A fit makes three passes over a written design table:

1. counts, means and raw sums of squares (one aggregate);
2. the centred (or within-unit demeaned) cross-product matrix, as one
   aggregate for narrow designs or per-partition NumPy Gram matrices summed
   by Spark for wide ones;
3. residuals from the solved coefficients: residual sum of squares, extremes
   and, for clustered errors, per-cluster scores whose outer products are
   again summed on Spark.

Only matrices sized by the number of terms reach the driver.  Terms are
swept in the given order and a term that is (numerically) a linear
combination of the terms before it is reported as aliased, with null
estimates, as R's ``lm`` does, instead of spreading the effect.

Unit fixed effects are absorbed by demeaning within the unit (a window over
a unit of the panel, bounded by its number of periods); a second, small
fixed effect enters as dummy columns ahead of the reported terms, which is
exact on unbalanced panels (Frisch-Waugh-Lovell).

Many variants of one model (a parameter swept over a few values) are fitted
together: the frame is stacked once per variant and every pass is grouped
by the variant (``least_squares_by``), so they cost the passes of one fit.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulaspark.operators import distributions
from aulaspark.session import write_table

NARROW_GRAM = 12
MODEL = "__model"


def gram(df: DataFrame, cols: Sequence[Column]) -> np.ndarray:
    """Sum over rows of v v' for the row vector v of ``cols`` (doubles)."""
    one = df.select(F.lit(0).alias(MODEL), *[c.alias(f"__g{i}") for i, c in enumerate(cols)])
    by_model = gram_by(one, MODEL, [F.col(f"__g{i}") for i in range(len(cols))])
    return by_model.get(0, np.zeros((len(cols), len(cols))))


def gram_by(df: DataFrame, model: str, cols: Sequence[Column]) -> dict:
    """Per value of the ``model`` column, the sum over its rows of v v' for
    the row vector v of ``cols`` (doubles).

    Narrow designs are one grouped aggregate of the upper-triangle products;
    wide ones sum per-partition NumPy Gram matrices (one per model seen in
    the partition) and let Spark add them up by (model, i, j).
    """
    k = len(cols)
    named = [c.cast("double").alias(f"c{i}") for i, c in enumerate(cols)]
    out: dict = {}
    if k <= NARROW_GRAM:
        aggs = [
            F.sum(F.col(f"c{i}") * F.col(f"c{j}")).alias(f"g{i}_{j}")
            for i in range(k)
            for j in range(i, k)
        ]
        for row in df.select(F.col(model), *named).groupBy(model).agg(*aggs).collect():
            g = np.zeros((k, k))
            for i in range(k):
                for j in range(i, k):
                    v = row[f"g{i}_{j}"]
                    g[i, j] = g[j, i] = 0.0 if v is None else v
            out[row[model]] = g
        return out
    model_type = df.schema[model].dataType
    schema = T.StructType(
        [
            T.StructField("m", model_type),
            T.StructField("i", T.IntegerType()),
            T.StructField("j", T.IntegerType()),
            T.StructField("v", T.DoubleType()),
        ]
    )
    value_cols = [f"c{i}" for i in range(k)]

    # Defined here so it ships to Python workers by value.
    def partial_gram(batches):
        acc = {}
        for pdf in batches:
            for m, part in pdf.groupby("m", sort=False, dropna=False):
                x = part[value_cols].to_numpy(dtype="float64")
                g = x.T @ x
                acc[m] = g if m not in acc else acc[m] + g
        ii, jj = np.triu_indices(k)
        for m, g in acc.items():
            yield pd.DataFrame(
                {"m": [m] * len(ii), "i": ii.astype("int32"), "j": jj.astype("int32"), "v": g[ii, jj]}
            )

    parts = df.select(F.col(model).alias("m"), *named).mapInPandas(partial_gram, schema)
    summed = parts.groupBy("m", "i", "j").agg(F.sum("v").alias("v"))
    for r in summed.collect():
        g = out.setdefault(r["m"], np.zeros((k, k)))
        g[r["i"], r["j"]] = g[r["j"], r["i"]] = r["v"]
    return out


def sweep_kept(cross: np.ndarray, scale: np.ndarray, tol: float = 1e-10) -> list[int]:
    """Indices of the columns kept when sweeping in order: a column whose part
    not explained by the kept columns before it is below ``tol`` times its own
    sum in ``cross`` is aliased, as is one that is constant but for rounding
    (``scale`` holds the raw sums of squares)."""
    kept: list[int] = []
    for j in range(cross.shape[0]):
        sjj = cross[j, j]
        if not np.isfinite(sjj) or sjj <= 1e-20 * scale[j] or scale[j] <= 0:
            continue
        if kept:
            a = cross[np.ix_(kept, kept)]
            b = cross[kept, j]
            r = sjj - b @ np.linalg.solve(a, b)
        else:
            r = sjj
        if r > tol * sjj:
            kept.append(j)
    return kept


def solve(cross: np.ndarray, scale: np.ndarray, n_hidden: int, tol: float = 1e-10) -> tuple:
    """Solve from the cross-products of the terms and, last, the outcome: the
    terms kept (see ``sweep_kept``), all coefficients, the inverse over the kept
    terms and what the first ``n_hidden`` terms alone leave of the outcome."""
    k = len(scale)
    sxx, sxy, syy = cross[:k, :k], cross[:k, k], cross[k, k]
    kept = sweep_kept(sxx, scale, tol)
    beta = np.zeros(k)
    a_inv = np.zeros((0, 0))
    if kept:
        a_inv = np.linalg.inv(sxx[np.ix_(kept, kept)])
        beta[kept] = a_inv @ sxy[kept]
    left = float(syy)
    hidden_kept = [j for j in kept if j < n_hidden]
    if hidden_kept:
        b = sxy[hidden_kept]
        left = float(syy - b @ np.linalg.solve(sxx[np.ix_(hidden_kept, hidden_kept)], b))
    return kept, beta, a_inv, left


@dataclass
class Fit:
    """A solved least-squares fit and what inference needs."""

    terms: list[str]
    estimate: list[float | None]
    aliased: list[bool]
    std_error: list[float | None]
    t_value: list[float | None]
    p_value: list[float | None]
    ci_low: list[float | None] = field(default_factory=list)
    ci_high: list[float | None] = field(default_factory=list)
    n: int = 0
    rank: int = 0
    rss: float = 0.0
    tss: float = 0.0
    rss_fixed_effects: float | None = None
    n_clusters: int | None = None
    n_units: int | None = None
    resid_min: float | None = None
    resid_max: float | None = None
    residuals: DataFrame | None = None
    df_resid: int = 0
    # By kind of error, per term: std_error, t_value, p_value, ci_low, ci_high.
    compared_errors: dict[str, list[tuple]] = field(default_factory=dict)

    def coefficients(self, spark, with_ci: bool = False) -> DataFrame:
        cols = [
            T.StructField("term", T.StringType()),
            T.StructField("estimate", T.DoubleType()),
            T.StructField("std_error", T.DoubleType()),
            T.StructField("t_value", T.DoubleType()),
            T.StructField("p_value", T.DoubleType()),
        ]
        if with_ci:
            cols += [T.StructField("ci_low", T.DoubleType()), T.StructField("ci_high", T.DoubleType())]
        cols.append(T.StructField("aliased", T.BooleanType()))
        rows = []
        for i, term in enumerate(self.terms):
            row = [term, self.estimate[i], self.std_error[i], self.t_value[i], self.p_value[i]]
            if with_ci:
                row += [self.ci_low[i], self.ci_high[i]]
            row.append(self.aliased[i])
            rows.append(tuple(row))
        return spark.createDataFrame(rows, T.StructType(cols))


def _all_finite(cols: Sequence[str]) -> Column:
    """True where every column is non-null and finite.

    Zero times a value is 0 when the value is finite and null or NaN when it
    is null, NaN or infinite, so one sum of such products tests them all.
    The filter is pushed below the design projection, where each column is
    its full expression again; one product per column keeps that predicate
    small enough for generated code.
    """
    total = None
    for c in cols:
        term = F.col(c).cast("double") * F.lit(0.0)
        total = term if total is None else total + term
    return total == F.lit(0.0)


def inference(estimate: float, variance: float, freedom: int) -> tuple:
    """Standard error, t value, two-sided p value and 95% interval."""
    if not (math.isfinite(variance) and variance >= 0 and freedom > 0):
        return (None,) * 5
    error = math.sqrt(variance)
    t_value = estimate / error if error > 0 else None
    p_value = distributions.t_two_sided_p(t_value, freedom) if t_value is not None else None
    reach = distributions.t_quantile(0.975, freedom) * error
    return error, t_value, p_value, estimate - reach, estimate + reach


def _per_model(values: dict, default: float = 0.0) -> Column:
    """A column holding ``values[model]`` on each row of that model (a
    literal when there is one model)."""
    if len(values) == 1:
        return F.lit(float(next(iter(values.values()))))
    out = None
    for m, v in values.items():
        out = F.when(F.col(MODEL) == F.lit(m), F.lit(float(v))) if out is None else out.when(
            F.col(MODEL) == F.lit(m), F.lit(float(v)))
    return out.otherwise(F.lit(float(default)))


def least_squares(df: DataFrame, y: Column, terms: Sequence[tuple[str, Column]], *,
                  intercept: bool = True,
                  absorb: str | None = None,
                  hidden: Sequence[tuple[str, Column]] = (),
                  cluster: str | None = None,
                  units: str | None = None,
                  n_fixed_levels: int = 0,
                  keep_residuals: bool = False,
                  materialize: bool = True,
                  tol: float = 1e-10) -> Fit:
    """Fit ``y`` on ``terms`` by least squares.

    ``hidden`` terms enter the fit ahead of ``terms`` but are not reported
    (dummies of a small fixed effect).  ``absorb`` names a unit column whose
    fixed effects are removed by within-unit demeaning (no intercept then).
    ``cluster`` gives unit-clustered errors (with ``absorb`` only, where each
    cluster's residuals sum to zero); otherwise errors are classical.
    ``units`` names a column whose distinct values are counted.  Rows with a
    null or non-finite model value are dropped first.  With ``materialize``
    the design is written as a table before the passes (pass False when
    ``df`` already reads a written table).
    """
    fits = least_squares_by(
        df, None, y, terms, intercept=intercept, absorb=absorb, hidden=hidden, cluster=cluster,
        units=units, n_fixed_levels={0: n_fixed_levels}, keep_residuals=keep_residuals,
        materialize=materialize, tol=tol,
    )
    return fits[0]


def least_squares_by(df: DataFrame, by: str | None, y: Column, terms: Sequence[tuple[str, Column]], *,
                     intercept: bool = True,
                     absorb: str | None = None,
                     hidden: Sequence[tuple[str, Column]] = (),
                     cluster: str | None = None,
                     units: str | None = None,
                     n_fixed_levels: dict | None = None,
                     keep_residuals: bool = False,
                     materialize: bool = True,
                     compare_errors: bool = False,
                     tol: float = 1e-10) -> dict:
    """One least-squares fit per value of the ``by`` column, all in the same
    distributed passes (``least_squares`` is the one-model case, ``by`` None).

    Every aggregate is grouped by the model, the unit demeaning window is
    partitioned by (model, unit) and only one small system per model is
    solved on the driver, so fitting many variants of a model over a stacked
    frame costs the passes of one fit.  A term whose column is all zero in a
    model is aliased in that model.  ``n_fixed_levels`` maps each model to
    its number of second-effect levels (for the clustered small-sample
    factor).  ``compare_errors`` (with ``absorb`` and ``cluster``) adds classical
    and heteroskedasticity-robust errors next to the clustered ones.  Returns a
    dict from model value to ``Fit``.
    """
    all_terms = list(hidden) + list(terms)
    k = len(all_terms)
    keys = [c for c in dict.fromkeys([absorb, cluster, units]) if c]
    model_col = F.col(by) if by else F.lit(0)
    design = df.select(
        model_col.alias(MODEL),
        *keys,
        y.cast("double").alias("__y"),
        *[c.cast("double").alias(f"__x{i}") for i, (_, c) in enumerate(all_terms)],
    )
    # A written design is filtered as read, on stored columns; otherwise the
    # filter runs on the design expressions.
    design = write_table(design, "design") if materialize else design
    design = design.filter(F.col(MODEL).isNotNull() & _all_finite(["__y", *[f"__x{i}" for i in range(k)]]))
    xs = [f"__x{i}" for i in range(k)]

    first_rows = design.groupBy(MODEL).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("__y").alias("ybar"),
        (F.var_pop("__y") * F.count(F.lit(1))).alias("tss"),
        *[F.avg(x).alias(f"m{x}") for x in xs],
        *[F.sum(F.col(x) * F.col(x)).alias(f"s{x}") for x in xs],
        *([F.count_distinct(cluster).alias("G")] if cluster else []),
        *([F.count_distinct(units).alias("U")] if units else []),
        # The number of absorbed unit effects, for the degrees of freedom.
        *([F.count_distinct(absorb).alias("A")] if absorb and not cluster else []),
    ).collect()
    first = {r[MODEL]: r for r in first_rows}
    models = sorted(first, key=lambda m: (m is None, m))
    centre = intercept and not absorb

    means = {m: np.array([first[m][f"m{x}"] or 0.0 for x in xs]) for m in models}
    ybar = {m: (first[m]["ybar"] or 0.0) for m in models}
    if absorb:
        w = Window.partitionBy(MODEL, absorb)
        demeaned = design.select(
            MODEL,
            *keys,
            (F.col("__y") - F.avg("__y").over(w)).alias("__y"),
            *[(F.col(x) - F.avg(x).over(w)).alias(x) for x in xs],
        )
        # Several passes read the demeaned design; keep it rather than
        # recompute the window (a lost block is recomputed from the design).
        work = demeaned.persist()
    else:
        work = design

    if centre:
        centred = [F.col(x) - _per_model({m: means[m][i] for m in models}) for i, x in enumerate(xs)]
        centred.append(F.col("__y") - _per_model(ybar))
    else:
        centred = [F.col(x) for x in xs] + [F.col("__y")]
    crosses = gram_by(work, MODEL, centred) if models else {}

    solved = {}
    for m in models:
        scale = np.array([first[m][f"s{x}"] or 0.0 for x in xs])
        cross = crosses.get(m, np.zeros((k + 1, k + 1)))
        kept, beta, a_inv, rss_hidden = solve(cross, scale, len(hidden), tol)
        mean_m = means[m] if centre else np.zeros(k)
        b0 = ybar[m] - float(mean_m @ beta) if centre else 0.0
        rss_fe = rss_hidden if absorb else None
        solved[m] = (kept, beta, a_inv, b0, rss_fe)

    fitted = _per_model({m: solved[m][3] for m in models}) if models else F.lit(0.0)
    for j in sorted({j for m in models for j in solved[m][0]}):
        fitted = fitted + _per_model({m: solved[m][1][j] for m in models}) * F.col(xs[j])
    resid = work.select(MODEL, *keys, *xs, (F.col("__y") - fitted).alias("resid"))
    third = {
        r[MODEL]: r
        for r in resid.groupBy(MODEL).agg(
            F.sum(F.col("resid") * F.col("resid")).alias("rss"),
            F.min("resid").alias("rmin"),
            F.max("resid").alias("rmax"),
        ).collect()
    }

    meats, row_meats = {}, {}
    if cluster and models:
        union_kept = sorted({j for m in models for j in solved[m][0]})
        if union_kept:
            scores = resid.groupBy(MODEL, cluster).agg(
                *[F.sum(F.col(xs[j]) * F.col("resid")).alias(f"s{j}") for j in union_kept]
            )
            full = gram_by(scores, MODEL, [F.col(f"s{j}") for j in union_kept])
            at = {j: i for i, j in enumerate(union_kept)}
            for m in models:
                kept = solved[m][0]
                g = full.get(m, np.zeros((len(union_kept), len(union_kept))))
                idx = [at[j] for j in kept]
                meats[m] = g[np.ix_(idx, idx)]
            if compare_errors:
                by_row = gram_by(resid, MODEL, [F.col(xs[j]) * F.col("resid") for j in union_kept])
                for m in models:
                    idx = [at[j] for j in solved[m][0]]
                    row_meats[m] = by_row[m][np.ix_(idx, idx)]

    n_levels = n_fixed_levels or {}
    terms_out = (["(Intercept)"] if centre else []) + [name for name, _ in terms]
    offset = 1 if centre else 0
    fits = {}
    for m in models:
        kept, beta, a_inv, b0, rss_fe = solved[m]
        n = first[m]["n"]
        tss = first[m]["tss"] or 0.0
        tr = third.get(m)
        rss = (tr["rss"] if tr else 0.0) or 0.0
        rank = len(kept) + (1 if centre else 0)
        est = [None] * len(terms_out)
        aliased = [True] * len(terms_out)
        if centre:
            est[0] = b0
            aliased[0] = False
        pos = {j: i for i, j in enumerate(kept)}
        for t in range(len(terms)):
            j = len(hidden) + t
            if j in pos:
                est[offset + t] = float(beta[j])
                aliased[offset + t] = False
        nt = len(terms_out)
        fit = Fit(terms=terms_out, estimate=est, aliased=aliased, std_error=[None] * nt, t_value=[None] * nt,
                  p_value=[None] * nt, ci_low=[None] * nt, ci_high=[None] * nt,
                  n=n, rank=rank, rss=rss, tss=tss, rss_fixed_effects=rss_fe,
                  n_clusters=first[m]["G"] if cluster else None, n_units=first[m]["U"] if units else None,
                  resid_min=tr["rmin"] if tr else None, resid_max=tr["rmax"] if tr else None,
                  residuals=None)
        if keep_residuals:
            own = resid.filter(F.col(MODEL) == F.lit(m)) if by else resid
            fit.residuals = own.drop(MODEL)
        if cluster:
            g = fit.n_clusters
            k_adj = len([j for j in kept if j >= len(hidden)]) + n_levels.get(m, 0)
            meat = meats.get(m, np.zeros((0, 0)))
            correction = (g / (g - 1)) * ((n - 1) / (n - k_adj)) if g > 1 and n > k_adj else math.nan
            vcov = correction * a_inv @ meat @ a_inv if kept else np.zeros((0, 0))
            dof = g - 1
        else:
            dof = n - rank - (first[m]["A"] if absorb else 0)
            sigma2 = rss / dof if dof > 0 else math.nan
            vcov = sigma2 * a_inv if kept else np.zeros((0, 0))
            if centre:
                mk = means[m][kept]
                var0 = sigma2 * (1.0 / n + float(mk @ a_inv @ mk)) if n else math.nan
                fit.std_error[0] = math.sqrt(var0) if var0 >= 0 else None
        fit.df_resid = dof
        q = distributions.t_quantile(0.975, dof) if dof and dof > 0 else None
        for t in range(len(terms)):
            j = len(hidden) + t
            if j in pos:
                v = vcov[pos[j], pos[j]]
                fit.std_error[offset + t] = math.sqrt(v) if v >= 0 and math.isfinite(v) else None
        for i in range(nt):
            if fit.estimate[i] is None or fit.std_error[i] is None:
                continue
            s = fit.std_error[i]
            tv = fit.estimate[i] / s if s > 0 else None
            fit.t_value[i] = tv
            fit.p_value[i] = distributions.t_two_sided_p(tv, dof) if tv is not None else None
            if q is not None:
                fit.ci_low[i] = fit.estimate[i] - q * s
                fit.ci_high[i] = fit.estimate[i] + q * s
        if m in row_meats:
            # Each cluster is a unit with its own absorbed effect.
            free = n - rank - fit.n_clusters
            variances = {
                "classical": (rss / free * a_inv, free) if free > 0 else None,
                "robust": (n / free * a_inv @ row_meats[m] @ a_inv, free) if free > 0 else None,
                "clustered": (vcov, dof),
            }
            for kind, found in variances.items():
                at_term = [pos.get(len(hidden) + t) for t in range(len(terms))]
                fit.compared_errors[kind] = [
                    inference(fit.estimate[offset + t], found[0][i, i], found[1]) if found and i is not None else (None,) * 5
                    for t, i in enumerate(at_term)
                ]
        fits[m] = fit
    if absorb and not keep_residuals:
        work.unpersist()
    if not by and 0 not in fits:
        nt = len(terms_out)
        fits[0] = Fit(terms=terms_out, estimate=[None] * nt, aliased=[True] * nt, std_error=[None] * nt,
                      t_value=[None] * nt, p_value=[None] * nt, ci_low=[None] * nt, ci_high=[None] * nt,
                      n=0, rank=0, rss=0.0, tss=0.0, n_clusters=0 if cluster else None,
                      n_units=0 if units else None,
                      residuals=resid.drop(MODEL) if keep_residuals else None)
    return fits


def level_values(df: DataFrame, col: str) -> list:
    """Sorted distinct non-null values of a factor column.  Each becomes a
    term of the design (a factor with very many belongs in ``absorb``)."""
    rows = df.select(col).filter(F.col(col).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def dummies(col: str, levels: Sequence, prefix: str) -> list[tuple[str, Column]]:
    """0/1 columns for ``levels`` (the caller leaves out the reference level)."""
    return [(f"{prefix}{lv}", (F.col(col) == F.lit(lv)).cast("double")) for lv in levels]
