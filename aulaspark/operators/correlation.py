"""Pearson correlation matrix in long form, from one aggregate."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


NARROW = 8


def _long(spark, cols, corr_of) -> DataFrame:
    out = [(cols[i], cols[j], corr_of(i, j)) for i in range(len(cols)) for j in range(len(cols))]
    schema = T.StructType(
        [T.StructField("x", T.StringType()), T.StructField("z", T.StringType()), T.StructField("corr", T.DoubleType())]
    )
    return spark.createDataFrame(out, schema)


def _from_gram(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Wide inputs: column means in one aggregate, then the centred
    cross-product matrix from per-partition Gram matrices summed by Spark."""
    from aulaspark.operators.regression import gram

    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    centred = [F.col(c).cast("double") - F.lit(means[f"m{i}"] or 0.0) for i, c in enumerate(cols)]
    g = gram(df, centred)
    scale = [abs(means[f"m{i}"] or 0.0) for i in range(len(cols))]

    def corr_of(i, j):
        vi, vj = g[i, i], g[j, j]
        n_tol = 1e-12
        if vi <= n_tol * max(1.0, scale[i]) ** 2 or vj <= n_tol * max(1.0, scale[j]) ** 2:
            return None
        if i == j:
            return 1.0
        return max(-1.0, min(1.0, float(g[i, j] / math.sqrt(vi * vj))))

    return _long(df.sparkSession, list(cols), corr_of)


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per ordered pair (x, z) with their Pearson correlation.

    Variances and covariances come from Spark's merge-stable moment
    aggregates in a single pass.  A constant column has no correlation
    (null, its diagonal included); otherwise the diagonal is exactly 1.
    """
    spark = df.sparkSession
    k = len(cols)
    if k > NARROW:
        return _from_gram(df, cols)
    aggs = [F.var_pop(F.col(c).cast("double")).alias(f"v{i}") for i, c in enumerate(cols)]
    aggs += [
        F.covar_pop(F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")).alias(f"c{i}_{j}")
        for i in range(k)
        for j in range(i + 1, k)
    ]
    row = df.agg(*aggs).first()
    var = [row[f"v{i}"] for i in range(k)]
    out = []
    for i in range(k):
        for j in range(k):
            vi, vj = var[i], var[j]
            if vi is None or vj is None or vi <= 0 or vj <= 0:
                corr = None
            elif i == j:
                corr = 1.0
            else:
                a, b = min(i, j), max(i, j)
                cov = row[f"c{a}_{b}"]
                corr = None if cov is None else max(-1.0, min(1.0, cov / math.sqrt(vi * vj)))
            out.append((cols[i], cols[j], corr))
    schema = T.StructType(
        [T.StructField("x", T.StringType()), T.StructField("z", T.StringType()), T.StructField("corr", T.DoubleType())]
    )
    return spark.createDataFrame(out, schema)
