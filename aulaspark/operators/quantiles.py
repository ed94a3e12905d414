"""Exact quantiles by distributed selection.

Exact order statistics are found without sorting or collecting the column.
An approximate quantile sketch proposes values around each wanted rank, one
aggregate counts the rows below and equal to them, and the search goes on
strictly between the two nearest ones.  Only these few counts reach the
driver, however many rows share a value.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _values_at_ranks(df: DataFrame, col: str, ranks: Sequence[int], n: int, accuracy: int) -> dict[int, float]:
    value, out = F.col(col), {}
    # Per rank still sought: the open interval that holds its value, how many
    # rows lie below the interval and how many inside.
    sought = {rank: (-math.inf, math.inf, 0, n) for rank in ranks}
    first = True
    while sought:
        sketches = []
        for rank, (lo, hi, below, inside) in sought.items():
            at, width = (rank - below - 0.5) / inside, 2.0 / accuracy
            probs = [max(at - width, 0.0), at, min(at + width, 1.0)]
            within = value if first else F.when((value > lo) & (value < hi), value)
            sketches.append(F.percentile_approx(within, probs, accuracy))
        first = False
        splits = sorted({s for found in df.agg(*[s.alias(f"s{i}") for i, s in enumerate(sketches)]).first() for s in found})
        counts = df.agg(
            *[F.count_if(value < s).alias(f"below{i}") for i, s in enumerate(splits)],
            *[F.count_if(value == s).alias(f"equal{i}") for i, s in enumerate(splits)],
        ).first()
        for rank, (lo, hi, below, inside) in list(sought.items()):
            end = below + inside
            for i, s in enumerate(splits):
                under, upto = counts[f"below{i}"], counts[f"below{i}"] + counts[f"equal{i}"]
                if under < rank <= upto:
                    out[rank] = s
                    del sought[rank]
                    break
                if upto < rank and s > lo:
                    lo, below = s, upto
                elif rank <= under and s < hi:
                    hi, end = s, under
            else:
                sought[rank] = (lo, hi, below, end - below)
    return out


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float], n: int | None = None,
                    accuracy: int = 10_000) -> list[float | None]:
    """Quantiles by linear interpolation at position ``1 + p (n - 1)`` of the
    sorted values (the default of R's ``quantile`` and Spark's
    ``percentile``), computed without gathering the column.  Null and NaN
    values do not count; ``n`` is the number of the others, if known."""
    values = df.select(F.col(col).cast("double").alias(col)).filter(F.col(col).isNotNull() & ~F.isnan(col))
    if n is None:
        n = values.count()
    if n == 0:
        return [None for _ in probs]
    positions = [1.0 + p * (n - 1) for p in probs]
    ranks = sorted({int(math.floor(x)) for x in positions} | {int(math.ceil(x)) for x in positions})
    at = _values_at_ranks(values, col, ranks, n, accuracy)
    out = []
    for x in positions:
        lo, hi = int(math.floor(x)), int(math.ceil(x))
        frac = x - lo
        out.append(at[lo] + frac * (at[hi] - at[lo]) if frac else at[lo])
    return out
