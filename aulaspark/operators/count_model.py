"""Poisson regression of yearly counts on a 0/1 flag, each unit compared with itself.

The expected count is exposure · exp(unit effect + period effect + effect · flag).
For given period effects the best unit effects make each unit's expected counts
add up to its total, so only the period effects and the flag's are searched for,
by Newton steps.  A step reads the units once and brings back sums whose size
depends on the number of periods alone.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulaspark.session import write_table

MAX_STEPS = 100


class CountEffect(NamedTuple):
    """Both are None where no single finite effect is best."""

    estimate: float | None
    std_error: float | None


class Cells(NamedTuple):
    """The yearly rows of many units one after another; ``starts`` says where
    each unit begins and ``unit`` to which one a row belongs."""

    period: np.ndarray
    flag: np.ndarray
    y: np.ndarray
    exposure: np.ndarray
    starts: np.ndarray
    unit: np.ndarray


def _cells(batch: pa.RecordBatch) -> Cells:
    rows = batch.column("rows")
    sizes = rows.value_lengths().to_numpy(zero_copy_only=False)
    columns = [rows.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(4)]
    return Cells(*columns, np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes))


def _total(units: DataFrame, measure: Callable[[Cells], np.ndarray]) -> np.ndarray:
    """``measure``, a vector of fixed length, summed over all units."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(_cells(batch)) for batch in batches if batch.num_rows)
        if not np.isscalar(total):
            yield pa.record_batch({"at": np.arange(len(total)), "value": total})

    # Workers get this module's code with the job and need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    sums = units.select("rows").mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sums.orderBy("at").collect()])


def _unit_sums(cells: Cells, column: np.ndarray, values: np.ndarray, width: int) -> np.ndarray:
    """One row per unit with ``values`` added up by ``column``."""
    n = len(cells.starts)
    return np.bincount(cells.unit * width + column, values, n * width).reshape(n, width)


def _orderings(n_periods: int) -> Callable[[Cells], np.ndarray]:
    """How many units have a count above 0 in one (period, flag) and any row in
    another, for all pairs of the two."""

    def measure(cells: Cells) -> np.ndarray:
        place = (cells.period * 2 + cells.flag).astype(int)
        seen, positive = (_unit_sums(cells, place, v, 2 * n_periods) > 0 for v in (np.ones(len(place)), cells.y > 0))
        return (positive.T.astype(float) @ seen).ravel()

    return measure


def _shortest(bound: np.ndarray) -> np.ndarray:
    """Length of the shortest path between all pairs of periods."""
    for k in range(len(bound)):
        bound = np.minimum(bound, bound[:, k : k + 1] + bound[k : k + 1])
    return bound


def comparable_periods(orderings: np.ndarray, n_periods: int) -> np.ndarray | None:
    """Label the periods so that equal ones are compared with each other, or
    return None where the flag's effect has no single finite best value.

    Moving the effects never lowers the likelihood if, within each unit, no row
    gains on those with a count above 0.  For an effect moved by +1, -1 or 0
    this bounds the differences between period effects, and the bounds can be
    kept exactly if no circle of them has a negative sum.  If +1 or -1 can be
    moved by, the effect is not determined.  If not, periods between which the
    bounds run one way only drift apart without end: there the rows without a
    count are expected to have none, and say nothing about the effect.
    """
    exists = orderings.reshape(n_periods, 2, n_periods, 2) > 0
    flags = np.arange(2)
    gap = (flags[:, None] - flags[None, :])[None, :, None, :]
    for move in (1, -1, 0):
        shortest = _shortest(np.where(exists, move * gap, np.inf).min(axis=(1, 3)))
        if move and not (np.diag(shortest) < 0).any():
            return None
    linked = np.isfinite(shortest) & np.isfinite(shortest.T) | np.eye(n_periods, dtype=bool)
    return linked.argmax(axis=1)


def _likelihood(effects: np.ndarray, label: np.ndarray) -> Callable[[Cells], np.ndarray]:
    """Log-likelihood, its slope, its curvature and the units' squared slopes."""
    n = len(label)

    def measure(cells: Cells) -> np.ndarray:
        period = cells.period.astype(int)
        own = np.maximum.reduceat(np.where(cells.y > 0, label[period], -1), cells.starts)
        height = np.log(cells.exposure) + effects[period] + effects[n] * cells.flag
        height = np.where(label[period] == own[cells.unit], height, -np.inf)
        height -= np.maximum.reduceat(height, cells.starts)[cells.unit]
        share = np.exp(height)
        whole = np.add.reduceat(share, cells.starts)
        share /= whole[cells.unit]
        totals = np.add.reduceat(cells.y, cells.starts)
        expected = share * totals[cells.unit]
        counted = cells.y > 0
        value = cells.y[counted] @ (height - np.log(whole)[cells.unit])[counted]

        def by_effect(v: np.ndarray) -> np.ndarray:
            return np.column_stack([_unit_sums(cells, period, v, n), np.add.reduceat(v * cells.flag, cells.starts)])

        slopes, shares = by_effect(cells.y - expected), by_effect(share)
        curve = np.diag(by_effect(expected).sum(axis=0))
        curve[n, :n] = curve[:n, n] = np.bincount(period, expected * cells.flag, n)
        curve -= (shares * totals[:, None]).T @ shares
        return np.concatenate([[value], slopes.sum(axis=0), curve.ravel(), (slopes.T @ slopes).ravel()])

    return measure


def count_effect(rows: DataFrame, unit: str, period: str, y: str, exposure: str, flag: str) -> tuple[CountEffect, DataFrame]:
    """The effect of ``flag`` (0 or 1) on the counts ``y`` with errors clustered
    by unit, and the units used with their number of rows, ``n``.

    Rows need a count of 0 or more, an exposure above 0, a period and a flag.
    Units and periods without any count above 0 are left out.  A unit's rows are
    held together, which its number of periods bounds.
    """
    usable = rows.filter((F.col(y) >= 0) & (F.col(exposure) > 0) & F.col(flag).isin(0, 1))
    periods = [r[0] for r in usable.filter(F.col(y) > 0).select(period).dropna().distinct().orderBy(period).collect()]
    n = len(periods)
    place = F.array_position(F.array(*map(F.lit, periods)), F.col(period)) - 1 if periods else F.lit(-1)
    cell = F.struct(*(c.cast("double") for c in (F.col("_place"), F.col(flag), F.col(y), F.col(exposure))))
    units = usable.withColumn("_place", place).filter("_place >= 0").groupBy(unit).agg(
        F.collect_list(cell).alias("rows"), F.count(F.lit(1)).alias("n"), F.max(y).alias("_most")
    )
    units = write_table(units.filter("_most > 0").drop("_most"), "count-units")
    label = comparable_periods(_total(units, _orderings(n)), n) if n else None
    if label is None:
        return CountEffect(None, None), units

    def at(effects: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        value, rest = np.split(_total(units, _likelihood(effects, label)), [1])
        slope, curve, spread = np.split(rest, [n + 1, (n + 1) * (n + 2)])
        return float(value[0]), slope, curve.reshape(n + 1, n + 1), spread.reshape(n + 1, n + 1)

    # A common shift of comparable periods changes nothing; this rules it out.
    shifts = np.pad((label[:, None] == label[None, :]).astype(float), (0, 1))
    effects = np.zeros(n + 1)
    value, slope, curve, spread = at(effects)
    for _ in range(MAX_STEPS):
        step = np.linalg.solve(curve + shifts * max(1.0, np.trace(curve)) / (n + 1), slope)
        if np.abs(step).max() < 1e-9:
            break
        found = at(effects + step)
        while not found[0] >= value - 1e-10 * abs(value):
            step = step / 2
            found = at(effects + step)
        effects, (value, slope, curve, spread) = effects + step, found
    else:
        raise ArithmeticError(f"the count model did not settle in {MAX_STEPS} steps")
    weights = np.linalg.inv(curve + shifts * max(1.0, np.trace(curve)) / (n + 1))[n]
    n_units = units.count()
    return CountEffect(float(effects[n]), float(np.sqrt(n_units / (n_units - 1) * (weights @ spread @ weights)))), units
