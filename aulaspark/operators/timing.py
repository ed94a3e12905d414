"""Treatment timing on a unit-by-period panel.

Every window here is partitioned by the unit.  A panel holds at most one
row per unit and period, so a unit's window is bounded by the number of
periods (about ten school years) however large the data grows, and all
windows on the unit share one exchange and one sort.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulaspark import study


def _unit(unit: str):
    return Window.partitionBy(unit)


def _first_event(unit: str, period: str, count: str, base_year: int) -> dict[str, Column]:
    w = _unit(unit)
    return {
        "first_case_year": F.min(F.when(F.col(count) > 0, F.col(period))).over(w),
        "first_index": F.min(F.when(F.col(count).isNotNull(), F.col(period) - base_year)).over(w),
    }


def _running(unit: str, period: str, count: str, name: str) -> dict[str, Column]:
    present = F.col(count).isNotNull()
    # A null period comes before all others.
    without = F.max((present & F.col(period).isNull()).cast("long")).over(_unit(unit))
    periods = F.collect_set(F.when(present, F.col(period))).over(_unit(unit))
    return {name: without + F.size(F.filter(periods, lambda p: p <= F.col(period)))}


def _ever(unit: str, count: str, filled: str, flag: str) -> dict[str, Column]:
    n = F.coalesce(F.col(count), F.lit(0)).cast("long")
    return {filled: n, flag: F.max((n > 0).cast("int")).over(_unit(unit))}


def _size(unit: str, name: str) -> dict[str, Column]:
    return {name: F.count(F.lit(1)).over(_unit(unit))}


def first_event_period(df: DataFrame, unit: str, period: str, count: str,
                       base_year: int = study.BASE_YEAR) -> DataFrame:
    """``first_case_year``: the unit's first period with a count above 0;
    ``first_index``: the first (period - base) with a count present.  Null,
    not a sentinel, when there is none."""
    return df.withColumns(_first_event(unit, period, count, base_year))


def running_event_count(df: DataFrame, unit: str, period: str, count: str,
                        name: str = "running") -> DataFrame:
    """Running number of the unit's periods with a count present, up to and
    including this period (periods with a case, not cases).  Rows that repeat
    a period share its number, and the period counts once."""
    return df.withColumns(_running(unit, period, count, name))


def ever_treated(df: DataFrame, unit: str, count: str, filled: str = "n_cases_filled",
                 flag: str = "D") -> DataFrame:
    """Fill the count with 0 and flag every row of a unit that has a positive
    count in any period, earlier periods included."""
    return df.withColumns(_ever(unit, count, filled, flag))


def group_size(df: DataFrame, unit: str, name: str = "n_rows") -> DataFrame:
    """Number of panel rows of the unit, on each row."""
    return df.withColumns(_size(unit, name))


def event_time(period: Column, first: Column, placebo_year: int = study.PLACEBO_YEAR) -> tuple[Column, Column]:
    """``time`` = period - first event period (null for never-treated units);
    ``time_aux`` times never-treated units from the placebo year instead."""
    time = period - first
    time_aux = period - F.coalesce(first, F.lit(placebo_year))
    return time, time_aux


def post_event_flags(period: Column, first: Column, time_aux: Column) -> tuple[Column, Column]:
    """``post_first``: at or after the first event (0 for never-treated);
    ``post_aux``: event time at or past 0 (never-treated from the placebo year)."""
    post_first = F.when(first.isNotNull() & (period >= first), 1).otherwise(0)
    post_aux = F.when(time_aux >= 0, 1).otherwise(0)
    return post_first, post_aux


def treatment_timing(panel: DataFrame, unit: str = "unit", period: str = "year", count: str = "n_cases",
                     base_year: int = study.BASE_YEAR, placebo_year: int = study.PLACEBO_YEAR) -> DataFrame:
    """All timing columns of the analysis frame, from one window over the panel."""
    df = panel.withColumns(
        _first_event(unit, period, count, base_year)
        | _running(unit, period, count, "running")
        | _ever(unit, count, "n_cases_filled", "D")
        | _size(unit, "n_rows")
    )
    time, time_aux = event_time(F.col(period), F.col("first_case_year"), placebo_year)
    df = df.withColumns(
        {
            "period_index": (F.col(period) - base_year).cast("int"),
            "time": time.cast("int"),
            "time_aux": time_aux.cast("int"),
        }
    )
    post_first, post_aux = post_event_flags(F.col(period), F.col("first_case_year"), F.col("time_aux"))
    return df.withColumns({"post_first": post_first.cast("int"), "post_aux": post_aux.cast("int")})
