"""School years: assigning dates to them and reading their labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from aulaspark import study


def school_year_label(date: Column, calendar: Column,
                      start_months: Mapping[str, int] = study.CALENDAR_START_MONTH,
                      first_year: int = study.FIRST_VALID_YEAR,
                      last_year: int = study.LAST_VALID_YEAR) -> Column:
    """Label a date with its school year, ``'YYYY-YYYY Fin'``.

    A school year starts in the calendar's start month: a date before it
    belongs to the year that started the previous calendar year.  Null for
    a null date, an unknown calendar, or a calendar year outside
    ``first_year`` .. ``last_year``.
    """
    start = None
    for name, month in start_months.items():
        cond = calendar == F.lit(name)
        start = F.when(cond, F.lit(month)) if start is None else start.when(cond, F.lit(month))
    year = F.year(date)
    begins = year - (F.month(date) < start).cast("int")
    label = F.format_string("%d-%d Fin", begins, begins + 1)
    valid = start.isNotNull() & year.between(first_year, last_year)
    return F.when(valid, label)


def period(label: Column) -> Column:
    """The ``YYYY-YYYY`` part of a school-year label."""
    return F.substring(label, 1, 9)


def start_year(label: Column) -> Column:
    """The first four characters as an integer, null unless all are digits."""
    head = F.substring(label, 1, 4)
    return F.when(head.rlike("^[0-9]{4}$"), head.cast("int"))


def period_index(label: Column, base_year: int = study.BASE_YEAR) -> Column:
    """School years counted from ``base_year`` (2014-2015 is 6 for 2008)."""
    return start_year(label) - F.lit(base_year)
