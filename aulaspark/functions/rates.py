"""Outcome rates over enrolment."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_rate(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; null for a null part or a zero
    denominator (a school with no pupils has no rate, not an infinite one)."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
