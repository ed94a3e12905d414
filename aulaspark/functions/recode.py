"""Recodes of the victims and complaints sheets into study codes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from aulaspark import study


def ordinal_recode(col: Column, labels: Sequence[str]) -> Column:
    """Position of ``col`` in ``labels`` (0-based); null for anything else."""
    out = None
    for position, label in enumerate(labels):
        cond = col == F.lit(label)
        out = F.when(cond, F.lit(position)) if out is None else out.when(cond, F.lit(position))
    return out.cast("int")


def grade_index(grade: Column, labels: Sequence[str] = study.GRADE_LABELS) -> Column:
    """Ordinal grade of a label, matched exactly after upper-casing."""
    return ordinal_recode(F.upper(grade), labels)


def recode_with_default(col: Column, mapping: Mapping[str, str], default: str) -> Column:
    """Exact-match recode; unmapped values and null give ``default``."""
    out = None
    for label, code in mapping.items():
        cond = col == F.lit(label)
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out.otherwise(F.lit(default))


def filed_offence_code(label: Column) -> Column:
    """Code of the offence on the victims sheet: '4' .. '1', else '0'."""
    return recode_with_default(label, study.FILED_OFFENCE_CODES, study.FILED_OFFENCE_DEFAULT)


def fallback_recode(code: Column, fallback_label: Column,
                    mapping: Mapping[str, str] = study.PROSECUTOR_OFFENCE_CODES,
                    missing_code: str = study.FILED_OFFENCE_DEFAULT,
                    unmapped_default: str | None = None) -> Column:
    """Where ``code`` is the missing code, recode ``fallback_label`` instead.

    Mapped labels give their code, a null label gives ``missing_code`` and any
    other text passes through unchanged as the code (so it sorts above the
    digit codes in a text maximum), unless ``unmapped_default`` is given.
    """
    fallback = None
    for label, value in mapping.items():
        cond = fallback_label == F.lit(label)
        fallback = F.when(cond, F.lit(value)) if fallback is None else fallback.when(cond, F.lit(value))
    fallback = fallback.when(fallback_label.isNull(), F.lit(missing_code))
    rest = fallback_label if unmapped_default is None else F.lit(unmapped_default)
    fallback = fallback.otherwise(rest)
    return F.when(code == F.lit(missing_code), fallback).otherwise(code)


def yes_flag(col: Column, yes: str = "SI") -> Column:
    """1 when the value is exactly ``yes``, 0 for other text, null for null."""
    return (col == F.lit(yes)).cast("int")


def yes_flag_filled(col: Column, yes: str = "SI", fill: str = "NO") -> Column:
    """As ``yes_flag`` after replacing a null by ``fill``; never null."""
    return yes_flag(F.coalesce(col, F.lit(fill)), yes)
