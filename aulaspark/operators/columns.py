"""Column-level reshaping: positions, prefixes, clean names, zero fill."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column(name: str) -> Column:
    """A column by its literal name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def select_positions(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Columns by 1-based position (names with spaces or dots are safe)."""
    return df.select(*[column(df.columns[p - 1]) for p in positions])


def prefix_columns(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Prefix every column except ``keep`` with ``prefix`` and a space."""
    return df.toDF(*[c if c in keep else f"{prefix} {c}" for c in df.columns])


def clean_header_names(names: Sequence[str]) -> list[str]:
    """Names with spaces replaced by underscores; refuses collisions."""
    clean = [n.replace(" ", "_") for n in names]
    seen: dict[str, str] = {}
    for raw, new in zip(names, clean):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both become {new!r}")
        seen[new] = raw
    return clean


def clean_headers(df: DataFrame) -> DataFrame:
    """``df`` with its column names cleaned (see ``clean_header_names``)."""
    return df.toDF(*clean_header_names(df.columns))


NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def fill_zero(df: DataFrame, subset: Sequence[str] | None = None, text: bool = False) -> DataFrame:
    """Replace missing cells by zero: numeric columns by 0 and, with ``text``,
    string columns by '0'.  Works with any column names."""
    names = list(subset) if subset is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    positional = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    index = {c: f"c{i}" for i, c in enumerate(df.columns)}
    numeric = [index[c] for c in names if isinstance(types[c], NUMERIC)]
    strings = [index[c] for c in names if isinstance(types[c], T.StringType)]
    out = positional.fillna(0, subset=numeric) if numeric else positional
    if text and strings:
        out = out.fillna("0", subset=strings)
    return out.toDF(*df.columns)
