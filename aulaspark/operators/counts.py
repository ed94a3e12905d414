"""Counting records per unit and period, long and wide."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_count(df: DataFrame, keys: Sequence[str], id_col: str, name: str) -> DataFrame:
    """Number of distinct ``id_col`` per key group.

    Spark plans a distinct count as two aggregates (by keys and id, then by
    keys), both partial, so a key holding most rows is combined map-side.
    """
    return df.groupBy(*keys).agg(F.count_distinct(id_col).alias(name))


def category_counts(df: DataFrame, keys: Sequence[str], id_col: str | None,
                    categories: Mapping[str, Column], name: str = "n_victims", tasks: int | None = None) -> DataFrame:
    """Distinct ``id_col`` per key group, category and level, in long form
    (rows, when ``id_col`` is None).

    With ``id_col`` the rows of one id are first brought down to its levels in
    each category, so copies are gone before the categories are spread into rows
    and a plain count is left.  A null level is the text 'null'.
    """
    levels = {cat: F.coalesce(col.cast("string"), F.lit("null")) for cat, col in categories.items()}
    if id_col is None:
        cats = F.array(*[F.struct(F.lit(cat).alias("category"), level.alias("level")) for cat, level in levels.items()])
        long = df.select(*keys, F.inline(cats))
    else:
        rows = df.filter(F.col(id_col).isNotNull()).select(*keys, id_col, *[level.alias(f"__{cat}") for cat, level in levels.items()])
        if tasks is not None:
            rows = rows.repartition(tasks, id_col)
        sets = rows.groupBy(*keys, id_col).agg(
            F.map_from_arrays(
                F.array(*map(F.lit, levels)), F.array(*[F.collect_set(f"__{cat}") for cat in levels])
            ).alias("__levels")
        )
        long = sets.select(*keys, F.explode("__levels").alias("category", "__level")).select(
            *keys, "category", F.explode("__level").alias("level")
        )
    return long.groupBy(*keys, "category", "level").agg(F.count(F.lit(1)).alias(name))


def wide_counts(long_counts: DataFrame, keys: Sequence[str],
                blocks: Sequence[tuple[str, Sequence[tuple[str, str]]]], value: str,
                leading: Sequence[Column] = ()) -> DataFrame:
    """All category blocks spread into columns in one aggregate over the long
    counts: ``blocks`` is a list of (category, [(level, column), ...]);
    ``leading`` aggregates come first."""
    aggs = list(leading)
    for cat, levels in blocks:
        for lv, col in levels:
            hit = (F.col("category") == cat) & (F.col("level") == lv)
            aggs.append(F.sum(F.when(hit, F.col(value))).alias(col))
    return long_counts.groupBy(*keys).agg(*aggs)
