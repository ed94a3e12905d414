"""Per-group operators written as aggregate-then-join.

A grouped ``mutate`` over rows (minimum, any-flag, count) is written as a
``groupBy().agg()`` joined back on the group keys, not as a window.  The
aggregate is partial (map-side combined); the groups holding very many
rows are found among the aggregated groups, and the join back salts those
hot groups, so one name holding a large
share of the rows never lands whole in one task, as it would under a
window.  Group keys match null to null, as the study's grouping does: the
keys travel as one struct, whose equality treats null fields as equal.

Where the caller knows that no group is large (``salt=False``), a window does
the same with one shuffle instead of two, and with none at all where the rows
of a group already lie together.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_group_aggregates(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column],
                          salt: bool = True, keys_as: str | None = None) -> DataFrame:
    """Add one column per ``aggs`` entry, computed over each key group.

    Equivalent to ``agg.over(Window.partitionBy(keys))`` with null keys
    forming their own group, but skew-safe (see the module note); with ``salt``
    off it is that window.  With ``keys_as`` the keys come as one struct column of
    that name; grouping by it and more columns needs no further shuffle.
    """
    from aulaspark.operators.skew import hot_keys, salted_join

    if not salt:
        group = Window.partitionBy(*keys)
        known = df.select("*", *[expr.over(group).alias(name) for name, expr in aggs.items()])
        if keys_as is None:
            return known
        return known.select(F.struct(*keys).alias(keys_as), *[c for c in known.columns if c not in keys])
    # The keys travel once, inside the struct, and come out of it at the end.
    rest = [c for c in df.columns if c not in keys]
    tagged = df.select(F.struct(*keys).alias("__gk"), *rest)
    named = df.withColumn("__gk", F.struct(*keys))
    grouped = named.groupBy("__gk").agg(*[expr.alias(name) for name, expr in aggs.items()])
    # Salts come from the rows themselves, so a task that is run again deals them alike.
    joined = salted_join(tagged, grouped, "__gk", "left", hot_keys(tagged, "__gk"), [F.col(c) for c in tagged.columns])
    if keys_as is not None:
        return joined.withColumnRenamed("__gk", keys_as)
    return joined.select(*[F.col(f"__gk.{c}").alias(c) if c in keys else F.col(c) for c in df.columns], *aggs)


def prefer_identified(df: DataFrame, keys: Sequence[str], id_col: str, salt: bool = True) -> DataFrame:
    """Within each key group drop rows whose ``id_col`` is null, unless no row
    of the group has one.

    Rows with an id always stay, so only those without one look for an
    identified row of their group.  ``salt`` is as in ``with_group_aggregates``.
    """
    from aulaspark.operators.skew import hot_keys, salted_join

    if not salt:
        known = with_group_aggregates(df, keys, {"__known": F.max(F.col(id_col).isNotNull())}, salt=False)
        return known.filter(F.col(id_col).isNotNull() | ~F.col("__known")).select(df.columns)
    identified = df.filter(F.col(id_col).isNotNull())
    others = df.filter(F.col(id_col).isNull()).withColumn("__gk", F.struct(*keys))
    known = identified.select(F.struct(*keys).alias("__gk")).distinct().withColumn("__known", F.lit(True))
    found = salted_join(others, known, "__gk", "left", hot_keys(others, "__gk"), [F.col(c) for c in df.columns])
    return identified.unionByName(found.filter(F.col("__known").isNull()).select(df.columns))


def sort_key(cols: Sequence[str], descending: Sequence[str] = ()) -> list[Column]:
    """Struct fields that order ascending with nulls last (descending columns
    must be numeric and are negated)."""
    out = []
    for c in cols:
        value = -F.col(c) if c in descending else F.col(c)
        out.append(F.col(c).isNull().alias(f"{c}__null"))
        out.append(value.alias(f"{c}__value"))
    return out


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    keep: Sequence[str]) -> DataFrame:
    """Keep one row per key group: the first in ``order`` (ascending, nulls
    last).  ``keep`` names the columns to return besides the keys.

    The order must be total within a group (end it with a unique column):
    the minimum of a struct is a partial aggregate, so the survivor does not
    depend on partitioning or file order.
    """
    # Columns that are in the order are not carried a second time.
    carried = [c for c in keep if c not in order]
    packed = F.struct(*sort_key(order), *[F.col(c).alias(f"{c}__kept") for c in carried])
    best = df.groupBy(*keys).agg(F.min(packed).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}__{'kept' if c in carried else 'value'}").alias(c) for c in keep])
