"""Salted joins for keys that hold a large share of the rows.

A single case, school or name may carry a third of all rows; a plain
shuffle join would send all of them to one task.  ``hot_keys`` finds, with
partial aggregates and a distributed top-k, the keys holding more than
``MIN_HOT_ROWS`` rows (at most ``MAX_HOT_KEYS`` of them) and how many
pieces each needs.  ``salted_join`` spreads each hot key's rows
on the large side over that many salts and replicates the matching rows of
the other side once per salt; all other keys join as usual.  Where both sides
may hold many rows of a key, ``hot_pairs`` and ``grid_join`` split both of them.
The result is the same as the plain join.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# A key with more rows than this is hot; its rows are split into pieces of
# ROWS_PER_SALT rows, about one shuffle partition of victim rows each.
MIN_HOT_ROWS = 1_000_000
ROWS_PER_SALT = 500_000
# At most this many hot keys are salted (the largest ones); the salt table
# is broadcast, so its size stays bounded.
MAX_HOT_KEYS = 10_000
# Buckets in which rows are counted before their keys are.
HASH_BUCKETS = 1 << 16
# The same for pairs, which grow with the square of a bucket's rows.
PAIR_BUCKETS = 1 << 20


def hot_keys(df: DataFrame, key: str) -> dict:
    """Keys of ``df`` holding more than ``MIN_HOT_ROWS`` rows, mapped to the
    number of salts each needs.

    Rows are first counted by a hash of the key, which shuffles little however
    many keys there are; only keys whose hash has that many rows are counted."""
    bucket = F.pmod(F.xxhash64(key), F.lit(HASH_BUCKETS))
    sizes = df.groupBy(bucket.alias("__bucket")).agg(F.count(F.lit(1)).alias("__n"))
    large = [r["__bucket"] for r in sizes.filter(F.col("__n") > F.lit(MIN_HOT_ROWS)).select("__bucket").collect()]
    if not large:
        return {}
    counts = df.filter(bucket.isin(large)).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return hot_keys_from_counts(counts, key, "__n")


def each_part(df: DataFrame, key: str, steps: Callable[[DataFrame, bool], DataFrame]) -> DataFrame:
    """``steps(rows, large)`` over all rows of ``df``, for steps that treat every
    value of ``key`` by itself (nulls being one value).

    The rows of most values are brought together once, so grouping them by
    ``key``, or by it and more columns, shuffles nothing further.  Those of the
    ``hot_keys`` stay where they are and go through ``steps`` with ``large`` set.
    """
    hot = hot_keys(df, key)
    if not hot:
        return steps(df.repartition(key), False)
    large = F.coalesce(F.col(key).isin([k for k in hot if k is not None]), F.lit(None in hot))
    return steps(df.filter(~large).repartition(key), False).unionByName(steps(df.filter(large), True))


def hot_keys_from_counts(counts: DataFrame, key: str, n_col: str) -> dict:
    """As ``hot_keys``, from a table of row counts per key."""
    rows = (
        counts.filter(F.col(n_col) > F.lit(MIN_HOT_ROWS))
        .orderBy(F.col(n_col).desc())
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    return {r[key]: max(2, math.ceil(r[n_col] / ROWS_PER_SALT)) for r in rows}


def _salts_table(spark, key_type: T.DataType, hot: dict) -> DataFrame:
    schema = T.StructType([T.StructField("__hot_key", key_type), T.StructField("__n_salts", T.IntegerType())])
    return spark.createDataFrame([(k, int(n)) for k, n in hot.items()], schema)


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str, hot: dict,
                spread_by: Sequence[Column]) -> DataFrame:
    """``big.join(small, key, how)`` with ``hot`` keys of ``big`` spread
    over salts chosen by a hash of ``spread_by``.  ``how`` is 'inner' or
    'left' (``big`` on the left); null keys never match, as in a plain join."""
    if not hot:
        return big.join(small, key, how)
    key_type = big.schema[key].dataType
    salts = F.broadcast(_salts_table(big.sparkSession, key_type, hot))
    b = big.join(salts, big[key] == salts["__hot_key"], "left").drop("__hot_key")
    b = b.withColumn(
        "__salt",
        F.when(F.col("__n_salts").isNotNull(), F.pmod(F.xxhash64(*spread_by), F.col("__n_salts"))).otherwise(
            F.lit(0).cast("long")
        ),
    ).drop("__n_salts")
    s = small.join(salts, small[key] == salts["__hot_key"], "left").drop("__hot_key")
    all_salts = F.sequence(F.lit(0).cast("long"), (F.col("__n_salts") - 1).cast("long"))
    s = s.withColumn(
        "__salt",
        F.explode(F.when(F.col("__n_salts").isNotNull(), all_salts).otherwise(F.array(F.lit(0).cast("long")))),
    ).drop("__n_salts")
    return b.join(s, [key, "__salt"], how).drop("__salt")


def hot_pairs(left: DataFrame, right: DataFrame, key: str) -> dict:
    """Keys on which ``left`` and ``right`` make more than ``MIN_HOT_ROWS`` pairs,
    mapped to the number of pieces for each side.

    The pieces form a grid with about ``ROWS_PER_SALT`` pairs in each cell, and
    the side with more rows is cut into more pieces, so few rows are replicated.
    As in ``hot_keys``, rows are first counted by a hash of the key.
    """
    sides = left.select(key, F.lit(1).alias("__l"), F.lit(0).alias("__r")).unionAll(right.select(key, F.lit(0), F.lit(1)))
    sides = sides.filter(F.col(key).isNotNull())
    sums = F.sum("__l").alias("__l"), F.sum("__r").alias("__r")
    pairs = F.col("__l").cast("double") * F.col("__r")
    bucket = F.pmod(F.xxhash64(key), F.lit(PAIR_BUCKETS))
    sizes = sides.groupBy(bucket.alias("__bucket")).agg(*sums).filter(pairs > MIN_HOT_ROWS)
    large = [r["__bucket"] for r in sizes.select("__bucket").limit(MAX_HOT_KEYS + 1).collect()]
    if not large:
        return {}
    if len(large) <= MAX_HOT_KEYS:
        sides = sides.filter(bucket.isin(large))
    counts = sides.groupBy(key).agg(*sums)
    rows = counts.filter(pairs > MIN_HOT_ROWS).orderBy(pairs.desc()).limit(MAX_HOT_KEYS).collect()
    pieces = {}
    for r in rows:
        cells = r["__l"] * r["__r"] / ROWS_PER_SALT
        right_pieces = min(r["__r"], max(1, round(math.sqrt(cells * r["__r"] / r["__l"]))))
        pieces[r[key]] = (min(r["__l"], math.ceil(cells / right_pieces)), right_pieces)
    return pieces


def grid_join(left: DataFrame, right: DataFrame, key: str, pieces: dict) -> DataFrame:
    """The inner join on ``key``; each key in ``pieces`` (see ``hot_pairs``) has
    both sides cut, and every piece of one meets every piece of the other."""
    if not pieces:
        return left.join(right, key)
    schema = T.StructType([T.StructField("__hot_key", left.schema[key].dataType)]).add("__ls", "long").add("__rs", "long")
    table = F.broadcast(left.sparkSession.createDataFrame([(k, *n) for k, n in pieces.items()], schema))

    def cut(side: DataFrame, own: str, other: str) -> DataFrame:
        known = side.join(table, side[key] == table["__hot_key"], "left").fillna(1, ["__ls", "__rs"])
        # Dealt by content, so a task that runs again deals its rows alike.
        piece = F.pmod(F.xxhash64(*[F.col(c) for c in side.columns]), F.col(own))
        return known.withColumn(own, piece).withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))).drop("__hot_key")

    return cut(left, "__ls", "__rs").join(cut(right, "__rs", "__ls"), [key, "__ls", "__rs"]).drop("__ls", "__rs")
