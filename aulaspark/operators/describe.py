"""Descriptive summaries: table shapes, key profiles, grouped statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns of each table, one row per table (one count job per
    table; the counts are unions of partial aggregates)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_column(df: DataFrame, col: str, k: int = 5) -> DataFrame:
    """Present, missing and distinct counts and the ``k`` lowest and highest
    distinct values in binary order, as one row.

    The extremes are top-k sorts (each partition keeps its own ``k`` before
    the merge), so only ``2k`` values ever reach the driver.
    """
    spark = df.sparkSession
    counts = df.agg(
        F.count(col).alias("n_present"),
        F.count_if(F.col(col).isNull()).alias("n_missing"),
        F.count_distinct(col).alias("n_distinct"),
    ).first()
    values = df.select(col).filter(F.col(col).isNotNull()).distinct()
    lowest = [r[0] for r in values.orderBy(F.col(col).asc()).limit(k).collect()]
    highest = [r[0] for r in values.orderBy(F.col(col).desc()).limit(k).collect()]
    schema = T.StructType(
        [
            T.StructField("n_present", T.LongType()),
            T.StructField("n_missing", T.LongType()),
            T.StructField("n_distinct", T.LongType()),
            T.StructField("lowest", T.ArrayType(T.StringType())),
            T.StructField("highest", T.ArrayType(T.StringType())),
        ]
    )
    row = (counts["n_present"], counts["n_missing"], counts["n_distinct"], lowest, highest)
    return spark.createDataFrame([row], schema)


def group_summary(df: DataFrame, by: str, y: str, unit: str) -> DataFrame:
    """Per group: rows, rows with a missing outcome, mean and sample standard
    deviation of the present outcome, and distinct units."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(y).isNull()).alias("n_missing"),
        F.avg(y).alias("mean_y"),
        F.when(F.count(y) >= 2, F.stddev_samp(y)).alias("sd_y"),
        F.count_distinct(unit).alias("n_units"),
    )
