"""Dense row positions in a global order, without a single-partition window.

A window with no partition key would move every row into one task.  Here
the rows are range-partitioned and sorted by Spark, each row gets its index
within its sorted partition, and partition offsets (one small row per
partition) turn that into a global 1-based position.  The sorted table is
written first so both passes see the same partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulaspark.session import write_table

_PARTITION_SHIFT = 33


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in ``order``; the order must be total."""
    ranked = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("__pid"),
        F.monotonically_increasing_id().alias("__mid"),
    )
    stored = write_table(ranked, "ordered")
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), _PARTITION_SHIFT)
    # One row per partition: the window over them is tiny by construction.
    sizes = stored.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__pid",
        F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)).alias("__offset"),
    )
    out = stored.join(F.broadcast(offsets), "__pid", "left")
    return out.withColumn(name, (F.coalesce(F.col("__offset"), F.lit(0)) + local + 1).cast("long")).drop(
        "__pid", "__mid", "__offset"
    )
