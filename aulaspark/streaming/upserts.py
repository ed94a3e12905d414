"""A keyed table kept current from deliveries.

Deliveries are applied in load order, some months to a write.  A write appends
the rows that the table lacks, told by their key and load time, and the current
table is the latest row per key.  So what is stored is the only record of what
was applied: applying a delivery again adds nothing, a run that was stopped goes
on where it ended, and rows may come late for any date.

Rows without a load time are left out; of different rows with one key and load
time, one is kept.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulaspark.session import open_table


def apply_deliveries(deliveries: DataFrame, path: str, key: str, order: str, months_per_write: int = 12,
                     stop_after: int | None = None) -> int:
    """Bring the table at ``path`` up to date; returns the number of writes.

    ``order`` is the column with the load date or time.  ``stop_after`` ends the
    run after so many writes; the next run goes on from there.
    """
    stored = open_table(deliveries.sparkSession, path, deliveries.schema).select(key, order)
    pending = deliveries.filter(F.col(order).isNotNull()).join(stored, [key, order], "left_anti")
    month = F.trunc(F.col(order), "month")
    months = [r[0] for r in pending.select(month.alias("month")).distinct().orderBy("month").collect()]
    chunks = [months[i : i + months_per_write] for i in range(0, len(months), months_per_write)][:stop_after]
    for chunk in chunks:
        # A range of the stored column, so that the scan skips other months.
        rows = pending.filter((F.col(order) >= F.lit(chunk[0])) & (F.col(order) < F.add_months(F.lit(chunk[-1]), 1)))
        rows.dropDuplicates([key, order]).select(*deliveries.columns).write.mode("append").parquet(path)
    return len(chunks)


def current_rows(spark: SparkSession, path: str, schema: T.StructType, key: str, order: str) -> DataFrame:
    """One row per key: the one loaded last."""
    latest = F.max(F.struct(F.col(order).alias("_order"), F.struct(*schema.names).alias("row")))
    return open_table(spark, path, schema).groupBy(key).agg(latest.alias("_latest")).select("_latest.row.*")
