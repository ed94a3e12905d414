"""Rows and distinct records loaded per day, as victim rows stream in.

Each record's rows are counted per load day, with whether it is active and
whether its complaint is a year or more older than that day.  A delivery may
come late by any time, so the state of all days is kept.  The (day, record)
rows that a micro-batch updates are appended to a Parquet table with the
batch's number.  The report takes the latest of each (day, record), so a batch
that is written again after a failure changes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaspark import schemas
from aulaspark.session import open_table

UPDATES_SCHEMA = "load_date date, ID_VICTIMA long, n_rows long, active int, late int, batch_id long"


def run_daily_loads(spark: SparkSession, source_dir: str, checkpoint: str, table: str,
                    files_per_batch: int | None = None) -> None:
    """Process every victim-row file now in ``source_dir`` and stop."""
    reader = spark.readStream.schema(schemas.VICTIM_ROWS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)
    load_day = F.to_date(F.col("FECHA_CARGA"))
    rows = stream.select(
        load_day.alias("load_date"),
        "ID_VICTIMA",
        (F.col("ESTADO_CASO") == 1).cast("int").alias("active"),
        (F.datediff(load_day, F.col("FEC_INGRESO_DENUNCIA_DIST")) >= 365).cast("int").alias("late"),
    )
    per_record = (
        rows.groupBy("load_date", "ID_VICTIMA")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.max("active").alias("active"),
            F.max("late").alias("late"),
        )
    )

    def commit(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            "load_date",
            "ID_VICTIMA",
            "n_rows",
            F.coalesce(F.col("active"), F.lit(0)).cast("int").alias("active"),
            F.coalesce(F.col("late"), F.lit(0)).cast("int").alias("late"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        out.write.mode("append").parquet(table)

    query = (
        per_record.writeStream.outputMode("update").foreachBatch(commit)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_daily_loads(spark: SparkSession, table: str) -> DataFrame:
    """Per load day: rows, distinct active records and distinct late records."""
    latest = open_table(spark, table, UPDATES_SCHEMA).groupBy("load_date", "ID_VICTIMA").agg(
        F.max(F.struct("batch_id", "n_rows", "active", "late")).alias("last")
    )
    return latest.groupBy("load_date").agg(
        F.sum("last.n_rows").alias("n_rows"), F.sum("last.active").alias("n_records"), F.sum("last.late").alias("n_late")
    )
