"""School-year case counts kept current as victim rows stream in.

Victim rows arrive as files in load order.  Each micro-batch is linked to
the (static) active complaints and school calendars and labelled with its
school year.  Repeated (record, school) pairs are dropped, however late they
come, so all pairs seen are kept as state.  New pairs are appended to a Parquet
table by Spark's file sink, which writes each micro-batch exactly once; the
current counts are the table's rows per school and school year.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaspark import schemas
from aulaspark.functions import periods
from aulaspark.operators import linking
from aulaspark.session import open_table

PAIRS_SCHEMA = "ID_VICTIMA long, COD_AMIE string, school_year string"


def run_case_counts(spark: SparkSession, source_dir: str, complaints: DataFrame, registry: DataFrame,
                    checkpoint: str, table: str, files_per_batch: int | None = None) -> None:
    """Process every victim-row file now in ``source_dir`` and stop."""
    reader = spark.readStream.schema(schemas.VICTIM_ROWS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)
    # Micro-batches are small; the static complaints are joined per batch.
    pairs = linking.link_cases(stream, complaints, calendars=linking.latest_calendar(registry), hot={})
    labelled = pairs.select(
        "ID_VICTIMA",
        "COD_AMIE",
        periods.school_year_label(F.col("FEC_INGRESO_DENUNCIA_DIST"), F.col("calendar")).alias("school_year"),
    ).filter(F.col("school_year").isNotNull())
    query = (
        labelled.dropDuplicates(["ID_VICTIMA", "COD_AMIE"])
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_case_counts(spark: SparkSession, table: str) -> DataFrame:
    """One row per school and school year with its number of cases."""
    pairs = open_table(spark, table, PAIRS_SCHEMA)
    return pairs.groupBy("COD_AMIE", "school_year").agg(F.count(F.lit(1)).alias("n_cases"))
