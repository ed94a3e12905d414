"""Session settings and the shared work folder.

Jobs that cut lineage write tables under the folder the cluster names in
``spark.checkpoint.dir``.  The library never invents a machine-local folder:
callers (tests, local runs) set the checkpoint folder when it is unset.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Settings we run with: adaptive execution re-plans joins at runtime (a
# shuffle stage that turns out small becomes a broadcast), splits skewed join
# partitions (one case or one school may hold a large share of the rows) and
# coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "128MB",
}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir``.

    Raises when neither the setting nor the context's checkpoint folder is
    set, since a local fallback would break on a cluster.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder for one written table."""
    return f"{work_dir(spark)}/aulaspark/{name}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, name: str, partition_by=None) -> DataFrame:
    """Write ``df`` as Parquet under the work folder and return it read back.

    Reading the written table back cuts the lineage, so later stages and
    multi-pass fits do not recompute the upstream joins, and a lost executor
    only costs re-reading files.
    """
    spark = df.sparkSession
    path = new_table_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The schema is known, so no job has to look for it in the files.
    return spark.read.parquet(path) if partition_by else spark.read.schema(df.schema).parquet(path)


def open_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``, made empty where there is none yet."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)
