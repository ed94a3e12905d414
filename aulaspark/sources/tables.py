"""Load the study's input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from aulaspark import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the declared schema when known.

    The declared schema fixes column order and types up front, so nothing is
    inferred.  Spark would fill a declared column that the file lacks with
    nulls; here that is an error.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        stored = {c.lower() for c in spark.read.parquet(path).columns}
        missing = [c for c in schema.fieldNames() if c.lower() not in stored]
        if missing:
            raise ValueError(f"{path} lacks the columns {missing}")
        reader = reader.schema(schema)
    return reader.parquet(path)


def victim_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "victim_rows")


def case_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "case_reports")


def school_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "school_years")
