"""Delimited-text exports of the registry and of the clean panel."""

from pyspark.sql import DataFrame, SparkSession

from aulaspark import schemas
from aulaspark.plans import panel
from aulaspark.session import new_table_path
from aulaspark.sources import delimited, tables


def registry_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the registry as delimited text and read it back with its
    declared schema."""
    path = new_table_path(spark, "registry-csv")
    delimited.write_delimited(tables.school_years(spark, data_dir), path)
    return delimited.read_delimited(spark, path, schemas.SCHOOL_YEARS)


def panel_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean panel as delimited text and read it back unchanged."""
    p = panel.standin_panel(spark, data_dir)
    path = new_table_path(spark, "panel-csv")
    delimited.write_delimited(p, path)
    return delimited.read_delimited(spark, path, p.schema)


# Reference SQL (DuckDB dialect): a round trip returns its input unchanged.
REGISTRY_ROWS_SQL = "SELECT * FROM school_years"
EXPORTED_PANEL_SQL = panel.CLEAN_PANEL_SQL
