"""Keeping a victims table current from the case system's deliveries."""

from pyspark.sql import DataFrame, SparkSession

from aulaspark.session import new_table_path
from aulaspark.sources import tables
from aulaspark.streaming.upserts import apply_deliveries, current_rows

VICTIM_TABLE_COLUMNS = [
    "ID_VICTIMA", "CODIGO_CASO", "ESTADO_CASO", "TXT_NOM_VICTIMA", "NUM_CEDULA",
    "FEC_INGRESO_DENUNCIA_DIST", "FECHA_ING_DEN_DIST", "FECHA_CARGA",
]


def merge_victim_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply victim rows to a keyed table in load order and return the final
    table, one row per record id."""
    deliveries = tables.victim_rows(spark, data_dir).select(*VICTIM_TABLE_COLUMNS)
    path = new_table_path(spark, "victims-keyed")
    apply_deliveries(deliveries, path, "ID_VICTIMA", "FECHA_CARGA")
    return current_rows(spark, path, deliveries.schema, "ID_VICTIMA", "FECHA_CARGA")


# Reference SQL (DuckDB dialect): the final table holds each record once.
FINAL_VICTIM_TABLE_SQL = """
SELECT DISTINCT ON (ID_VICTIMA) ID_VICTIMA, CODIGO_CASO, ESTADO_CASO, TXT_NOM_VICTIMA, NUM_CEDULA,
  FEC_INGRESO_DENUNCIA_DIST, FECHA_ING_DEN_DIST, FECHA_CARGA
FROM victim_rows
"""
