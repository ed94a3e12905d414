"""The keyed victims table: resuming after a stop and re-applying deliveries
give the same final table as one uninterrupted run."""

from pyspark.sql import functions as F

from aulaspark.plans import loads
from aulaspark.session import new_table_path
from aulaspark.sources import tables
from aulaspark.streaming.upserts import apply_deliveries, current_rows
from tests.compare import assert_same_rows, duck


def test_resume_and_reapply(spark, odd_dir):
    deliveries = tables.victim_rows(spark, odd_dir).select(*loads.VICTIM_TABLE_COLUMNS)
    path, columns = new_table_path(spark, "keyed-test"), ("ID_VICTIMA", "FECHA_CARGA")
    assert apply_deliveries(deliveries, path, *columns, stop_after=3) == 3
    stored = spark.read.parquet(path).count()
    assert 0 < stored < deliveries.select("ID_VICTIMA").distinct().count()
    # A write that broke off left some of a later year's rows behind.
    last = deliveries.agg(F.max("FECHA_CARGA")).first()[0]
    deliveries.filter((F.year("FECHA_CARGA") == last.year) & (F.col("ID_VICTIMA") % 2 == 0)).write.mode("append").parquet(path)
    assert apply_deliveries(deliveries, path, *columns) > 0
    assert apply_deliveries(deliveries, path, *columns) == 0
    con = duck(odd_dir)
    assert_same_rows(current_rows(spark, path, deliveries.schema, *columns), con, loads.FINAL_VICTIM_TABLE_SQL)
    # An older state of every record arrives last: nothing older wins.
    older = deliveries.withColumns({"FECHA_CARGA": F.expr("FECHA_CARGA - interval 400 days"), "ESTADO_CASO": F.lit(7)})
    assert apply_deliveries(older, path, *columns) > 0
    assert_same_rows(current_rows(spark, path, deliveries.schema, *columns), con, loads.FINAL_VICTIM_TABLE_SQL)
