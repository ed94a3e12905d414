"""Late deliveries, repeated rows and awkward numbers keep results right."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulaspark.operators.regression import sweep_kept
from aulaspark.operators.timing import running_event_count
from aulaspark.plans import quality
from aulaspark.sources import delimited, tables
from aulaspark.streaming.daily_loads import current_daily_loads, run_daily_loads
from aulaspark.streaming.upserts import apply_deliveries, current_rows


def test_copies_are_counted_alike_without_broadcast_joins(spark, odd_dir):
    expected = {r["rule"]: r["n_rows"] for r in quality.validate_case_reports(spark, odd_dir).collect()}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = {r["rule"]: r["n_rows"] for r in quality.validate_case_reports(spark, odd_dir).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    c = tables.case_reports(spark, odd_dir)
    assert found == expected and found["exact_copy"] == c.count() - c.distinct().count()


def test_daily_loads_count_files_that_come_late(spark, small_dir):
    rows = tables.victim_rows(spark, small_dir)
    middle = rows.approxQuantile("ID_VICTIMA", [0.5], 0.01)[0]
    cut = rows.select(F.expr("percentile_approx(FECHA_CARGA, 0.5)").alias("x")).first()["x"]
    assert middle
    root = tempfile.mkdtemp(prefix="aulaspark-late-")
    for newer_first in (F.col("FECHA_CARGA") > cut, ~(F.col("FECHA_CARGA") > cut)):
        rows.filter(newer_first).coalesce(1).write.mode("append").parquet(f"{root}/in")
        run_daily_loads(spark, f"{root}/in", f"{root}/checkpoint", f"{root}/table")
    loaded = rows.filter("FECHA_CARGA is not null").count()
    assert current_daily_loads(spark, f"{root}/table").agg(F.sum("n_rows")).first()[0] == loaded
    assert os.path.isdir(f"{root}/checkpoint")


def test_keyed_table_takes_more_rows_for_dates_already_applied(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("at", T.DateType()), T.StructField("v", T.StringType())])
    day = lambda n: dt.date(2020, 1, n)
    path = f"{tempfile.mkdtemp(prefix='aulaspark-keyed-')}/table"
    first = [(1, day(2), "a"), (2, day(3), "b")]
    apply = lambda rows: apply_deliveries(spark.createDataFrame(rows, schema), path, "id", "at")
    assert apply(first) == 1 and apply(first) == 0
    assert apply([*first, (3, day(3), "same day"), (4, day(1), "older"), (1, day(1), "old")]) == 1
    assert {tuple(r) for r in current_rows(spark, path, schema, "id", "at").select("id", "v").collect()} == {(1, "a"), (2, "b"), (3, "same day"), (4, "older")}


def test_repeated_periods_count_once(spark):
    rows = [("s", 2015, 1), ("s", 2015, None), ("s", 2015, 2), ("s", 2016, None), ("s", 2017, 4)]
    df = spark.createDataFrame(rows, "unit string, year int, n int")
    for parts in (1, 5):
        found = running_event_count(df.repartition(parts), "unit", "year", "n").collect()
        assert {(r["year"], r["running"]) for r in found} == {(2015, 1), (2016, 1), (2017, 2)} and len(found) == 5


def test_large_offsets_are_no_collinearity():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 5, 500) + 1e6
    z = rng.normal(size=500)
    columns = np.column_stack([x, z, 2 * z - (x - 1e6), np.full(500, 7.0)])
    centred = columns - columns.mean(axis=0)
    assert sweep_kept(centred.T @ centred, (columns**2).sum(axis=0)) == [0, 1]


def test_missing_columns_are_an_error(spark, small_dir):
    root = tempfile.mkdtemp(prefix="aulaspark-renamed-")
    tables.school_years(spark, small_dir).withColumnRenamed("abandono", "dropouts").write.parquet(f"{root}/school_years.parquet")
    with pytest.raises(ValueError, match="abandono"):
        tables.school_years(spark, root)


def test_text_files_may_mark_missing_values_and_use_another_encoding(spark):
    root = tempfile.mkdtemp(prefix="aulaspark-text-")
    with open(f"{root}/a.csv", "w", encoding="ISO-8859-1") as f:
        f.write("name;n\nÑandú;NA\nNA;3\n;4\n")
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.IntegerType())])
    read = delimited.read_delimited(spark, root, schema, sep=";", missing="NA", encoding="ISO-8859-1", multi_line=False)
    assert {tuple(r) for r in read.collect()} == {("Ñandú", None), (None, 3), (None, 4)}
