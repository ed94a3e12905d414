"""Column functions on small made-up values, odd ones included."""

import datetime

import pytest
from pyspark.sql import functions as F

from aulaspark.functions import periods, rates, recode, text


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_normalize_name(spark):
    df = one_col(spark, ["Peña Güell", "œ", "š", None, "straße", "  Ana  María "])
    got = [r[0] for r in df.select(text.normalize_name(F.col("v"))).collect()]
    assert got == ["PENA GUELL", "Œ", "s", None, "STRASSE", "  ANA  MARIA "]


def test_to_plain_alone(spark):
    got = one_col(spark, ["œßæø"]).select(text.to_plain(F.col("v"))).first()[0]
    assert got == "oessaeoe"


def test_grade_index(spark):
    df = one_col(spark, ["10mo año básica", "otro", "10MO AÑO BASICA", "MAYOR A 36 MESES", "3er año bachillerato", None])
    got = [r[0] for r in df.select(recode.grade_index(F.col("v"))).collect()]
    assert got == [12, None, None, 0, 15, None]


def test_offence_codes(spark):
    rows = [(None, None), ("Otro", "Artículo 999"), ("Violación", None), ("ABUSO SEXUAL", "Artículo 166.- Acoso sexual."),
            ("Pornografía", "x"), (None, "Artículo 166.- Acoso sexual")]
    df = spark.createDataFrame(rows, "filed string, fiscal string")
    code = recode.fallback_recode(recode.filed_offence_code(F.col("filed")), F.col("fiscal"))
    got = [r[0] for r in df.select(code).collect()]
    assert got == ["0", "Artículo 999", "4", "1", "3", "Artículo 166.- Acoso sexual"]


def test_yes_flags(spark):
    df = one_col(spark, ["SI", "NO", "si", None, " SI"])
    got = [tuple(r) for r in df.select(recode.yes_flag(F.col("v")), recode.yes_flag_filled(F.col("v"))).collect()]
    assert got == [(1, 1), (0, 0), (0, 0), (None, 0), (0, 0)]


@pytest.mark.parametrize(
    "calendar,date,label",
    [
        ("Sierra", "2018-08-31", "2017-2018 Fin"),
        ("Sierra", "2018-09-01", "2018-2019 Fin"),
        ("Costa", "2018-04-30", "2017-2018 Fin"),
        ("Costa", "2018-05-01", "2018-2019 Fin"),
        ("Sierra", "2013-12-31", None),
        ("Sierra", "2014-01-01", "2013-2014 Fin"),
        ("Costa", "2024-12-31", "2024-2025 Fin"),
        ("Costa", "2025-01-01", None),
        ("Oriente", "2018-01-01", None),
        (None, "2018-01-01", None),
        ("Sierra", None, None),
    ],
)
def test_school_year_label(spark, calendar, date, label):
    d = datetime.date.fromisoformat(date) if date else None
    df = spark.createDataFrame([(calendar, d)], "calendar string, d date")
    assert df.select(periods.school_year_label(F.col("d"), F.col("calendar"))).first()[0] == label


def test_period_fields(spark):
    df = one_col(spark, ["2014-2015 Fin", "abcd-2015 Fin", None])
    got = [tuple(r) for r in df.select(periods.period(F.col("v")), periods.start_year(F.col("v")),
                                       periods.period_index(F.col("v"))).collect()]
    assert got == [("2014-2015", 2014, 6), ("abcd-2015", None, None), (None, None, None)]


def test_rates(spark):
    df = spark.createDataFrame([(5, 3, 100), (5, 3, 0), (None, 3, 100)], "a long, b long, t long")
    got = [tuple(r) for r in df.select(F.col("a") + F.col("b"), rates.safe_rate(F.col("a"), F.col("t")),
                                       rates.safe_rate(F.col("a") + F.col("b"), F.col("t"))).collect()]
    assert got == [(8, 0.05, 0.08), (8, None, None), (None, None, None)]


def test_column_helpers(spark):
    from aulaspark.operators import columns

    # Made-up panel with awkward column names.
    df = spark.createDataFrame([(None, None, "x"), (2, 1.5, None)], "`No.promovidos` long, `a b` double, t string")
    filled = columns.fill_zero(df, text=True)
    assert [tuple(r) for r in filled.collect()] == [(0, 0.0, "x"), (2, 1.5, "0")]
    assert columns.select_positions(df, [3, 1]).columns == ["t", "No.promovidos"]
    assert columns.prefix_columns(df, "Relación Infractor", keep=["t"]).columns == [
        "Relación Infractor No.promovidos", "Relación Infractor a b", "t"]
    assert columns.clean_headers(df).columns == ["No.promovidos", "a_b", "t"]
    with pytest.raises(ValueError):
        columns.clean_header_names(["a b", "a_b"])
