"""Deduplication of people and panel timing on small made-up rows."""

import datetime

from pyspark.sql import functions as F

from aulaspark.operators import groups, skew, timing
from aulaspark.plans import study
from aulaspark.session import write_table
from aulaspark.sources import tables

D = datetime.date


def test_people_collapse_to_one_row_per_name(spark):
    # Made-up linked rows: name, ID, school, school year, plan flag, offence code, filing date.
    raw = [
        ("A", "001", "X2", "2016-2017 Fin", 1, "1", D(2016, 10, 1)),
        ("A", "001", "X1", "2018-2019 Fin", 0, "2", D(2018, 10, 1)),
        ("A", "001", "X1", "2018-2019 Fin", 0, "4", D(2018, 11, 1)),
        ("A", None, "X0", "2015-2016 Fin", 0, "1", D(2015, 10, 1)),
        ("B", None, "X1", "2018-2019 Fin", 0, "0", D(2018, 12, 1)),
        ("C", "002", "X3", "2019-2020 Fin", 0, "2", None),
        ("D", "004", "X1", "2019-2020 Fin", 0, "1", D(2019, 10, 1)),
        ("D", "003", "X3", "2020-2021 Fin", 0, "2", D(2020, 10, 1)),
    ]
    rows = [
        (n, i, s, y, "Sierra", p, c, f, f, 10, 5, "MUJER", 0, 0, "Docente", "G", "ZONA 1", "09", "0901", "HOMBRE")
        for n, i, s, y, p, c, f in raw
    ]
    schema = (
        "name_plain string, NUM_CEDULA string, COD_AMIE string, school_year string, calendar string, "
        "support_plan int, offence_code string, FEC_INGRESO_DENUNCIA_DIST date, FECHA_ING_DEN_DIST date, "
        "NUM_EDAD int, grade_index int, TXT_SEXO string, disability int, pregnancy int, RELACION_INFRACTOR string, "
        "GRUPO_INFRACTOR string, TXT_NOM_ZONA string, COD_PROVINCIA string, COD_CANTON string, "
        "TXT_SEXO_INFRACTOR string"
    )
    for parts in (1, 3, 7):
        df = spark.createDataFrame(rows, schema).repartition(parts)
        people = study.one_row_per_person(study.collapse_people(df))
        got = {
            r["name_plain"]: (r["NUM_CEDULA"], r["COD_AMIE"], r["school_year"][:4], r["support_plan"],
                              r["offence_code"], r["filing_date"])
            for r in people.collect()
        }
        assert got == {
            "A": ("001", "X1", "2018", 1, "4", D(2016, 10, 1)),
            "B": (None, "X1", "2018", 0, "0", D(2018, 12, 1)),
            "D": ("003", "X3", "2020", 0, "2", D(2020, 10, 1)),
        }
        apart = study.one_row_per_person(study.collapse_people(df), study.PERSON).select(*study.PERSON)
        assert {tuple(r) for r in apart.collect()} == {("A", "001"), ("B", None), ("D", "003"), ("D", "004")}


def test_pairs_are_shuffled_once_for_all_person_steps(spark, odd_dir):
    for ways in ([["name_plain"]], [["name_plain"], study.PERSON]):
        people = study.people_by(study.labelled_rows(spark, odd_dir), *ways)
        people.collect()
        plan = people._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert sum("Exchange hashpartitioning" in x or "Exchange (" in x for x in plan.splitlines() if "Reused" not in x) == 1


def test_large_names_and_schools_give_the_same_people_and_panel(spark, odd_dir, monkeypatch):
    labelled = study.labelled_rows(spark, odd_dir)
    registry = tables.school_years(spark, odd_dir)

    def found():
        people = write_table(study.people_by(labelled, ["name_plain"], study.PERSON), "people")
        panel = study.build_wide_panel(people.filter("way = 0").drop("way"), registry)
        return [sorted(map(repr, (tuple(r[c] for c in sorted(df.columns)) for r in df.collect()))) for df in (people, panel)]

    together = found()
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 30)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    assert skew.hot_keys(labelled, "name_plain")
    assert found() == together


def test_null_keys_form_one_group(spark):
    df = spark.createDataFrame([(None, 1), (None, 5), ("x", 2)], "k string, v int")
    got = {(r["k"], r["v"], r["m"]) for r in groups.with_group_aggregates(df, ["k"], {"m": F.min("v")}).collect()}
    assert got == {(None, 1, 1), (None, 5, 1), ("x", 2, 2)}


def test_timing_fixture(spark):
    rows = [("T", 2016, None), ("T", 2017, 3), ("T", 2018, None), ("T", 2020, 2), ("C", 2017, None), ("C", 2018, None)]
    panel = spark.createDataFrame(rows, "unit string, year int, n_cases long").repartition(3)
    out = timing.treatment_timing(panel)
    got = {
        (r["unit"], r["year"]): (r["first_case_year"], r["running"], r["D"], r["time_aux"], r["post_first"], r["post_aux"])
        for r in out.collect()
    }
    assert got == {
        ("T", 2016): (2017, 0, 1, -1, 0, 0),
        ("T", 2017): (2017, 1, 1, 0, 1, 1),
        ("T", 2018): (2017, 1, 1, 1, 1, 1),
        ("T", 2020): (2017, 2, 1, 3, 1, 1),
        ("C", 2017): (None, 0, 0, -1, 0, 0),
        ("C", 2018): (None, 0, 0, 0, 0, 1),
    }


def test_person_steps_shuffle_rows_no_more_than_needed(spark):
    rows = spark.createDataFrame([("a", None, 1), ("a", "1", 2), (None, None, 3)], "k string, i string, v int")

    def exchanges(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    with_min = groups.with_group_aggregates(rows.hint("merge"), ["k"], {"m": F.min("v")}, keys_as="key")
    assert exchanges(with_min.groupBy("key", "i").agg(F.max("m"))) == exchanges(with_min)
    assert {tuple(r) for r in groups.prefer_identified(rows, ["k"], "i").collect()} == {("a", "1", 2), (None, None, 3)}


def test_timing_takes_one_window(spark):
    panel = spark.createDataFrame([("T", None, 1), ("T", 2017, 3), ("T", 2017, None)], "unit string, year int, n_cases long")
    out = timing.treatment_timing(panel)
    assert sorted((r["year"] or 0, r["running"]) for r in out.collect()) == [(0, 1), (2017, 2), (2017, 2)]
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 1


def test_only_what_is_read_again_of_people_is_written(spark, odd_dir, monkeypatch):
    written = {}

    def record(df, name):
        written[name] = df.columns
        return write_table(df, name)

    monkeypatch.setattr(study, "write_table", record)
    study.people_per_school_year(spark, odd_dir)
    assert list(written) == ["labelled-pairs"]
    study.school_year_panel(spark, odd_dir)
    assert sorted(written["people"]) == sorted(["COD_AMIE", "school_year", *study.PANEL_FIELDS])
