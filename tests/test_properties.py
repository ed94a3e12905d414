"""Properties: grouping operators equal a pandas brute force whatever the
partitioning; panel pivots add up; the plans keep their shape."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aulaspark.operators import counts, groups, timing
from aulaspark.plans import linking, panel, registry, study

KEYS = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
IDS = st.one_of(st.none(), st.sampled_from(["01", "02", "1"]))
ROWS = st.lists(st.tuples(KEYS, IDS, st.integers(0, 50)), min_size=1, max_size=40)


def _df(spark, rows, parts):
    df = spark.createDataFrame([(k, i, v, n) for n, (k, i, v) in enumerate(rows)],
                               "k string, i string, v int, rid long")
    return df.repartition(parts)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 5))
def test_group_operators_match_brute_force(spark, rows, parts):
    df = _df(spark, rows, parts)
    pdf = pd.DataFrame([(k, i, v, n) for n, (k, i, v) in enumerate(rows)], columns=["k", "i", "v", "rid"])
    pdf["kk"] = pdf["k"].fillna("\0null")

    got_min = {r["rid"]: r["m"] for r in groups.with_group_aggregates(df, ["k"], {"m": F.min("v")}).collect()}
    want_min = dict(zip(pdf["rid"], pdf.groupby("kk")["v"].transform("min")))
    assert got_min == want_min

    kept = {r["rid"] for r in groups.prefer_identified(df, ["k"], "i").collect()}
    has_id = pdf.groupby("kk")["i"].transform(lambda s: s.notna().any())
    want_kept = set(pdf.loc[pdf["i"].notna() | ~has_id, "rid"])
    assert kept == want_kept

    first = {r["k"]: r["rid"] for r in groups.first_per_group(df, ["k"], ["i", "rid"], ["rid"]).collect()}
    ordered = pdf.assign(i_null=pdf["i"].isna()).sort_values(["i_null", "i", "rid"])
    want_first = {(None if kk == "\0null" else kk): g["rid"].iloc[0] for kk, g in ordered.groupby("kk", sort=False)}
    assert first == want_first


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    cells=st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3"]), st.integers(2014, 2022),
                             st.one_of(st.none(), st.integers(1, 4))), min_size=1, max_size=25,
                   unique_by=lambda c: (c[0], c[1])),
    parts=st.integers(1, 4),
)
def test_running_count_ignores_row_order(spark, cells, parts):
    df = spark.createDataFrame(cells, "unit string, year int, n_cases long").repartition(parts)
    got = {(r["unit"], r["year"]): r["running"] for r in timing.running_event_count(df, "unit", "year", "n_cases").collect()}
    for (u, y), running in got.items():
        assert running == sum(1 for uu, yy, n in cells if uu == u and yy <= y and n is not None)


def test_category_blocks_sum_to_total(spark, small_dir):
    people = study.resolve_people(spark, small_dir)
    keys = ["COD_AMIE", "school_year"]
    long = counts.category_counts(people, keys, None, {cat: col for cat, col, _ in study.panel_blocks()}, name="n")
    sums = long.groupBy(*keys, "category").agg(F.sum("n").alias("s"))
    totals = people.groupBy(*keys).agg(F.count(F.lit(1)).alias("t"))
    joined = sums.join(totals, keys)
    assert joined.count() == totals.count() * len(study.panel_blocks())
    assert joined.filter(F.col("s") != F.col("t")).count() == 0


def test_attach_keeps_registry_rows(spark, small_dir):
    attached = registry.attach_counts_to_registry(spark, small_dir).count()
    assert attached == registry.registry_outcome_rates(spark, small_dir).count()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, small_dir):
    for df in (linking.category_counts(spark, small_dir), study.collapse_person_records(spark, small_dir),
               panel.build_analysis_frame(panel.standin_panel(spark, small_dir))):
        text = _plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_timing_windows_share_one_exchange(spark, small_dir):
    frame = panel.build_analysis_frame(panel.standin_panel(spark, small_dir))
    text = frame._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange hashpartitioning(unit") == 1


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    df = linking.school_year_case_counts(spark, small_dir)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(ESTADO_CASO), EqualTo(ESTADO_CASO,1)" in text
    assert "ReadSchema: struct<CODIGO_CASO:string,ESTADO_CASO:int,FEC_INGRESO_DENUNCIA_DIST:date,ID_VICTIMA:bigint>" in text


def test_wide_panel_is_one_aggregate_and_one_join(spark, small_dir):
    from aulaspark.sources import tables

    people = spark.read.parquet(study.resolve_people(spark, small_dir).inputFiles()[0].rsplit("/", 1)[0])
    wide = study.build_wide_panel(people, tables.school_years(spark, small_dir))
    plan = wide._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1
    assert plan.count("Aggregate [") == 1
