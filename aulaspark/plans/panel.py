"""The clean school-by-year panel and its treatment timing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaspark import study
from aulaspark.functions import periods, rates, text
from aulaspark.operators import columns, describe, ordering, regression, timing
from aulaspark.plans import linking as linking_plans
from aulaspark.sources import tables
from aulaspark.session import write_table

PANEL_COLUMNS = ("unit", "year", "y", "enrol", "rate", "n_cases")


def build_standin_panel(registry: DataFrame, case_counts: DataFrame) -> DataFrame:
    """One row per (school, start year) of the study period with dropouts,
    enrolment, dropout rate and the school-year case count.

    A repeated school-year keeps its row with the largest dropouts, then the
    largest enrolment (nulls lowest); the choice is a partial aggregate.
    """
    year_label = F.col("anio_lectivo")
    r = registry.filter(year_label.isNotNull() & ~year_label.isin(*study.EXCLUDED_SCHOOL_YEARS))
    r = r.select(
        text.upper_code(F.col("amie")).alias("unit"),
        periods.start_year(year_label).alias("year"),
        year_label,
        "abandono",
        "total_estudiantes",
    ).filter(F.col("year").isNotNull())
    best = r.groupBy("unit", "year").agg(
        F.max(F.struct("abandono", "total_estudiantes", "anio_lectivo")).alias("__best")
    )
    best = best.select(
        "unit",
        "year",
        F.col("__best.abandono").alias("y"),
        F.col("__best.total_estudiantes").alias("enrol"),
        F.col("__best.anio_lectivo").alias("anio_lectivo"),
    )
    on = (best["unit"] == case_counts["COD_AMIE"]) & (best["anio_lectivo"] == case_counts["school_year"])
    joined = best.join(case_counts, on, "left")
    return joined.select(
        "unit", "year", "y", "enrol", rates.safe_rate(F.col("y"), F.col("enrol")).alias("rate"), "n_cases"
    )


def standin_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean school-by-year panel, written as a table and read back."""
    panel = build_standin_panel(
        tables.school_years(spark, data_dir), linking_plans.school_year_case_counts(spark, data_dir)
    )
    return write_table(panel, "standin-panel")


def panel_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel as a plan, not written (for jobs that write later)."""
    return build_standin_panel(
        tables.school_years(spark, data_dir), linking_plans.school_year_case_counts(spark, data_dir)
    )


def first_event_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each school's first year with a case, as a year and as a period index."""
    p = panel_plan(spark, data_dir)
    return p.groupBy("unit").agg(
        F.min(F.when(F.col("n_cases") > 0, F.col("year"))).alias("first_case_year"),
        F.min(F.when(F.col("n_cases").isNotNull(), F.col("year") - study.BASE_YEAR)).cast("int").alias("first_index"),
    )


def running_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school and year, how many of its years so far had a case."""
    p = timing.running_event_count(panel_plan(spark, data_dir), "unit", "year", "n_cases")
    return p.select("unit", "year", "running")


def ever_treated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of a school with a case in any year is flagged D = 1."""
    p = timing.ever_treated(panel_plan(spark, data_dir), "unit", "n_cases")
    return p.select("unit", "year", "n_cases_filled", "D")


def group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of panel years of each row's school."""
    return timing.group_size(panel_plan(spark, data_dir), "unit").select("unit", "year", "n_rows")


def build_analysis_frame(panel: DataFrame, placebo_year: int = study.PLACEBO_YEAR) -> DataFrame:
    """Panel rows with rates, treatment and timing columns."""
    t = timing.treatment_timing(panel, "unit", "year", "n_cases", study.BASE_YEAR, placebo_year)
    return t.select(
        "unit", "year", "y", "enrol", "rate", "period_index", "first_case_year", "running",
        "n_cases_filled", "D", "n_rows", "time", "time_aux", "post_first", "post_aux",
    )


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years since a school's first case, and the placebo-timed version."""
    f = build_analysis_frame(panel_plan(spark, data_dir))
    return f.select("unit", "year", "time", "time_aux")


def post_event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at or after a school's first case, in the study's two forms."""
    f = build_analysis_frame(panel_plan(spark, data_dir))
    return f.select("unit", "year", "post_first", "post_aux")


def analysis_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis frame on the clean panel, written as a table."""
    return write_table(build_analysis_frame(panel_plan(spark, data_dir)), "analysis-frame")


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows with their position in (year, school) order."""
    p = standin_panel(spark, data_dir).select("unit", "year")
    out = ordering.with_position(p, [F.col("year").asc(), F.col("unit").asc()])
    return out.select("position", "unit", "year")


def year_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form 0/1 indicators of each year after the first, per panel row."""
    p = standin_panel(spark, data_dir).select("unit", "year")
    levels = regression.level_values(p, "year")[1:]
    if not levels:
        return p.select("unit", "year", F.lit(None).cast("int").alias("level"), F.lit(None).cast("double").alias("value")).limit(0)
    long = p.select("unit", "year", F.explode(F.array(*[F.lit(v) for v in levels])).alias("level"))
    return long.withColumn("value", (F.col("year") == F.col("level")).cast("double"))


def fill_zero_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel with every missing numeric cell set to zero."""
    return columns.fill_zero(panel_plan(spark, data_dir), ["y", "enrol", "rate", "n_cases"])


def event_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treated-school indicators per event time except the year before."""
    f = analysis_frame(spark, data_dir)
    levels = [k for k in regression.level_values(f, "time_aux") if k != -1]
    long = f.select("unit", "year", "time_aux", "D", F.explode(F.array(*[F.lit(v) for v in levels])).alias("k"))
    value = ((F.col("time_aux") == F.col("k")) & (F.col("D") == 1)).cast("double")
    return long.select("unit", "year", F.col("k").cast("int").alias("k"), value.alias("value"))


def dropout_summary_by_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropouts of ever-treated versus never-treated schools."""
    return describe.group_summary(analysis_frame(spark, data_dir), "D", "y", "unit")


def count_outcomes_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled dropout rates and case counts of Sierra and Costa schools by year."""
    f = analysis_frame(spark, data_dir)
    cal = linking_plans.latest_calendar_per_school(spark, data_dir).select(F.col("amie").alias("unit"), "calendar")
    j = f.join(cal, "unit", "left")
    both = F.col("y").isNotNull() & F.col("enrol").isNotNull()
    out = j.groupBy("calendar", "year").agg(
        F.count_distinct("unit").alias("n_units"),
        F.sum("y").alias("total_dropouts"),
        F.sum("enrol").alias("total_enrol"),
        F.sum(F.when(both, F.col("y"))).alias("__y"),
        F.sum(F.when(both, F.col("enrol"))).alias("__e"),
        F.sum("n_cases_filled").alias("total_cases"),
    )
    return out.select(
        "calendar", "year", "n_units", "total_dropouts", "total_enrol",
        rates.safe_rate(F.col("__y"), F.col("__e")).alias("pooled_rate"), "total_cases",
    )


# Reference SQL (DuckDB dialect, over views named like the input tables)
# stating what the jobs above return; the tests compare each job with it.

STANDIN_PANEL_SQL = f"""
(WITH r AS (
   SELECT upper(amie) AS unit,
     CASE WHEN regexp_matches(substr(anio_lectivo, 1, 4), '^[0-9]{{4}}$')
          THEN CAST(substr(anio_lectivo, 1, 4) AS INTEGER) END AS year,
     anio_lectivo, abandono, total_estudiantes
   FROM school_years WHERE anio_lectivo IS NOT NULL AND anio_lectivo NOT IN
     ('2009-2010 Fin', '2010-2011 Fin', '2011-2012 Fin', '2012-2013 Fin', '2013-2014 Fin')),
 b AS (SELECT * FROM (
   SELECT *, row_number() OVER (PARTITION BY unit, year ORDER BY abandono DESC NULLS LAST,
     total_estudiantes DESC NULLS LAST, anio_lectivo DESC) AS rn FROM r WHERE year IS NOT NULL) WHERE rn = 1)
 SELECT b.unit, b.year, b.abandono AS y, b.total_estudiantes AS enrol,
   CASE WHEN b.total_estudiantes <> 0 THEN b.abandono / b.total_estudiantes END AS rate, c.n_cases
 FROM b LEFT JOIN {linking_plans.CASE_COUNTS_SQL} c ON b.unit = c.COD_AMIE AND b.anio_lectivo = c.school_year)
"""

CLEAN_PANEL_SQL = f"SELECT * FROM {STANDIN_PANEL_SQL}"

ANALYSIS_FRAME_BODY_SQL = f"""
(WITH p AS (SELECT * FROM {STANDIN_PANEL_SQL}),
 t AS (SELECT *,
   min(CASE WHEN n_cases > 0 THEN year END) OVER u AS first_case_year,
   count(n_cases) OVER (PARTITION BY unit ORDER BY year RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
   coalesce(n_cases, 0) AS n_cases_filled,
   CAST(max(CAST(coalesce(n_cases, 0) > 0 AS INTEGER)) OVER u AS INTEGER) AS D,
   count(*) OVER u AS n_rows
   FROM p WINDOW u AS (PARTITION BY unit))
 SELECT unit, year, y, enrol, rate, year - 2008 AS period_index, first_case_year, running, n_cases_filled, D, n_rows,
   year - first_case_year AS time, year - coalesce(first_case_year, 2018) AS time_aux,
   CASE WHEN first_case_year IS NOT NULL AND year >= first_case_year THEN 1 ELSE 0 END AS post_first,
   CASE WHEN year - coalesce(first_case_year, 2018) >= 0 THEN 1 ELSE 0 END AS post_aux
 FROM t)
"""

ANALYSIS_FRAME_SQL = f"SELECT * FROM {ANALYSIS_FRAME_BODY_SQL}"

FIRST_EVENT_YEAR_SQL = f"""
SELECT unit, min(CASE WHEN n_cases > 0 THEN year END) AS first_case_year,
  CAST(min(CASE WHEN n_cases IS NOT NULL THEN year - 2008 END) AS INTEGER) AS first_index
FROM {STANDIN_PANEL_SQL} GROUP BY unit
"""

RUNNING_EVENT_COUNT_SQL = f"SELECT unit, year, running FROM {ANALYSIS_FRAME_BODY_SQL}"
EVER_TREATED_SQL = f"SELECT unit, year, n_cases_filled, D FROM {ANALYSIS_FRAME_BODY_SQL}"
GROUP_SIZE_SQL = f"SELECT unit, year, n_rows FROM {ANALYSIS_FRAME_BODY_SQL}"
EVENT_TIME_SQL = f"SELECT unit, year, time, time_aux FROM {ANALYSIS_FRAME_BODY_SQL}"
POST_EVENT_FLAGS_SQL = f"SELECT unit, year, post_first, post_aux FROM {ANALYSIS_FRAME_BODY_SQL}"

SORTED_PANEL_SQL = f"""
SELECT row_number() OVER (ORDER BY year, unit) AS position, unit, year FROM {STANDIN_PANEL_SQL}
"""

YEAR_DUMMIES_SQL = f"""
WITH p AS (SELECT * FROM {STANDIN_PANEL_SQL}),
l AS (SELECT list(DISTINCT year) FILTER (WHERE year > (SELECT min(year) FROM p)) AS levels FROM p),
e AS (SELECT unit, year, unnest((SELECT levels FROM l)) AS level FROM p)
SELECT unit, year, level, CASE WHEN year = level THEN 1.0 ELSE 0.0 END AS value FROM e
"""

ZERO_FILLED_PANEL_SQL = f"""
SELECT unit, year, coalesce(y, 0) AS y, coalesce(enrol, 0) AS enrol, coalesce(rate, 0.0) AS rate,
  coalesce(n_cases, 0) AS n_cases
FROM {STANDIN_PANEL_SQL}
"""

EVENT_DUMMIES_SQL = f"""
WITH f AS (SELECT * FROM {ANALYSIS_FRAME_BODY_SQL}),
l AS (SELECT list(DISTINCT time_aux) FILTER (WHERE time_aux <> -1) AS ks FROM f),
e AS (SELECT unit, year, time_aux, D, unnest((SELECT ks FROM l)) AS k FROM f)
SELECT unit, year, CAST(k AS INTEGER) AS k, CASE WHEN time_aux = k AND D = 1 THEN 1.0 ELSE 0.0 END AS value
FROM e
"""

DROPOUT_SUMMARY_SQL = f"""
SELECT D, count(*) AS n_rows, count(*) FILTER (WHERE y IS NULL) AS n_missing, avg(y) AS mean_y,
  CASE WHEN count(y) >= 2 THEN stddev_samp(y) END AS sd_y, count(DISTINCT unit) AS n_units
FROM {ANALYSIS_FRAME_BODY_SQL} GROUP BY D
"""

OUTCOMES_BY_CALENDAR_SQL = f"""
SELECT c.calendar, f.year, count(DISTINCT f.unit) AS n_units, sum(y) AS total_dropouts, sum(enrol) AS total_enrol,
  CASE WHEN sum(enrol) FILTER (WHERE y IS NOT NULL AND enrol IS NOT NULL) <> 0 THEN
    sum(y) FILTER (WHERE y IS NOT NULL AND enrol IS NOT NULL)
      / sum(enrol) FILTER (WHERE y IS NOT NULL AND enrol IS NOT NULL) END AS pooled_rate,
  sum(n_cases_filled) AS total_cases
FROM {ANALYSIS_FRAME_BODY_SQL} f LEFT JOIN {linking_plans.LATEST_CALENDAR_SQL} c ON f.unit = c.amie
GROUP BY ALL
"""
