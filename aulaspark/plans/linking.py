"""Jobs linking victims to complaints and schools, and case counts."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaspark import study
from aulaspark.functions import periods, text
from aulaspark.operators import counts, describe, linking
from aulaspark.sources import tables

# Victim rows whose levels one task counts by category, about 100 MB of memory.
VICTIMS_PER_TASK = 100_000


def linked_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active victim rows paired with the active complaints of their case."""
    return linking.link_cases(tables.victim_rows(spark, data_dir), tables.case_reports(spark, data_dir))


def link_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each active victim row with its active complaints' school, offender
    fields and final offence code (repeated complaints multiply rows)."""
    return linked_pairs(spark, data_dir).select(
        "ID_VICTIMA", "CODIGO_CASO", "COD_AMIE", "TXT_SEXO_INFRACTOR", "GRUPO_INFRACTOR",
        "RELACION_INFRACTOR", "offence_code",
    )


def latest_calendar_per_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each school's calendar as recorded in its latest registry year."""
    return linking.latest_calendar(tables.school_years(spark, data_dir))


def labelled_pairs(spark: SparkSession, data_dir: str, loaded: bool = False,
                   once_by: Sequence[str] | None = None) -> DataFrame:
    """Linked pairs with the school's latest calendar and the complaint's
    school year (null where it cannot be assigned); see ``link_cases`` for
    ``loaded``.  With ``once_by``, complaints of a case that are equal in these
    columns are linked once, for counts that copies must not swell."""
    complaints = tables.case_reports(spark, data_dir)
    if once_by is not None:
        complaints = complaints.dropDuplicates(["CODIGO_CASO", "STS_ESTADO", *once_by])
    joined = linking.link_cases(
        tables.victim_rows(spark, data_dir), complaints,
        calendars=latest_calendar_per_school(spark, data_dir), loaded=loaded,
    )
    return joined.withColumn(
        "school_year", periods.school_year_label(F.col("FEC_INGRESO_DENUNCIA_DIST"), F.col("calendar"))
    )


def assign_school_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (victim record, school) with the complaint's school year."""
    return (
        labelled_pairs(spark, data_dir)
        .select(
            "ID_VICTIMA", "COD_AMIE", "calendar",
            F.col("FEC_INGRESO_DENUNCIA_DIST").alias("complaint_date"), "school_year",
        )
        .dropDuplicates(["ID_VICTIMA", "COD_AMIE"])
    )


def school_year_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active victims per school and school year of complaint."""
    labelled = labelled_pairs(spark, data_dir, once_by=["COD_AMIE"]).filter(F.col("school_year").isNotNull())
    return counts.distinct_count(labelled, ["COD_AMIE", "school_year"], "ID_VICTIMA", "n_cases")


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct victims per school, school year, category and level, long form.

    More victims are counted by more tasks, not by larger ones."""
    tasks = math.ceil(tables.victim_rows(spark, data_dir).count() / VICTIMS_PER_TASK)
    labelled = labelled_pairs(spark, data_dir, once_by=linking.COMPLAINT_FIELDS).filter(F.col("school_year").isNotNull())
    return counts.category_counts(
        labelled,
        ["COD_AMIE", "school_year"],
        "ID_VICTIMA",
        {
            "victim_sex": F.col("TXT_SEXO"),
            "offender_sex": F.col("TXT_SEXO_INFRACTOR"),
            "offence": F.col("offence_code"),
            "disability": F.col("disability"),
            "pregnancy": F.col("pregnancy"),
            "offender_group": F.col("GRUPO_INFRACTOR"),
            "relationship": F.col("RELACION_INFRACTOR"),
        },
        tasks=max(1, tasks),
    )


def registry_schools(registry: DataFrame) -> DataFrame:
    """Distinct upper-cased school codes of the registry."""
    return registry.select(text.upper_code(F.col("amie")).alias("amie")).distinct()


def unmatched_school_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """School codes of linked cases that match no registry school, and
    whether upper-casing would have matched them."""
    pairs = linked_pairs(spark, data_dir)
    per_code = pairs.groupBy("COD_AMIE").agg(
        F.count_distinct("ID_VICTIMA").alias("n_victims"), F.count_distinct("CODIGO_CASO").alias("n_cases")
    )
    schools = registry_schools(tables.school_years(spark, data_dir))
    unmatched = per_code.join(schools, per_code["COD_AMIE"] == schools["amie"], "left_anti")
    upper = schools.select(F.col("amie").alias("__upper"), F.lit(True).alias("__hit"))
    out = unmatched.join(upper, F.upper(unmatched["COD_AMIE"]) == upper["__upper"], "left")
    return out.select("COD_AMIE", "n_victims", "n_cases", F.coalesce(F.col("__hit"), F.lit(False)).alias("case_only"))


def case_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases with several active complaint rows, the schools they name and
    the victim-complaint pairs they add to a plain join."""
    c = linking.active(tables.case_reports(spark, data_dir), "STS_ESTADO")
    per_case = (
        c.groupBy("CODIGO_CASO")
        .agg(F.count(F.lit(1)).alias("n_complaint_rows"), F.count_distinct("COD_AMIE").alias("n_schools"))
        .filter(F.col("n_complaint_rows") >= 2)
    )
    v = linking.active(tables.victim_rows(spark, data_dir), "ESTADO_CASO")
    per_victim_case = v.groupBy("CODIGO_CASO").agg(F.count(F.lit(1)).alias("n_victim_rows"))
    out = per_case.join(per_victim_case, "CODIGO_CASO", "left").withColumn(
        "n_victim_rows", F.coalesce(F.col("n_victim_rows"), F.lit(0)).cast("long")
    )
    return out.select(
        "CODIGO_CASO", "n_complaint_rows", "n_schools", "n_victim_rows",
        (F.col("n_complaint_rows") * F.col("n_victim_rows")).alias("n_pairs"),
    )


def approx_distinct_victims_per_school(spark: SparkSession, data_dir: str, lg_k: int = 15) -> DataFrame:
    """Estimated distinct active victims per school code over all years.

    HyperLogLog sketches (2^15 buckets: about 0.6% relative standard error,
    exact for small schools in sparse mode) are built map-side and merged,
    so no task sees a school's ids, and the sketches could be kept and
    unioned across loads."""
    pairs = linked_pairs(spark, data_dir)
    sketch = F.hll_sketch_agg("ID_VICTIMA", lg_k)
    return pairs.groupBy("COD_AMIE").agg(F.hll_sketch_estimate(sketch).alias("approx_victims"))


def calendar_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schools whose registry calendar changed over the years."""
    reg = tables.school_years(spark, data_dir)
    r = reg.filter(F.col("regimen_escolar").isNotNull()).withColumn("amie", text.upper_code(F.col("amie")))
    changed = (
        r.groupBy("amie")
        .agg(
            F.count_distinct("regimen_escolar").alias("n_calendars"),
            F.min("anio_lectivo").alias("first_year"),
            F.max("anio_lectivo").alias("last_year"),
        )
        .filter(F.col("n_calendars") >= 2)
    )
    latest = linking.latest_calendar(reg).select("amie", F.col("calendar").alias("latest_calendar"))
    return changed.join(latest, "amie", "left")


def count_distinct_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct schools in the registry, in the study period, among active
    complaints (a null code counting once) and among case counts.

    One plan: each count is a grouping by the school code followed by a row
    count (a null code is its own group), and the three single-row results
    meet in a union folded by one aggregate, so nothing passes through the
    driver.
    """
    reg = tables.school_years(spark, data_dir)
    year = F.col("anio_lectivo")
    in_period = (year.isNotNull() & ~year.isin(*study.EXCLUDED_SCHOOL_YEARS)).cast("int")
    per_school = reg.groupBy(text.upper_code(F.col("amie")).alias("amie")).agg(F.max(in_period).alias("__p"))
    none = F.lit(None).cast("long")
    registry_counts = per_school.agg(
        F.count(F.lit(1)).alias("registry_schools"),
        F.count_if(F.col("__p") == 1).alias("period_schools"),
        none.alias("complaint_schools"),
        none.alias("case_schools"),
    )
    complaints = linking.active(tables.case_reports(spark, data_dir), "STS_ESTADO")
    complaint_counts = complaints.select("COD_AMIE").distinct().agg(
        none.alias("registry_schools"), none.alias("period_schools"),
        F.count(F.lit(1)).alias("complaint_schools"), none.alias("case_schools"),
    )
    case_counts = school_year_case_counts(spark, data_dir).select("COD_AMIE").distinct().agg(
        none.alias("registry_schools"), none.alias("period_schools"), none.alias("complaint_schools"),
        F.count(F.lit(1)).alias("case_schools"),
    )
    parts = registry_counts.unionByName(complaint_counts).unionByName(case_counts)
    names = ("registry_schools", "period_schools", "complaint_schools", "case_schools")
    return parts.agg(*[F.coalesce(F.max(n), F.lit(0)).cast("long").alias(n) for n in names])


def profile_school_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present, missing and distinct school codes of active complaints, with
    the five lowest and highest."""
    c = linking.active(tables.case_reports(spark, data_dir), "STS_ESTADO")
    return describe.profile_column(c, "COD_AMIE", 5)


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each input table."""
    return describe.table_shapes(
        {
            "victim_rows": tables.victim_rows(spark, data_dir),
            "case_reports": tables.case_reports(spark, data_dir),
            "school_years": tables.school_years(spark, data_dir),
        }
    )


# Reference SQL (DuckDB dialect, over views named like the input tables)
# stating what the jobs above return; the tests compare each job with it.

OFFENCE_CODE_SQL = """
CASE WHEN filed <> '0' THEN filed
     WHEN DELITO_FISCALIA = 'Artículo 171.- Violación' THEN '4'
     WHEN DELITO_FISCALIA = 'Artículo 170.- Abuso sexual' THEN '2'
     WHEN DELITO_FISCALIA = 'Artículo 166.- Acoso sexual.' THEN '1'
     WHEN DELITO_FISCALIA IS NULL THEN '0'
     ELSE DELITO_FISCALIA END"""

LINKED_PAIRS_SQL = f"""
(SELECT v.*, c.COD_AMIE, c.TXT_SEXO_INFRACTOR, c.GRUPO_INFRACTOR, c.RELACION_INFRACTOR AS REL_COMPLAINT,
   {OFFENCE_CODE_SQL} AS offence_code
 FROM (SELECT *, CASE DELITO_EDUCATIVO WHEN 'Violación' THEN '4' WHEN 'Pornografía' THEN '3'
         WHEN 'Abuso Sexual' THEN '2' WHEN 'Acoso Sexual' THEN '1' ELSE '0' END AS filed
       FROM victim_rows WHERE ESTADO_CASO = 1) v
 JOIN (SELECT * FROM case_reports WHERE STS_ESTADO = 1 AND COD_AMIE IS NOT NULL) c
   ON v.CODIGO_CASO = c.CODIGO_CASO)
"""

LINKED_CASES_SQL = f"""
SELECT ID_VICTIMA, CODIGO_CASO, COD_AMIE, TXT_SEXO_INFRACTOR, GRUPO_INFRACTOR,
  REL_COMPLAINT AS RELACION_INFRACTOR, offence_code
FROM {LINKED_PAIRS_SQL}
"""

LATEST_CALENDAR_SQL = """
(SELECT amie, latest_year, calendar FROM (
  SELECT upper(amie) AS amie, anio_lectivo AS latest_year, regimen_escolar AS calendar,
    row_number() OVER (PARTITION BY upper(amie)
      ORDER BY anio_lectivo DESC NULLS LAST, regimen_escolar ASC NULLS LAST) AS rn
  FROM school_years) WHERE rn = 1)
"""

LATEST_CALENDAR_PER_SCHOOL_SQL = f"SELECT * FROM {LATEST_CALENDAR_SQL}"

LABELLED_PAIRS_SQL = f"""
(SELECT p.*, cal.calendar,
   CASE WHEN cal.calendar IN ('Sierra', 'Costa')
         AND year(p.FEC_INGRESO_DENUNCIA_DIST) BETWEEN 2014 AND 2024
        THEN printf('%d-%d Fin',
          year(p.FEC_INGRESO_DENUNCIA_DIST)
            - CAST(month(p.FEC_INGRESO_DENUNCIA_DIST) < CASE cal.calendar WHEN 'Sierra' THEN 9 ELSE 5 END AS INTEGER),
          year(p.FEC_INGRESO_DENUNCIA_DIST) + 1
            - CAST(month(p.FEC_INGRESO_DENUNCIA_DIST) < CASE cal.calendar WHEN 'Sierra' THEN 9 ELSE 5 END AS INTEGER))
   END AS school_year
 FROM {LINKED_PAIRS_SQL} p LEFT JOIN {LATEST_CALENDAR_SQL} cal ON p.COD_AMIE = cal.amie)
"""

SCHOOL_YEARS_OF_VICTIMS_SQL = f"""
SELECT DISTINCT ID_VICTIMA, COD_AMIE, calendar, FEC_INGRESO_DENUNCIA_DIST AS complaint_date, school_year
FROM {LABELLED_PAIRS_SQL}
"""

CASE_COUNTS_SQL = f"""
(SELECT COD_AMIE, school_year, count(DISTINCT ID_VICTIMA) AS n_cases
 FROM {LABELLED_PAIRS_SQL} WHERE school_year IS NOT NULL GROUP BY ALL)
"""

SCHOOL_YEAR_CASE_COUNTS_SQL = f"SELECT * FROM {CASE_COUNTS_SQL}"

CATEGORY_COUNTS_SQL = f"""
WITH l AS (SELECT * FROM {LABELLED_PAIRS_SQL} WHERE school_year IS NOT NULL),
u AS (
  SELECT COD_AMIE, school_year, 'victim_sex' AS category, TXT_SEXO AS level, ID_VICTIMA FROM l
  UNION ALL SELECT COD_AMIE, school_year, 'offender_sex', TXT_SEXO_INFRACTOR, ID_VICTIMA FROM l
  UNION ALL SELECT COD_AMIE, school_year, 'offence', offence_code, ID_VICTIMA FROM l
  UNION ALL SELECT COD_AMIE, school_year, 'disability', CAST(CAST(STS_DISCAPACIDAD = 'SI' AS INTEGER) AS VARCHAR),
    ID_VICTIMA FROM l
  UNION ALL SELECT COD_AMIE, school_year, 'pregnancy',
    CAST(CAST(coalesce(EXISTE_EMBARAZO, 'NO') = 'SI' AS INTEGER) AS VARCHAR), ID_VICTIMA FROM l
  UNION ALL SELECT COD_AMIE, school_year, 'offender_group', GRUPO_INFRACTOR, ID_VICTIMA FROM l
  UNION ALL SELECT COD_AMIE, school_year, 'relationship', REL_COMPLAINT, ID_VICTIMA FROM l)
SELECT COD_AMIE, school_year, category, coalesce(level, 'null') AS level, count(DISTINCT ID_VICTIMA) AS n_victims
FROM u GROUP BY ALL
"""

UNMATCHED_SCHOOLS_SQL = f"""
WITH p AS (SELECT COD_AMIE, count(DISTINCT ID_VICTIMA) AS n_victims, count(DISTINCT CODIGO_CASO) AS n_cases
           FROM {LINKED_PAIRS_SQL} GROUP BY ALL),
s AS (SELECT DISTINCT upper(amie) AS amie FROM school_years)
SELECT COD_AMIE, n_victims, n_cases, upper(COD_AMIE) IN (SELECT amie FROM s) AS case_only
FROM p WHERE COD_AMIE NOT IN (SELECT amie FROM s)
"""

CASE_FANOUT_SQL = """
WITH c AS (SELECT CODIGO_CASO, count(*) AS n_complaint_rows, count(DISTINCT COD_AMIE) AS n_schools
           FROM case_reports WHERE STS_ESTADO = 1 GROUP BY 1 HAVING count(*) >= 2),
v AS (SELECT CODIGO_CASO, count(*) AS n_victim_rows FROM victim_rows WHERE ESTADO_CASO = 1 GROUP BY 1)
SELECT c.CODIGO_CASO, n_complaint_rows, n_schools, coalesce(n_victim_rows, 0) AS n_victim_rows,
  n_complaint_rows * coalesce(n_victim_rows, 0) AS n_pairs
FROM c LEFT JOIN v ON c.CODIGO_CASO = v.CODIGO_CASO
"""

CALENDAR_CHANGES_SQL = f"""
SELECT c.amie, n_calendars, first_year, last_year, l.calendar AS latest_calendar
FROM (SELECT upper(amie) AS amie, count(DISTINCT regimen_escolar) AS n_calendars,
        min(anio_lectivo) AS first_year, max(anio_lectivo) AS last_year
      FROM school_years WHERE regimen_escolar IS NOT NULL GROUP BY 1 HAVING count(DISTINCT regimen_escolar) >= 2) c
LEFT JOIN {LATEST_CALENDAR_SQL} l ON c.amie = l.amie
"""

DISTINCT_SCHOOLS_SQL = f"""
SELECT
  (SELECT count(DISTINCT upper(amie)) FROM school_years) AS registry_schools,
  (SELECT count(DISTINCT upper(amie)) FROM school_years WHERE anio_lectivo IS NOT NULL AND anio_lectivo NOT IN
    ('2009-2010 Fin', '2010-2011 Fin', '2011-2012 Fin', '2012-2013 Fin', '2013-2014 Fin')) AS period_schools,
  (SELECT count(*) FROM (SELECT DISTINCT COD_AMIE FROM case_reports WHERE STS_ESTADO = 1)) AS complaint_schools,
  (SELECT count(DISTINCT COD_AMIE) FROM {CASE_COUNTS_SQL}) AS case_schools
"""

SCHOOL_CODE_PROFILE_SQL = """
WITH c AS (SELECT COD_AMIE FROM case_reports WHERE STS_ESTADO = 1),
d AS (SELECT DISTINCT COD_AMIE FROM c WHERE COD_AMIE IS NOT NULL)
SELECT count(COD_AMIE) AS n_present, count(*) FILTER (WHERE COD_AMIE IS NULL) AS n_missing,
  count(DISTINCT COD_AMIE) AS n_distinct,
  (SELECT list(COD_AMIE ORDER BY COD_AMIE) FROM (SELECT * FROM d ORDER BY COD_AMIE LIMIT 5)) AS lowest,
  (SELECT list(COD_AMIE ORDER BY COD_AMIE DESC) FROM (SELECT * FROM d ORDER BY COD_AMIE DESC LIMIT 5)) AS highest
FROM c
"""

TABLE_SHAPES_SQL = """
SELECT 'victim_rows' AS table_name, count(*) AS n_rows, 19 AS n_columns FROM victim_rows
UNION ALL SELECT 'case_reports', count(*), 8 FROM case_reports
UNION ALL SELECT 'school_years', count(*), 23 FROM school_years
"""
