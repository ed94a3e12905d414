"""Jobs over the school registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulaspark.functions import periods, rates, text
from aulaspark.operators import linking
from aulaspark.operators.columns import clean_header_names
from aulaspark.plans import linking as linking_plans
from aulaspark.sources import tables


def registry_period_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct school-year label with its period, start year and index."""
    labels = tables.school_years(spark, data_dir).select(F.col("anio_lectivo").alias("year_label"))
    labels = labels.filter(F.col("year_label").isNotNull()).distinct()
    return labels.select(
        "year_label",
        periods.period(F.col("year_label")).alias("period"),
        periods.start_year(F.col("year_label")).alias("start_year"),
        periods.period_index(F.col("year_label")).cast("int").alias("period_index"),
    )


def clean_registry_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry's column names as stored, position by position, and their
    clean form."""
    names = spark.read.parquet(f"{data_dir}/school_years.parquet").columns
    clean = clean_header_names(names)
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("name", T.StringType()),
            T.StructField("clean_name", T.StringType()),
        ]
    )
    return spark.createDataFrame([(i + 1, n, c) for i, (n, c) in enumerate(zip(names, clean))], schema)


def outcome_rates(df: DataFrame, dropouts: str, not_promoted: str, enrolment: str) -> DataFrame:
    """Dropouts plus not promoted, and the three rates over enrolment."""
    both = F.col(dropouts) + F.col(not_promoted)
    return df.withColumns(
        {
            "drop_plus_not_promoted": both,
            "rate_dropout": rates.safe_rate(F.col(dropouts), F.col(enrolment)),
            "rate_not_promoted": rates.safe_rate(F.col(not_promoted), F.col(enrolment)),
            "rate_both": rates.safe_rate(both, F.col(enrolment)),
        }
    )


def registry_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study-period registry rows with dropouts plus non-promotions and rates."""
    reg = linking.study_registry(tables.school_years(spark, data_dir))
    reg = reg.select(
        text.upper_code(F.col("amie")).alias("amie"), "anio_lectivo", "abandono", "no_promovidos", "total_estudiantes"
    )
    return outcome_rates(reg, "abandono", "no_promovidos", "total_estudiantes")


def attach_counts_to_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every study-period registry row with its school-year case count (null
    when there is none); one composite-key left join."""
    reg = linking.study_registry(tables.school_years(spark, data_dir)).select(
        text.upper_code(F.col("amie")).alias("amie"), "anio_lectivo", "total_estudiantes", "abandono"
    )
    cases = linking_plans.school_year_case_counts(spark, data_dir)
    on = (reg["amie"] == cases["COD_AMIE"]) & (reg["anio_lectivo"] == cases["school_year"])
    return reg.join(cases, on, "left").select("amie", "anio_lectivo", "total_estudiantes", "abandono", "n_cases")


# Reference SQL (DuckDB dialect, over views named like the input tables)
# stating what the jobs above return; the tests compare each job with it.

STUDY_PERIOD_SQL = (
    "(anio_lectivo IS NULL OR anio_lectivo NOT IN "
    "('2009-2010 Fin', '2010-2011 Fin', '2011-2012 Fin', '2012-2013 Fin', '2013-2014 Fin'))"
)

PERIOD_INDEX_SQL = """
SELECT year_label, substr(year_label, 1, 9) AS period, start_year, start_year - 2008 AS period_index
FROM (SELECT DISTINCT anio_lectivo AS year_label,
        CASE WHEN regexp_matches(substr(anio_lectivo, 1, 4), '^[0-9]{4}$')
             THEN CAST(substr(anio_lectivo, 1, 4) AS INTEGER) END AS start_year
      FROM school_years WHERE anio_lectivo IS NOT NULL)
"""

CLEAN_HEADERS_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name AS name,
  replace(column_name, ' ', '_') AS clean_name
FROM information_schema.columns WHERE table_name = 'school_years'
"""

OUTCOME_RATES_SQL = f"""
SELECT upper(amie) AS amie, anio_lectivo, abandono, no_promovidos, total_estudiantes,
  abandono + no_promovidos AS drop_plus_not_promoted,
  CASE WHEN total_estudiantes <> 0 THEN abandono / total_estudiantes END AS rate_dropout,
  CASE WHEN total_estudiantes <> 0 THEN no_promovidos / total_estudiantes END AS rate_not_promoted,
  CASE WHEN total_estudiantes <> 0 THEN (abandono + no_promovidos) / total_estudiantes END AS rate_both
FROM school_years WHERE {STUDY_PERIOD_SQL}
"""


def _attach_counts_sql():
    from aulaspark.plans.linking import CASE_COUNTS_SQL

    return f"""
SELECT upper(r.amie) AS amie, r.anio_lectivo, r.total_estudiantes, r.abandono, c.n_cases
FROM (SELECT * FROM school_years WHERE {STUDY_PERIOD_SQL}) r
LEFT JOIN {CASE_COUNTS_SQL} c ON upper(r.amie) = c.COD_AMIE AND r.anio_lectivo = c.school_year
"""


ATTACHED_COUNTS_SQL = _attach_counts_sql()
