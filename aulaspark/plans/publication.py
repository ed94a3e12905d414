"""Case counts to publish: every past state of them, and a table in which no
count is small enough to point to a child."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulaspark.plans import estimates, linking, study
from aulaspark.session import write_table

LEAST_PEOPLE = 5
# What each level groups people by, from fine to coarse.
LEVELS = (
    ("school_year", "COD_PROVINCIA", "COD_CANTON", "TXT_SEXO"),
    ("school_year", "COD_PROVINCIA", "TXT_SEXO"),
    ("school_year", "TXT_SEXO"),
    ("school_year",),
)


def case_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school and school year every state of its case count, with the days
    on which it held, written as a table.

    A victim counts from the first day on which both sheets held the case.  The
    state on a given day is the row with ``valid_from`` up to it and no
    ``valid_to`` up to it.
    """
    labelled = linking.labelled_pairs(spark, data_dir, loaded=True)
    known = estimates.first_known(labelled, F.to_date(F.greatest("FECHA_CARGA", "complaint_loaded")))
    place = ["COD_AMIE", "school_year"]
    added = known.groupBy(*place, F.col("known").alias("valid_from")).agg(F.count(F.lit(1)).alias("n_added"))
    # One row a day at most, however many victims a school has.
    days = Window.partitionBy(*place).orderBy("valid_from")
    states = added.select(
        *place, "valid_from", F.lead("valid_from").over(days).alias("valid_to"), "n_added", F.sum("n_added").over(days).alias("n_cases")
    )
    return write_table(states, "case-count-history")


def safe_counts(people: DataFrame, least: int = LEAST_PEOPLE) -> DataFrame:
    """People per group, in groups of ``least`` or more.  Those in smaller groups
    are counted at the next coarser level; who is left after the last appears
    nowhere."""
    left, published = people.withColumn("n_people", F.lit(1)), []
    for level, keys in enumerate(LEVELS, 1):
        grouped = write_table(left.groupBy(*keys).agg(F.sum("n_people").alias("n_people")), f"people-level-{level}")
        columns = [F.col(k) if k in keys else F.lit(None).cast("string").alias(k) for k in LEVELS[0]]
        published.append(grouped.filter(F.col("n_people") >= least).select(F.lit(level).alias("level"), *columns, "n_people"))
        left = grouped.filter(F.col("n_people") < least)
    return reduce(DataFrame.union, published)


def publishable_case_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims per school year, area and sex, without small counts."""
    return safe_counts(study.people_plan(spark, data_dir))


# Reference SQL (DuckDB dialect, over views named like the input tables).
CASE_COUNT_HISTORY_SQL = f"""
WITH c AS (SELECT CODIGO_CASO, COD_AMIE, min(FECHA_CARGA) AS loaded FROM case_reports
           WHERE STS_ESTADO = 1 AND COD_AMIE IS NOT NULL GROUP BY ALL),
k AS (SELECT l.COD_AMIE, l.school_year, l.ID_VICTIMA, min(CAST(greatest(l.FECHA_CARGA, c.loaded) AS DATE)) AS known
      FROM {linking.LABELLED_PAIRS_SQL} l JOIN c ON c.CODIGO_CASO = l.CODIGO_CASO AND c.COD_AMIE = l.COD_AMIE
      WHERE l.school_year IS NOT NULL GROUP BY ALL),
d AS (SELECT DISTINCT COD_AMIE, school_year, known FROM k)
SELECT d.COD_AMIE, d.school_year, d.known AS valid_from,
  (SELECT min(o.known) FROM d o WHERE o.COD_AMIE = d.COD_AMIE AND o.school_year = d.school_year AND o.known > d.known) AS valid_to,
  count(*) FILTER (WHERE k.known = d.known) AS n_added, count(*) FILTER (WHERE k.known <= d.known) AS n_cases
FROM d JOIN k ON k.COD_AMIE = d.COD_AMIE AND k.school_year = d.school_year GROUP BY ALL
"""
