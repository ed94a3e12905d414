"""Jobs over the victims sheet: normalisation, recodes and identity checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaspark.functions import recode, text
from aulaspark.operators import groups, linking
from aulaspark.sources import tables


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return linking.distinct_records(tables.victim_rows(spark, data_dir))


def _active_records(spark: SparkSession, data_dir: str) -> DataFrame:
    v = linking.active(tables.victim_rows(spark, data_dir), "ESTADO_CASO")
    return linking.distinct_records(v).withColumn("name_plain", text.normalize_name(F.col("TXT_NOM_VICTIMA")))


def normalize_victim_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victim names upper-cased and folded to plain letters, per record."""
    return _records(spark, data_dir).select(
        "ID_VICTIMA",
        F.col("TXT_NOM_VICTIMA").alias("name_raw"),
        text.normalize_name(F.col("TXT_NOM_VICTIMA")).alias("name_plain"),
    )


def recode_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade labels mapped to the ordinal 0 (pre-school) .. 15."""
    return _records(spark, data_dir).select(
        "ID_VICTIMA", F.col("GRADO").alias("grade_label"), recode.grade_index(F.col("GRADO")).alias("grade_index")
    )


def recode_filed_offence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offence on the victims sheet as a text code '4' .. '0'."""
    return _records(spark, data_dir).select(
        "ID_VICTIMA",
        F.col("DELITO_EDUCATIVO").alias("offence_label"),
        recode.filed_offence_code(F.col("DELITO_EDUCATIVO")).alias("offence_code"),
    )


def victim_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disability, support plan and pregnancy as 0/1 flags."""
    return _records(spark, data_dir).select(
        "ID_VICTIMA",
        recode.yes_flag(F.col("STS_DISCAPACIDAD")).alias("disability"),
        recode.yes_flag_filled(F.col("EXISTE_PLAN_ACOMPANAMIENTO")).alias("support_plan"),
        recode.yes_flag_filled(F.col("EXISTE_EMBARAZO")).alias("pregnancy"),
    )


def victims_per_complaint_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active victim records per calendar year and month of the
    complaint date (a null date forms its own row)."""
    v = linking.active(tables.victim_rows(spark, data_dir), "ESTADO_CASO")
    d = F.col("FEC_INGRESO_DENUNCIA_DIST")
    return v.groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.count_distinct("ID_VICTIMA").alias("n_victims")
    )


def late_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late records reach the case system, by complaint year."""
    v = _records(spark, data_dir).filter(F.col("FEC_INGRESO_DENUNCIA_DIST").isNotNull())
    lag = F.datediff(F.to_date(F.col("FECHA_CARGA")), F.col("FEC_INGRESO_DENUNCIA_DIST"))
    return (
        v.withColumn("lag_days", lag)
        .groupBy(F.year("FEC_INGRESO_DENUNCIA_DIST").alias("complaint_year"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("lag_days") >= 365).alias("n_late"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
    )


def identity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, records, names, IDs and name-ID pairs among active victims, to
    size how far each deduplication key collapses the data."""
    v = linking.active(tables.victim_rows(spark, data_dir), "ESTADO_CASO").withColumn(
        "name_plain", text.normalize_name(F.col("TXT_NOM_VICTIMA"))
    )
    return v.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("ID_VICTIMA").alias("n_records"),
        F.count_distinct(F.struct("name_plain")).alias("n_names"),
        F.count_distinct("NUM_CEDULA").alias("n_ids"),
        F.count_distinct(F.struct("name_plain", "NUM_CEDULA")).alias("n_pairs"),
    )


def namesake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names carrying two or more national IDs: where name-only
    deduplication merges different people."""
    v = _active_records(spark, data_dir).filter(F.col("name_plain").isNotNull())
    return (
        v.groupBy("name_plain")
        .agg(
            F.count_distinct("NUM_CEDULA").alias("n_ids"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("NUM_CEDULA").isNull()).alias("n_no_id"),
        )
        .filter(F.col("n_ids") >= 2)
    )


def prefer_identified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name, drop rows without a national ID unless none has one."""
    v = _active_records(spark, data_dir).select("ID_VICTIMA", "name_plain", "NUM_CEDULA")
    return groups.prefer_identified(v, ["name_plain"], "NUM_CEDULA")


def first_row_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per name: lowest national ID (nulls last), then lowest record id."""
    v = _active_records(spark, data_dir)
    return groups.first_per_group(v, ["name_plain"], ["NUM_CEDULA", "ID_VICTIMA"], ["ID_VICTIMA", "NUM_CEDULA"])


def person_min_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record with its person's earliest age, lowest grade and earliest
    dates; a person is a (folded name, national ID) pair, nulls equal."""
    v = _active_records(spark, data_dir).withColumn("grade_index", recode.grade_index(F.col("GRADO")))
    out = groups.with_group_aggregates(
        v,
        ["name_plain", "NUM_CEDULA"],
        {
            "min_age": F.min("NUM_EDAD"),
            "min_grade": F.min("grade_index"),
            "min_complaint_date": F.min("FEC_INGRESO_DENUNCIA_DIST"),
            "min_filing_date": F.min("FECHA_ING_DEN_DIST"),
        },
    )
    return out.select(
        "ID_VICTIMA", "name_plain", "NUM_CEDULA", "min_age", "min_grade", "min_complaint_date", "min_filing_date"
    )


def person_any_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record with its person's flags set if any of their rows has them."""
    v = linking.with_victim_codes(_active_records(spark, data_dir).drop("name_plain"))
    out = groups.with_group_aggregates(
        v,
        ["name_plain", "NUM_CEDULA"],
        {
            "any_disability": F.max("disability"),
            "any_support_plan": F.max("support_plan"),
            "any_pregnancy": F.max("pregnancy"),
        },
    )
    return out.select("ID_VICTIMA", "any_disability", "any_support_plan", "any_pregnancy")


# Reference SQL (DuckDB dialect, over views named like the input tables)
# stating what the jobs above return; the tests compare each job with it.

# The folded name in SQL: DuckDB upper-cases ß to the capital sharp s,
# which full case mapping writes as SS.
FOLDED_NAME_SQL = (
    "translate(replace(upper({col}), 'ẞ', 'SS'), "
    "'ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖÙÚÛÜÝŠŽÞ', 'AAAAAACEEEEIIIIDNOOOOOUUUUYszy')"
)
RECORDS_SQL = "(SELECT DISTINCT ON (ID_VICTIMA) * FROM victim_rows)"
ACTIVE_RECORDS_SQL = (
    f"(SELECT *, {FOLDED_NAME_SQL.format(col='TXT_NOM_VICTIMA')} AS name_plain "
    f"FROM {RECORDS_SQL} WHERE ESTADO_CASO = 1)"
)

NORMALIZED_NAMES_SQL = f"""
SELECT ID_VICTIMA, TXT_NOM_VICTIMA AS name_raw, {FOLDED_NAME_SQL.format(col='TXT_NOM_VICTIMA')} AS name_plain
FROM {RECORDS_SQL}
"""

GRADE_INDEX_SQL = f"""
SELECT ID_VICTIMA, GRADO AS grade_label,
  CAST(list_position(['MAYOR A 36 MESES', 'GRUPO 3 AÑOS', 'GRUPO 4 AÑOS', '1ER AÑO BÁSICA', '2DO AÑO BÁSICA',
    '3ER AÑO BÁSICA', '4TO AÑO BÁSICA', '5TO AÑO BÁSICA', '6TO AÑO BÁSICA', '7MO AÑO BÁSICA', '8VO AÑO BÁSICA',
    '9NO AÑO BÁSICA', '10MO AÑO BÁSICA', '1ER AÑO BACHILLERATO', '2DO AÑO BACHILLERATO',
    '3ER AÑO BACHILLERATO'], upper(GRADO)) - 1 AS INTEGER) AS grade_index
FROM {RECORDS_SQL}
"""

FILED_OFFENCE_SQL = f"""
SELECT ID_VICTIMA, DELITO_EDUCATIVO AS offence_label,
  CASE DELITO_EDUCATIVO WHEN 'Violación' THEN '4' WHEN 'Pornografía' THEN '3'
    WHEN 'Abuso Sexual' THEN '2' WHEN 'Acoso Sexual' THEN '1' ELSE '0' END AS offence_code
FROM {RECORDS_SQL}
"""

VICTIM_FLAGS_SQL = f"""
SELECT ID_VICTIMA,
  CAST(STS_DISCAPACIDAD = 'SI' AS INTEGER) AS disability,
  CAST(coalesce(EXISTE_PLAN_ACOMPANAMIENTO, 'NO') = 'SI' AS INTEGER) AS support_plan,
  CAST(coalesce(EXISTE_EMBARAZO, 'NO') = 'SI' AS INTEGER) AS pregnancy
FROM {RECORDS_SQL}
"""

VICTIMS_PER_MONTH_SQL = """
SELECT CAST(year(FEC_INGRESO_DENUNCIA_DIST) AS INTEGER) AS year,
  CAST(month(FEC_INGRESO_DENUNCIA_DIST) AS INTEGER) AS month,
  count(DISTINCT ID_VICTIMA) AS n_victims
FROM victim_rows WHERE ESTADO_CASO = 1 GROUP BY ALL
"""

LATE_LOADS_SQL = f"""
SELECT CAST(year(FEC_INGRESO_DENUNCIA_DIST) AS INTEGER) AS complaint_year, count(*) AS n_rows,
  count(*) FILTER (WHERE lag_days >= 365) AS n_late, CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM (SELECT *, date_diff('day', FEC_INGRESO_DENUNCIA_DIST, CAST(FECHA_CARGA AS DATE)) AS lag_days
      FROM {RECORDS_SQL} WHERE FEC_INGRESO_DENUNCIA_DIST IS NOT NULL)
GROUP BY 1
"""

IDENTITY_COUNTS_SQL = f"""
WITH v AS (SELECT *, {FOLDED_NAME_SQL.format(col='TXT_NOM_VICTIMA')} AS name_plain
           FROM victim_rows WHERE ESTADO_CASO = 1)
SELECT count(*) AS n_rows, count(DISTINCT ID_VICTIMA) AS n_records,
  (SELECT count(*) FROM (SELECT DISTINCT name_plain FROM v)) AS n_names,
  count(DISTINCT NUM_CEDULA) AS n_ids,
  (SELECT count(*) FROM (SELECT DISTINCT name_plain, NUM_CEDULA FROM v)) AS n_pairs
FROM v
"""

NAMESAKES_SQL = f"""
SELECT name_plain, count(DISTINCT NUM_CEDULA) AS n_ids, count(*) AS n_rows,
  count(*) FILTER (WHERE NUM_CEDULA IS NULL) AS n_no_id
FROM {ACTIVE_RECORDS_SQL} WHERE name_plain IS NOT NULL
GROUP BY name_plain HAVING count(DISTINCT NUM_CEDULA) >= 2
"""

PREFER_IDENTIFIED_SQL = f"""
SELECT ID_VICTIMA, name_plain, NUM_CEDULA FROM (
  SELECT *, count(NUM_CEDULA) OVER (PARTITION BY name_plain) AS n_ids FROM {ACTIVE_RECORDS_SQL})
WHERE NUM_CEDULA IS NOT NULL OR n_ids = 0
"""

FIRST_ROW_PER_NAME_SQL = f"""
SELECT name_plain, ID_VICTIMA, NUM_CEDULA FROM (
  SELECT *, row_number() OVER (PARTITION BY name_plain
    ORDER BY NUM_CEDULA ASC NULLS LAST, ID_VICTIMA) AS rn FROM {ACTIVE_RECORDS_SQL})
WHERE rn = 1
"""

PERSON_MINIMA_SQL = f"""
WITH v AS (
  SELECT *, list_position(['MAYOR A 36 MESES', 'GRUPO 3 AÑOS', 'GRUPO 4 AÑOS', '1ER AÑO BÁSICA',
    '2DO AÑO BÁSICA', '3ER AÑO BÁSICA', '4TO AÑO BÁSICA', '5TO AÑO BÁSICA', '6TO AÑO BÁSICA',
    '7MO AÑO BÁSICA', '8VO AÑO BÁSICA', '9NO AÑO BÁSICA', '10MO AÑO BÁSICA', '1ER AÑO BACHILLERATO',
    '2DO AÑO BACHILLERATO', '3ER AÑO BACHILLERATO'], upper(GRADO)) - 1 AS grade_index
  FROM {ACTIVE_RECORDS_SQL})
SELECT ID_VICTIMA, name_plain, NUM_CEDULA,
  CAST(min(NUM_EDAD) OVER p AS INTEGER) AS min_age,
  CAST(min(grade_index) OVER p AS INTEGER) AS min_grade,
  min(FEC_INGRESO_DENUNCIA_DIST) OVER p AS min_complaint_date,
  min(FECHA_ING_DEN_DIST) OVER p AS min_filing_date
FROM v WINDOW p AS (PARTITION BY name_plain, NUM_CEDULA)
"""

PERSON_FLAGS_SQL = f"""
SELECT ID_VICTIMA,
  max(CAST(STS_DISCAPACIDAD = 'SI' AS INTEGER)) OVER p AS any_disability,
  max(CAST(coalesce(EXISTE_PLAN_ACOMPANAMIENTO, 'NO') = 'SI' AS INTEGER)) OVER p AS any_support_plan,
  max(CAST(coalesce(EXISTE_EMBARAZO, 'NO') = 'SI' AS INTEGER)) OVER p AS any_pregnancy
FROM {ACTIVE_RECORDS_SQL} WINDOW p AS (PARTITION BY name_plain, NUM_CEDULA)
"""
