"""Validation of the three input tables against their sheet rules.

Each job counts the rows breaking every rule (all rules listed, 0 when
clean) and writes the violating rows, tagged with the rule, to a quarantine
table under the work folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaspark.functions import text
from aulaspark.operators import quality
from aulaspark.sources import tables


def validate_victim_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema rules of the victims sheet."""
    v = tables.victim_rows(spark, data_dir)
    code = F.col("CODIGO_CASO")
    complaint, filing = F.col("FEC_INGRESO_DENUNCIA_DIST"), F.col("FECHA_ING_DEN_DIST")
    rules = {
        "null_case_code": code.isNull(),
        "bad_case_code": code.isNotNull() & ~code.rlike(r"^RV[0-9]{11}\z"),
        "bad_status": F.col("ESTADO_CASO").isNull() | ~F.col("ESTADO_CASO").isin(0, 1, 2),
        "bad_sex": F.col("TXT_SEXO").isNull() | ~F.col("TXT_SEXO").isin("MUJER", "HOMBRE"),
        "bad_cedula": F.col("NUM_CEDULA").isNotNull() & ~F.col("NUM_CEDULA").rlike(r"^[0-9]{10}\z"),
        "null_name": F.col("TXT_NOM_VICTIMA").isNull() | F.col("TXT_NOM_VICTIMA").rlike("^\\s*$"),
        "no_filing_date": filing.isNull(),
        "filing_before_complaint": complaint.isNotNull() & filing.isNotNull() & (filing < complaint),
    }
    repeats = {"repeated_row": quality.RepeatRule(keys=["ID_VICTIMA"], beyond_first=True)}
    return quality.validate(v, rules, repeats, "victim_rows").counts


def validate_case_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, school code and repetition rules of the complaints sheet."""
    c = tables.case_reports(spark, data_dir)
    schools = tables.school_years(spark, data_dir).select(text.upper_code(F.col("amie")).alias("__known")).distinct()
    c = c.join(schools, F.upper(c["COD_AMIE"]) == schools["__known"], "left")
    school = F.col("COD_AMIE")
    rules = {
        "bad_status": F.col("STS_ESTADO").isNull() | ~F.col("STS_ESTADO").isin(0, 1, 2),
        "missing_school": school.isNull(),
        "lowercase_school": school.isNotNull() & (school != F.upper(school)),
        "unknown_school": school.isNotNull() & F.col("__known").isNull(),
        "bad_offender_sex": F.col("TXT_SEXO_INFRACTOR").isNotNull()
        & ~F.col("TXT_SEXO_INFRACTOR").isin("HOMBRE", "MUJER"),
    }
    flagged = c.withColumns({f"__{k}": v for k, v in rules.items()}).drop("__known")
    row_rules = {k: F.col(f"__{k}") for k in rules}
    base_cols = [f.name for f in tables.case_reports(spark, data_dir).schema.fields]
    repeats = {
        "repeated_case": quality.RepeatRule(keys=["CODIGO_CASO"], beyond_first=False),
        "exact_copy": quality.RepeatRule(keys=base_cols, beyond_first=True),
    }
    return quality.validate(flagged, row_rules, repeats, "case_reports").counts


def validate_school_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year label, calendar, count and repetition rules of the registry."""
    r = tables.school_years(spark, data_dir).withColumn("__school", text.upper_code(F.col("amie")))
    label = F.col("anio_lectivo")
    first = F.substring(label, 1, 4)
    second = F.substring(label, 6, 4)
    shaped = label.rlike(r"^[0-9]{4}-[0-9]{4} Fin\z")
    well_formed = F.when(shaped, second.cast("int") - first.cast("int") == 1).otherwise(F.lit(False))
    total, notp, drop = F.col("total_estudiantes"), F.col("no_promovidos"), F.col("abandono")
    rules = {
        "missing_year": label.isNull(),
        "bad_year_label": label.isNotNull() & ~F.coalesce(well_formed, F.lit(False)),
        "bad_calendar": F.col("regimen_escolar").isNull() | ~F.col("regimen_escolar").isin("Sierra", "Costa"),
        "zero_enrolment": total == 0,
        "missing_counts": total.isNull() | notp.isNull() | drop.isNull(),
        "counts_exceed_enrolment": total.isNotNull() & notp.isNotNull() & drop.isNotNull() & (drop + notp > total),
    }
    repeats = {
        "repeated_school_year": quality.RepeatRule(
            keys=["__school", "anio_lectivo"], beyond_first=False, where=label.isNotNull()
        )
    }
    return quality.validate(r, rules, repeats, "school_years").counts


# Reference SQL (DuckDB dialect, over views named like the input tables)
# stating what the jobs above return; the tests compare each job with it.

VICTIM_RULE_COUNTS_SQL = """
SELECT * FROM (VALUES
 ('null_case_code', (SELECT count(*) FROM victim_rows WHERE CODIGO_CASO IS NULL)),
 ('bad_case_code', (SELECT count(*) FROM victim_rows WHERE NOT regexp_full_match(CODIGO_CASO, 'RV[0-9]{11}'))),
 ('bad_status', (SELECT count(*) FROM victim_rows WHERE ESTADO_CASO IS NULL OR ESTADO_CASO NOT IN (0, 1, 2))),
 ('bad_sex', (SELECT count(*) FROM victim_rows WHERE TXT_SEXO IS NULL OR TXT_SEXO NOT IN ('MUJER', 'HOMBRE'))),
 ('bad_cedula', (SELECT count(*) FROM victim_rows WHERE NOT regexp_full_match(NUM_CEDULA, '[0-9]{10}'))),
 ('null_name', (SELECT count(*) FROM victim_rows
                WHERE TXT_NOM_VICTIMA IS NULL OR regexp_full_match(TXT_NOM_VICTIMA, '[ \\t\\n\\r\\f\\v]*'))),
 ('no_filing_date', (SELECT count(*) FROM victim_rows WHERE FECHA_ING_DEN_DIST IS NULL)),
 ('filing_before_complaint', (SELECT count(*) FROM victim_rows WHERE FECHA_ING_DEN_DIST < FEC_INGRESO_DENUNCIA_DIST)),
 ('repeated_row', (SELECT count(*) - count(DISTINCT ID_VICTIMA) FROM victim_rows))
) t(rule, n_rows)
"""

COMPLAINT_RULE_COUNTS_SQL = """
WITH c AS (SELECT *, upper(COD_AMIE) IN (SELECT upper(amie) FROM school_years) AS known FROM case_reports),
rep AS (SELECT CODIGO_CASO FROM case_reports GROUP BY 1 HAVING count(*) > 1)
SELECT * FROM (VALUES
 ('bad_status', (SELECT count(*) FROM c WHERE STS_ESTADO IS NULL OR STS_ESTADO NOT IN (0, 1, 2))),
 ('missing_school', (SELECT count(*) FROM c WHERE COD_AMIE IS NULL)),
 ('lowercase_school', (SELECT count(*) FROM c WHERE COD_AMIE <> upper(COD_AMIE))),
 ('unknown_school', (SELECT count(*) FROM c WHERE COD_AMIE IS NOT NULL AND NOT known)),
 ('bad_offender_sex', (SELECT count(*) FROM c WHERE TXT_SEXO_INFRACTOR NOT IN ('HOMBRE', 'MUJER'))),
 ('repeated_case', (SELECT count(*) FROM case_reports WHERE CODIGO_CASO IN (SELECT CODIGO_CASO FROM rep))),
 ('exact_copy', (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM case_reports)) FROM case_reports))
) t(rule, n_rows)
"""

REGISTRY_RULE_COUNTS_SQL = """
WITH r AS (SELECT *, upper(amie) AS school FROM school_years),
rep AS (SELECT school, anio_lectivo FROM r WHERE anio_lectivo IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
SELECT * FROM (VALUES
 ('missing_year', (SELECT count(*) FROM r WHERE anio_lectivo IS NULL)),
 ('bad_year_label', (SELECT count(*) FROM r WHERE anio_lectivo IS NOT NULL AND NOT (
    regexp_full_match(anio_lectivo, '[0-9]{4}-[0-9]{4} Fin')
    AND TRY_CAST(substr(anio_lectivo, 6, 4) AS INTEGER) = TRY_CAST(substr(anio_lectivo, 1, 4) AS INTEGER) + 1))),
 ('bad_calendar', (SELECT count(*) FROM r WHERE regimen_escolar IS NULL OR regimen_escolar NOT IN ('Sierra', 'Costa'))),
 ('zero_enrolment', (SELECT count(*) FROM r WHERE total_estudiantes = 0)),
 ('missing_counts', (SELECT count(*) FROM r
    WHERE total_estudiantes IS NULL OR no_promovidos IS NULL OR abandono IS NULL)),
 ('counts_exceed_enrolment', (SELECT count(*) FROM r WHERE abandono + no_promovidos > total_estudiantes)),
 ('repeated_school_year', (SELECT count(*) FROM r JOIN rep USING (school, anio_lectivo)))
) t(rule, n_rows)
"""
