"""Cleaning and linking of victim rows to complaints and schools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulaspark import study
from aulaspark.functions import recode, text


def active(df: DataFrame, status_col: str) -> DataFrame:
    """Rows whose status is 1 (active)."""
    return df.filter(F.col(status_col) == 1)


def distinct_records(victims: DataFrame, id_col: str = "ID_VICTIMA") -> DataFrame:
    """One row per record id.  Rows sharing an id are delivered copies, so any
    one of them stands for the record (a partial aggregate per id)."""
    return victims.dropDuplicates([id_col])


def with_victim_codes(victims: DataFrame) -> DataFrame:
    """Add the normalised name, grade ordinal, filed offence code and flags."""
    return victims.withColumns(
        {
            "name_plain": text.normalize_name(F.col("TXT_NOM_VICTIMA")),
            "grade_index": recode.grade_index(F.col("GRADO")),
            "filed_offence_code": recode.filed_offence_code(F.col("DELITO_EDUCATIVO")),
            "disability": recode.yes_flag(F.col("STS_DISCAPACIDAD")),
            "support_plan": recode.yes_flag_filled(F.col("EXISTE_PLAN_ACOMPANAMIENTO")),
            "pregnancy": recode.yes_flag_filled(F.col("EXISTE_EMBARAZO")),
        }
    )


COMPLAINT_FIELDS = ("COD_AMIE", "TXT_SEXO_INFRACTOR", "GRUPO_INFRACTOR",
                    "RELACION_INFRACTOR", "DELITO_FISCALIA")


def link_cases(victims: DataFrame, complaints: DataFrame, calendars: DataFrame | None = None,
               hot: dict | None = None, loaded: bool = False) -> DataFrame:
    """Pair active victim rows with the active complaints of their case.

    Every pair of input rows is one output row (repeated complaint rows
    multiply victims, as in the study); pairs without a school code are
    dropped, which also drops victims without a complaint.  The victim's own
    relationship field is replaced by the complaint's.  ``offence_code`` is
    the filed code, falling back to the prosecutor's label where it is '0'.
    With ``calendars`` (``latest_calendar``) each complaint first gets its
    school's calendar, matched on the stored code, so the school lookup runs
    on the complaints, not on the much larger pairs.  With ``loaded`` pairs carry
    the time at which the complaint was loaded, as ``complaint_loaded``.

    The case code is the join key.  One mass case may carry a large share of
    the victim rows, and many complaints too: cases that make more than a
    partition's share of pairs are found first (``hot``; pass ``{}`` for a
    stream), and both their victims and their complaints are cut into pieces.
    """
    from aulaspark.operators.skew import grid_join, hot_pairs

    v = with_victim_codes(active(victims, "ESTADO_CASO").drop("RELACION_INFRACTOR"))
    c = active(complaints, "STS_ESTADO").filter(F.col("COD_AMIE").isNotNull()).select(
        "CODIGO_CASO", *COMPLAINT_FIELDS, *([F.col("FECHA_CARGA").alias("complaint_loaded")] if loaded else [])
    )
    if calendars is not None:
        cal = calendars.select(F.col("amie").alias("__amie"), "calendar")
        c = c.join(cal, c["COD_AMIE"] == cal["__amie"], "left").drop("__amie")
    if hot is None:
        hot = hot_pairs(v, c, "CODIGO_CASO")
    pairs = grid_join(v, c, "CODIGO_CASO", hot)
    return pairs.withColumn(
        "offence_code",
        recode.fallback_recode(F.col("filed_offence_code"), F.col("DELITO_FISCALIA")),
    )


def latest_calendar(registry: DataFrame) -> DataFrame:
    """Each school's calendar from its latest registry year.

    Schools are keyed by the upper-cased code.  The latest year is the
    greatest label in binary order, a null year counting lowest; among rows of
    that year a non-null calendar wins, then the smallest.  Both steps are
    partial aggregates, so repeated rows of one school never meet in a task.
    """
    per_year = registry.groupBy(
        text.upper_code(F.col("amie")).alias("amie"), F.col("anio_lectivo").alias("latest_year")
    ).agg(F.min("regimen_escolar").alias("calendar"))
    latest = per_year.groupBy("amie").agg(F.max(F.struct("latest_year", "calendar")).alias("__latest"))
    return latest.select("amie", "__latest.latest_year", "__latest.calendar")


def study_registry(registry: DataFrame) -> DataFrame:
    """Registry rows of the study period: excluded school years are removed,
    rows with a null year stay (a null is not one of the excluded labels)."""
    year = F.col("anio_lectivo")
    return registry.filter(year.isNull() | ~year.isin(*study.EXCLUDED_SCHOOL_YEARS))
