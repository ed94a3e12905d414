"""Declared schemas of the three input tables.

Identifiers stay strings so that leading zeros survive; counts are longs.
"""

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(spec):
    return StructType([StructField(name, typ, True) for name, typ in spec])


VICTIM_ROWS = _fields(
    [
        ("CODIGO_CASO", StringType()),
        ("ESTADO_CASO", IntegerType()),
        ("TXT_NOM_VICTIMA", StringType()),
        ("NUM_CEDULA", StringType()),
        ("NUM_EDAD", IntegerType()),
        ("TXT_SEXO", StringType()),
        ("GRADO", StringType()),
        ("DELITO_EDUCATIVO", StringType()),
        ("STS_DISCAPACIDAD", StringType()),
        ("EXISTE_PLAN_ACOMPANAMIENTO", StringType()),
        ("EXISTE_EMBARAZO", StringType()),
        ("FEC_INGRESO_DENUNCIA_DIST", DateType()),
        ("FECHA_ING_DEN_DIST", DateType()),
        ("TXT_NOM_ZONA", StringType()),
        ("COD_PROVINCIA", StringType()),
        ("COD_CANTON", StringType()),
        ("RELACION_INFRACTOR", StringType()),
        ("FECHA_CARGA", TimestampNTZType()),
        ("ID_VICTIMA", LongType()),
    ]
)

CASE_REPORTS = _fields(
    [
        ("CODIGO_CASO", StringType()),
        ("STS_ESTADO", IntegerType()),
        ("COD_AMIE", StringType()),
        ("TXT_SEXO_INFRACTOR", StringType()),
        ("GRUPO_INFRACTOR", StringType()),
        ("RELACION_INFRACTOR", StringType()),
        ("DELITO_FISCALIA", StringType()),
        ("FECHA_CARGA", TimestampNTZType()),
    ]
)

SCHOOL_YEARS = _fields(
    [
        ("amie", StringType()),
        ("nombre_institucion", StringType()),
        ("anio_lectivo", StringType()),
        ("zona", StringType()),
        ("provincia", StringType()),
        ("canton", StringType()),
        ("parroquia", StringType()),
        ("regimen_escolar", StringType()),
        ("sostenimiento", StringType()),
        ("area", StringType()),
        ("tipo_educacion", StringType()),
        ("modalidad", StringType()),
        ("jornada", StringType()),
        ("nivel_educacion", StringType()),
        ("docentes_femenino", LongType()),
        ("docentes_masculino", LongType()),
        ("total_docentes", LongType()),
        ("estudiantes_femenino", LongType()),
        ("estudiantes_masculino", LongType()),
        ("total_estudiantes", LongType()),
        ("promovidos", LongType()),
        ("no_promovidos", LongType()),
        ("abandono", LongType()),
    ]
)

TABLES = {
    "victim_rows": VICTIM_ROWS,
    "case_reports": CASE_REPORTS,
    "school_years": SCHOOL_YEARS,
}
