"""Parameters of the school-violence and dropout study.

Everything that is specific to the study (labels, codes, years, calendars)
lives here so the operators stay generic.
"""

# Grade labels of the victims sheet, in school order; the position is the
# ordinal grade (0 = pre-school ... 15 = last upper-secondary year).
GRADE_LABELS = (
    "MAYOR A 36 MESES",
    "GRUPO 3 AÑOS",
    "GRUPO 4 AÑOS",
    "1ER AÑO BÁSICA",
    "2DO AÑO BÁSICA",
    "3ER AÑO BÁSICA",
    "4TO AÑO BÁSICA",
    "5TO AÑO BÁSICA",
    "6TO AÑO BÁSICA",
    "7MO AÑO BÁSICA",
    "8VO AÑO BÁSICA",
    "9NO AÑO BÁSICA",
    "10MO AÑO BÁSICA",
    "1ER AÑO BACHILLERATO",
    "2DO AÑO BACHILLERATO",
    "3ER AÑO BACHILLERATO",
)

# Offence labels of the victims sheet and their text codes (matched exactly).
FILED_OFFENCE_CODES = {
    "Violación": "4",
    "Pornografía": "3",
    "Abuso Sexual": "2",
    "Acoso Sexual": "1",
}
FILED_OFFENCE_DEFAULT = "0"

# Prosecutor's offence labels and their codes, used where the filed label
# gave no code (matched exactly, the article 166 label ends in a full stop).
PROSECUTOR_OFFENCE_CODES = {
    "Artículo 171.- Violación": "4",
    "Artículo 170.- Abuso sexual": "2",
    "Artículo 166.- Acoso sexual.": "1",
}

# Names of the offence codes, used as wide panel column names.
OFFENCE_CODE_NAMES = {
    "4": "Violación",
    "3": "Pornografía",
    "2": "Abuso Sexual",
    "1": "Acoso Sexual",
    "0": "Otro",
}

# Month in which each school calendar starts its school year.
CALENDAR_START_MONTH = {"Sierra": 9, "Costa": 5}

# Calendar years of complaint dates that can be given a school year.
FIRST_VALID_YEAR = 2014
LAST_VALID_YEAR = 2024

# Registry school years left out of the study period.
EXCLUDED_SCHOOL_YEARS = (
    "2009-2010 Fin",
    "2010-2011 Fin",
    "2011-2012 Fin",
    "2012-2013 Fin",
    "2013-2014 Fin",
)

# The period index counts school years from this start year.
BASE_YEAR = 2008

# Never-treated schools are timed from this year in the event study.
PLACEBO_YEAR = 2018

# Candidate placebo years for the sensitivity check.
PLACEBO_CANDIDATES = tuple(range(2015, 2022))

# The study's thirteen person keys, in the order that picks the surviving row.
PERSON_KEYS = (
    "name_plain",
    "NUM_CEDULA",
    "COD_AMIE",
    "school_year",
    "TXT_SEXO",
    "disability",
    "grade_index",
    "RELACION_INFRACTOR",
    "GRUPO_INFRACTOR",
    "TXT_NOM_ZONA",
    "COD_PROVINCIA",
    "COD_CANTON",
    "TXT_SEXO_INFRACTOR",
)

# Relationship value that the study treats as "other".
OTHER_RELATIONSHIP = "Otro (Especifique)"

# Offender groups named by the study, in its panel column order.
OFFENDER_GROUPS = (
    "Infractor FUERA del sistema educativo",
    "Infractor DENTRO del sistema educativo",
)

# Offender relationships named by the study, in its panel column order.
RELATIONSHIPS = (
    "Pariente",
    "Desconocido",
    "Enamorado/Novio",
    "Estudiantes del establecimiento",
    "Conocido no pariente",
    "Docente",
    "Compañero de aula",
    "Otro (Especifique)",
    "Conserjes/Personal de limpieza",
    "Choferes de transporte escolar",
    "Personal administrativo de la IE",
    "Autoridad de la IE",
)
