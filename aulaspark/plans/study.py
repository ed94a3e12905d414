"""The study end to end: people, wide panel, treatment features, report.

``resolve_people`` reproduces the study's cleaning: victims are linked to
complaints and schools, given a school year, collapsed per person and
finally kept one row per name.  ``build_school_year_panel`` counts those
people per school and school year by category, joins the counts to the
study-period registry and writes the wide panel file that the model
scripts read.  ``treatment_features`` adds the timing columns to that
panel and ``study_report`` fits the study's models on it.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulaspark import study
from aulaspark.functions import periods, text
from aulaspark.operators import columns, correlation, counts, describe, event_study, groups, linking, regression, skew, timing
from aulaspark.plans import linking as linking_plans
from aulaspark.plans import registry as registry_plans
from aulaspark.session import new_table_path, write_table
from aulaspark.sources import delimited, tables

PERSON = ["name_plain", "NUM_CEDULA"]
# What the person steps read of a labelled linked pair.
PERSON_FIELDS = (*study.PERSON_KEYS, "calendar", "NUM_EDAD", "offence_code", "support_plan", "pregnancy",
                 "FEC_INGRESO_DENUNCIA_DIST", "FECHA_ING_DEN_DIST")


def collapse_people(labelled: DataFrame, large: bool = True) -> DataFrame:
    """From labelled linked pairs to collapsed person records.

    Rows without a calendar or school year are dropped.  Per person (folded
    name and national ID, nulls equal) age, grade and both dates become the
    person's minimum and the three flags the person's maximum; then rows are
    collapsed over the study's thirteen keys, taking the highest offence code
    and flags and the earliest dates.  The school year stays as assigned from
    each row's own complaint date.  ``large`` says that one person may hold a
    large share of the rows.
    """
    rows = labelled.filter(F.col("calendar").isNotNull() & F.col("school_year").isNotNull())
    person = groups.with_group_aggregates(
        rows,
        PERSON,
        {
            "__age": F.min("NUM_EDAD"),
            "__grade": F.min("grade_index"),
            "__complaint": F.min("FEC_INGRESO_DENUNCIA_DIST"),
            "__filing": F.min("FECHA_ING_DEN_DIST"),
            "__disability": F.max("disability"),
            "__plan": F.max("support_plan"),
            "__pregnancy": F.max("pregnancy"),
        },
        salt=large,
        keys_as="person" if large else None,
    )
    # One struct after a join on it, plain columns where the rows lie together by name.
    key = ["person"] if large else PERSON
    person = person.select(
        *key,
        *[c for c in rows.columns if c not in (
            *PERSON, "NUM_EDAD", "grade_index", "FEC_INGRESO_DENUNCIA_DIST", "FECHA_ING_DEN_DIST",
            "disability", "support_plan", "pregnancy")],
        F.col("__age").alias("NUM_EDAD"),
        F.col("__grade").alias("grade_index"),
        F.col("__complaint").alias("FEC_INGRESO_DENUNCIA_DIST"),
        F.col("__filing").alias("FECHA_ING_DEN_DIST"),
        F.col("__disability").alias("disability"),
        F.col("__plan").alias("support_plan"),
        F.col("__pregnancy").alias("pregnancy"),
    )
    collapsed = person.groupBy(*key, *[k for k in study.PERSON_KEYS if k not in PERSON]).agg(
        F.min("NUM_EDAD").alias("NUM_EDAD"),
        F.max("offence_code").alias("offence_code"),
        F.max("support_plan").alias("support_plan"),
        F.max("pregnancy").alias("pregnancy"),
        F.min("FEC_INGRESO_DENUNCIA_DIST").alias("complaint_date"),
        F.min("FECHA_ING_DEN_DIST").alias("filing_date"),
    )
    return collapsed.select("person.*", *collapsed.columns[1:]) if large else collapsed


def one_row_per_person(collapsed: DataFrame, keys: Sequence[str] = ("name_plain",), large: bool = True) -> DataFrame:
    """Drop people without a filing date, prefer rows with a national ID
    within each name, then keep the first row per ``keys`` in key order.

    By name alone, people who share a name become one; by ``PERSON`` (name and
    national ID) they stay apart.  ``large`` says that one name may hold a large
    share of the rows.
    """
    dated = collapsed.filter(F.col("filing_date").isNotNull())
    identified = groups.prefer_identified(dated, ["name_plain"], "NUM_CEDULA", salt=large)
    order = [k for k in study.PERSON_KEYS if k not in keys]
    keep = [c for c in identified.columns if c not in keys]
    return groups.first_per_group(identified, keys, order, keep)


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled linked pairs of the study period, written once so the
    person steps read them instead of re-running the joins."""
    labelled = linking_plans.labelled_pairs(spark, data_dir).filter(
        F.col("calendar").isNotNull() & F.col("school_year").isNotNull()
    )
    return write_table(labelled.select(*PERSON_FIELDS), "labelled-pairs")


def collapse_person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked, recoded victim rows collapsed over the thirteen person keys."""
    return collapse_people(labelled_rows(spark, data_dir))


def people_by(labelled: DataFrame, *ways: Sequence[str]) -> DataFrame:
    """The people of written linked pairs, one row each, for every way of telling
    them apart (see ``one_row_per_person`` for its keys); ``way`` is its position.

    People of different names never meet, so the pairs are shuffled once, by name.
    """

    def steps(rows: DataFrame, large: bool) -> DataFrame:
        collapsed = collapse_people(rows, large)
        if large:
            collapsed = write_table(collapsed, "collapsed-people")
        people = [one_row_per_person(collapsed, keys, large).withColumn("way", F.lit(i)) for i, keys in enumerate(ways)]
        return reduce(DataFrame.unionByName, people)

    return skew.each_part(labelled, "name_plain", steps)


def people_plan(spark: SparkSession, data_dir: str, keys: Sequence[str] = ("name_plain",)) -> DataFrame:
    """The people of ``resolve_people`` as a plan, for jobs that read them once
    or write only some of their columns."""
    return people_by(labelled_rows(spark, data_dir), keys).drop("way")


def resolve_people(spark: SparkSession, data_dir: str, keys: Sequence[str] = ("name_plain",)) -> DataFrame:
    """One cleaned, linked, school-year-labelled row per person (see
    ``one_row_per_person`` for ``keys``), written as a table."""
    return write_table(people_plan(spark, data_dir, keys), "people")


def people_per_school_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved people per school year (``COD_AMIE`` null) and per school and
    school year, from one grouping-sets aggregate."""
    people = people_plan(spark, data_dir)
    out = people.rollup("school_year", "COD_AMIE").agg(
        F.count(F.lit(1)).alias("n_people"), F.grouping_id().alias("__g")
    )
    return out.filter(F.col("__g") < 3).select(
        F.when(F.col("__g") == 0, "school").otherwise("school_year").alias("level"),
        "school_year", "COD_AMIE", "n_people",
    )


# Panel blocks: category, its people column, and the declared levels with
# the panel column each one becomes, in the study's panel column order.
def panel_blocks():
    return [
        ("victim_sex", F.col("TXT_SEXO"), [("MUJER", "Victima_MUJER"), ("HOMBRE", "Victima_HOMBRE")]),
        ("offender_sex", F.col("TXT_SEXO_INFRACTOR"),
         [("MUJER", "Infractor_MUJER"), ("HOMBRE", "Infractor_HOMBRE"), ("null", "Infractor_Desconoce")]),
        ("offence", F.col("offence_code"), [(c, n) for c, n in study.OFFENCE_CODE_NAMES.items()]),
        ("disability", F.col("disability"),
         [("0", "Victima_Sin_Discapacidad"), ("1", "Victima_Con_Discapacidad")]),
        ("pregnancy", F.col("pregnancy"), [("0", "NO_EXISTE_EMBARAZO"), ("1", "SI_EXISTE_EMBARAZO")]),
        ("offender_group", F.col("GRUPO_INFRACTOR"), [(g, g) for g in study.OFFENDER_GROUPS]),
        ("relationship", F.col("RELACION_INFRACTOR"),
         [(r, f"Relación Infractor {r}") for r in study.RELATIONSHIPS]),
    ]


# What the panel blocks read of a person.
PANEL_FIELDS = ("TXT_SEXO", "TXT_SEXO_INFRACTOR", "offence_code", "disability", "pregnancy", "GRUPO_INFRACTOR", "RELACION_INFRACTOR")

EXTRA_PREFIX = {
    "victim_sex": "Victima_",
    "offender_sex": "Infractor_",
    "offence": "Delito_",
    "disability": "Discapacidad_",
    "pregnancy": "Embarazo_",
    "offender_group": "",
    "relationship": "Relación Infractor ",
}


def build_wide_panel(people: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry rows of the study period with the people counts spread into
    one column per category level.

    People are shuffled once, by school, and counted there in long form.
    Declared levels come first in the study's column order and any other level
    found in the data follows after all declared blocks (so declared positions
    never move), sorted.
    Cells without people stay null.  One join to the registry.
    """
    blocks = panel_blocks()
    keys = ["COD_AMIE", "school_year"]
    categories = {cat: col for cat, col, _ in blocks}
    declared = {(cat, lv) for cat, _, levels in blocks for lv, _ in levels}
    # Each level is a column of the panel, however many there are.
    found = counts.category_counts(people, [], None, categories).orderBy("category", "level").collect()
    spec = [(cat, [(lv, col) for lv, col in levels]) for cat, _, levels in blocks]
    extras = [(r["category"], r["level"]) for r in found if (r["category"], r["level"]) not in declared]
    # Spark takes names that differ only by case for one, so later ones get a number.
    taken = {name.lower() for _, levels in spec for _, name in levels} | {c.lower() for c in registry.columns}
    for cat, lv in extras:
        name, n = f"{EXTRA_PREFIX[cat]}{lv}", 1
        while name.lower() in taken:
            n += 1
            name = f"{EXTRA_PREFIX[cat]}{lv}_{n}"
        taken.add(name.lower())
        spec.append((cat, [(lv, name)]))
    # Every person has exactly one victim-sex level (null included), so the
    # people total is that block's sum and comes from the same aggregate.
    total = F.sum(F.when(F.col("category") == "victim_sex", F.col("n"))).alias("NViolencia")

    def count(rows: DataFrame, large: bool) -> DataFrame:
        return counts.category_counts(rows, keys, None, categories, name="n")

    long = write_table(skew.each_part(people, "COD_AMIE", count), "panel-counts")
    per_school_year = counts.wide_counts(long, keys, spec, "n", leading=[total])
    reg = linking.study_registry(registry).withColumn("amie", text.upper_code(F.col("amie")))
    on = (reg["amie"] == per_school_year["COD_AMIE"]) & (reg["anio_lectivo"] == per_school_year["school_year"])
    out = reg.join(per_school_year, on, "left").drop("COD_AMIE", "school_year")
    return out


def school_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide school-by-year panel, written as a table for later steps."""
    counted = people_plan(spark, data_dir).select("COD_AMIE", "school_year", *PANEL_FIELDS)
    people = write_table(counted, "people")
    return write_table(build_wide_panel(people, tables.school_years(spark, data_dir)), "panel")


def build_school_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide school-by-year panel file (delimited text with header)
    and return it as read back."""
    wide = school_year_panel(spark, data_dir)
    path = new_table_path(spark, "panel-csv")
    schema = wide.schema
    delimited.write_delimited(wide, path)
    return delimited.read_delimited(spark, path, schema)


def add_treatment_features(panel: DataFrame, unit: str = "amie", label: str = "anio_lectivo",
                           count: str = "NViolencia") -> DataFrame:
    """The study's feature step on its wide panel: period fields, first case
    year and index, running count, rates, treatment, event time, post flags."""
    df = panel.withColumns(
        {
            "anio_lectivo_ini": periods.period(F.col(label)),
            "year": periods.start_year(F.col(label)),
        }
    )
    df = timing.treatment_timing(df, unit, "year", count, study.BASE_YEAR, study.PLACEBO_YEAR)
    df = registry_plans.outcome_rates(df, "abandono", "no_promovidos", "total_estudiantes")
    return df


# What the treatment features read of the panel.
FEATURE_FIELDS = ("amie", "anio_lectivo", "NViolencia", "abandono", "no_promovidos", "total_estudiantes")


def treatment_features(spark: SparkSession, data_dir: str, fields: Sequence[str] | None = None) -> DataFrame:
    """The study panel with its treatment features, written as a table.

    The panel is written whole first; with ``fields`` only these of its columns
    are carried along with the features (they must hold ``FEATURE_FIELDS``)."""
    panel = school_year_panel(spark, data_dir)
    return write_table(add_treatment_features(panel if fields is None else panel.select(*fields)), "study-frame")


REPORT = T.StructType(
    [
        T.StructField("section", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("statistic", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def study_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study's results in one long table: dropout summary by treatment,
    school count, the OLS of dropouts on treatment and year effects, and the
    event study of the dropout rate with school-clustered errors."""
    frame = treatment_features(spark, data_dir, FEATURE_FIELDS)
    rows = []
    for r in describe.group_summary(frame.filter(F.col("year").isNotNull()), "D", "abandono", "amie").collect():
        for stat in ("n_rows", "n_missing", "mean_y", "sd_y", "n_units"):
            v = r[stat]
            rows.append(("dropouts_by_treatment", f"D={r['D']}", stat, None if v is None else float(v)))
    n_schools = frame.select("amie").distinct().count()
    rows.append(("schools", "amie", "n_distinct", float(n_schools)))
    sample = frame.filter(F.col("abandono").isNotNull() & F.col("year").isNotNull())
    years = regression.level_values(sample, "year")
    terms = [("D", F.col("D"))] + regression.dummies("year", years[1:], "year_")
    fit = regression.least_squares(sample, F.col("abandono"), terms, units="amie", materialize=False)
    for i, term in enumerate(fit.terms):
        for stat, values in (("estimate", fit.estimate), ("std_error", fit.std_error), ("p_value", fit.p_value)):
            rows.append(("ols_period_effects", term, stat, values[i]))
    rows.append(("ols_period_effects", "", "r2", 1.0 - fit.rss / fit.tss if fit.tss else None))
    rows.append(("ols_period_effects", "", "n", float(fit.n)))
    es = event_study.event_study(
        frame.filter(F.col("year").isNotNull()), outcome="rate_dropout", unit="amie",
        event_time=F.col("time_aux"), treated="D", second_effect=F.col("time_aux"), materialize=False,
    )
    for i, k in enumerate(es.ks):
        for stat, values in (("estimate", es.fit.estimate), ("std_error", es.fit.std_error),
                             ("ci_low", es.fit.ci_low), ("ci_high", es.fit.ci_high)):
            rows.append(("event_study", str(k), stat, values[i]))
    rows.append(("event_study", "", "n", float(es.fit.n)))
    rows.append(("event_study", "", "n_clusters", float(es.fit.n_clusters)))
    return spark.createDataFrame(rows, REPORT)


EXPLORATORY_POSITIONS = [22, 23, 24, 25, 26, *range(36, 53)]
EXPLORATORY_RESPONSE = 23


def exploratory_correlation_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill the panel, take its columns 22-26 and 36-52, correlate them
    and regress column 23 (dropouts) on the other 21.  Returns the estimates,
    their standard errors, t and p values, then the correlations, in long form."""
    panel = school_year_panel(spark, data_dir)
    filled = columns.fill_zero(panel, text=True)
    chosen = columns.select_positions(filled, EXPLORATORY_POSITIONS)
    names = chosen.columns
    safe = chosen.toDF(*[f"v{i}" for i in range(len(names))])
    response = EXPLORATORY_POSITIONS.index(EXPLORATORY_RESPONSE)
    terms = [(names[i], F.col(f"v{i}")) for i in range(len(names)) if i != response]
    fit = regression.least_squares(safe, F.col(f"v{response}"), terms, materialize=False)
    summary = {"ols": fit.estimate, "ols_std_error": fit.std_error, "ols_t_value": fit.t_value, "ols_p_value": fit.p_value}
    rows = [(result, t, "", values[i]) for result, values in summary.items() for i, t in enumerate(fit.terms)]
    corr = correlation.correlation_matrix(safe, [f"v{i}" for i in range(len(names))]).collect()
    rows += [("correlation", names[int(r["x"][1:])], names[int(r["z"][1:])], r["corr"]) for r in corr]
    schema = T.StructType(
        [
            T.StructField("result", T.StringType()),
            T.StructField("x", T.StringType()),
            T.StructField("z", T.StringType()),
            T.StructField("value", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)
