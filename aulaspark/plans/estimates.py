"""How far the study's estimates depend on late data, on comparing unlike
schools, on mixing cohorts, and on how their errors are computed."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulaspark.functions import periods, text
from aulaspark.operators import cells, count_model, event_study, linking
from aulaspark.plans import linking as linking_plans
from aulaspark.plans import panel
from aulaspark.plans import study as study_plans
from aulaspark.session import write_table
from aulaspark.sources import tables


def first_known(labelled: DataFrame, known: Column) -> DataFrame:
    """Per school, school year and victim record the first ``known`` moment at
    which both sheets held the record's link to the school."""
    linked = labelled.filter(F.col("school_year").isNotNull())
    return linked.groupBy("COD_AMIE", "school_year", "ID_VICTIMA").agg(F.min(known).alias("known"))


def estimates_by_load_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline estimate with the case data loaded by the end of each year.

    A victim counts from the first year in which both sheets held the case, so
    one count by that year holds every past state of the panel.  A school turns
    treated in the first year with a counted case; school-years are counted by
    that year once, and each state's model is fitted from the counts.
    """
    victims = tables.victim_rows(spark, data_dir)
    labelled = linking_plans.labelled_pairs(spark, data_dir, loaded=True)
    known = first_known(labelled, F.year(F.greatest("FECHA_CARGA", "complaint_loaded")))
    added = known.groupBy("COD_AMIE", "school_year", "known").agg(F.count(F.lit(1)).alias("added"))
    per_year = added.groupBy("COD_AMIE", "school_year").agg(F.collect_list(F.struct("known", "added")).alias("n_cases"))
    rows = write_table(panel.build_standin_panel(tables.school_years(spark, data_dir), per_year).select("unit", "year", "y", "n_cases"), "states")
    treated = rows.groupBy("unit").agg(F.min(F.array_min("n_cases.known")).alias("treated_from"))
    loads = [r[0] for r in victims.select(F.year("FECHA_CARGA").alias("year")).distinct().orderBy("year").collect()]
    n_cases = dict(rows.select(F.inline("n_cases")).groupBy("known").agg(F.sum("added")).collect())
    n_treated = dict(treated.groupBy("treated_from").count().collect())
    found = rows.join(treated, "unit").groupBy("treated_from", "year").agg(*cells.cell_aggregates("y")).filter("n > 0").collect()

    def up_to(counts: dict, year: int) -> int:
        return sum(n for first, n in counts.items() if first is not None and first <= year)

    out = []
    for year in loads:
        flags = [int(c["treated_from"] is not None and c["treated_from"] <= year) for c in found]
        design = cells.year_design(flags, [c["year"] for c in found]) if found else np.zeros((0, 1))
        fit = cells.effect_of_first(design, *([c[name] for c in found] for name in ("n", "mean", "spread")))
        out.append((year, up_to(n_cases, year), up_to(n_treated, year), *fit))
    return spark.createDataFrame(out, "load_year int, n_cases long, n_treated long, estimate double, std_error double")


def person_key_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline estimate with people told apart by name alone, and by name
    and national ID."""
    ways = {"name": ["name_plain"], "name_and_id": study_plans.PERSON}
    people = study_plans.people_by(study_plans.labelled_rows(spark, data_dir), *ways.values())
    both = write_table(people.groupBy("way", "COD_AMIE", "school_year").agg(F.count(F.lit(1)).alias("n_people")), "school-year-people")
    registry = linking.study_registry(tables.school_years(spark, data_dir)).select(
        text.upper_code(F.col("amie")).alias("amie"), "anio_lectivo", "abandono"
    )
    out = []
    for way, name in enumerate(ways):
        counts = both.filter(F.col("way") == way)
        schools = registry.join(counts, (F.col("amie") == F.col("COD_AMIE")) & (F.col("anio_lectivo") == F.col("school_year")), "left_semi")
        treated = schools.select("amie").distinct().withColumn("D", F.lit(1))
        year = periods.start_year(F.col("anio_lectivo"))
        rows = registry.join(treated, "amie", "left").withColumns({"D": F.coalesce("D", F.lit(0)), "year": year})
        found = rows.filter("year is not null").groupBy("D", "year").agg(*cells.cell_aggregates("abandono")).filter("n > 0").collect()
        design = cells.year_design([c["D"] for c in found], [c["year"] for c in found]) if found else np.zeros((0, 1))
        fit = cells.effect_of_first(design, *([c[column] for c in found] for column in ("n", "mean", "spread")))
        total = counts.agg(F.coalesce(F.sum("n_people"), F.lit(0)), F.count(F.lit(1))).first()
        out.append((name, *total, treated.count(), *fit))
    return spark.createDataFrame(out, "person_key string, n_people long, n_school_years long, n_treated long, estimate double, std_error double")


def dropout_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """By what percentage a school's dropouts change from its first case on,
    given its enrolment, as a Poisson model with school and year effects."""
    frame = panel.analysis_frame(spark, data_dir)
    effect, used = count_model.count_effect(frame, "unit", "year", "y", "enrol", "post_first")
    n_rows, n_units = used.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    n_treated = frame.filter("D = 1").select("unit").distinct().join(used, "unit", "left_semi").count()
    change = None if effect.estimate is None else float(100 * np.expm1(effect.estimate))
    return spark.createDataFrame(
        [(effect.estimate, change, effect.std_error, n_rows, n_units, n_treated)],
        "estimate double, pct_change double, std_error double, n_rows long, n_units long, n_treated long",
    )


def matched_contrast(frame: DataFrame, calendars: DataFrame) -> DataFrame:
    """Each treated school's change in dropout rate at its first case, less that
    of the untreated school of its calendar that was nearest in enrolment.

    Schools meet only through their enrolment: the untreated ones are reduced to
    one per calendar, year and enrolment, and each enrolment looks up and down
    for the next, so the search is bounded by the range of enrolments.
    """
    by_unit = Window.partitionBy("unit").orderBy("year")
    rated = frame.filter(F.col("rate").isNotNull()).select(
        "unit", "D", "first_case_year", F.col("year").alias("base_year"), "enrol",
        F.when(F.lead("year").over(by_unit) == F.col("year") + 1, F.lead("rate").over(by_unit) - F.col("rate")).alias("change"),
    )
    steps = rated.filter("change is not null and (D = 0 or base_year = first_case_year - 1)")
    steps = write_table(steps.join(calendars.select(F.col("amie").alias("unit"), "calendar"), "unit", "left"), "yearly-changes")
    place = ["calendar", "base_year", "enrol"]
    sizes = steps.groupBy(*place).agg(F.min(F.when(F.col("D") == 0, F.col("unit"))).alias("control"))
    control = F.when(F.col("control").isNotNull(), F.struct("enrol", "control"))
    near = Window.partitionBy("calendar", "base_year").orderBy("enrol")
    below = F.last(control, ignorenulls=True).over(near.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    above = F.first(control, ignorenulls=True).over(near.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    sizes = sizes.filter("calendar is not null").withColumns({"below": below, "above": above})
    nearer = F.col("below").isNull() | (F.col("above.enrol") - F.col("enrol") < F.col("enrol") - F.col("below.enrol"))
    matches = sizes.withColumn("match", F.when(nearer, F.col("above")).otherwise(F.col("below"))).select(*place, "match")
    controls = steps.filter("D = 0").select(F.col("unit").alias("control_unit"), "base_year", F.col("change").alias("control_change"))
    found = steps.filter("D = 1").join(matches, place, "left").withColumn("control_unit", F.col("match.control"))
    return found.join(controls, ["control_unit", "base_year"], "left").select(
        "unit", F.col("base_year").cast("int"), "control_unit", (F.col("match.enrol") - F.col("enrol")).alias("enrol_gap"),
        (F.col("change") - F.col("control_change")).alias("effect"),
    )


def matched_school_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropout changes at a first case against the most similar-sized school."""
    return matched_contrast(panel.analysis_frame(spark, data_dir), linking_plans.latest_calendar_per_school(spark, data_dir))


def effects_by_cohort(frame: DataFrame) -> DataFrame:
    """Per cohort of schools with the same first case year and event time, the
    mean change of the dropout rate since the year before, less that of the
    schools without cases; with a null cohort, the mean over cohorts.

    Changes of schools without cases are summed up once per pair of years, and
    serve every cohort.
    """
    rated = frame.filter(F.col("rate").isNotNull()).select("unit", "D", F.col("first_case_year").alias("cohort"), "year", "rate")
    base = rated.select("unit", F.col("year").alias("base"), F.col("rate").alias("base_rate"))
    pairs = rated.join(base, "unit").filter("base <> year and (D = 0 or base = cohort - 1)")
    change = F.col("rate") - F.col("base_rate")
    sums = write_table(pairs.groupBy("cohort", "base", "year").agg(
        F.count(F.lit(1)).alias("n"), F.avg(change).alias("mean"), F.var_pop(change).alias("variance")
    ), "changes-by-cohort")
    treated, control = sums.filter("cohort is not null").alias("t"), sums.filter("cohort is null").alias("c")
    same = (F.col("t.base") == F.col("c.base")) & (F.col("t.year") == F.col("c.year"))
    effects = treated.join(control, same, "left").select(
        F.col("t.cohort").cast("int").alias("cohort"), (F.col("t.year") - F.col("t.cohort")).cast("int").alias("event_time"),
        F.col("t.n").alias("n_treated"), F.coalesce("c.n", F.lit(0)).cast("long").alias("n_control"),
        (F.col("t.mean") - F.col("c.mean")).alias("estimate"),
        F.sqrt(F.col("t.variance") / F.col("t.n") + F.col("c.variance") / F.col("c.n")).alias("std_error"),
    )
    pooled = effects.filter("estimate is not null").groupBy("event_time").agg(
        F.sum("n_treated").alias("n_treated"), (F.sum(F.col("estimate") * F.col("n_treated")) / F.sum("n_treated")).alias("estimate")
    )
    return effects.unionByName(pooled, allowMissingColumns=True)


def cohort_event_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropout-rate responses by year of first case, and pooled."""
    return effects_by_cohort(panel.analysis_frame(spark, data_dir))


def event_study_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event study's estimates with classical, robust and school-clustered
    errors, from one fit."""
    fit = event_study.event_study(
        panel.analysis_frame(spark, data_dir), outcome="rate", unit="unit", event_time=F.col("time_aux"), treated="D",
        second_effect=F.col("time_aux"), materialize=False, compare_errors=True,
    )
    # Schools are the clusters.
    names = {"clustered": "school"}
    rows = [
        (k, names.get(errors, errors), fit.fit.estimate[i], *inference[i])
        for errors, inference in fit.fit.compared_errors.items()
        for i, k in enumerate(fit.ks) if not fit.fit.aliased[i]
    ]
    return spark.createDataFrame(
        rows, "k int, errors string, estimate double, std_error double, t_value double, p_value double, ci_low double, ci_high double"
    )


# Reference SQL (DuckDB dialect, over views named like the input tables)
# stating what the jobs above return; the tests compare each job with it.

COHORT_EFFECTS_SQL = f"""
WITH f AS (SELECT * FROM {panel.ANALYSIS_FRAME_BODY_SQL} WHERE rate IS NOT NULL),
g AS (SELECT DISTINCT first_case_year AS cohort FROM f WHERE first_case_year IS NOT NULL),
d AS (SELECT g.cohort, a.year - g.cohort AS event_time, a.D, a.rate - b.rate AS delta
      FROM g JOIN f b ON b.year = g.cohort - 1 JOIN f a ON a.unit = b.unit AND a.year <> b.year
      WHERE a.D = 0 OR a.first_case_year = g.cohort),
e AS (SELECT cohort, event_time, count(*) FILTER (WHERE D = 1) AS n_treated, count(*) FILTER (WHERE D = 0) AS n_control,
        avg(delta) FILTER (WHERE D = 1) - avg(delta) FILTER (WHERE D = 0) AS estimate,
        sqrt(var_pop(delta) FILTER (WHERE D = 1) / count(*) FILTER (WHERE D = 1)
           + var_pop(delta) FILTER (WHERE D = 0) / nullif(count(*) FILTER (WHERE D = 0), 0)) AS std_error
      FROM d GROUP BY ALL HAVING count(*) FILTER (WHERE D = 1) > 0)
SELECT * FROM e
UNION ALL SELECT NULL, event_time, sum(n_treated), NULL, sum(estimate * n_treated) / sum(n_treated), NULL
FROM e WHERE estimate IS NOT NULL GROUP BY event_time
"""

MATCHED_CONTRAST_SQL = f"""
WITH f AS (SELECT * FROM {panel.ANALYSIS_FRAME_BODY_SQL} WHERE rate IS NOT NULL),
s AS (SELECT b.unit, b.D, b.first_case_year, b.year AS base_year, b.enrol, a.rate - b.rate AS delta, c.calendar
      FROM f b JOIN f a ON a.unit = b.unit AND a.year = b.year + 1 LEFT JOIN {linking_plans.LATEST_CALENDAR_SQL} c ON c.amie = b.unit),
m AS (SELECT t.unit, t.base_year, c.unit AS control_unit, c.enrol - t.enrol AS enrol_gap, t.delta - c.delta AS effect,
        row_number() OVER (PARTITION BY t.unit ORDER BY abs(c.enrol - t.enrol), c.enrol, c.unit) AS place
      FROM s t LEFT JOIN s c ON c.D = 0 AND c.base_year = t.base_year AND c.calendar = t.calendar
      WHERE t.D = 1 AND t.base_year = t.first_case_year - 1)
SELECT unit, base_year, control_unit, enrol_gap, effect FROM m WHERE place = 1
"""
