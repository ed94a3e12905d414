"""Following victims across cases and schools."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulaspark.functions import recode, text
from aulaspark.operators import groups, linking
from aulaspark.operators.components import connected_components
from aulaspark.operators.skew import hot_keys, salted_join
from aulaspark.session import write_table
from aulaspark.sources import tables

ID_DIGITS = 10


def active_records(victims: DataFrame) -> DataFrame:
    """One row per active victim record."""
    return linking.distinct_records(linking.active(victims, "ESTADO_CASO"))


def schools_of_cases(complaints: DataFrame) -> DataFrame:
    """Distinct (CODIGO_CASO, school) of the active complaints, the code in
    upper case."""
    named = linking.active(complaints, "STS_ESTADO").filter(F.col("COD_AMIE").isNotNull())
    return named.select("CODIGO_CASO", text.upper_code(F.col("COD_AMIE")).alias("school")).distinct()


def identity_keys(records: DataFrame, schools: DataFrame) -> DataFrame:
    """Rows (ID_VICTIMA, key): what makes two records the same person's.

    A key is a national ID with its leading zeros restored, or a name together
    with a school of the record's case.  Unreadable IDs and missing names make
    no key.
    """
    national = F.when(F.col("NUM_CEDULA").rlike(rf"\A[0-9]{{1,{ID_DIGITS}}}\z"), F.lpad("NUM_CEDULA", ID_DIGITS, "0"))
    name = F.trim(F.regexp_replace(text.normalize_name(F.col("TXT_NOM_VICTIMA")), " +", " "))
    rows = records.select("ID_VICTIMA", "CODIGO_CASO", national.alias("national"), name.alias("name"))
    by_id = rows.filter(F.col("national").isNotNull()).select(
        "ID_VICTIMA", F.struct(F.col("national").alias("id_or_name"), F.lit(None).cast("string").alias("school")).alias("key")
    )
    named = rows.filter(F.length("name") > 0).select("ID_VICTIMA", "CODIGO_CASO", "name")
    placed = salted_join(named, schools, "CODIGO_CASO", "inner", hot_keys(named, "CODIGO_CASO"), [F.col("ID_VICTIMA")])
    return by_id.union(placed.select("ID_VICTIMA", F.struct(F.col("name").alias("id_or_name"), "school").alias("key")))


def same_person(victims: DataFrame, complaints: DataFrame) -> DataFrame:
    """Per active record its person_id, the smallest record id that it reaches
    through shared keys, and the person's number of records.

    The records of a key are linked with its smallest one, not with each other,
    so a very common key adds one link a record.
    """
    records = active_records(victims)
    keys = write_table(identity_keys(records, schools_of_cases(complaints)), "identity-keys")
    smallest = groups.with_group_aggregates(keys, ["key"], {"first": F.min("ID_VICTIMA")})
    people = connected_components(smallest.select(F.col("ID_VICTIMA").alias("a"), F.col("first").alias("b")))
    linked = records.select("ID_VICTIMA").join(people, F.col("ID_VICTIMA") == F.col("node"), "left")
    named = write_table(linked.select("ID_VICTIMA", F.coalesce("component", "ID_VICTIMA").alias("person_id")), "person-ids")
    return groups.with_group_aggregates(named, ["person_id"], {"n_records": F.count(F.lit(1))}).select(
        "ID_VICTIMA", "person_id", "n_records"
    )


def link_victim_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One person id for all records of the same victim."""
    return same_person(tables.victim_rows(spark, data_dir), tables.case_reports(spark, data_dir))


def later_cases(victims: DataFrame, complaints: DataFrame) -> DataFrame:
    """Each case of a person after the first, in order of complaint date and
    code: days since the one before, whether an earlier case shares a school,
    and whether an earlier record had a support plan."""
    people = same_person(victims, complaints).select("ID_VICTIMA", "person_id")
    plan = recode.yes_flag_filled(F.col("EXISTE_PLAN_ACOMPANAMIENTO"))
    records = active_records(victims).select("ID_VICTIMA", "CODIGO_CASO", F.col("FEC_INGRESO_DENUNCIA_DIST").alias("date"), plan.alias("plan"))
    cases = records.join(people, "ID_VICTIMA").groupBy("person_id", "CODIGO_CASO").agg(
        F.min("date").alias("complaint_date"), F.max("plan").alias("plan")
    )
    cases = cases.filter(F.col("complaint_date").isNotNull())
    order = Window.partitionBy("person_id").orderBy("complaint_date", "CODIGO_CASO")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    numbered = write_table(cases.select(
        "person_id", "CODIGO_CASO", "complaint_date",
        F.row_number().over(order).cast("long").alias("case_no"),
        F.datediff("complaint_date", F.lag("complaint_date").over(order)).alias("days_since_previous"),
        F.max("plan").over(earlier).cast("int").alias("had_plan"),
    ), "person-cases")
    # A school was met before if the person's first case there came earlier.
    repeated = numbered.join(numbered.groupBy("person_id").agg(F.max("case_no").alias("cases")).filter("cases > 1"), "person_id")
    placed = repeated.select("person_id", "CODIGO_CASO", "case_no").join(schools_of_cases(complaints), "CODIGO_CASO")
    first = placed.groupBy("person_id", "school").agg(F.min("case_no").alias("first_no"))
    again = placed.join(first, ["person_id", "school"]).filter("first_no < case_no").select("person_id", "case_no").distinct()
    met = numbered.filter("case_no > 1").join(again.withColumn("same_school", F.lit(1)), ["person_id", "case_no"], "left")
    return met.select(
        "person_id", "CODIGO_CASO", "case_no", "complaint_date", "days_since_previous",
        F.coalesce("same_school", F.lit(0)).alias("same_school"), "had_plan",
    )


def repeat_victims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims reported again after an earlier case."""
    return later_cases(tables.victim_rows(spark, data_dir), tables.case_reports(spark, data_dir))
