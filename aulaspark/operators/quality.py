"""Rule-based validation: count violations per rule and set rows aside.

Each rule is either a row predicate or a repetition rule over key columns.
Violating rows are written, with the rule they break, to a quarantine table
under the work folder; the counts per rule are read from that table, so the
reported numbers and the rows set aside always agree.  Every rule appears
in the counts, with 0 when nothing breaks it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulaspark.operators.groups import with_group_aggregates
from aulaspark.session import write_table


@dataclass(frozen=True)
class RepeatRule:
    """A repetition rule over ``keys`` (nulls equal).

    ``beyond_first``: all rows but one of each group of equal keys break it
    (for groups of identical rows, any choice of survivor is the same).
    Otherwise every row of a group with more than one row breaks it.
    ``where`` limits which rows take part.
    """

    keys: Sequence[str]
    beyond_first: bool
    where: Column | None = None


@dataclass
class Validation:
    counts: DataFrame
    quarantine: DataFrame


def _row_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    hits = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()])
    broken = F.filter(hits, lambda x: x.isNotNull())
    return df.select(*df.columns, F.explode(broken).alias("rule"))


def _repeat_violations(df: DataFrame, name: str, rule: RepeatRule) -> DataFrame:
    base = df if rule.where is None else df.filter(F.coalesce(rule.where, F.lit(False)))
    cols = df.columns
    if rule.beyond_first:
        # Every row gets an id, which is written with it: computed twice, ids
        # may differ when rows come from a join.  Each group keeps its smallest
        # id and all other rows of the group break the rule.  The keeper ids are a partial
        # aggregate and the join back is split by adaptive execution, so a
        # group of copies holding a large share of the rows is spread over
        # many tasks.
        tagged = write_table(base.withColumn("__rid", F.monotonically_increasing_id()), "numbered")
        keepers = with_group_aggregates(tagged, rule.keys, {"__keep": F.min("__rid")})
        return keepers.filter(F.col("__rid") != F.col("__keep")).select(*cols, F.lit(name).alias("rule"))
    counted = with_group_aggregates(base, rule.keys, {"__n": F.count(F.lit(1))})
    return counted.filter(F.col("__n") > 1).select(*cols, F.lit(name).alias("rule"))


def validate(df: DataFrame, row_rules: Mapping[str, Column],
             repeat_rules: Mapping[str, RepeatRule], table_name: str,
             rule_order: Sequence[str] | None = None) -> Validation:
    """Apply the rules, write the quarantine table and count per rule."""
    parts = []
    if row_rules:
        parts.append(_row_rule_violations(df, row_rules))
    for name, rule in repeat_rules.items():
        parts.append(_repeat_violations(df, name, rule))
    violations = parts[0]
    for p in parts[1:]:
        violations = violations.unionByName(p)
    quarantine = write_table(violations, f"quarantine-{table_name}")
    names = list(rule_order) if rule_order else [*row_rules, *repeat_rules]
    spark = df.sparkSession
    rule_list = spark.createDataFrame(
        [(i, n) for i, n in enumerate(names)],
        T.StructType([T.StructField("__order", T.IntegerType()), T.StructField("rule", T.StringType())]),
    )
    per_rule = quarantine.groupBy("rule").agg(F.count(F.lit(1)).alias("n_rows"))
    counts = (
        rule_list.join(per_rule, "rule", "left")
        .select("__order", "rule", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"))
        .orderBy("__order")
        .drop("__order")
    )
    return Validation(counts=counts, quarantine=quarantine)
