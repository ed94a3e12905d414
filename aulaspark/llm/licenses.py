"""License scan by diagonal voting.

Every run of three words of a text is hashed and joined to the positions of
the same runs in license templates.  A hit at word p of the text and q of the
template votes for the diagonal p - q; a template that occurs word for word
gets all its votes on one diagonal.  Diagonals a few words apart belong to one
occurrence with words put in or left out, so they are merged and their votes
counted together.

Short phrases must occur whole.  Longer notices count from MIN_COVERAGE of
their runs on.  Only SQL functions are used.

Defined results: null and empty texts have no words and no labels; repeated
rows each get the same result; texts and templates compare with A-Z
lower-cased, and words are runs of letters and digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RUN_WORDS = 3
MIN_COVERAGE = 0.75
NEIGHBOUR_WORDS = 4

# Phrases that name a license by themselves, and the label each gives.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Further phrases that must occur whole, as their last word decides.
VERSIONS = {
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
}

# Opening words of common license notices, and their labels.
NOTICES = {
    "gnu lesser general public license as published by the free software foundation": "lgpl",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
}

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Stands before a text's runs, so that texts without any hit are counted too.
_HEADER = -1


def _lowered(text: Column) -> Column:
    """Lower case.  The Kelvin sign would become an ASCII k; another letter
    stands in for it, so that only A-Z turn into a-z."""
    return F.lower(F.replace(text, F.lit("\u212a"), F.lit("\u00e9")))


def _run_hashes(words: Column) -> Column:
    """Hashes of all runs of RUN_WORDS words, in order."""
    hashed = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(RUN_WORDS)])
    last = F.size(words) - RUN_WORDS
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), hashed)).otherwise(F.array().cast("array<bigint>"))


def _templates(spark: SparkSession, phrases: dict[str, str], versions: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per run of each template: its hash, place and template."""
    kinds = ((phrases, "phrase"), (versions, "version"), (notices, "notice"))
    rows = [(i, t, label, kind) for i, (t, label, kind) in enumerate((t, v, k) for given, k in kinds for t, v in given.items())]
    short = [t for _, t, _, _ in rows if len(t.split()) < RUN_WORDS]
    if short:
        raise ValueError(f"templates need {RUN_WORDS} words or more: {short}")
    columns = ["template", "label", "kind", "n_runs", "place", "run"]
    header = spark.range(1).select(
        F.lit(-1).alias("template"), F.lit("").alias("label"), F.lit("header").alias("kind"), F.lit(1).alias("n_runs"),
        F.lit(0).alias("place"), F.lit(_HEADER).cast("long").alias("run"),
    )
    return (
        spark.createDataFrame(rows, "template int, words string, label string, kind string")
        .withColumn("words", F.split("words", " "))
        .withColumn("n_runs", F.size("words") - (RUN_WORDS - 1))
        .select(*columns[:4], F.posexplode(_run_hashes(F.col("words"))).alias("place", "run"))
        .union(header)
    )


def scan_licenses(
    documents: DataFrame,
    keep: list[str],
    text: str = "text",
    phrases: dict[str, str] = PHRASES,
    versions: dict[str, str] = VERSIONS,
    notices: dict[str, str] = NOTICES,
) -> DataFrame:
    """Per document: ``keep``, n_words, n_base (places of ``phrases``),
    first_word and last_word (their smallest and largest start), base_labels
    (of ``phrases``), labels (of all templates; both sorted arrays) and score
    (the best share of a template's runs found in one place)."""
    # Equal texts have equal results, so a text is known by its hashes.
    key = [F.xxhash64(F.col(text)).alias("_text_a"), F.hash(F.col(text)).alias("_text_b")]
    names = ["_text_a", "_text_b"]
    words = documents.filter(F.col(text).isNotNull()).select(
        *key, F.split(_lowered(F.col(text)), _SEPARATORS).alias("_words")
    )
    # A text that starts or ends with a separator has an empty piece there.
    lead = (F.get("_words", F.lit(0)) == "").cast("int")
    trail = ((F.size("_words") > 1) & (F.get("_words", F.size("_words") - 1) == "")).cast("int")
    hashed = words.select(
        *names,
        lead.alias("_lead"),
        (F.size("_words") - lead - trail).cast("long").alias("n_words"),
        F.concat(F.array(F.lit(_HEADER).cast("long")), _run_hashes(F.col("_words"))).alias("_runs"),
    )
    # No array is empty.  The outer form keeps Spark from testing for that in
    # a filter at the scan, which would split each text once per word.
    runs = hashed.select(*names, "_lead", "n_words", F.posexplode_outer("_runs").alias("_place", "run"))
    template = ["template", "label", "kind", "n_runs"]
    diagonal = F.col("_place") - 1 - F.col("_lead") - F.col("place")
    # The templates are parameters of a few hundred runs.
    votes = (
        runs.join(F.broadcast(_templates(documents.sparkSession, phrases, versions, notices)), "run")
        .groupBy(*names, "n_words", *template, diagonal.alias("diagonal"))
        .agg(F.collect_set("place").alias("places"))
    )
    by_diagonal = Window.partitionBy(*names, "template").orderBy("diagonal")
    reach = F.when(F.col("kind") == "notice", NEIGHBOUR_WORDS).otherwise(0)
    apart = F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > reach
    base, share = F.col("kind") == "phrase", F.col("n") / F.col("n_runs")
    found = (
        votes.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("_group", F.sum("_new").over(by_diagonal))
        .groupBy(*names, "n_words", *template, "_group")
        .agg(F.min("diagonal").alias("start"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n"))
        .withColumn("share", F.when(F.col("kind") != "header", share))
        .withColumn("named", F.col("share") >= F.when(F.col("kind") == "notice", MIN_COVERAGE).otherwise(1.0))
        .withColumn("start", F.when(base & F.col("named"), F.col("start").cast("long")))
        .groupBy(*names, "n_words")
        .agg(
            F.count("start").alias("n_base"),
            F.min("start").alias("first_word"),
            F.max("start").alias("last_word"),
            F.sort_array(F.collect_set(F.when(F.col("start").isNotNull(), F.col("label")))).alias("base_labels"),
            F.sort_array(F.collect_set(F.when(F.col("named"), F.col("label")))).alias("labels"),
            F.max("share").alias("score"),
        )
    )
    results = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kept = [c for c in keep if c.lower() not in results]
    none = F.array().cast("array<string>")
    absent = {"n_words": F.lit(0).cast("long"), "n_base": F.lit(0).cast("long"), "base_labels": none, "labels": none, "score": F.lit(0.0)}
    left = documents.select(F.struct(F.lit(0), *[F.col(f"`{c}`") for c in kept]).alias("_kept"), *key)
    return left.join(found, names, "left").select(
        *[F.col(f"_kept.`{c}`") for c in kept],
        *[(F.coalesce(c, absent[c]) if c in absent else F.col(c)).alias(c) for c in results],
    )


def licenses_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"), ["doc_id"])
    return found.withColumns({c: F.concat_ws(",", c) for c in ("base_labels", "labels")})
