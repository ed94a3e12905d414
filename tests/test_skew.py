"""Salted joins give the plain join's rows when hot keys are salted."""

import math
import re

import pytest
from pyspark.sql import functions as F

from aulaspark.operators import skew
from aulaspark.plans import linking, victims
from aulaspark.sources import tables
from tests.compare import assert_same_rows, duck


def test_hot_keys_are_the_largest(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 100)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 60)
    df = spark.createDataFrame([("h",)] * 300 + [("w",)] * 101 + [("c",)] * 50, "k string")
    assert skew.hot_keys(df, "k") == {"h": 5, "w": 2}


def test_salted_join_equals_plain_join(spark):
    # Made-up rows: key "hot" holds most rows; "x" has no partner; a null key.
    big = spark.createDataFrame([("hot", i) for i in range(500)] + [("a", 1), ("x", 2), (None, 3)],
                                "k string, v int")
    small = spark.createDataFrame([("hot", "h1"), ("hot", "h2"), ("a", "a1"), (None, "n")], "k string, w string")
    hot = {"hot": 7}
    for how in ("inner", "left"):
        got = sorted(map(tuple, skew.salted_join(big, small, "k", how, hot, [F.col("v")]).collect()), key=repr)
        want = sorted(map(tuple, big.join(small, "k", how).collect()), key=repr)
        assert got == want


def test_both_sides_of_a_large_key_are_cut(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1000)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 500)
    # Made-up rows: "hot" is large on both sides and holds copies; "one" has a single partner.
    left = spark.createDataFrame([("hot", i // 2) for i in range(300)] + [("one", 1), ("x", 2), (None, 3)], "k string, v int")
    right = spark.createDataFrame([("hot", i // 3) for i in range(90)] + [("one", 5), (None, 6)], "k string, w int")
    pieces = skew.hot_pairs(left, right, "k")
    assert pieces.keys() == {"hot"}
    a, b = pieces["hot"]
    assert a > b > 1 and 300 * 90 / (a * b) <= 500
    joined = skew.grid_join(left, right, "k", pieces)
    assert joined.columns == ["k", "v", "w"]
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, left.join(right, "k").collect()))


def test_large_pairs_are_told_from_keys_of_the_same_bucket(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1000)
    # Made-up rows: all keys share one bucket, and only "hot" makes more than 1,000 pairs.
    monkeypatch.setattr(skew, "PAIR_BUCKETS", 1)
    left = spark.createDataFrame([("hot",)] * 60 + [("cold",)] * 40 + [(None,)] * 90, "k string")
    right = spark.createDataFrame([("hot",)] * 30 + [("cold",)] * 20 + [(None,)] * 90, "k string")
    assert skew.hot_pairs(left, right, "k").keys() == {"hot"}
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10_000)
    assert skew.hot_pairs(left, right, "k") == {}


@pytest.mark.parametrize(
    "job,sql",
    [
        (linking.link_cases, linking.LINKED_CASES_SQL),
        (linking.category_counts, linking.CATEGORY_COUNTS_SQL),
        (victims.person_min_attributes, victims.PERSON_MINIMA_SQL),
        (victims.prefer_identified, victims.PREFER_IDENTIFIED_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_jobs_with_salting_forced(spark, odd_dir, monkeypatch, job, sql):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 20)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 7)
    calls = []

    def record(name, position):
        real = getattr(skew, name)

        def recording(*args):
            calls.append(len(args[position]))
            return real(*args)

        monkeypatch.setattr(skew, name, recording)

    record("salted_join", 4)
    record("grid_join", 3)
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)
    assert calls and max(calls) > 0


def test_more_victims_are_counted_by_more_tasks(spark, small_dir, monkeypatch, capsys):
    monkeypatch.setattr(linking, "VICTIMS_PER_TASK", 100)
    counted = linking.category_counts(spark, small_dir)
    counted.explain()
    tasks = math.ceil(tables.victim_rows(spark, small_dir).count() / 100)
    assert tasks > 8
    assert re.search(rf"hashpartitioning\(ID_VICTIMA#\d+L?, {tasks}\)", capsys.readouterr().out)
    assert_same_rows(counted, duck(small_dir), linking.CATEGORY_COUNTS_SQL)
