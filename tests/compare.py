"""Helpers to compare a job's rows with a DuckDB query's rows as multisets."""

import datetime
import decimal
import math

import duckdb

TABLES = ("victim_rows", "case_reports", "school_years")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        d = decimal.Decimal(v)
        return int(d) if d == d.to_integral_value() else float(d)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()]


def as_multiset(rows):
    return sorted(rows, key=repr)


def assert_same_rows(spark_df, con, sql):
    got = as_multiset(rows_of_spark(spark_df))
    want = as_multiset(rows_of_duck(con, sql))
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
