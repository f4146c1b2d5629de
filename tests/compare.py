"""Helpers that compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
from pyspark.sql import Row

SNAPSHOT_VIEWS = (
    "repo_projects",
    "repo_members",
    "repo_commits",
    "repo_merge_requests",
    "repo_issues",
    "api_pages",
)


def _norm(value):
    if isinstance(value, Row):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 9)
    return value


def _key(row):
    return tuple((v is None, repr(type(v)), v if v is not None else 0) for v in row)


def spark_rows(df):
    return [_norm(r) for r in df.collect()]


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SNAPSHOT_VIEWS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [_norm(r) for r in con.execute(sql).fetchall()]


def same_rows(left, right, ordered: bool = False) -> bool:
    if ordered:
        return left == right
    return sorted(left, key=_key) == sorted(right, key=_key)


def assert_same(df, root, sql, ordered=False):
    got = spark_rows(df)
    want = duck_rows(root, sql)
    assert len(got) == len(want), (len(got), len(want))
    if not same_rows(got, want, ordered):
        a = sorted(got, key=_key)
        b = sorted(want, key=_key)
        diff = [(x, y) for x, y in zip(a, b) if x != y][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
