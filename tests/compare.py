"""Multiset comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime
import math


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.7g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if v is None:
        return ("n", "")
    if isinstance(v, datetime.date):
        return ("d", v.isoformat())
    if hasattr(v, "__int__") and not isinstance(v, str):
        return ("i", int(v))
    return ("s", str(v))


def normalise(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df, columns=None):
    if columns is not None:
        df = df.select(*columns)
    return normalise(df.collect())


def duck_rows(con, sql, columns=None):
    rel = con.sql(sql)
    if columns is not None:
        rel = rel.select(*[f'"{c}"' for c in columns])
    return normalise(rel.fetchall())


def assert_same(spark_df, con, sql, columns=None):
    cols = columns or spark_df.columns
    got = spark_rows(spark_df, cols)
    want = duck_rows(con, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if got != want:
        diff = [(a, b) for a, b in zip(got, want) if a != b][:5]
        raise AssertionError(f"first differences (spark, duckdb): {diff}")
