"""Comparison helpers: Spark rows against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("series_catalog", "panels", "api_payloads", "observations", "panel_target", "load_log",
          "run_responses")


def duck(base: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    return v


def multiset(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, expected_rows):
    got = multiset(tuple(r) for r in spark_df.collect())
    want = multiset(expected_rows)
    assert got == want, (f"{sum(got.values())} vs {sum(want.values())} rows; "
                         f"only got {list((got - want).elements())[:3]}; "
                         f"only expected {list((want - got).elements())[:3]}")


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
