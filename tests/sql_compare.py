"""Comparing a query's rows with those of a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "participants", "sites", "intake_batches", "intake_rows",
    "customer", "orders", "lineitem", "embeddings",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v + 0.0, places)
    return v


def rows_of_spark(df, places=6):
    return sorted(
        (tuple(_norm(v, places) for v in r) for r in df.collect()),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def rows_of_sql(con, sql, places=6):
    return sorted(
        (tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall()),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def assert_same(df, con, sql, places=6):
    got = rows_of_spark(df, places)
    want = rows_of_sql(con, sql, places)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert abs(a - b) <= 10 ** (-places + 1) * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)
