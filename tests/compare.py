"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("trade_envelopes", "refined_trades", "warehouse_trades", "producer_trades",
          "tick_feed", "domain_values")


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", (v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def duckdb_rows(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(v) for v in row) for row in cur.fetchall())


def spark_rows(df):
    return df.columns, Counter(tuple(_norm(v) for v in row) for row in df.collect())


def assert_same(df, root, sql):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(root, sql)
    assert s_cols == d_cols
    assert sum(s_rows.values()) == sum(d_rows.values())
    assert s_rows == d_rows, (list((s_rows - d_rows).items())[:3], list((d_rows - s_rows).items())[:3])
