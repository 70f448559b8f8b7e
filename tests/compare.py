"""Compare a Spark result with a DuckDB statement of the same result over the same Parquet tables."""

import math
import os
from collections import Counter

import duckdb

TABLES = (
    "load_runs store_batches store_history assortment_batches assortment_history "
    "store_landing store_receipts customer"
).split()


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_sql(base: str, sql: str):
    con = duck(base)
    cur = con.execute(sql)
    return Counter(tuple(_norm(x) for x in r) for r in cur.fetchall()), [d[0] for d in cur.description]


def assert_same(df, base: str, sql: str):
    got = rows_of_spark(df)
    want, cols = rows_of_sql(base, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
