"""Run a DuckDB statement over the landed tables and compare it with a DataFrame."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("feeds", "polls", "bodies", "listings", "messages")


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isinf(v):
            return v
        return round(v, 6)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def same_rows(df, tables_dir: str, sql: str) -> tuple[bool, str]:
    """Compare on the columns both sides have, as multisets of rows."""
    cols, rows = duck(tables_dir, sql)
    shared = [c for c in df.columns if c in cols]
    idx = [cols.index(c) for c in shared]
    left = Counter(tuple(_norm(r[c]) for c in shared) for r in df.select(*shared).collect())
    right = Counter(tuple(_norm(r[i]) for i in idx) for r in rows)
    if left == right:
        return True, ""
    only_left = list((left - right).items())[:3]
    only_right = list((right - left).items())[:3]
    return False, f"columns {shared}; only in Spark {only_left}; only in DuckDB {only_right}"
