"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["redcap_cells", "rpms_cells", "entry_status", "client_status", "status_log",
          "cognitive_cells", "qc_tracker", "date_offsets", "outcomes", "dictionary", "sites",
          "schedule"]


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v) if False else v
    return v


def rows_of_spark(df):
    cols = df.columns
    return cols, sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, cols):
    rel = con.sql(sql)
    got = rel.fetchall()
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in got), key=repr)


def diff(spark_rows, duck_rows, limit=5):
    a, b = set(spark_rows), set(duck_rows)
    return sorted(a - b, key=repr)[:limit], sorted(b - a, key=repr)[:limit]
