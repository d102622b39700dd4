"""Comparing a Spark result with reference SQL run on an embedded engine."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["incident_reports", "match_results", "player_match_stats", "csv_drops", "check_rules",
          "dataset_tags"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def compare(spark_df, con, sql: str):
    """Return (spark rows, reference rows, column names) normalized as sorted bags."""
    got = normalized(tuple(r) for r in spark_df.collect())
    rel = con.sql(sql)
    want = normalized(rel.fetchall())
    return got, want, spark_df.columns, rel.columns
