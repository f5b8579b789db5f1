"""Order-insensitive comparison of a Spark result with a DuckDB result of the same SQL statement."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("stop_events", "stations", "weather_sites", "weather_hourly", "monthly_punctuality", "route_registry")


def duckdb_result(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return round(v, 2)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: repr(_coarse(r)))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-5)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, data_dir: str, sql: str) -> None:
    cols, expected = duckdb_result(data_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalised(spark_df.collect())
    want = normalised(expected)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not mismatches, mismatches[:3]
