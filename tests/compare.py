"""Helpers to compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["hotels", "reservations", "reservation_changes", "control_endpoints",
          "destinations_geo", "landed_payloads", "api_responses"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.replace(microsecond=(v.microsecond // 1000) * 1000)
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        try:
            return _norm(v.item())
        except (TypeError, ValueError):
            return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df, columns):
    return sorted([tuple(_norm(r[c]) for c in columns) for r in df.collect()], key=_key)


def rows_of_duck(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return sorted([tuple(_norm(r[i]) for i in idx) for r in res.fetchall()], key=_key)


def close(a, b, rel=1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return a == b


def diff(spark_rows, duck_rows, limit=5) -> list[str]:
    """Mismatches between two sorted row lists (empty when they agree)."""
    out = []
    if len(spark_rows) != len(duck_rows):
        out.append(f"row count spark={len(spark_rows)} duckdb={len(duck_rows)}")
    for a, b in zip(spark_rows, duck_rows):
        if len(a) != len(b) or not all(close(x, y) for x, y in zip(a, b)):
            out.append(f"spark={a}\n  duck={b}")
            if len(out) >= limit:
                break
    return out
