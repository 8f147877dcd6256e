"""Row normalisation for comparing Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from typing import Any

import duckdb

TABLES = ("site_configs", "page_fetches", "seen_details", "config_docs", "fetch_tasks", "fetch_results",
          "header_captures", "queue_messages", "queue_bindings", "pages")


def norm(v: Any) -> Any:
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "asDict"):
        # A nested struct compares field by field, as DuckDB returns structs as dicts.
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(norm(x) for x in row) for row in cur.fetchall())


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(norm(x) for x in row) for row in df.collect())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark only: {only_a}\nduckdb only: {only_b}"


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-5)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _coarse(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def same_rows(a: Counter, b: Counter) -> bool:
    """Equal multisets of rows, floats compared with a small tolerance (sums depend on order)."""
    if a == b:
        return True
    left, right = sorted(a.elements(), key=lambda r: repr(_coarse(r))), sorted(b.elements(), key=lambda r: repr(_coarse(r)))
    return len(left) == len(right) and all(_close(x, y) for x, y in zip(left, right))
