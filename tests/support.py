"""Helpers for tests: DuckDB over the same Parquet tables, and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

TABLES = (
    "topup_messages", "order_messages", "offset_ledger", "province_codes", "code_tables", "doc_store",
    "doc_requests", "search_requests", "console_lines",
)


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck(tables_dir) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def same_rows(a: list[tuple], b: list[tuple]) -> tuple[bool, str]:
    """Order-insensitive multiset comparison with a short diff."""
    def key(r):
        return tuple((x is None, str(type(x)), str(x)) for x in r)

    sa, sb = sorted(a, key=key), sorted(b, key=key)
    if sa == sb:
        return True, ""
    only_a = [r for r in sa if r not in sb][:5]
    only_b = [r for r in sb if r not in sa][:5]
    return False, f"{len(a)} vs {len(b)} rows; only ours: {only_a}; only reference: {only_b}"
