"""Shared helpers: DuckDB views over the raw tables and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_NAMES = ("app_users", "app_events", "app_sessions", "app_payments", "session_import")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def data_dir(name: str) -> str:
    """A data folder under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1) or beside it (odd)."""
    root = data_root().rstrip("/")
    path = f"{root}/{name}"
    if os.path.isdir(path):
        return path
    return f"{os.path.dirname(root)}/{name}"


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):  # Decimal
        return float(v)
    if isinstance(v, dt.timedelta):
        return v.total_seconds()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{v:030.6f}")
                 for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: width {len(ra)} != {len(re_)}"
        for j, (x, y) in enumerate(zip(ra, re_)):
            assert _close(x, y), f"row {i} col {j}: {x!r} != {y!r}\n actual={ra}\n expected={re_}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
