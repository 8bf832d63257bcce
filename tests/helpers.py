"""Helpers shared by the tests: DuckDB views over an export and row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "closingbell" / "plans" / "sql"


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for p in Path(tables_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def oracle_rows(tables_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    cur = con.execute((SQL_DIR / f"{name}.sql").read_text())
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def assert_same_rows(got: list[tuple], want: list[tuple], tol: float = 1e-9):
    """Bag equality; numbers may differ by ``tol`` (one unit in the last place at ties)."""
    g = sorted([tuple(norm(x) for x in r) for r in got], key=_sort_key)
    w = sorted([tuple(norm(x) for x in r) for r in want], key=_sort_key)
    assert len(g) == len(w), f"row counts differ: {len(g)} vs {len(w)}"
    bad = []
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                if abs(x - y) > tol + 1e-9 * max(abs(x), abs(y)):
                    bad.append((a, b))
                    break
            elif x != y:
                bad.append((a, b))
                break
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
