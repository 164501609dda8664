"""Compare a Spark result with the same result stated as SQL and run by DuckDB."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("fato_producao", "dim_municipio", "dim_produto", "dim_tempo", "extract_files",
          "stg_fato_producao", "stg_dim_municipio", "stg_dim_produto", "stg_dim_tempo")


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return ("nan", 0.0)
        return ("n", f)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if v is None:
        return ("0", 0)
    return ("s", str(v))


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def _sort_key(row):
    return tuple((k, round(v, 6) if isinstance(v, float) else v) for k, v in row)


def assert_same_rows(df, sql: str, folder: str, ordered: bool = False) -> int:
    """Rows of `df` equal those of `sql` (same column names, values within 1e-9)."""
    cols, expected = duckdb_rows(sql, folder)
    got = df.collect()
    assert list(df.columns) == cols, (list(df.columns), cols)
    g = [tuple(_norm(x) for x in r) for r in got]
    e = [tuple(_norm(x) for x in r) for r in expected]
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    if not ordered:
        g.sort(key=_sort_key)
        e.sort(key=_sort_key)
    for i, (a, b) in enumerate(zip(g, e)):
        assert all(_close(x, y) for x, y in zip(a, b)), f"row {i}: {a} != {b}"
    return len(g)
