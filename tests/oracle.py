"""Compare a Spark result with the same result stated in SQL and run on DuckDB."""

from __future__ import annotations

import glob
import math
import os

import decimal

import duckdb


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=6):
    if v is None:
        return ("null",)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("num", float(f"{v:.6g}") + 0.0)
    if isinstance(v, bool):
        return ("num", float(v))
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x, digits) for x in v))
    if isinstance(v, dict):
        return ("list", tuple(_norm(x, digits) for _, x in sorted(v.items())))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return ("str", str(v))


def rows_of(records, columns, digits=6):
    return sorted(tuple(_norm(r[c], digits) for c in columns) for r in records)


def spark_rows(df, digits=6):
    cols = df.columns
    return cols, rows_of([r.asDict(recursive=True) for r in df.collect()], cols, digits)


def duck_rows(con, sql, columns, digits=6):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    missing = [c for c in columns if c not in names]
    assert not missing, f"oracle lacks columns {missing}"
    records = [dict(zip(names, row)) for row in cur.fetchall()]
    return rows_of(records, columns, digits)


def _close(a, b, tol=1e-7):
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=tol, abs_tol=tol)
    if a[0] in ("list", "dict"):
        return len(a[1]) == len(b[1]) and all(_close(x, y, tol) for x, y in zip(a[1], b[1]))
    if a[0] == "dict-item":
        return a[1] == b[1] and _close(a[2], b[2], tol)
    return a == b


def _row_close(r, w, tol=1e-7):
    return len(r) == len(w) and all(_close(x, y, tol) for x, y in zip(r, w))


def assert_matches(df, con, sql, digits=6, max_show=3, tol=1e-7):
    """Same multiset of rows; numbers equal within ``tol`` (relative or absolute)."""
    cols, got = spark_rows(df, digits)
    want = duck_rows(con, sql, cols, digits)
    if len(got) != len(want):
        raise AssertionError(f"{len(got)} rows vs oracle {len(want)}; spark {got[:max_show]}; oracle {want[:max_show]}")
    bad = [(g, w) for g, w in zip(got, want) if not _row_close(g, w, tol)]
    if bad:
        raise AssertionError(f"{len(bad)} of {len(got)} rows differ; first: {bad[:max_show]}")
