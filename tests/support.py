"""Helpers shared by the tests: DuckDB over table folders and row-set comparison."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["blocks", "stores", "store_zones", "sites", "site_requests", "site_request_archive", "matrix_cells", "factors",
          "block_filter", "format_selection"]


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    """Run cross-check SQL with every table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in df.itertuples(index=False)]
    key = lambda r: tuple((x is None, str(type(x)), round(x, 4) if isinstance(x, float) else x)
                          for x in r)
    return sorted(out, key=key)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, tol: float = 1e-6) -> None:
    """Same columns and the same multiset of rows, numbers equal within ``tol`` (relative)."""
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for x, y in zip(rows(got), rows(want)):
        for u, v in zip(x, y):
            if isinstance(u, (int, float)) and isinstance(v, (int, float)) and not isinstance(
                    u, bool) and not isinstance(v, bool):
                assert abs(float(u) - float(v)) <= tol * max(1.0, abs(float(u))), (x, y)
            else:
                assert u == v, (x, y)
