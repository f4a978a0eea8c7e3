"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
import re

import duckdb
import pandas as pd


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(base_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(base_dir, f)}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    return v


def _rows(pdf: pd.DataFrame, cols, places):
    out = []
    for rec in pdf[cols].itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple, str)) and pd.isna(x)) else x, places)
                         for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def mismatches(spark_df, sql: str, base_dir: str, places: int = 6, rel: float = 1e-9) -> list:
    """Rows that differ (as sorted multisets, doubles compared with a relative tolerance)."""
    got = spark_df.toPandas()
    want = duck(base_dir).execute(sql).df()
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    a, b = _rows(got, cols, places), _rows(want, cols, places)
    if len(a) != len(b):
        return [("row count", len(a), len(b))]
    bad = []
    for x, y in zip(a, b):
        if x == y:
            continue
        ok = True
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)):
                if not math.isclose(u, float(v), rel_tol=1e-7, abs_tol=10 ** -places):
                    ok = False
            elif u != v and not (isinstance(u, (int, float)) and isinstance(v, (int, float)) and float(u) == float(v)):
                ok = False
        if not ok:
            bad.append((x, y))
    return bad
