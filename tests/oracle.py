"""Compare a Spark result with the same question asked in SQL to DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from paylens.sources.schemas import SOURCES


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in SOURCES:
        p = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con.sql(sql).to_arrow_table().to_pandas()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _raw(v):
    """Plain Python value, floats unrounded (NaN as None)."""
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _raw(v.item())
        except (ValueError, AttributeError):
            pass
    return _norm(v)


def _key(r: tuple) -> tuple:
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    """Rows with floats rounded to 6 decimals, in sorted order."""
    out = [tuple(_norm(x) for x in rec) for rec in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=_key)


def raw_rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    """Rows ordered as by ``rows``, with floats kept unrounded so that a
    tolerance check is not thrown by a value that sits on a rounding half."""
    recs = list(df[cols].itertuples(index=False, name=None))
    keyed = [(tuple(_norm(x) for x in rec), tuple(_raw(x) for x in rec)) for rec in recs]
    keyed.sort(key=lambda kr: _key(kr[0]))
    return [r for _, r in keyed]


def assert_same(spark_df, data_dir: str, sql: str, rel_tol: float = 1e-9):
    got = spark_df.toPandas()
    want = duck(data_dir, sql)
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    a, b = raw_rows(got, cols), raw_rows(want, cols)
    assert len(a) == len(b), (len(a), len(b))
    bad = []
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6):
                    bad.append((ra, rb))
                    break
            elif x != y:
                bad.append((ra, rb))
                break
    assert not bad, bad[:5]
