"""Order-insensitive comparison of result frames from Spark, DuckDB and pandas."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd


def _cell(x):
    if x is None or x is pd.NaT:
        return None
    if isinstance(x, float) and math.isnan(x):
        return "NaN"
    if isinstance(x, pd.Timestamp):
        if x is pd.NaT:
            return None
        if x.tzinfo is not None:
            x = x.tz_convert("UTC").tz_localize(None)
        return x.to_pydatetime().replace(tzinfo=None)
    if isinstance(x, dt.datetime):
        if x.tzinfo is not None:
            x = x.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return x
    if isinstance(x, dt.date):
        return x.isoformat()
    if isinstance(x, (bytes, bytearray, memoryview)):
        return bytes(x)
    if hasattr(x, "item"):
        return _cell(x.item())
    if x is pd.NaT:
        return None
    return x


def rows(df: pd.DataFrame, columns: list[str] | None = None) -> list[tuple]:
    cols = columns or list(df.columns)
    out = []
    for rec in df[cols].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_cell(v) if not (isinstance(v, float) and math.isnan(v)) else "NaN" for v in rec))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else (str(type(v)), v if not isinstance(v, float) else round(v, 9))) for v in row)


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=1e-12)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    return a == b


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, columns=None):
    cols = columns or list(actual.columns)
    assert sorted(cols) == sorted(expected.columns) or set(cols) <= set(expected.columns), (cols, list(expected.columns))
    a = sorted(rows(actual, cols), key=_key)
    e = sorted(rows(expected, cols), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert all(_close(x, y, rel) for x, y in zip(ra, re_)), f"{ra} != {re_}"


def duck(data_dir: str, tables=("predictions", "cities", "label_cues", "reading_messages", "analyze_requests")):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con
