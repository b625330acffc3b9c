"""Compare a Spark DataFrame with the result of a DuckDB query over the same parquet tables."""

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, bool):
        return int(v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _key(x):
    if isinstance(x, float):
        return (False, "num", float(f"{x:.4g}"))
    if isinstance(x, int):
        return (False, "num", float(x))
    return (x is None, str(type(x)), x if x is not None else 0)


def rows_of(frame: pd.DataFrame, cols, digits):
    frame = frame.astype(object).where(pd.notna(frame), None)
    out = [tuple(_norm(r[c], digits) for c in cols) for _, r in frame.iterrows()]
    return sorted(out, key=lambda t: tuple(_key(x) for x in t))


def _close(a, b):
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-6)
    return a == b


def assert_same(df, sql: str, data_dir: str, digits: int = 6):
    got = df.toPandas()
    want = duckdb_frame(sql, data_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    a, b = rows_of(got, cols, digits), rows_of(want, cols, digits)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y)), (x, y)
