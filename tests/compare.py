"""Row-set comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ["police_location", "police_factors", "police_entity", "crash_claims", "poll_sites",
          "weather_messages", "traffic_messages", "weather_replies", "flow_replies"]


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{round(v, 6):.6f}"))
        else:
            key.append((1, str(v)))
    return key


def _close(a, b, tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, ordered: bool = False, skip: tuple = ()) -> None:
    expected = duck(sql, data_dir)
    actual = spark_df.toPandas()
    cols = [c for c in actual.columns if c not in skip]
    assert list(expected.columns) == list(actual.columns), (list(expected.columns), list(actual.columns))
    exp_rows = rows_of(expected[cols])
    act_rows = rows_of(actual[cols])
    assert len(exp_rows) == len(act_rows), f"row count {len(act_rows)} != expected {len(exp_rows)}"
    if not ordered:
        exp_rows.sort(key=_sort_key)
        act_rows.sort(key=_sort_key)
    for i, (e, a) in enumerate(zip(exp_rows, act_rows)):
        ok = len(e) == len(a) and all(_close(x, y) for x, y in zip(e, a))
        assert ok, f"row {i} differs:\n spark  {a}\n duckdb {e}"
