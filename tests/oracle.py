"""Compare a DataFrame with DuckDB SQL run over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_frame(df: pd.DataFrame) -> list[tuple]:
    cols = {}
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]")
            cols[c] = [None if pd.isna(v) else int(v.value // 1000) if hasattr(v, "value") else v
                       for v in s]
        else:
            cols[c] = [_norm_value(v) for v in s]
    return list(zip(*[cols[c] for c in df.columns])) if len(df.columns) else []


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, bool):
        return v
    if type(v) is dt.date:
        return (v - dt.date(1970, 1, 1)).days * 86_400_000_000
    if isinstance(v, int):
        return int(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), _norm_frame(df.toPandas())


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    frame = con.execute(sql).df()
    return list(frame.columns), _norm_frame(frame)


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(df, con, sql: str) -> None:
    cols_a, rows_a = rows_of_spark(df)
    cols_b, rows_b = rows_of_sql(con, sql)
    assert cols_a == cols_b, (cols_a, cols_b)
    rows_a.sort(key=_key)
    rows_b.sort(key=_key)
    assert len(rows_a) == len(rows_b), (len(rows_a), len(rows_b))
    for a, b in zip(rows_a, rows_b):
        assert a == b, (a, b)
