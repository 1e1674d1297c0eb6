"""Compare a Spark DataFrame with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in ``folder``, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (pd.Timestamp, dt.datetime, dt.date)):
        ts = pd.Timestamp(v)
        return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(None if x is pd.NaT else _norm(x) for x in rec) for rec in df.itertuples(index=False)]


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) if isinstance(x, str) else (2, round(float(x), 6))
                 if isinstance(x, (int, float)) else (3, str(x)) for x in row)


def assert_same_rows(spark_df, sql: str, folder: str, rel: float = 1e-9, abs_: float = 1e-9) -> int:
    """Multiset equality of rows, matching columns by name, floats within a tolerance.

    pandas turns NULL integers into NaN on one side and NA on the other, so NULL and NaN compare
    equal here; tests that care about the difference check it directly.
    """
    got = spark_df.toPandas()
    con = duckdb_over(folder)
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns) or sorted(got.columns) == sorted(want.columns), (
        f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    )
    want = want[list(got.columns)]
    g = sorted(_rows(got), key=_key)
    w = sorted(_rows(want), key=_key)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs duckdb {len(w)}"
    for a, b in zip(g, w):
        for x, y, col in zip(a, b, got.columns):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None or isinstance(x, str) or isinstance(y, str):
                    assert x == y, f"{col}: {a} vs {b}"
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), f"{col}: {a} vs {b}"
            else:
                assert x == y, f"{col}: {a} vs {b}"
    return len(g)
