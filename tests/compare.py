"""Row-set comparison of Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).fetchdf()
    con.close()
    return out


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp)):
        return pd.Timestamp(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(pdf: pd.DataFrame, cols) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf[list(cols)].itertuples(index=False)]


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def _sort_key(row):
    return tuple((v is None, str(v) if not isinstance(v, (int, float)) else "",
                  round(v, 6) if isinstance(v, (int, float)) else 0)
                 for v in row)


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-9, ordered_by=None) -> None:
    """Same columns and the same multiset of rows, floats within ``rel``."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)
    a = sorted(_rows(got, cols), key=_sort_key)
    b = sorted(_rows(expected, cols), key=_sort_key)
    for x, y in zip(a, b):
        assert _close(x, y, rel), (x, y)
    if ordered_by is not None:
        vals = [_norm(v) for v in got[ordered_by]]
        exp = [_norm(v) for v in expected[ordered_by]]
        assert [v is None for v in vals] == [v is None for v in exp]
        assert all(_close(x, y, rel) for x, y in zip(vals, exp))
