"""Helpers that run DuckDB SQL over the same Parquet tables and compare results."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, dict)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rtol, atol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        sa, sb = str(a), str(b)
        if len(sa) == 10 or len(sb) == 10:
            return sa[:10] == sb[:10]
        return sa[:19] == sb[:19]
    return a == b


def frame_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def assert_same_rows(spark_df, duck_df: pd.DataFrame, keys: list[str] | None = None, rtol=1e-9, atol=1e-9):
    """Compare a Spark DataFrame with a DuckDB result as multisets of rows,
    matching columns by name; floats compare with a tolerance."""
    got = spark_df.toPandas() if not isinstance(spark_df, pd.DataFrame) else spark_df
    cols = list(got.columns)
    missing = [c for c in cols if c not in duck_df.columns]
    assert not missing, f"oracle lacks columns {missing}"
    a = frame_rows(got, cols)
    b = frame_rows(duck_df, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    key_idx = [cols.index(k) for k in keys] if keys else list(range(len(cols)))

    def sort_key(r):
        return tuple((x is None, str(x)) for x in (r[i] for i in key_idx))

    a.sort(key=sort_key)
    b.sort(key=sort_key)
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            assert _close(x, y, rtol, atol), f"column {c}: {x!r} != {y!r}\nspark row {ra}\noracle row {rb}"
