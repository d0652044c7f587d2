"""Compare a Spark result with the same statement run by DuckDB over the Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (pd.Timestamp,)):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if pd.isna(v) if not isinstance(v, (list, tuple, dict)) else False:
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        import datetime as _dt
        if isinstance(v, _dt.datetime):
            return v.replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(type(x).__name__ in ("int", "float")), x if isinstance(x, (int, float)) else str(x)) for x in row)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x) if not isinstance(x, (int, float)) else f"{x:+030.10f}") for x in r))


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    import datetime as _dt
    if isinstance(a, _dt.datetime) and isinstance(b, _dt.date) and not isinstance(b, _dt.datetime):
        return a.date() == b
    if isinstance(b, _dt.datetime) and isinstance(a, _dt.date) and not isinstance(a, _dt.datetime):
        return b.date() == a
    return a == b


def assert_same(spark_df, data_dir: str, sql: str, rel: float = 1e-6, abs_: float = 1e-9) -> None:
    """Same column names, same number of rows and the same rows in any order."""
    got = spark_df.toPandas()
    want = duckdb_result(data_dir, sql)
    assert list(got.columns) == list(want.columns) or sorted(got.columns) == sorted(want.columns), (
        f"columns differ: {list(got.columns)} vs {list(want.columns)}")
    cols = list(want.columns)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    g, w = rows_of(got, cols), rows_of(want, cols)
    for i, (rg, rw) in enumerate(zip(g, w)):
        for c, a, b in zip(cols, rg, rw):
            assert _close(a, b, rel, abs_), f"row {i} column {c}: spark {a!r} vs sql {b!r}\n{rg}\n{rw}"
