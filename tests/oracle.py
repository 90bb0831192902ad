"""Compare a Spark result with the same relation computed by DuckDB SQL."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

SQL_DIR = Path(__file__).resolve().parents[1] / "counterflow" / "plans" / "sql"
TABLES = ["district_counts", "district_archives", "progress_rows", "progress_history", "timeline_files", "events"]


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def run_duckdb(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(tables_dir) / f"{table}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for name in df.columns:
        s = df[name].reset_index(drop=True)
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_timedelta64_dtype(s):
            s = s.dt.total_seconds()
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "total_seconds"):
            s = s.map(lambda v: None if v is None else v.total_seconds()).astype("float64")
        elif s.dtype == object and len(s.dropna()) and type(s.dropna().iloc[0]).__name__ == "date":
            s = pd.to_datetime(s)
        elif s.dtype == object and len(s.dropna()) and isinstance(s.dropna().iloc[0], (list, np.ndarray)):
            s = s.map(lambda v: None if v is None else tuple(v))
        if pd.api.types.is_datetime64_any_dtype(s):
            s = pd.to_datetime(s).astype("datetime64[us]")
        if pd.api.types.is_integer_dtype(s) or pd.api.types.is_bool_dtype(s):
            s = s.astype("float64") if pd.api.types.is_integer_dtype(s) else s
        out[name] = s
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9,
                     atol: float = 1e-6) -> None:
    """Both frames hold the same multiset of rows; floats compared with tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a, e = _normalise(actual), _normalise(expected)
    if len(a) == 0:
        return
    order_keys = []
    for name in a.columns:
        if pd.api.types.is_float_dtype(a[name]) or pd.api.types.is_float_dtype(e[name]):
            a[f"_k_{name}"] = pd.to_numeric(a[name], errors="coerce").round(3)
            e[f"_k_{name}"] = pd.to_numeric(e[name], errors="coerce").round(3)
            order_keys.append(f"_k_{name}")
        else:
            a[f"_k_{name}"] = a[name].astype(str)
            e[f"_k_{name}"] = e[name].astype(str)
            order_keys.insert(0, f"_k_{name}")
    a = a.sort_values(order_keys, kind="mergesort", na_position="first").reset_index(drop=True)
    e = e.sort_values(order_keys, kind="mergesort", na_position="first").reset_index(drop=True)
    for name in actual.columns:
        x, y = a[name], e[name]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            x, y = pd.to_numeric(x, errors="coerce").to_numpy(float), pd.to_numeric(y, errors="coerce").to_numpy(float)
            same = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True)
        else:
            same = np.array([(u == v) or (pd.isna(u) and pd.isna(v)) if not isinstance(u, tuple) else u == v
                             for u, v in zip(x, y)])
        if not same.all():
            i = int(np.argmin(same))
            raise AssertionError(f"column {name} differs at sorted row {i}: {x[i]!r} != {y[i]!r}\n"
                                 f"actual row: {a.iloc[i][list(actual.columns)].to_dict()}\n"
                                 f"expected row: {e.iloc[i][list(actual.columns)].to_dict()}")


def check_against_sql(df, name: str, tables_dir: str) -> None:
    expected = run_duckdb(reference_sql(name), tables_dir)
    actual = df.toPandas()
    assert_same_rows(actual, expected)
