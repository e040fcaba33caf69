"""Comparing a Spark result with a DuckDB result, row for row."""

from __future__ import annotations

import decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = ("purchases", "products", "purchase_drops", "revenue_requests")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in df.columns:
        s = df[c]
        if s.dtype == object and s.map(lambda v: isinstance(v, decimal.Decimal)).any():
            s = s.map(lambda v: None if v is None else float(v)).astype("float64")
        elif pd.api.types.is_datetime64_any_dtype(s):
            s = s.dt.tz_localize(None) if getattr(s.dt, "tz", None) is not None else s
            s = s.astype("datetime64[us]").astype(str).where(s.notna(), None)
        elif s.dtype == object:
            s = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v))
                      else str(v))
        elif pd.api.types.is_bool_dtype(s):
            s = s.astype(object)
        out[c] = s
    return out


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-6,
                     atol: float = 1e-6) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g, w = _norm(got), _norm(want)
    numeric = [c for c in g.columns if pd.api.types.is_numeric_dtype(g[c])
               and not pd.api.types.is_bool_dtype(g[c])]
    keys = [c for c in g.columns if c not in numeric] + numeric
    g = g.assign(**{c: g[c].astype("float64") for c in numeric})
    w = w.assign(**{c: pd.to_numeric(w[c], errors="coerce").astype("float64") for c in numeric})
    g = g.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    w = w.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in g.columns:
        if c in numeric:
            a, b = g[c].to_numpy(), w[c].to_numpy()
            same_nan = np.isnan(a) == np.isnan(b)
            assert same_nan.all(), f"{c}: nulls differ"
            ok = np.isclose(a, b, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"{c}: {a[~ok][:5]} vs {b[~ok][:5]}"
        else:
            a = g[c].where(g[c].notna(), None).tolist()
            b = w[c].where(w[c].notna(), None).tolist()
            bad = [(x, y) for x, y in zip(a, b) if x != y]
            assert not bad, f"{c}: {bad[:5]}"
