"""Comparison of Spark results with pandas frames, keyed and with float tolerance."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

from tickcast.sources.tables import table_path


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()


def duck(sql: str, tables_dir: str, tables: list[str]) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(tables_dir, t)}')")
    return con.execute(sql).df()


def _norm(s: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(s):
        if getattr(s.dt, "tz", None) is not None:
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        return s.astype("datetime64[us]")
    return s


def assert_same(got: pd.DataFrame, want: pd.DataFrame, key: list[str], rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Same rows by key; floats within tolerance, NULL equal to NULL."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    got = got.apply(_norm).sort_values(key, na_position="first").reset_index(drop=True)
    want = want.apply(_norm).sort_values(key, na_position="first").reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], want[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            x = pd.to_numeric(a, errors="coerce").to_numpy(dtype=float)
            y = pd.to_numeric(b, errors="coerce").to_numpy(dtype=float)
            same = np.isclose(x, y, rtol=rtol, atol=atol) | (np.isnan(x) & np.isnan(y))
            assert same.all(), f"{c}: {x[~same][:5]} != {y[~same][:5]}"
        else:
            aa = a.astype(object).where(a.notna(), None).tolist()
            bb = b.astype(object).where(b.notna(), None).tolist()
            bad = [(i, p, q) for i, (p, q) in enumerate(zip(aa, bb)) if p != q]
            assert not bad, f"{c}: {bad[:5]}"
