"""Comparison helpers: Spark results against DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["account_txns", "txn_csv_lines", "model_scores", "explain_requests", "plan_catalog"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v  # sessions run in UTC
        return v.date() if v.hour == 0 and v.minute == 0 and v.second == 0 else v.to_pydatetime()
    return v


def _same(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def frames_equal(got: pd.DataFrame, want: pd.DataFrame, key: list[str], columns: list[str] | None = None) -> list[str]:
    """Differences between two result frames matched on ``key`` (empty list when equal)."""
    columns = columns or list(want.columns)
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    g, w = (frame.set_index(pd.MultiIndex.from_arrays([frame[k].map(_norm) for k in key])) for frame in (got, want))
    if g.index.duplicated().any():
        problems.append("duplicate keys in result")
        return problems
    missing = w.index.difference(g.index)
    extra = g.index.difference(w.index)
    if len(missing):
        problems.append(f"{len(missing)} keys missing, e.g. {list(missing[:3])}")
    if len(extra):
        problems.append(f"{len(extra)} unexpected keys, e.g. {list(extra[:3])}")
    common = w.index.intersection(g.index)
    for c in columns:
        bad = [k for k in common if not _same(g.at[k, c], w.at[k, c])]
        if bad:
            k = bad[0]
            problems.append(f"{c}: {len(bad)} rows differ, e.g. key {k}: {g.at[k, c]!r} vs {w.at[k, c]!r}")
    return problems


def assert_matches_sql(df, data_dir: str, sql: str, key: list[str]) -> None:
    got = df.toPandas()
    want = duck(data_dir).execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    problems = frames_equal(got, want, key)
    assert not problems, "\n".join(problems)
