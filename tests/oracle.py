"""Compare a Spark result with the same table computed by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("readings", "variable_catalog", "feature_export", "prompts")


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=True) for r in rows], columns=df.columns)


def _norm(v):
    if isinstance(v, (list, np.ndarray)):
        return str([float(x) for x in v])
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(pd.Timestamp(a)) == str(pd.Timestamp(b))
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, key: list[str] | None = None,
                rel: float = 1e-9, abs_: float = 1e-9, ignore: tuple[str, ...] = (),
                by_name: bool = False) -> int:
    """Assert the Spark result equals DuckDB's, row for row after sorting.

    ``by_name`` compares columns by name whatever their order.  Returns the
    number of rows compared.
    """
    want = duckdb_frame(sql, data_dir)
    if by_name:
        assert sorted(want.columns) == sorted(spark_df.columns)
        spark_df = spark_df.select(*[f"`{c}`" for c in want.columns])
    got = spark_frame(spark_df)
    cols = [c for c in spark_df.columns if c not in ignore]
    assert list(want.columns) == list(spark_df.columns), (list(want.columns), spark_df.columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    sort_cols = key or cols
    gl = sorted(([_norm(v) for v in r] for r in got[sort_cols + [c for c in cols if c not in sort_cols]].itertuples(index=False)),
                key=lambda r: [(x is None, str(x) if not isinstance(x, (int, float)) else x) for x in r[:len(sort_cols)]])
    wl = sorted(([_norm(v) for v in r] for r in want[sort_cols + [c for c in cols if c not in sort_cols]].itertuples(index=False)),
                key=lambda r: [(x is None, str(x) if not isinstance(x, (int, float)) else x) for x in r[:len(sort_cols)]])
    names = sort_cols + [c for c in cols if c not in sort_cols]
    for g, w in zip(gl, wl):
        for name, a, b in zip(names, g, w):
            assert _close(a, b, rel, abs_), f"{name}: spark={a!r} duckdb={b!r} in row {g} vs {w}"
    return len(got)
