"""Compare a Spark result with DuckDB SQL over the same Parquet tables, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import numpy as np


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, (float, np.floating)):
        return ("f", float(f"{float(v):.9g}"))
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_matches(df, con: duckdb.DuckDBPyConnection, sql: str, float_tol: float = 1e-9) -> None:
    """The Spark DataFrame equals the SQL result: same columns in order and the same multiset of rows."""
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    expected = _rows(rel.fetchall())
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    actual = _rows(df.collect())
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} expected"
    for a, e in zip(actual, expected):
        if a != e:
            for x, y in zip(a, e):
                if isinstance(x, tuple) and isinstance(y, tuple) and x[:1] == y[:1] == ("f",):
                    assert math.isclose(x[1], y[1], rel_tol=float_tol, abs_tol=float_tol), f"{a} != {e}"
                else:
                    assert x == y, f"row {a} != {e}"
