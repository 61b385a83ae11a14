"""Compare a Spark result with the rows of a DuckDB query as multisets.

Values are compared by type-aware equality: numbers within a small relative
tolerance (double sums may differ in their last bits between engines), NaN
equal to NaN, dates and timestamps by value.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import posixpath

import duckdb

TABLES = ["trip_data", "fare_data", "trip_data_next", "fare_data_next", "trip_csv", "fare_csv"]


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = posixpath.join(data_dir, f"{t}.parquet")
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return (3, "nan")
        return (2, f)
    if isinstance(v, dt.datetime):
        return (4, v.isoformat(sep=" "))
    if isinstance(v, dt.date):
        return (4, dt.datetime(v.year, v.month, v.day).isoformat(sep=" "))
    return (5, str(v))


def _sort_key(row):
    out = []
    for v in row:
        k = _norm(v)
        if k[0] == 2:
            k = (2, round(k[1], 6))
        out.append(k)
    return out


def _same(a, b) -> bool:
    na, nb = _norm(a), _norm(b)
    if na[0] == 2 and nb[0] == 2:
        return math.isclose(na[1], nb[1], rel_tol=1e-9, abs_tol=1e-6)
    return na == nb


def diff_rows(actual: list, expected: list, ordered: bool = False) -> str | None:
    """None if the two row lists agree, else a short description of the first difference."""
    if len(actual) != len(expected):
        return f"row count {len(actual)} != {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (ra, rb) in enumerate(zip(actual, expected)):
        if len(ra) != len(rb) or not all(_same(a, b) for a, b in zip(ra, rb)):
            return f"row {i}: {tuple(ra)} != {tuple(rb)}"
    return None
