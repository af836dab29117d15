"""Row-multiset comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from claimwise.schema import FEED_NAMES, TABLE_NAMES


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with every table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES + FEED_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, Decimal):
        return ("n", float(value))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, (int, float)):
        return ("n", float(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", value)
    if value is None:
        return ("", "")
    return ("s", value)


def _sort_key(row):
    out = []
    for kind, value in row:
        if kind == "n":
            out.append((kind, round(value, 6)))
        else:
            out.append((kind, value))
    return tuple((k, str(v)) for k, v in out)


def _close(a, b) -> bool:
    (ka, va), (kb, vb) = a, b
    if ka != kb:
        return False
    if ka == "n":
        if math.isnan(va) or math.isnan(vb):
            return math.isnan(va) and math.isnan(vb)
        return math.isclose(va, vb, rel_tol=1e-9, abs_tol=1e-9)
    return va == vb


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False) -> None:
    left = [tuple(_norm(v) for v in row) for row in spark_rows]
    right = [tuple(_norm(v) for v in row) for row in duck_rows]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    if not ordered:
        left.sort(key=_sort_key)
        right.sort(key=_sort_key)
    for i, (l, r) in enumerate(zip(left, right)):
        if len(l) != len(r) or not all(_close(a, b) for a, b in zip(l, r)):
            raise AssertionError(f"row {i} differs:\n spark {l}\n sql   {r}")


def compare_with_sql(df, folder: str, sql: str) -> None:
    con = duckdb_over(folder)
    duck = con.execute(sql)
    names = [d[0] for d in duck.description]
    duck_rows = duck.fetchall()
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    assert_same_rows(df.collect(), duck_rows)
