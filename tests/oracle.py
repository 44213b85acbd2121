"""Compare a Spark job with its reference SQL evaluated by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from epiframe.plans.sql import reference_sql
from epiframe.sources import table_path

INPUTS = ["case_reports", "vaccination_reports", "country_ref"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(df, tables_dir: str, name: str, ordered: bool = False, allow_empty: bool = False):
    """The Spark result equals the SQL result as a multiset (or in order)."""
    con = duck(tables_dir)
    sql = reference_sql(name)
    expected = rows_of_sql(con, sql)
    cols = [d[0] for d in con.execute(sql).description]
    assert list(df.columns) == cols, (df.columns, cols)
    got = rows_of_spark(df)
    if not allow_empty:
        assert expected, f"{name}: reference result is empty"
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    assert len(got) == len(expected), (name, len(got), len(expected))
    for i, (g, e) in enumerate(zip(got, expected)):
        assert g == e, f"{name} row {i}: spark={g} sql={e}"
