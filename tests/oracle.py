"""Compare a Spark result with DuckDB running SQL that states its expected result over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{folder}/{name}'")
    return con


def normal(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return float(round(value, 4))
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    return value


def _order(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normal(v) for v in r) for r in df.collect()), key=_order)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(normal(v) for v in r) for r in con.execute(sql).fetchall()), key=_order)


def assert_same(df, con, sql: str) -> None:
    got, want = rows_of(df), sql_rows(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        extra = [r for r in got if r not in set(want)][:5]
        missing = [r for r in want if r not in set(got)][:5]
        raise AssertionError(f"only in Spark: {extra}; only in DuckDB: {missing}")
