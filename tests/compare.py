"""Row comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timezone

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("daily_weather", "cities", "countries"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con


def _norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, digits) + 0.0
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, int):
        return v
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(_norm(v) for v in row) for row in df.select(*cols).collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    out = []
    for row in con.execute(sql).fetchall():
        out.append(tuple(_norm(v) for v in row))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], tol: float = 1e-6) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if Counter(actual) == Counter(expected):
        return
    a_sorted, e_sorted = sorted(actual, key=_key), sorted(expected, key=_key)
    for a, e in zip(a_sorted, e_sorted):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=tol, abs_tol=tol), f"{a} != {e}"
            else:
                assert x == y, f"{a} != {e}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str, tol: float = 1e-6) -> None:
    con = duck(data_dir)
    assert_same_rows(spark_rows(df), duck_rows(con, sql), tol)
