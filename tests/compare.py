"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("air_readings", "sensor_series", "access_lines", "book_sales", "visit_lines", "audit_series")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def diff(df, con, sql: str, digits: int = 6, show: int = 5) -> str | None:
    """None when equal as multisets of rows, else a short description."""
    a = spark_rows(df, digits)
    b = duck_rows(con, sql, digits)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:show]
    only_b = [r for r in b if r not in sa][:show]
    return f"spark {len(a)} rows, duckdb {len(b)} rows\nonly spark: {only_a}\nonly duckdb: {only_b}"
