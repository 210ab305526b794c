"""Row-set comparison of a Spark DataFrame with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["meters", "meter_readings", "electric_targets", "water_targets", "target_requests",
          "water_target_requests", "target_deletes", "device_notifications"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = df.select(*cols).collect()
    return df.columns, [tuple(_norm(v) for v in r) for r in rows]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((2, int(v)))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, int):
            out.append((1, v))
        else:
            out.append((3, str(v)))
    return out


def _same(a, b, rel=1e-7, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(df: DataFrame, con, sql: str, columns: list[str] | None = None) -> int:
    """Assert the DataFrame and the SQL return the same multiset of rows."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duck_rows(con, sql)
    assert s_names == d_names, f"columns differ: {s_names} vs {d_names}"
    if columns:
        assert s_names == columns
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}"
    s_sorted = sorted(s_rows, key=_key)
    d_sorted = sorted(d_rows, key=_key)
    for i, (a, b) in enumerate(zip(s_sorted, d_sorted)):
        if not all(_same(x, y) for x, y in zip(a, b)):
            raise AssertionError(f"row {i} differs:\n spark {a}\n sql   {b}")
    return len(s_rows)
