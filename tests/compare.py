"""Helpers to compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = ("can_frames", "sensor_readings", "decoded_pull", "wide_rows", "summary_changes", "can_signals",
          "events")


def data_dir(name: str) -> str:
    """A test data folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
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
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "as_tuple"):  # Decimal
        return float(f"{float(v):.{digits}g}")
    return v


def rows_of_spark(df, digits: int = 12):
    return [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str, digits: int = 12):
    return [tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False, digits: int = 12) -> None:
    got = rows_of_spark(spark_df, digits)
    want = rows_of_duck(con, sql, digits)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
