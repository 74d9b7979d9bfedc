"""Test helpers: small typed tables, message builders and multiset comparison."""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from datetime import datetime, timedelta, timezone

import duckdb

from fleetpulse.schemas import MESSAGE_SCHEMA

EPOCH_2024 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(second: float) -> datetime:
    """The instant ``second`` seconds after 2024-01-01 00:00:00 UTC."""
    return EPOCH_2024 + timedelta(seconds=second)


def iso(second: float) -> str:
    t = at(second)
    return t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z"


def messages(spark, values, keys=None):
    """A topic-message table from JSON texts (str), dicts, or None, in partition 0."""
    rows = []
    for i, v in enumerate(values):
        text = json.dumps(v, separators=(",", ":")) if isinstance(v, dict) else v
        key = keys[i] if keys else None
        rows.append(
            (
                key.encode() if key is not None else None,
                text.encode() if text is not None else None,
                "test-topic",
                0,
                i,
                at(i),
            )
        )
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def duck_connection(folder: str, tables) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def duck_rows(con, sql):
    return Counter(tuple(norm(v) for v in r) for r in con.sql(sql).fetchall())
