"""Small hand-written frames, and comparison of results with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from shopfunnel.schema import EVENT_SCHEMA, REPORT_TABLE_SCHEMAS


def events(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Event rows under the declared schema; fields not given are null."""
    names = EVENT_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], EVENT_SCHEMA)


def report(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = REPORT_TABLE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in rows], schema)


def stage_rows(session_counts: list[int], device: str = "desktop") -> list[dict]:
    """Events giving ``session_counts[i]`` distinct sessions at stage i+1 of one device."""
    stages = ["session_start", "view_item", "add_to_cart", "begin_checkout", "purchase"]
    out = []
    for stage, n in zip(stages, session_counts):
        for i in range(n):
            out.append({"event_name": stage, "session_id": f"{device}-{i}", "device_category": device, "timestamp_ms": 1_711_000_000_000 + i})
    if not out:
        out.append({"event_name": "page_view", "session_id": f"{device}-x", "device_category": device})
    return out


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    for f in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(folder: str, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in duck(folder).execute(sql).fetchall()), key=repr)


def assert_same(df, folder: str, sql: str) -> None:
    got, want = rows_of(df), sql_rows(folder, sql)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
