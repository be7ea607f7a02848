"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ["ebook_files", "ebook_lines", "similarity_requests", "stop_words"]


def normalize(value, digits: int = 9):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(normalize(v, digits) for v in value)
    return value


def rows_of(records, digits: int = 9) -> list[tuple]:
    out = [tuple(normalize(v, digits) for v in r) for r in records]
    return sorted(out, key=repr)


def duckdb_rows(sql: str, folder: str, digits: int = 9) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rows_of(rel.fetchall(), digits)
