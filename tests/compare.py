"""Row comparison helpers shared by the tests: Spark rows against DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = (
    "contact_records", "response_pages", "product_records", "product_families", "field_catalog", "table_specs",
    "staff_lines", "object_pages", "object_fields",
)


def normalize(value):
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value.asDict(recursive=False).values())
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cursor = con.execute(sql)
    return [d[0] for d in cursor.description], cursor.fetchall()


def differences(df: DataFrame, folder: str, sql: str, limit: int = 5) -> list[str]:
    """Human-readable differences between the rows of ``df`` and of ``sql``; empty when equal."""
    names, expected_rows = duckdb_rows(folder, sql)
    problems = []
    if [n.lower() for n in df.columns] != [n.lower() for n in names]:
        problems.append(f"columns differ: {df.columns} != {names}")
    got = Counter(normalize(tuple(r)) for r in df.collect())
    expected = Counter(normalize(r) for r in expected_rows)
    missing, extra = expected - got, got - expected
    if missing or extra:
        problems.append(f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected")
        problems += [f"  missing {row}" for row in list(missing)[:limit]]
        problems += [f"  unexpected {row}" for row in list(extra)[:limit]]
    return problems
