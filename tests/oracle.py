"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame

TABLES = ("food_products", "export_lines", "column_types", "delivery_lines")


def duck(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.sql(sql).fetchall()


def norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    return value


def rows(data) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in data]


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (0, "") if v is None else (1, f"{v:.6g}") if isinstance(v, float) else (2, repr(v)) for v in row
    )


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(df: DataFrame, tables_dir: str, sql: str) -> list[tuple]:
    """The Spark rows equal the SQL rows as multisets (floats to 1e-9 relative).

    Returns the Spark rows in their original order.
    """
    got = rows(df.collect())
    want = rows(duck(tables_dir, sql))
    assert len(got) == len(want), f"{len(got)} rows, SQL gives {len(want)}"
    g, w = collections.Counter(got), collections.Counter(want)
    if g == w:
        return got
    for a, b in zip(sorted(got, key=_sort_key), sorted(want, key=_sort_key)):
        assert len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)), f"row {a} != SQL row {b}"
    return got


def assert_sorted_desc(values: list) -> None:
    """Non-increasing, nulls last."""
    seen_null = False
    prev = None
    for v in values:
        if v is None:
            seen_null = True
            continue
        assert not seen_null, "a value follows a null"
        assert prev is None or v <= prev, f"{v} after {prev}"
        prev = v
