"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(value):
    if isinstance(value, float):
        return ("f", value)
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_canon(v) for v in value))
    if isinstance(value, datetime.datetime):
        return ("t", value.replace(tzinfo=None))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("i", value)
    return ("o", value)


def _close(a, b) -> bool:
    if a[0] == "f" and b[0] in ("f", "i"):
        x, y = a[1], float(b[1])
        return x == y or (math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-15)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(p, q) for p, q in zip(a[1], b[1]))
    if a[0] == "i" and b[0] == "f":
        return _close(b, a)
    return a == b


def compare(spark_df, tables_dir: str, sql: str) -> str | None:
    """None when equal as multisets of rows, else a short description."""
    cols, expected = duckdb_rows(tables_dir, sql)
    actual_df = spark_df.select(*cols)
    actual = [tuple(r) for r in actual_df.collect()]
    left = sorted((tuple(_canon(v) for v in r) for r in actual), key=repr)
    right = sorted((tuple(_canon(v) for v in r) for r in expected), key=repr)
    if len(left) != len(right):
        missing = set(map(repr, right)) - set(map(repr, left))
        extra = set(map(repr, left)) - set(map(repr, right))
        return f"{len(left)} rows vs {len(right)} expected; missing {list(missing)[:3]} extra {list(extra)[:3]}"
    for a, b in zip(left, right):
        if not all(_close(x, y) for x, y in zip(a, b)):
            return f"row differs: {a} vs {b}"
    return None
