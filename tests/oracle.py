"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLE_NAMES = ["features", "change_feed", "feature_history", "raw_responses", "feature_catalog", "refresh_runs"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def canon(value):
    """A hashable, comparable form of one value."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dict):
        return tuple((k, canon(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, canon(v)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if hasattr(value, "item"):
        return canon(value.item())
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(canon(v) for v in row) for row in df.collect()]


def rows_of_sql(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(root)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(canon(v) for v in row) for row in cur.fetchall()]


def assert_same(df, root: str, sql: str, check_columns: bool = True) -> int:
    """Assert equal row multisets (order ignored); return the row count."""
    cols, expected = rows_of_sql(root, sql)
    if check_columns:
        assert df.columns == cols, (df.columns, cols)
    got = rows_of_spark(df)
    ce, cg = Counter(expected), Counter(got)
    if ce != cg:
        missing = list((ce - cg).elements())[:5]
        extra = list((cg - ce).elements())[:5]
        raise AssertionError(f"rows differ: {len(expected)} expected, {len(got)} got;\n"
                             f" missing {missing}\n extra {extra}")
    return len(got)
