"""Comparing Spark results with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math

from tabflow.sources.tables import RAW_TABLES


def duck(root: str):
    """A DuckDB connection with every raw table of ``root`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(df, con, sql: str, digits: int = 6):
    got = rows_of_spark(df, digits)
    want = rows_of_duck(con, sql, digits)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
