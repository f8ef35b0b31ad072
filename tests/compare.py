"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = (
    "observations",
    "stations",
    "inventory",
    "country_lines",
    "state_lines",
    "iso_codes",
    "map_features",
    "archive_files",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "__int__") and not isinstance(v, (bool, str)):
        return int(v)
    return v


def rows_of(records, digits: int = 9) -> Counter:
    return Counter(tuple(norm(x, digits) for x in r) for r in records)


def sql_rows(data_dir: str, sql: str):
    con = duck(data_dir)
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 9) -> None:
    cols, expected = sql_rows(data_dir, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = rows_of(spark_df.collect(), digits)
    want = rows_of(expected, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
