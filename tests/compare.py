"""Compare a Spark result with a DuckDB expected-result statement as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

from shelfmark.sources.tables import RAW_TABLES, table_path


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    return v


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, tables_dir: str, sql: str, places: int = 9):
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    s = Counter(_norm(r, places) for r in s_rows)
    d = Counter(_norm(r, places) for r in d_rows)
    if s != d:
        only_s = list((s - d).elements())[:5]
        only_d = list((d - s).elements())[:5]
        raise AssertionError(
            f"rows differ: spark={len(s_rows)} duckdb={len(d_rows)}\nonly spark: {only_s}\nonly duckdb: {only_d}"
        )
