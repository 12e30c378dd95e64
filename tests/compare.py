"""Helpers to compare a Spark result with DuckDB's answer to reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL over every Parquet table of a folder, each registered as a view by name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, sql: str, tables_dir: str) -> None:
    """Spark rows equal DuckDB rows, as multisets, column names and order included."""
    cols, expected = duck_rows(sql, tables_dir)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalized(tuple(r) for r in spark_df.collect())
    exp = normalized(expected)
    if got != exp:
        missing = [r for r in exp if r not in set(got)][:5]
        extra = [r for r in got if r not in set(exp)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(exp)} expected; missing {missing}; extra {extra}")
