"""Comparison of Spark results with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

TABLES = ("catalog_items", "basket_lines", "archive_lines", "cart_events", "product_views", "search_log")


def duck(folder: str):
    """A DuckDB connection with one view per input table of ``folder``."""
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, places):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, places)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v, places) for v in value)
    return value


def rows_of(df, columns=None, places=6):
    cols = columns or df.columns
    return sorted((tuple(_norm(r[c], places) for c in cols) for r in df.select(*cols).collect()), key=repr)


def duck_rows(folder: str, sql: str, columns, places=6):
    con = duck(folder)
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    out = sorted((tuple(_norm(row[i], places) for i in idx) for row in rel.fetchall()), key=repr)
    con.close()
    return out


def assert_same(df, folder, sql, columns=None, places=6, allow_empty=False):
    """The Spark result equals the reference SQL result as a multiset of rows (floats to ``places``)."""
    cols = columns or df.columns
    got = rows_of(df, cols, places)
    want = duck_rows(folder, sql, cols, places)
    if not allow_empty:
        assert want, "reference result is empty"
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
