"""Row-multiset comparison of a Spark DataFrame with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ("raw_posts", "page_log", "archive_files", "post_locations", "post_topics", "model_scores", "tracked_companies")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return "nan"
        return round(float(v), digits)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(norm(x, digits) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, digits: int = 9) -> Counter:
    out = Counter()
    cols = list(pdf.columns)
    for rec in pdf.itertuples(index=False, name=None):
        out[tuple(norm(x, digits) for x in rec)] += 1
    return out, cols


def spark_rows(df, digits: int = 9):
    out = Counter()
    for r in df.collect():
        out[tuple(norm(x, digits) for x in r)] += 1
    return out, df.columns


def duck_rows(con, sql: str, digits: int = 9):
    table = con.execute(sql).to_arrow_table()
    out = Counter()
    for rec in table.to_pylist():
        out[tuple(norm(x, digits) for x in rec.values())] += 1
    return out, table.column_names


def assert_same(df, con, sql: str, digits: int = 9) -> None:
    got, gcols = spark_rows(df, digits)
    want, wcols = duck_rows(con, sql, digits)
    assert [c.lower() for c in gcols] == [c.lower() for c in wcols], (gcols, wcols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:2]}; extra e.g. {list(extra)[:2]}"
    )
