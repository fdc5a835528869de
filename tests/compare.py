"""Helpers that compare a Spark result with a DuckDB statement over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

from innkeep.schema import TABLES
from innkeep.sources.tables import table_path


class DuckResult:
    """Rows fetched from DuckDB as Python values (Decimal, date), with column names."""

    def __init__(self, columns, values):
        self.columns = columns
        self.values = values


def duck(base: str, sql: str) -> DuckResult:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = table_path(base, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return DuckResult(cols, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return format(v.quantize(decimal.Decimal("0.01")), "f")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(df) -> list[tuple]:
    """Rows of a Spark or pandas DataFrame as normalised tuples."""
    if isinstance(df, DuckResult):
        return [tuple(_norm(x) for x in r) for r in df.values]
    if isinstance(df, pd.DataFrame):
        out = []
        for rec in df.itertuples(index=False):
            out.append(tuple(_norm(None if (not isinstance(x, (str, bytes)) and pd.isna(x) is True) else x) for x in rec))
        return out
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(spark_df, duck_df, columns=None):
    left = sorted(rows(spark_df), key=repr)
    right = sorted(rows(duck_df), key=repr)
    if columns is not None:
        assert list(spark_df.columns) == list(columns)
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)} rows"
    diffs = [(a, b) for a, b in zip(left, right) if a != b]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
