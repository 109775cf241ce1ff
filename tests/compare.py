"""Comparing a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import numpy as np
import pandas as pd


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.floating, float)):
        return round(float(value), digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, np.datetime64):
        value = pd.Timestamp(value).to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v, digits) for v in value)
    return value


def rows_of_spark(df, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.collect())


def rows_of_duck(con, sql: str, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in con.sql(sql).fetchall())


def assert_same_rows(df, con, sql: str, digits: int = 6) -> None:
    duck_cols = [c.lower() for c in con.sql(sql).columns]
    assert [c.lower() for c in df.columns] == duck_cols, (df.columns, duck_cols)
    got, want = rows_of_spark(df, digits), rows_of_duck(con, sql, digits)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )


def _by_tie_group(rows: Counter, key_idx: list[int]) -> dict:
    groups: dict = {}
    for row, n in rows.items():
        groups.setdefault(tuple(row[i] for i in key_idx), []).extend([row] * n)
    return {
        k: tuple(tuple(sorted(col, key=repr)) for col in zip(*members)) for k, members in groups.items()
    }


def assert_same_up_to_ties(df, con, sql: str, tie_key: list[str], digits: int = 6) -> None:
    """Like assert_same_rows, but rows sharing ``tie_key`` are compared column by column
    as multisets, for results where the pairing of values among tied rows is arbitrary."""
    cols = [c.lower() for c in df.columns]
    assert cols == [c.lower() for c in con.sql(sql).columns]
    idx = [cols.index(k) for k in tie_key]
    got = _by_tie_group(rows_of_spark(df, digits), idx)
    want = _by_tie_group(rows_of_duck(con, sql, digits), idx)
    bad = [k for k in set(got) | set(want) if got.get(k) != want.get(k)]
    assert not bad, f"{len(bad)} tie groups differ, e.g. {[(k, got.get(k), want.get(k)) for k in bad[:2]]}"
