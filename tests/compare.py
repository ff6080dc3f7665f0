"""Order-insensitive comparison of result rows with tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable

import pandas as pd


def _canon(v, digits: int = 6):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~null",)
        return round(v, digits) + 0.0
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).tz_localize(None).isoformat() if getattr(v, "tzinfo", None) else pd.Timestamp(v).isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _canon(v.tolist())
    if isinstance(v, bool):
        return v
    return v


def _sort_key(row):
    return tuple((0, repr(x)) if not isinstance(x, float) else (1, repr(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def canonical_rows(rows: Iterable, columns: list[str], digits: int = 6) -> list[tuple]:
    out = [tuple(_canon(r[c], digits) for c in columns) for r in rows]
    return sorted(out, key=_sort_key)


def spark_rows(df, columns: list[str]):
    return canonical_rows((r.asDict(recursive=True) for r in df.collect()), columns)


def duck_rows(relation, columns: list[str]):
    names = relation.columns
    records = [dict(zip(names, row)) for row in relation.fetchall()]
    return canonical_rows(records, columns)


def assert_same_rows(left: list[tuple], right: list[tuple]) -> None:
    assert len(left) == len(right), f"row counts differ: {len(left)} != {len(right)}"
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
