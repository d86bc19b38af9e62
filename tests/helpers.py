"""Comparison helpers for the tests."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timezone

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.10g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, date):
        return datetime(v.year, v.month, v.day)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def bag(rows, columns):
    """A multiset of normalised tuples over the given columns."""
    if isinstance(rows, pd.DataFrame):
        it = rows[columns].itertuples(index=False, name=None)
    else:
        it = ([r[c] for c in columns] for r in rows)
    return Counter(tuple(_norm(v) for v in t) for t in it)


def assert_same_bag(actual, expected, columns):
    a, e = bag(actual, columns), bag(expected, columns)
    missing = e - a
    extra = a - e
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
