"""Rows of a DataFrame in a form that compares without regard to order."""

from __future__ import annotations

import datetime as _dt
import math

def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__int__") and not isinstance(v, (bool, int, _dt.date)):
        try:
            return int(v)
        except (TypeError, ValueError):
            return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple(_key_part(x) for x in r))


def _key_part(x):
    return (x is None, str(x))


def rows_of(df) -> list[tuple]:
    """A DataFrame's rows as sorted, normalised tuples (NULLs sort last)."""
    return normalized([tuple(r) for r in df.collect()])
