"""Comparing Spark results with expected rows."""

from __future__ import annotations

import math


def normalise(value):
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(normalise(v) for v in r) for r in df.collect()]


def _key(row):
    return tuple((v is None, type(v).__name__, v if not isinstance(v, tuple) else str(v)) for v in row)


def same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False, rel: float = 0.0) -> bool:
    a = actual if ordered else sorted(actual, key=_key)
    e = expected if ordered else sorted(expected, key=_key)
    if len(a) != len(e):
        return False
    for x, y in zip(a, e):
        if len(x) != len(y):
            return False
        for p, q in zip(x, y):
            if isinstance(p, float) and isinstance(q, float):
                if not (p == q or abs(p - q) <= rel * max(1.0, abs(p), abs(q))):
                    return False
            elif p != q:
                return False
    return True
