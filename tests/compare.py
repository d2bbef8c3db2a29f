"""Comparing Spark results with reference rows as multisets of normalised values."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return int(value.timestamp() * 1_000_000)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(value.asDict())
    return value


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def spark_rows(df) -> list[tuple]:
    return normalise(df.collect())


def diff(actual: list[tuple], expected: list[tuple], limit: int = 5) -> str:
    a, e = Counter(actual), Counter(expected)
    extra = list((a - e).elements())[:limit]
    missing = list((e - a).elements())[:limit]
    return f"{len(actual)} rows vs {len(expected)} expected; extra {extra}; missing {missing}"


def same_rows(actual: list[tuple], expected: list[tuple]) -> bool:
    return Counter(actual) == Counter(expected)
