"""Order-insensitive comparison of result rows, NaN and float rounding handled."""

from __future__ import annotations

import math


def normalise(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> list:
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=repr)
