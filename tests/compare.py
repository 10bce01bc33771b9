"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _order(row):
    """Exact values first, so that rows with a key meet whatever their floats round to."""
    exact = [(x is None, str(x)) for x in row if not isinstance(x, float)]
    return exact, [round(x, 4) for x in row if isinstance(x, float)]


def _same(a, b, digits: int) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, digits) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(
            a, b, rel_tol=1e-12, abs_tol=10.0 ** -digits)
    return a == b


def assert_same_rows(spark_rows, duck_rows, digits: int = 6):
    a, b = (sorted((_norm(tuple(r)) for r in rows), key=_order) for rows in (spark_rows, duck_rows))
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    wrong = [(x, y) for x, y in zip(a, b) if not _same(x, y, digits)]
    assert not wrong, f"{len(wrong)} rows differ; spark and reference: {wrong[:3]}"
