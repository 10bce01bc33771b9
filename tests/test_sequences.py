"""The blocked (skew-safe) plan for row-offset features equals the plain per-series window,
including blocks smaller than the largest offset, ties in time, and a hot series."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shelfcast.operators.sequences import sequence_features


def _rows():
    rnd = random.Random(7)
    start = dt.datetime(2024, 1, 1)
    rows, line = [], 0
    for sku, n in (("HOT", 900), ("B", 40), ("C", 3), ("D", 1), ("E", 29)):
        for _ in range(n):
            line += 1
            ts = start + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 5))
            rows.append((line, sku, ts, rnd.randint(-2, 9)))
    # several lines at exactly the same time: the line id breaks the tie
    rows += [(line + i, "HOT", start, 4) for i in range(1, 6)]
    return rows


@pytest.mark.parametrize("block_rows", [3, 17, 250])
@pytest.mark.parametrize("fill", [False, True])
def test_blocked_equals_series_window(spark, block_rows, fill):
    df = spark.createDataFrame(_rows(), "line_id long, sku string, sold_at timestamp, units int")
    order = ["sold_at", "line_id"]
    plain = sequence_features(df, ["sku"], order, "units", fill=fill)
    blocked = sequence_features(df, ["sku"], order, "units", fill=fill, block_rows=block_rows)
    cols = plain.columns
    assert sorted(blocked.columns) == sorted(cols)
    assert plain.exceptAll(blocked.select(*cols)).count() == 0
    assert blocked.select(*cols).exceptAll(plain).count() == 0


def test_warm_up_fill_worked_case(spark):
    df = spark.createDataFrame([(1, "A", dt.datetime(2024, 1, 1), 1), (2, "A", dt.datetime(2024, 1, 2), 2),
                                (3, "A", dt.datetime(2024, 1, 3), 3)],
                               "line_id long, sku string, sold_at timestamp, units int")
    raw = sequence_features(df, ["sku"], ["sold_at", "line_id"], "units", fill=False).orderBy("line_id")
    assert [r["lag_1"] for r in raw.collect()] == [None, 1, 2]
    assert [r["rolling_mean_7"] for r in raw.collect()] == [None, 1.0, 1.5]
    for block_rows in (None, 1):
        out = sequence_features(df, ["sku"], ["sold_at", "line_id"], "units",
                                block_rows=block_rows).orderBy("line_id").collect()
        assert [r["lag_1"] for r in out] == [1, 1, 2]
        assert [r["lag_7"] for r in out] == [None, None, None]
