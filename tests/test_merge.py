"""The latest-wins merge behind the current-stock table: merging the same counts again, in
another order or another batch split, gives the same table; a late load of an old count
never overwrites a newer one. The counts are made up for the test."""

from __future__ import annotations

import datetime as dt

from shelfcast.operators.inventory import current_stock_table
from shelfcast.operators.merge import merge_latest

KEYS = ["store_code", "sku"]
ORDER = ["counted_at", "count_id"]
SCHEMA = "store_code string, sku string, on_hand int, counted_at timestamp, count_id long"


def _counts(spark):
    t = dt.datetime(2024, 3, 1, 12)
    rows = [("S1", "A", 5, t, 1), ("S1", "A", 7, t + dt.timedelta(days=1), 2),
            ("S1", "A", 9, t + dt.timedelta(days=1), 3),      # same time, higher id wins
            ("S1", "A", 1, t - dt.timedelta(days=3), 4),      # late load of an old count
            ("S2", "A", -2, t, 5), ("S1", "B", 0, t, 6)]
    return spark.createDataFrame(rows, SCHEMA)


def test_merge_is_idempotent_and_order_free(spark):
    counts = _counts(spark)
    empty = spark.createDataFrame([], SCHEMA)
    once = merge_latest(empty, counts, KEYS, ORDER)
    twice = merge_latest(once, counts, KEYS, ORDER)
    first, second = counts.where("count_id % 2 = 0"), counts.where("count_id % 2 = 1")
    split = merge_latest(merge_latest(empty, second, KEYS, ORDER), first, KEYS, ORDER)
    want = {("S1", "A"): 9, ("S2", "A"): -2, ("S1", "B"): 0}
    for table in (once, twice, split, current_stock_table(counts)):
        got = {(r["store_code"], r["sku"]): r["on_hand"] for r in table.collect()}
        assert got == want
