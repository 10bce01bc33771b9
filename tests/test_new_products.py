"""Forecasts of products with little history: the neighbour index against all distances, and made-up
products whose right neighbours are known."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from shelfcast.operators.neighbours import nearest_items
from shelfcast.plans.outlook import forecast_new_products, profiled_products, thin_forecasts
from tests.conftest import data_dir

VECTORS = "sku string, vector array<double>"


def test_index_finds_the_nearest(spark):
    rng = np.random.default_rng(3)
    items, asked = rng.normal(size=(6000, 20)), rng.normal(size=(150, 20))
    items[:3000] = items[0]  # half of all items are alike and share a cell
    got = nearest_items(spark.createDataFrame([(f"q{i}", v.tolist()) for i, v in enumerate(asked)], VECTORS),
                        spark.createDataFrame([(f"i{i:04}", v.tolist()) for i, v in enumerate(items)],
                                              VECTORS), "sku").collect()
    assert len(got) == len(asked)
    hits = 0
    for row in got:
        far = np.linalg.norm(items - asked[int(row.sku[1:])], axis=1)
        assert len(row.near) == 10 and [n.distance for n in row.near] == sorted(n.distance for n in row.near)
        assert all(abs(far[int(n.item[1:])] - n.distance) < 1e-6 for n in row.near)
        hits += sum(n.distance <= np.sort(far)[9] + 1e-6 for n in row.near)
    assert hits >= 0.9 * 10 * len(asked)


def test_index_without_items_or_queries(spark):
    some, none = spark.createDataFrame([("a", [1.0, 2.0])], VECTORS), spark.createDataFrame([], VECTORS)
    assert nearest_items(some, none, "sku").collect() == []
    assert nearest_items(none, some, "sku").collect() == []


def test_thin_products_sell_like_their_kind(spark):
    start, rows = dt.date(2024, 1, 1), []
    for n in range(40):  # even products sell at weekends, odd ones on working days
        for d in range(364 if n < 36 else 21):
            day = start + dt.timedelta(d if n < 36 else 343 + d)
            if (day.weekday() >= 5) == (n % 2 == 0):
                rows.append((f"P{n:02}", day, 10, 1))
    daily = spark.createDataFrame(rows, "sku string, date date, units long, lines long")
    catalog = spark.createDataFrame([(f"P{n:02}", "c", 5.0) for n in range(41)],
                                    "sku string, category string, list_price double")
    products = profiled_products(daily, catalog, 60)
    got = thin_forecasts(products, start + dt.timedelta(363)).collect()
    assert {r.sku for r in got} == {"P36", "P37", "P38", "P39", "P40"} and len(got) == 150
    for r in got:
        if r.sku != "P40":  # P40 never sold
            assert {int(x[1:]) % 2 for x in r.like} == {int(r.sku[1:]) % 2}
            own_day = (r.date.weekday() >= 5) == (int(r.sku[1:]) % 2 == 0)
            assert r.daily_forecast > 6 if own_day else r.daily_forecast < 3
        assert r.daily_forecast > 0


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_every_thin_product_gets_thirty_days(spark, dataset):
    rows = forecast_new_products(spark, data_dir(dataset)).collect()
    assert rows and len({(r.sku, r.date) for r in rows}) == len(rows) == 30 * len({r.sku for r in rows})
    assert all(r.daily_forecast >= 0 and r.n_lines < 60 for r in rows)
