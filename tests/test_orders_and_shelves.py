"""Orders under a budget, demand behind empty shelves, slow sellers and as-of joins."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators.asof import in_force
from shelfcast.operators.budget import orders_in_budget
from shelfcast.operators.models import additive
from shelfcast.operators.shelf import poisson_rate, smoothed_sales
from shelfcast.plans.inventory import inventory_policy, order_plan_in_budget
from shelfcast.plans.shelves import unconstrained_demand
from tests.conftest import data_dir, duck_for

ORDERS = "sku string, annual double, k double, holding_cost double, unit_cost double"


def orders_table(spark, rows):
    return spark.createDataFrame(rows, ORDERS).withColumn(
        "eoq", F.sqrt(2 * F.col("annual") * F.col("k") / F.col("holding_cost")))


def test_budget_matches_exhaustive_search(spark):
    rows = [("a", 400.0, 100.0, 5.0, 2.0), ("b", 90.0, 40.0, 1.0, 30.0), ("c", 2000.0, 10.0, 8.0, 9.0)]
    got = {r.sku: r.order_units for r in orders_in_budget(orders_table(spark, rows), 900.0).collect()}
    assert sum(got[r[0]] * r[4] for r in rows) == pytest.approx(900, rel=1e-10)

    def yearly(q):
        return sum(a * k / x + h * x / 2 for (_, a, k, h, _), x in zip(rows, q))

    best = yearly(got.values())
    for a, b in itertools.product(np.linspace(1, 200, 300), np.linspace(0.5, 29, 300)):
        c = (900 - 2 * a - 30 * b) / 9
        assert c <= 0 or yearly((a, b, c)) >= best - 1e-9
    a, b = got["a"], got["b"]
    near = [yearly((a + x, b + y, (900 - 2 * (a + x) - 30 * (b + y)) / 9))
            for x, y in itertools.product((-0.1, 0, 0.1), repeat=2)]
    assert min(near) >= best - 1e-9


def test_budget_laws(spark):
    alike = orders_table(spark, [(str(i), 365.0, 100.0, 5.0, 3.0) for i in range(7)])
    assert all(r.order_units == pytest.approx(r.eoq / 2) for r in orders_in_budget(alike).collect())
    assert all(r.order_units == r.eoq for r in orders_in_budget(alike, 1e9).collect())
    tiny = orders_in_budget(alike, 1e-6).collect()
    assert sum(3 * r.order_units for r in tiny) == pytest.approx(1e-6)
    odd = orders_table(spark, [("x", 9.0, 1.0, 1.0, None), ("y", 9.0, 1.0, 1.0, 0.0)])
    assert [r.order_units for r in orders_in_budget(odd).collect()] == [None, None]
    assert orders_in_budget(odd.limit(0)).collect() == []
    with pytest.raises(ValueError):
        orders_in_budget(alike, 0)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_order_plan(spark, dataset):
    tables = data_dir(dataset)
    rows = order_plan_in_budget(spark, tables).collect()
    due = inventory_policy(spark, tables).where("status in ('critical', 'replenish')")
    assert sorted(r.sku for r in rows) == sorted(r.sku for r in due.collect())
    paid = [r for r in rows if r.order_units is not None]
    assert all((r.unit_cost or 0) > 0 for r in paid) and all(0 < r.order_units <= r.eoq for r in paid)
    half = sum(r.unit_cost * r.eoq for r in paid) / 2
    assert sum(r.order_cost for r in paid) == pytest.approx(half, rel=1e-9)


# ------------------------------------------------------------------ empty shelves

def log_likelihood(rate, exact, held):
    out = sum(s * math.log(rate) - rate - math.lgamma(s + 1) for s in exact)
    for s in held:
        below = sum(math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in range(int(s)))
        out += math.log(max(1 - below, 1e-300))
    return out


def test_rate_is_most_likely():
    assert poisson_rate(3, 9, []) == 3
    for exact, held in [([2, 0, 5], [4, 1]), ([0], [3]), ([1, 2, 1, 1], [9]), ([40, 60], [55, 20])]:
        rate = poisson_rate(len(exact), sum(exact), held)
        best = log_likelihood(rate, exact, held)
        assert all(log_likelihood(rate * x, exact, held) <= best for x in (0.999, 1.001, 0.5, 2))


def test_rate_recovers_censored_demand():
    draw = np.random.default_rng(1)
    demand, shelf = draw.poisson(6, 4000), draw.integers(0, 12, 4000)
    out = demand > shelf  # sold out: only the shelf's content was sold
    rate = poisson_rate(int((~out).sum()), float(demand[~out].sum()), shelf[out].astype(float) + 1)
    assert abs(rate - 6) < 0.15 < 6 - np.minimum(demand, shelf).mean()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_unconstrained_demand_day_by_day(spark, dataset):
    tables = data_dir(dataset)
    con = duck_for(tables)
    from shelfcast.plans.demand import STORE_SKU_DAILY_DEMAND_SQL
    sales, events = {}, {}
    for store, sku, date, units in con.execute(
            f"SELECT store_code, sku, date, units FROM ({STORE_SKU_DAILY_DEMAND_SQL})").fetchall():
        sales.setdefault((store, sku), {})[date] = max(units, 0)
    for store, sku, *event in con.execute(
            """SELECT store_code, sku, CAST(timezone('UTC', counted_at) AS DATE), counted_at, 0, count_id, on_hand <= 0
                FROM stock_counts WHERE on_hand IS NOT NULL UNION ALL
                SELECT store_code, sku, CAST(timezone('UTC', received_at) AS DATE), received_at, 1, receipt_id, false
                FROM receipts WHERE units > 0""").fetchall():
        events.setdefault((store, sku), []).append(event)
    last = max(max(s) for s in sales.values())
    rows = {(r.store_code, r.sku): r for r in unconstrained_demand(spark, tables).collect()}
    assert rows.keys() == sales.keys()
    for pair, sold in sales.items():
        known, empty, exact, held = sorted(events.get(pair, []), reverse=True), 0, [], []
        date, first = min(sold), min(sold)
        while date <= last:
            while known and known[-1][0] <= date:
                empty = known.pop()[-1]
            (held if empty else exact).append(sold.get(date, 0))
            date += dt.timedelta(days=1)
        row = rows[pair]
        assert (row.n_days, row.empty_days) == ((last - first).days + 1, len(held))
        assert row.observed == pytest.approx(sum(exact + held) / row.n_days)
        if not exact:
            assert row.daily_demand is None
            continue
        assert row.daily_demand == pytest.approx(poisson_rate(len(exact), sum(exact), [x for x in held if x]))
        assert row.daily_demand >= row.observed - 1e-9


# ------------------------------------------------------------------ slow sellers

def test_slow_seller_forecast_beats_additive_model(spark):
    """On made-up series that sell on one day in ten, at a rate that halves midway."""
    draw, start = np.random.default_rng(2), dt.date(2023, 1, 2)
    rows, later, errors = [], {}, []
    for i in range(40):
        chance = np.where(np.arange(400) < 200, 0.2, 0.1)
        sold = (draw.random(400) < chance) * draw.integers(1, 6, 400)
        later[i] = float((draw.random(2000) < 0.1).mean() * 3)
        days = np.arange(400.0)
        errors.append(abs(np.maximum(additive.fit_predict(days, sold, days[-1] + 1 + np.arange(30))[0], 0)
                          - later[i]).mean())
        rows += [(i, start + dt.timedelta(days=d), int(x)) for d, x in enumerate(sold) if x or d == 0]
    sales = spark.createDataFrame(rows, "i int, date date, units int")
    got = smoothed_sales(sales, ["i"], F.lit(start + dt.timedelta(days=399))).collect()
    assert np.mean([abs(r.daily_forecast - later[r.i]) for r in got]) < np.mean(errors)


# ------------------------------------------------------------------ as-of join

def test_record_in_force(spark):
    draw, start = random.Random(3), dt.datetime(2024, 1, 1)
    moments = [start + dt.timedelta(days=x) for x in range(0, 120, 5)]
    history = [(i, draw.choice("abc"), draw.choice(moments)) for i in range(40)] + [(99, "a", None)]
    events = [(i, draw.choice(["a", "b", "c", "d", None]), draw.choice(moments + [None]))
              for i in range(600)]
    got = in_force(spark.createDataFrame(events, "n int, key string, at timestamp"),
                   spark.createDataFrame(history, "id int, key string, since timestamp"),
                   "key", F.lit(max(moments)), tie="id").collect()
    assert len(got) == len(events)
    for r in got:
        known = [(s, i) for i, k, s in history if k == r.key and s and r.at and s <= r.at]
        assert (r.found.id if r.found else None) == (max(known)[1] if known else None)
