"""Planning jobs whose results follow from worked cases or laws rather than one SQL statement."""

from __future__ import annotations

import datetime as dt
import glob
import os

import numpy as np
import pytest

from shelfcast.plans import insights, inventory, models, planning, stock_moves, upload
from shelfcast.plans.demand import eligible_series
from tests.conftest import data_dir


def test_transfers_fill_the_largest_need_first(spark):
    balances = spark.createDataFrame(
        [("x", "A", 5, 0), ("x", "B", 3, 0), ("x", "C", 0, 6), ("x", "D", 0, 1),
         ("y", "A", 4, 0), ("y", "B", 0, 4), ("z", "A", 4, 0)],
        "sku string, store_code string, need bigint, spare bigint")
    got = {tuple(r) for r in stock_moves.match_transfers(balances).collect()}
    assert got == {("x", "C", "A", 5), ("x", "C", "B", 1), ("x", "D", "B", 1), ("y", "B", "A", 4)}


def test_replay_of_a_short_history():
    assert stock_moves.replay(np.array([4] * 5), lead=2, reorder=5, lot=4) == (3, 1, 4, 1.2)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_replay_covers_every_product(spark, dataset):
    tables = data_dir(dataset)
    got = stock_moves.replay_reorder_policy(spark, tables).collect()
    assert len(got) == inventory.inventory_policy(spark, tables).count()
    assert all(0 <= r.lost_units <= r.demand_units and 0 <= r.fill_rate <= 1 for r in got)


def test_a_slice_of_everything_equals_the_whole(spark):
    tables = data_dir("odd")
    plan = planning.plan_sales_slice(spark, tables, None, None, None, None)
    for whole, columns in ((insights.sales_kpis, ["sku", "total_units", "n_days"]),
                           (inventory.inventory_policy, ["sku", "lead_time_days", "status"])):
        want = whole(spark, tables).select(columns)
        assert sorted(map(str, plan.select(columns).collect())) == sorted(map(str, want.collect()))


def test_an_empty_slice_has_no_rows(spark):
    day = dt.date(1990, 1, 1)
    assert planning.plan_sales_slice(spark, data_dir("odd"), day, day).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_uploaded_plan_adds_up(spark, scratch, dataset):
    tables = data_dir(dataset)
    plan = planning.plan_uploaded_sales(spark, tables, out_dir=scratch + "/plan").collect()
    sold = upload.clean_sales_upload(spark, tables).selectExpr("sum(units_sold)").first()[0]
    assert sum(r.total_units for r in plan) == pytest.approx(sold)
    assert {"cleaning_report", "anomalies", "backtest", "recommendations_csv"} <= set(
        os.listdir(scratch + "/plan"))


def test_order_plan_covers_the_forecast_products(spark, scratch):
    tables = data_dir("sf0.001")
    plan = planning.forecast_order_plan(spark, tables, scratch + "/plan").collect()
    assert {r.sku for r in plan} == {r.sku for r in eligible_series(spark, tables).collect()}
    days = dict(spark.read.parquet(scratch + "/plan/forecasts").groupBy("sku").count().collect())
    for r in plan:
        assert days[r.sku] == r.lead_time_days and np.isfinite(r.forecast_units)
        assert (r.order_units is None) == (r.current_stock is None)


def test_arima_job_writes_whether_each_fit_held(spark, scratch):
    rows = models.forecast_arima(spark, data_dir("sf0.001"), scratch + "/arima")
    fits = spark.read.parquet(scratch + "/arima/fits")
    assert fits.count() == rows.select("sku").distinct().count()


def test_product_exports_are_written_by_several_tasks(spark, scratch, monkeypatch):
    figures = ("mean", "sd", "safety_stock", "reorder_point", "eoq", "current_stock")
    policy = spark.createDataFrame([(f"P{i}", *[float(i)] * 6) for i in range(40)],
                                   "sku string, " + ", ".join(f"{c} double" for c in figures))
    monkeypatch.setattr(inventory, "inventory_policy", lambda *_: policy)
    inventory.inventory_recommendations(spark, "", out_dir=scratch)
    files = glob.glob(f"{scratch}/recommendations_csv/sku=*/*.csv")
    assert len(files) == 40
    assert len({os.path.basename(f).split("-")[1] for f in files}) > 1
    export = spark.read.csv(f"{scratch}/recommendations_csv", header=True)
    assert export.columns == ["metric", "value", "sku"] and export.count() == 240
