"""The forecast and insight jobs on the smallest tables. The tree models get few trees here."""

from __future__ import annotations

import threading

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import forecasting as fc
from shelfcast.plans import models
from shelfcast.plans.demand import daily_demand_of, demand_rows
from shelfcast.plans.insights import sales_kpis
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


@pytest.fixture(autouse=True)
def few_trees(monkeypatch):
    monkeypatch.setitem(fc.FOREST_PARAMS, "numTrees", 5)
    monkeypatch.setitem(fc.BOOSTING_PARAMS, "maxIter", 3)


def test_boosted_trees_forecast_every_test_day(spark, tables):
    got = models.forecast_boosted_trees(spark, tables)
    assert got.columns == ["sku", "date", "units", "forecast"]
    test_days = models.eligible_split(spark, tables).where("is_test").select("sku", "date", "units")
    assert got.select("sku", "date", "units").exceptAll(test_days).isEmpty()
    assert got.count() == test_days.count() > 0
    assert got.where("forecast is null or forecast < 0").isEmpty()


def test_importances_of_both_models_are_ranked_shares(spark, tables):
    got = models.feature_importance(spark, tables)
    assert got.columns == ["model", "feature", "importance", "rank"]
    by_model = {}
    for r in got.orderBy("model", "rank").collect():
        by_model.setdefault(r["model"], []).append(r)
    assert set(by_model) == {"random_forest", "boosted_trees"}
    for rows in by_model.values():
        shares = [r["importance"] for r in rows]
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 15
        assert shares == sorted(shares, reverse=True) and 0 < sum(shares) <= 1 + 1e-9


@pytest.mark.parametrize("job", [models.feature_importance, models.model_comparison])
def test_both_tree_models_train_at_the_same_time(spark, tables, monkeypatch, job):
    together, fit = threading.Barrier(2, timeout=60), fc.fit_or_reuse

    def fit_together(*args):
        together.wait()  # fails unless the other model is trained meanwhile
        return fit(*args)

    monkeypatch.setattr(fc, "fit_or_reuse", fit_together)
    assert {r["model"] for r in job(spark, tables).select("model").collect()} >= {
        "random_forest", "boosted_trees"}


def test_comparison_marks_the_lowest_error_of_each_product(spark, tables):
    got = models.model_comparison(spark, tables)
    assert got.columns == ["sku", "model", "n_test", "mae", "rmse", "mape", "best"]
    assert not any("demand_lines" in f for f in got.inputFiles())  # read once, not per model
    products = {}
    for r in got.collect():
        products.setdefault(r["sku"], []).append(r)
    for rows in products.values():
        assert sorted(r["model"] for r in rows) == sorted(fc.MODELS)
        assert len({r["n_test"] for r in rows}) == 1
        least = min(r["mae"] for r in rows)
        assert all(r["best"] == (r["mae"] == least) and r["rmse"] >= r["mae"] - 1e-9 for r in rows)


def test_accuracy_needs_more_than_fifty_days(spark, tables):
    got = {r["sku"]: r for r in models.forecast_accuracy(spark, tables).collect()}
    days = daily_demand_of(demand_rows(spark, tables)).groupBy("sku").count().collect()
    assert {r["sku"]: r["count"] for r in days} == {k: r["n_days"] for k, r in got.items()}
    for r in got.values():
        assert r["model"] == ("random_forest" if r["n_days"] > 50 else "none")
        assert 0 <= r["accuracy"] <= 100 and (r["n_days"] > 50 or r["accuracy"] == 0)


def test_insights_add_up_with_the_sales_figures(spark, tables):
    got = models.insights_kpis(spark, tables)
    assert got.columns == ["sku", "total_units", "avg_daily", "turnover", "anomaly_days",
                           "forecast_accuracy"]
    sales = sales_kpis(spark, tables).select("sku", "total_units")
    assert got.select("sku", "total_units").exceptAll(sales).isEmpty()
    assert got.count() == sales.count()
    # The feed is read once; what is returned rests on the stored daily rows.
    assert not any("demand_lines" in f for f in got.inputFiles())


def test_forecast_job_writes_what_it_returns(spark, tables, scratch):
    got = models.backtest_forecast_export(spark, tables, out_dir=scratch)
    assert got.columns == ["sku", "date", "units", "forecast"]
    export = spark.read.csv(f"{scratch}/test_rows_csv", header=True)
    assert export.columns == got.columns and export.count() == got.count() > 0
    products = got.select("sku").distinct().count()
    assert spark.read.parquet(f"{scratch}/metrics").count() == products
    ahead = spark.read.parquet(f"{scratch}/projection").groupBy("sku").count()
    assert {r["count"] for r in ahead.collect()} == {models.HORIZON}


def test_total_demand_forecast_covers_the_last_fifth(spark, tables, scratch):
    got = models.forecast_total_demand(spark, tables, out_dir=scratch)
    assert got.columns == ["date", "units", "forecast"]
    total = demand_rows(spark, tables).groupBy("date").agg(F.sum("units_sold").alias("units"))
    n = total.count()
    assert got.count() == n - int(n * 0.8)
    assert got.select("date", "units").exceptAll(total).isEmpty()
    assert spark.read.parquet(f"{scratch}/metrics").count() == 1


def test_a_saved_model_is_loaded_again(spark, tables, monkeypatch):
    first = models.forecast_random_forest(spark, tables)
    monkeypatch.setattr(fc.RandomForestRegressor, "fit", None)
    again = models.forecast_random_forest(spark, tables)
    assert first.exceptAll(again).isEmpty() and first.count() > 0
