"""Forecast models on generated series with known structure (made up for these tests)."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import evaluation as ev
from shelfcast.operators import forecasting as fc
from shelfcast.operators.models import additive, arima


def _arima_series(n, phi, theta, seed=3):
    rnd = np.random.default_rng(seed)
    e = rnd.normal(size=n + 100)
    x = np.zeros(n + 100)
    for t in range(2, n + 100):
        x[t] = phi[0] * x[t - 1] + phi[1] * x[t - 2] + e[t] + theta[0] * e[t - 1] + theta[1] * e[t - 2]
    return 100 + np.cumsum(x[100:])


def test_arima_recovers_coefficients():
    phi, theta = (0.5, -0.3), (0.4, 0.2)
    fitted = arima.fit(_arima_series(2000, phi, theta))
    assert fitted is not None
    est_phi, est_theta, _ = fitted
    assert np.allclose(est_phi, phi, atol=0.12)
    assert np.allclose(est_theta, theta, atol=0.15)


@pytest.mark.parametrize("series", [np.full(100, 7.0), np.zeros(100), np.array([5.0] * 3)])
def test_arima_degenerate_series_repeat_last_value(series):
    pred, degenerate = arima.forecast(series, 10)
    assert degenerate and np.all(pred == series[-1])


def _daily(spark, named_series, start=dt.date(2022, 1, 1)):
    rows = [(sku, start + dt.timedelta(days=i), int(v))
            for sku, values in named_series.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "sku string, date date, units long")


def test_arima_backtest_laws(spark):
    rnd = np.random.default_rng(5)
    series = {
        "walk": np.maximum(0, 50 + np.cumsum(rnd.normal(size=120))).round(),
        "constant": np.full(100, 4),
        "zero": np.zeros(100),
        "mostly_zero": (rnd.random(100) < 0.05).astype(int) * 3,
    }
    split = fc.with_split(_daily(spark, series), ["sku"], 0.2)
    out = fc.arima_backtest(split).collect()
    n_test = {k: len(v) - int(len(v) * 0.8) for k, v in series.items()}
    for sku, n in n_test.items():
        rows = [r for r in out if r["sku"] == sku]
        assert len(rows) == n
        assert all(np.isfinite(r["forecast"]) and r["forecast"] >= 0 for r in rows)
    assert all(r["degenerate"] for r in out if r["sku"] in ("constant", "zero"))
    alone = fc.arima_backtest(fc.with_split(_daily(spark, {"walk": series["walk"]}), ["sku"], 0.2))
    assert sorted(r["forecast"] for r in alone.collect()) == \
        sorted(r["forecast"] for r in out if r["sku"] == "walk")


def _seasonal(n=1100, seed=11):
    rnd = np.random.default_rng(seed)
    t = np.arange(n)
    trend = 20 + 0.02 * t + np.where(t > 600, 0.03 * (t - 600), 0)
    weekly = 6 * np.sin(2 * np.pi * t / 7)
    yearly = 8 * np.sin(2 * np.pi * t / 365.25)
    return np.maximum(0, trend + weekly + yearly + rnd.normal(scale=2, size=n))


def test_additive_beats_last_value_and_covers():
    y = _seasonal()
    days = np.arange(len(y), dtype=float)
    cut = int(len(y) * 0.8)
    point, lower, upper = additive.fit_predict(days[:cut], y[:cut], days[cut:])
    actual = y[cut:]
    mae = np.mean(np.abs(np.maximum(point, 0) - actual))
    naive = np.mean(np.abs(y[cut - 1] - actual))
    assert mae < naive
    coverage = np.mean((actual >= lower) & (actual <= upper))
    assert 0.6 <= coverage <= 0.97
    assert np.all(lower <= upper)


def test_additive_backtest_handles_degenerate_series(spark):
    series = {"constant": np.full(80, 3), "zero": np.zeros(80), "seasonal": _seasonal(200)}
    out = fc.additive_backtest(fc.with_split(_daily(spark, series), ["sku"], 0.2)).collect()
    assert len(out) == sum(len(v) - int(len(v) * 0.8) for v in series.values())
    for r in out:
        assert np.isfinite(r["forecast"]) and r["forecast"] >= 0 and r["lower"] <= r["upper"]


def test_pooled_forest_learns_weekday_effect(spark):
    rnd = np.random.default_rng(2)
    rows = []
    for s in range(6):
        for i in range(730):
            d = dt.date(2022, 1, 1) + dt.timedelta(days=i)
            units = 10 + 8 * (d.weekday() >= 5) + rnd.normal(scale=1.0)
            rows.append((f"s{s}", d, float(max(units, 0)), float(d.weekday()), float(rnd.random())))
    df = spark.createDataFrame(rows, "sku string, date date, label double, wd double, noise double")
    df = df.withColumn("units", F.col("label").cast("long")).withColumn(
        "features", F.array("wd", "noise"))
    split = fc.with_split(df, ["sku"], 0.2)
    preds, imp, _ = fc.tree_backtest(split, ["wd", "noise"], "random_forest", numTrees=20)
    metrics = ev.forecast_metrics(preds, ["sku"]).agg(F.avg("mae")).first()[0]
    test = split.where("is_test")
    mean_mae = test.select(F.avg(F.abs(F.col("label") - F.lit(12.3)))).first()[0]
    assert metrics < mean_mae
    weights = {r["feature"]: r["importance"] for r in imp.collect()}
    assert sum(weights.values()) == pytest.approx(1.0)
    assert weights["wd"] > weights["noise"]


def test_equal_training_rows_are_weighted_not_repeated(spark):
    rows = [([1.0, 2.0], 3.0), ([1.0, 2.0], 6.0), ([1.0, 2.0], 6.0), ([1.0, 4.0], 7.0)]
    train = spark.createDataFrame(rows * 50, "features array<double>, label double").repartition(40)
    got = fc.weighted_rows(train)
    assert sorted((list(r["fv"]), r["label"], r["weight"]) for r in got.collect()) == [
        ([1.0, 2.0], 5.0, 150.0), ([1.0, 4.0], 7.0, 50.0)]
    assert got.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_few_training_rows_are_not_spread_over_all_cores(spark):
    rows = [([float(i)], float(i)) for i in range(20)]
    train = spark.createDataFrame(rows * 3, "features array<double>, label double").repartition(8)
    for rows_per_task, parts in ((100, 1), (10, 2), (1, min(20, spark.sparkContext.defaultParallelism))):
        got = fc.weighted_rows(train, rows_per_task)
        assert got.rdd.getNumPartitions() == parts and got.count() == 20


def test_unknown_model_and_missing_features_fail():
    with pytest.raises(ValueError):
        fc.check_model("prophet")
    with pytest.raises(ValueError):
        fc.tree_backtest(None, [], "random_forest")


@pytest.mark.parametrize("days", [60, 100, 300, 1000])
def test_additive_interval_covers_four_of_five_days(days):
    rng = np.random.default_rng(days)
    inside = []
    for _ in range(120):
        y = rng.normal(100, 10, days + days // 4)
        t = np.arange(len(y), dtype=float)
        _, lower, upper = additive.fit_predict(t[:days], y[:days], t[days:])
        inside.append(np.mean((lower <= y[days:]) & (y[days:] <= upper)))
    assert 0.75 <= np.mean(inside) <= 0.87
