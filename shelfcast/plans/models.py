"""Forecast backtests over every eligible product, the forecast job with its exports, model
comparison, forecasts of total demand, and forecast accuracy for the insights job.

A product is eligible when it has at least 60 sales lines. Its daily series (days without
sales absent) is split by position: the first ``int(n * (1 - test_size))`` days train.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.operators import evaluation as ev
from shelfcast.operators import forecasting as fc
from shelfcast.plans.demand import daily_demand, daily_demand_of, demand_rows
from shelfcast.plans.features import DAILY_FEATURES, daily_feature_frame_of, feature_vectors
from shelfcast.session import job_dir, shared_dir
from shelfcast.sources.files import saved, write_csv, write_table

log = logging.getLogger(__name__)

TEST_SIZE = 0.2
HORIZON = 30


def model_dir(spark: SparkSession) -> str:
    """Trained tree models, keyed by their exact training rows and parameters, live in the
    shared folder so later jobs (importances, comparison, insights) reuse them."""
    return f"{shared_dir(spark).rstrip('/')}/models"


def eligible_daily(spark: SparkSession, tables_dir: str, min_rows: int = 60) -> DataFrame:
    """Daily series of the products with at least ``min_rows`` sales lines. The line count
    is a window sum over each product's daily rows (bounded by the calendar), partitioned
    like the split and feature windows that follow, so the feed is read once and no join
    is needed."""
    daily = daily_demand_of(demand_rows(spark, tables_dir))
    n_rows = F.sum("lines").over(Window.partitionBy("sku"))
    return daily.withColumn("_n_rows", n_rows).where(F.col("_n_rows") >= min_rows).drop(
        "_n_rows")


def eligible_split(spark: SparkSession, tables_dir: str, test_size: float = TEST_SIZE
                   ) -> DataFrame:
    return fc.with_split(eligible_daily(spark, tables_dir), ["sku"], test_size)


def vectors_of(daily: DataFrame, test_size: float = TEST_SIZE) -> DataFrame:
    """Feature vectors of eligible products with the split flag. Features are computed on
    each full daily series before the split, as the tree models are scored one day ahead
    with true lags (dropping whole other products does not change a product's features)."""
    frame = daily_feature_frame_of(daily)
    return feature_vectors(fc.with_split(frame, ["sku"], test_size), DAILY_FEATURES)


# --------------------------------------------------------------------------- model backtests

def backtest(spark: SparkSession, tables_dir: str, model: str, test_size: float = TEST_SIZE
             ) -> DataFrame:
    """Test rows (sku, date, units, forecast, ...) of the named model for every eligible
    product; an unknown name fails before any data is read."""
    fc.check_model(model)
    return backtest_of(eligible_daily(spark, tables_dir), model, test_size)


def backtest_of(daily: DataFrame, model: str, test_size: float = TEST_SIZE) -> DataFrame:
    """:func:`backtest` on the daily series of the eligible products."""
    if model == "arima":
        return fc.arima_backtest(fc.with_split(daily, ["sku"], test_size))
    if model == "additive":
        return fc.additive_backtest(fc.with_split(daily, ["sku"], test_size))
    vectors = saved(vectors_of(daily, test_size), "model-rows")
    preds, _, _ = fc.tree_backtest(vectors, DAILY_FEATURES, model,
                                   cache_dir=model_dir(daily.sparkSession))
    return preds


def forecast_arima(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """ARIMA(2,1,2) backtest per eligible product over its whole test span. Writes the test rows
    and, per product, whether its fit was impossible and its last value stands in."""
    out = out_dir or job_dir(spark, "forecast_arima")
    written = spark.read.parquet(write_table(backtest(spark, tables_dir, "arima"),
                                             f"{out}/test_rows"))
    write_table(written.select("sku", "degenerate").distinct(), f"{out}/fits")
    return written.select("sku", "date", "units", "forecast")


def forecast_additive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Additive trend-plus-seasonality backtest per eligible product, with 80 % bounds."""
    return backtest(spark, tables_dir, "additive").select(
        "sku", "date", "units", "forecast", "lower", "upper")


def forecast_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pooled random forest (300 trees) over all eligible products, scored one day
    ahead on each test day."""
    return backtest(spark, tables_dir, "random_forest")


def forecast_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pooled gradient-boosted ensemble (500 rounds) over all eligible products, scored
    one day ahead on each test day."""
    return backtest(spark, tables_dir, "boosted_trees")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised impurity importances of the pooled forest and boosted ensemble, ranked."""
    vectors = saved(vectors_of(eligible_daily(spark, tables_dir)), "model-rows")
    trees = fc.tree_backtests(vectors, DAILY_FEATURES, cache_dir=model_dir(spark))
    imp = trees["random_forest"][1].unionByName(trees["boosted_trees"][1])
    return fc.rank_importances(imp).select("model", "feature", "importance", "rank")


# --------------------------------------------------------------------------- comparison

def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest error of all four models per eligible product on the same test days;
    ``best`` marks the lowest MAE (ties all best)."""
    daily = saved(eligible_daily(spark, tables_dir), "eligible-daily")  # the feed is read once
    trees = fc.tree_backtests(saved(vectors_of(daily), "model-rows"), DAILY_FEATURES,
                              cache_dir=model_dir(spark))
    per_model = []
    for model in fc.MODELS:
        preds = trees[model][0] if model in trees else backtest_of(daily, model)
        m = ev.forecast_metrics(preds, ["sku"]).withColumn("model", F.lit(model))
        per_model.append(m)
    allm = per_model[0]
    for m in per_model[1:]:
        allm = allm.unionByName(m)
    best = F.min("mae").over(Window.partitionBy("sku"))
    return allm.withColumn("best", F.col("mae") == best).select(
        "sku", "model", F.col("n").alias("n_test"), "mae", "rmse", "mape", "best")


# --------------------------------------------------------------------------- forecast job

def backtest_forecast_export(spark: SparkSession, tables_dir: str, model: str = "arima",
                             test_size: float = TEST_SIZE, horizon: int = HORIZON,
                             out_dir: str | None = None) -> DataFrame:
    """The forecast job: backtest the chosen model per product, score it, project
    ``horizon`` days ahead, and export. Writes the test rows (Parquet and headed UTF-8
    CSV), per-product metrics and the projection; returns the test rows as written."""
    fc.check_model(model)
    out = out_dir or job_dir(spark, f"forecast_{model}")
    preds = backtest(spark, tables_dir, model, test_size)
    extra = [c for c in ("degenerate", "lower", "upper") if c in preds.columns]
    table = write_table(preds.select("sku", "date", "units", "forecast", *extra),
                        f"{out}/test_rows")
    written = spark.read.parquet(table)
    write_csv(written.select("sku", "date", "units", "forecast"), f"{out}/test_rows_csv")
    write_table(ev.forecast_metrics(written, ["sku"]), f"{out}/metrics")
    write_table(ev.project_forward(written, ["sku"], "forecast", horizon), f"{out}/projection")
    return written.select("sku", "date", "units", "forecast")


def forecast_total_demand(spark: SparkSession, tables_dir: str, model: str = "arima",
                          test_size: float = TEST_SIZE, out_dir: str | None = None
                          ) -> DataFrame:
    """Backtest of total daily demand over all products (forecast when it rests on at least
    60 sales lines); writes the metrics row beside the test rows."""
    fc.check_model(model)
    out = out_dir or job_dir(spark, f"forecast_total_{model}")
    rows = demand_rows(spark, tables_dir)
    total = rows.groupBy("date").agg(F.sum("units_sold").cast("bigint").alias("units"),
                                     F.count(F.lit(1)).alias("lines"))
    n_lines = total.agg(F.sum("lines")).scalar()
    return backtest_total(total.where(n_lines >= 60).select("date", "units"), model, out, test_size)


def backtest_total(total: DataFrame, model: str, out: str, test_size: float = TEST_SIZE
                   ) -> DataFrame:
    """Backtest one series (date, units); writes the test rows and the metrics under ``out``."""
    spark = total.sparkSession
    if model in ("arima", "additive"):
        split = fc.with_split(total, [], test_size)
        fit = fc.arima_backtest if model == "arima" else fc.additive_backtest
        preds = fit(split, [])
    else:
        frame = fc.with_split(daily_feature_frame_of(total, by=()), [], test_size)
        preds, _, _ = fc.tree_backtest(feature_vectors(frame, DAILY_FEATURES),
                                       DAILY_FEATURES, model, by=[], cache_dir=model_dir(spark))
    table = write_table(preds.select("date", "units", "forecast"), f"{out}/test_rows")
    written = spark.read.parquet(table)
    write_table(ev.forecast_metrics(written, []), f"{out}/metrics")
    return written


# --------------------------------------------------------------------------- accuracy

ACCURACY_MIN_DAYS = 50


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy per product, ``max(0, 100 - MAPE)`` of a pooled random-forest backtest on
    daily features (test size 0.2); 0 with model ``none`` for products with 50 days or
    fewer. If the forest cannot be trained, ARIMA per product is used instead."""
    return forecast_accuracy_of(saved(daily_demand(spark, tables_dir), "daily-demand"))


def forecast_accuracy_of(daily: DataFrame) -> DataFrame:
    spark = daily.sparkSession
    frame = daily_feature_frame_of(daily).withColumn(
        "n_days", F.count(F.lit(1)).over(Window.partitionBy("sku")))
    long_enough = frame.where(F.col("n_days") > ACCURACY_MIN_DAYS)
    # Written first, so that a fault of the tables is not taken for one of the forest.
    split = spark.read.parquet(write_table(fc.with_split(long_enough, ["sku"], TEST_SIZE),
                                           f"{job_dir(spark, 'forecast_accuracy')}/features"))
    try:
        preds, _, _ = fc.tree_backtest(feature_vectors(split, DAILY_FEATURES), DAILY_FEATURES,
                                       "random_forest", cache_dir=model_dir(spark))
        used = "random_forest"
    except Exception:  # the forest could not be trained: fall back to per-product ARIMA
        log.warning("no random forest, using ARIMA per product", exc_info=True)
        preds = fc.arima_backtest(split.select("sku", "date", "units", "is_test"))
        used = "arima"
    scored = ev.forecast_metrics(preds, ["sku"]).select(
        "sku", F.greatest(F.lit(0.0), F.lit(100.0) - F.col("mape")).alias("accuracy"))
    counts = daily.groupBy("sku").agg(F.count(F.lit(1)).alias("n_days"))
    out = counts.join(scored, "sku", "left")
    return out.select(
        "sku", "n_days",
        F.when(F.col("n_days") > ACCURACY_MIN_DAYS, F.lit(used)).otherwise(F.lit("none"))
        .alias("model"),
        F.when(F.col("n_days") > ACCURACY_MIN_DAYS, F.coalesce("accuracy", F.lit(0.0)))
        .otherwise(F.lit(0.0)).alias("accuracy"))


def insights_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The insights job per product: total and average daily units, the turnover proxy,
    the number of anomalous days and forecast accuracy."""
    from shelfcast.plans.insights import (anomalies_by_sku_of, inventory_turnover_of,
                                          sales_kpis_of)

    # Every figure follows from the daily rows, so the feed is read once.
    daily = saved(daily_demand(spark, tables_dir), "daily-demand")
    kpis = sales_kpis_of(daily)
    turnover = inventory_turnover_of(daily).select("sku", "turnover")
    anomalies = anomalies_by_sku_of(daily).groupBy("sku").agg(
        F.count(F.lit(1)).alias("anomaly_days"))
    accuracy = forecast_accuracy_of(daily).select(
        "sku", F.col("accuracy").alias("forecast_accuracy"))
    return kpis.join(turnover, "sku", "left").join(anomalies, "sku", "left").join(
        accuracy, "sku", "left").select(
        "sku", "total_units", "avg_daily", "turnover",
        F.coalesce("anomaly_days", F.lit(0)).cast("bigint").alias("anomaly_days"),
        F.coalesce("forecast_accuracy", F.lit(0.0)).alias("forecast_accuracy"))
