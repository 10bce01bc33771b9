"""Forecast scoring jobs on stand-in predictions: clamping, error metrics and the straight
line projection. The stand-in forecast of a day is the units of the same product 7 rows
earlier in its daily series, minus 10 (so some are negative), which gives the scoring code
an exact reference independent of any model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.operators import evaluation as ev
from shelfcast.plans import sqltext
from shelfcast.plans.demand import daily_demand


def standin_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(sku, date, units, forecast) with forecast = units 7 rows earlier minus 10."""
    w = Window.partitionBy("sku").orderBy("date")
    daily = daily_demand(spark, tables_dir)
    return daily.withColumn(
        "forecast", (F.lag("units", 7).over(w) - F.lit(10)).cast("double")
    ).where(F.col("forecast").isNotNull()).select("sku", "date", "units", "forecast")


_STANDIN = "WITH " + sqltext.DAILY_DEMAND + """,
standin AS (
    SELECT * FROM (
        SELECT sku, date, units,
               CAST(lag(units, 7) OVER (PARTITION BY sku ORDER BY date) - 10 AS DOUBLE) AS forecast
        FROM daily
    ) WHERE forecast IS NOT NULL
),
clamped AS (
    SELECT *, CASE WHEN forecast < 0 THEN 0.0 ELSE forecast END AS clamped FROM standin
)"""


def clamp_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in point forecasts floored at zero before scoring."""
    p = standin_predictions(spark, tables_dir)
    return p.withColumn("clamped", ev.clamp_at_zero("forecast"))


CLAMP_FORECAST_SQL = _STANDIN + "\nSELECT sku, date, units, forecast, clamped FROM clamped"


def forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE, RMSE and MAPE per product of the clamped stand-in forecasts."""
    p = standin_predictions(spark, tables_dir).withColumn("forecast",
                                                          ev.clamp_at_zero("forecast"))
    return ev.forecast_metrics(p, ["sku"])


FORECAST_METRICS_SQL = _STANDIN + """
SELECT sku, count(*) AS n, avg(abs(units - clamped)) AS mae,
       sqrt(avg((units - clamped) * (units - clamped))) AS rmse,
       100 * avg(abs((units - clamped) / CASE WHEN units = 0 THEN 1e-9 ELSE units END)) AS mape,
       count(*) FILTER (WHERE units = 0) AS n_zero_actuals
FROM clamped GROUP BY sku"""


def project_forward(spark: SparkSession, tables_dir: str, horizon: int = 30) -> DataFrame:
    """Each product's clamped stand-in predictions extended 30 days along a straight line."""
    p = standin_predictions(spark, tables_dir).withColumn("forecast",
                                                          ev.clamp_at_zero("forecast"))
    return ev.project_forward(p, ["sku"], "forecast", horizon)


PROJECT_FORWARD_SQL = _STANDIN + """,
ranked AS (
    SELECT sku, date, clamped, row_number() OVER (PARTITION BY sku ORDER BY date DESC) AS r,
           count(*) OVER (PARTITION BY sku) AS n
    FROM clamped
),
tail AS (
    SELECT sku, max(clamped) FILTER (WHERE r = 1) AS pn, max(clamped) FILTER (WHERE r = 7) AS p7,
           max(date) FILTER (WHERE r = 1) AS last_date, max(n) AS n
    FROM ranked GROUP BY sku
),
s AS (SELECT *, CASE WHEN n > 7 THEN (pn - p7) / 6.0 ELSE 0.0 END AS slope FROM tail)
SELECT sku, CAST(i AS INTEGER) AS step, CAST(last_date + CAST(i AS INTEGER) AS DATE) AS date,
       greatest(pn + i * slope, 0.0) AS forecast_demand
FROM s, range(1, 31) t(i)"""
