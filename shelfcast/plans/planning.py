"""Planning jobs that answer for a chosen slice of sales, for an uploaded sales file, or from a
forecast: demand figures, unusual days, inventory policy and order proposals per product."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import policy as P
from shelfcast.functions.calendar import utc_date
from shelfcast.operators import forecasting as fc
from shelfcast.operators.anomalies import zscore_anomalies
from shelfcast.operators.cleaning import NUMERIC_TYPES
from shelfcast.operators.filters import slice_filter
from shelfcast.operators.inventory import apply_policy, demand_stats, stock_by_sku
from shelfcast.plans import insights, inventory, sqltext, upload
from shelfcast.plans.demand import daily_demand, daily_demand_of, demand_rows
from shelfcast.plans.models import backtest_total
from shelfcast.session import job_dir
from shelfcast.sources.files import write_csv, write_table

log = logging.getLogger(__name__)

MIN_LINES = 60
UPLOAD_STOCK = 500


def demand_figures(daily: DataFrame) -> DataFrame:
    """Per product of daily demand (sku, date, units, lines): total_units, n_days, avg_daily, the
    turnover proxy and the number of unusual days."""
    totals = daily.groupBy("sku").agg(
        F.sum("units").alias("total_units"), F.count(F.lit(1)).alias("n_days"),
        F.avg(F.col("units").cast("double")).alias("avg_daily"), F.sum("lines").alias("_lines"))
    per_line = F.col("total_units") / F.col("_lines")
    unusual = insights.anomalies_by_sku_of(daily).groupBy("sku").agg(
        F.count(F.lit(1)).alias("anomaly_days"))
    return totals.join(unusual, "sku", "left").select(
        "sku", "total_units", "n_days", "avg_daily",
        (F.col("total_units") / F.greatest(30 * per_line, F.lit(1.0))).alias("turnover"),
        F.coalesce("anomaly_days", F.lit(0)).cast("bigint").alias("anomaly_days"))


def write_total_outlook(daily: DataFrame, model: str, out: str) -> int:
    """Write the unusual days of total daily demand and, from ``MIN_LINES`` sales lines on, a
    backtest of ``model`` on it with its error metrics. Returns the number of sales lines."""
    total = daily.groupBy("date").agg(F.sum("units").alias("units"), F.sum("lines").alias("lines"))
    write_table(zscore_anomalies(total, [], "units").select("date", "units", "z_score"),
                f"{out}/anomalies")
    lines = total.agg(F.sum("lines")).first()[0] or 0
    if lines >= MIN_LINES:
        backtest_total(total.select("date", "units"), model, f"{out}/backtest")
    return lines


def plan_sales_slice(spark: SparkSession, tables_dir: str, start=dt.date(2024, 1, 1),
                     end=dt.date(2024, 12, 31), product="All", category="Snacks",
                     model: str = "additive", out_dir: str | None = None) -> DataFrame:
    """Demand figures, unusual days, policy and stock status per product from one slice of sales.
    Also writes the slice's daily demand and the outlook of its total; an empty slice is logged
    and gives no rows."""
    fc.check_model(model)
    out = out_dir or job_dir(spark, "plan_sales_slice")
    rows = slice_filter(demand_rows(spark, tables_dir), start=start, end=end, product=product,
                        category=category)
    daily = spark.read.parquet(write_table(daily_demand_of(rows), f"{out}/daily"))
    if not write_total_outlook(daily, model, out):
        log.warning("no sales from %s to %s for product %s, category %s", start, end, product,
                    category)
    settings = inventory.settings_for_stats(spark, tables_dir).drop("setting_id", "defaulted",
                                                                    "rejected")
    stock = stock_by_sku(inventory.current_stock(spark, tables_dir))
    policy = inventory.policy_for(demand_stats(daily, ["sku"], "units"), settings, stock, ["sku"])
    return demand_figures(daily).join(policy.select(
        "sku", "lead_time_days", "safety_stock", "reorder_point", "eoq", "current_stock",
        "status"), "sku")


PLAN_SALES_SLICE_SQL = "WITH " + sqltext.DEMAND_ROWS + f""",
slice AS (
    SELECT * FROM demand_rows WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    AND {sqltext.title(sqltext.trim('category'))} = 'Snacks'
),
daily AS (
    SELECT sku, date, CAST(sum(units_sold) AS BIGINT) AS units FROM slice GROUP BY sku, date
),
scores AS (
    SELECT sku, units - avg(units) OVER w AS off, stddev_samp(units) OVER w AS s
    FROM daily WINDOW w AS (PARTITION BY sku)
),
unusual AS (SELECT sku, count(*) AS n FROM scores WHERE abs(off / greatest(s, 1e-9)) > 2.5
            AND s IS NOT NULL GROUP BY sku),
days AS (SELECT sku, CAST(sum(units) AS BIGINT) AS total_units, count(*) AS n_days,
                avg(units) AS avg_daily FROM daily GROUP BY sku),
turns AS (SELECT sku, sum(units_sold) / greatest(30 * avg(units_sold), 1) AS turnover
          FROM slice GROUP BY sku),""" + inventory._policy_sql("daily", "units") + """
SELECT r.sku, total_units, n_days, avg_daily, turnover, coalesce(n, 0) AS anomaly_days,
       lead_time_days, safety_stock, reorder_point, eoq, current_stock, """ + sqltext.status_of(
    "current_stock", "safety_stock", "reorder_point") + """ AS status
FROM r JOIN days ON r.sku = days.sku JOIN turns ON r.sku = turns.sku
LEFT JOIN unusual ON r.sku = unusual.sku"""


def plan_uploaded_sales(spark: SparkSession, tables_dir: str, model: str = "additive",
                        stock: int = UPLOAD_STOCK, out_dir: str | None = None) -> DataFrame:
    """Demand figures and an inventory recommendation per product straight from an uploaded sales
    file, at the planner defaults and an assumed ``stock``. Writes the cleaning report, the outlook
    of total demand and a CSV export. Fails when no time or target column is found or when the
    target is not numeric after cleaning."""
    fc.check_model(model)
    out = out_dir or job_dir(spark, "plan_uploaded_sales")
    cleaned = upload.clean_sales(upload.raw_upload(spark, tables_dir))
    roles = cleaned.roles
    if not isinstance(cleaned.table.schema[roles.target].dataType, NUMERIC_TYPES):
        raise ValueError(f"target column {roles.target!r} is not numeric after cleaning")
    write_table(cleaned.report, f"{out}/cleaning_report")
    product = F.col(roles.product) if roles.product else F.lit("Unknown")
    daily = cleaned.table.groupBy(product.alias("sku"), utc_date(roles.time).alias("date")).agg(
        F.sum(F.col(roles.target).cast("double")).alias("units"), F.count(F.lit(1)).alias("lines"))
    daily = spark.read.parquet(write_table(daily, f"{out}/daily"))
    write_total_outlook(daily, model, out)
    policy = apply_policy(
        demand_stats(daily, ["sku"], "units").withColumn("stock", F.lit(stock)),
        lead_time=P.DEFAULT_LEAD_TIME_DAYS, service_level=P.DEFAULT_SERVICE_LEVEL,
        ordering_cost=P.DEFAULT_ORDERING_COST, holding_cost=P.DEFAULT_HOLDING_COST,
        current_stock="stock")
    plan = demand_figures(daily).join(
        policy.select("sku", "safety_stock", "reorder_point", "eoq", "status"),
        "sku").withColumnRenamed("sku", "product_id")
    written = spark.read.parquet(write_table(plan, f"{out}/recommendations"))
    write_csv(written, f"{out}/recommendations_csv")
    return written


def forecast_order_plan(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Order proposal per product with at least ``MIN_LINES`` sales lines: the additive model,
    trained on the whole daily history with missing days as 0, predicts the coming lead time; the
    proposal is that plus safety stock, less the stock on hand. Writes the daily forecasts."""
    out = out_dir or job_dir(spark, "forecast_order_plan")
    daily = spark.read.parquet(write_table(daily_demand(spark, tables_dir), f"{out}/daily"))
    last = daily.agg(F.max("date")).first()[0]
    policy = spark.read.parquet(write_table(inventory.inventory_policy(spark, tables_dir).select(
        "sku", "lead_time_days", "safety_stock", "current_stock"), f"{out}/policy"))
    spans = daily.groupBy("sku").agg(F.min("date").alias("first"), F.sum("lines").alias("lines")) \
        .where(F.col("lines") >= MIN_LINES).join(policy, "sku")
    until = F.date_add(F.lit(last).cast("date"), F.col("lead_time_days"))
    days = spans.select("sku", F.explode(F.sequence("first", until)).alias("date"))
    series = days.join(daily, ["sku", "date"], "left").select(
        "sku", "date", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        (F.col("date") > F.lit(last)).alias("is_test"))
    forecasts = spark.read.parquet(write_table(
        fc.additive_backtest(series).select("sku", "date", "forecast"), f"{out}/forecasts"))
    needs = forecasts.groupBy("sku").agg(F.sum("forecast").alias("forecast_units"))
    order = F.col("forecast_units") + F.col("safety_stock") - F.col("current_stock")
    return needs.join(policy, "sku").select(
        "sku", "lead_time_days", "forecast_units", "safety_stock", "current_stock",
        F.when(order < 0, F.lit(0.0)).otherwise(order).alias("order_units"))
