"""Demand per store and product where sales are rare or the shelf stood empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.shelf import shelf_days, smoothed_sales, true_demand
from shelfcast.plans import sqltext
from shelfcast.plans.demand import daily_demand_of, demand_rows
from shelfcast.sources.files import saved
from shelfcast.sources.tables import read_table

PAIR = ("store_code", "sku")


def pair_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily units per store and product, stored because its last date is needed first."""
    return saved(daily_demand_of(demand_rows(spark, tables_dir), by=PAIR), "pair-sales")


def forecast_slow_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily forecast per store and product from how often and how much the pair sells."""
    sales = pair_sales(spark, tables_dir)
    return smoothed_sales(sales, PAIR, sales.agg(F.max("date")).scalar())


FORECAST_SLOW_SELLERS_SQL = "WITH " + sqltext.DEMAND_ROWS + """,
sales AS (
    SELECT store_code, sku, date, greatest(sum(units_sold), 0) AS units
    FROM demand_rows GROUP BY ALL
),
spans AS (
    SELECT store_code, sku, unnest(generate_series(
        min(date), (SELECT max(date) FROM sales), INTERVAL 1 DAY))::DATE AS date
    FROM sales GROUP BY store_code, sku
),
series AS (
    SELECT store_code, sku, list(coalesce(units, 0)::DOUBLE ORDER BY date) AS days,
           count(*) FILTER (units > 0) / count(*) AS chance,
           avg(units) FILTER (units > 0) AS size
    FROM spans LEFT JOIN sales USING (store_code, sku, date) GROUP BY ALL
),
smooth AS (
    SELECT store_code, sku,
           list_reduce(list_prepend(chance, list_transform(days, lambda d: (d > 0)::INT::DOUBLE)),
                       lambda a, x: a + 0.1 * (x - a)) AS sale_chance,
           coalesce(list_reduce(list_prepend(size, list_filter(days, lambda d: d > 0)),
                                lambda a, x: a + 0.1 * (x - a)), 0) AS sale_size
    FROM series
)
SELECT *, sale_chance * sale_size AS daily_forecast FROM smooth"""


def unconstrained_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily demand per store and product, corrected for sales missed while the shelf was empty.

    A count of 0 or less empties the shelf until the next count or receipt."""
    sales = pair_sales(spark, tables_dir)
    counts = read_table(spark, tables_dir, "stock_counts").where("on_hand is not null").select(
        *PAIR, F.col("counted_at").alias("at"), F.struct(F.lit(0).alias("kind"), F.col(
            "count_id").alias("id")).alias("order"), (F.col("on_hand") <= 0).alias("empty"))
    receipts = read_table(spark, tables_dir, "receipts").where("units > 0").select(
        *PAIR, F.col("received_at").alias("at"), F.struct(F.lit(1).alias("kind"), F.col(
            "receipt_id").alias("id")).alias("order"), F.lit(False).alias("empty"))
    shelf = shelf_days(sales, counts.unionByName(receipts), PAIR, sales.agg(F.max("date")).scalar())
    return true_demand(shelf).select(*PAIR, "n_days", "empty_days", "observed", "daily_demand")
