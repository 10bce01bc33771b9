"""Insight jobs: sales KPIs, the turnover proxy, unusual demand days and what-if scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.anomalies import zscore_anomalies
from shelfcast.plans import sqltext
from shelfcast.plans.demand import daily_demand


def sales_kpis_of(daily: DataFrame) -> DataFrame:
    return daily.groupBy("sku").agg(
        F.sum("units").cast("bigint").alias("total_units"),
        F.count(F.lit(1)).alias("n_days"),
        F.avg(F.col("units").cast("double")).alias("avg_daily"),
    )


def sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total units and average daily units per product (days without sales absent)."""
    return sales_kpis_of(daily_demand(spark, tables_dir))


SALES_KPIS_SQL = "WITH " + sqltext.DAILY_DEMAND + """
SELECT sku, CAST(sum(units) AS BIGINT) AS total_units, count(*) AS n_days,
       avg(units) AS avg_daily
FROM daily GROUP BY sku"""


def inventory_turnover_of(daily: DataFrame) -> DataFrame:
    return daily.groupBy("sku").agg(
        F.sum("units").cast("bigint").alias("total_units"),
        (F.sum("units").cast("double") / F.sum("lines")).alias("row_mean"),
    ).withColumn(
        "turnover",
        F.col("total_units") / F.greatest(F.lit(30.0) * F.col("row_mean"), F.lit(1.0)),
    )


def inventory_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The turnover proxy per product: total units over ``max(30 * mean units per line, 1)``.
    It reads no stock data; it equals lines / 30 whenever 30 * mean >= 1."""
    return inventory_turnover_of(daily_demand(spark, tables_dir))


INVENTORY_TURNOVER_SQL = "WITH " + sqltext.DEMAND_ROWS + """
SELECT sku, CAST(sum(units_sold) AS BIGINT) AS total_units, avg(units_sold) AS row_mean,
       sum(units_sold) / greatest(30 * avg(units_sold), 1) AS turnover
FROM demand_rows GROUP BY sku"""


def demand_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates whose total demand over all products has |z| > 2.5 against all dates."""
    total = daily_demand(spark, tables_dir).groupBy("date").agg(
        F.sum("units").cast("bigint").alias("units"))
    return zscore_anomalies(total, [], "units").select("date", "units", "z_score")


_ANOMALY_SQL = """
SELECT {keys}date, units, (units - m) / greatest(coalesce(s, 0), 1e-9) AS z_score
FROM (
    SELECT *, avg(units) OVER w AS m, stddev_samp(units) OVER w AS s
    FROM {source} WINDOW w AS (PARTITION BY {part})
)
WHERE s IS NOT NULL AND abs((units - m) / greatest(s, 1e-9)) > 2.5"""

DEMAND_ANOMALIES_SQL = "WITH " + sqltext.DAILY_DEMAND + """,
total AS (SELECT date, CAST(sum(units) AS BIGINT) AS units, 1 AS one FROM daily GROUP BY date)
""" + _ANOMALY_SQL.format(keys="", source="total", part="one")


def anomalies_by_sku_of(daily: DataFrame) -> DataFrame:
    return zscore_anomalies(daily, ["sku"], "units").select("sku", "date", "units", "z_score")


def anomalies_by_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of unusual demand per product against that product's own daily history."""
    return anomalies_by_sku_of(daily_demand(spark, tables_dir))


ANOMALIES_BY_SKU_SQL = "WITH " + sqltext.DAILY_DEMAND + "\n" + _ANOMALY_SQL.format(
    keys="sku, ", source="daily", part="sku")


def demand_what_if(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and average daily demand per product scaled by factors 0.50 to 1.50 in steps of
    0.05 (21 rows per product, generated per row by an explode)."""
    kpis = sales_kpis(spark, tables_dir)
    scaled = kpis.withColumn("_k", F.explode(F.sequence(F.lit(10), F.lit(30)))).withColumn(
        "factor", F.col("_k") / 20.0)
    return scaled.select(
        "sku", "factor",
        (F.col("total_units") * F.col("factor")).alias("sim_total"),
        (F.col("avg_daily") * F.col("factor")).alias("sim_avg_daily"),
    )


DEMAND_WHAT_IF_SQL = "WITH " + sqltext.DAILY_DEMAND + """,
k AS (SELECT sku, sum(units) AS total_units, avg(units) AS avg_daily FROM daily GROUP BY sku),
f AS (SELECT CAST(i AS DOUBLE) / 20.0 AS factor FROM range(10, 31) t(i))
SELECT sku, factor, total_units * factor AS sim_total, avg_daily * factor AS sim_avg_daily
FROM k, f"""
