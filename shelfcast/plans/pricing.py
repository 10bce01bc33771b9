"""How demand reacts to price, per product and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.elasticity import leaned_on_group, price_slopes
from shelfcast.plans import sqltext
from shelfcast.plans.demand import demand_rows
from shelfcast.sources.tables import read_table


def price_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price response per product: the change of ln(units) per change of ln(price) from day to day.
    Products with little evidence lean on their category."""
    days = demand_rows(spark, tables_dir).groupBy("sku", "date").agg(
        F.sum("units_sold").alias("units"),
        F.avg(F.when(F.col("unit_price") > 0, F.col("unit_price"))).alias("price"))
    catalog = read_table(spark, tables_dir, "product_catalog").select("sku", "category")
    own = price_slopes(days.where("price is not null and units > 0"), "sku").join(
        catalog, "sku", "left").withColumn("category", F.coalesce("category", F.lit("Unknown")))
    return leaned_on_group(own, "category").select(
        "sku", "category", "n_days", F.col("slope").alias("own_response"), "std_error",
        F.col("group_slope").alias("category_response"), F.col("leaned").alias("response"))


PRICE_RESPONSE_SQL = "WITH " + sqltext.DEMAND_ROWS + """,
days AS (
    SELECT sku, sum(units_sold) AS units, avg(unit_price) FILTER (unit_price > 0) AS price
    FROM demand_rows GROUP BY sku, date
    HAVING sum(units_sold) > 0 AND avg(unit_price) FILTER (unit_price > 0) IS NOT NULL
),
fits AS (
    SELECT sku, count(*) AS n_days, count(*) >= 3 AND max(price) - min(price) >= 0.0001 AS enough,
           regr_sxx(ln(units), ln(price)) AS sxx, regr_syy(ln(units), ln(price)) AS syy,
           regr_sxy(ln(units), ln(price)) AS sxy
    FROM days GROUP BY sku
),
own AS (
    SELECT sku, coalesce(category, 'Unknown') AS category, n_days,
           CASE WHEN enough THEN sxy / sxx END AS slope,
           CASE WHEN enough THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n_days - 2) / sxx) END AS se
    FROM fits LEFT JOIN product_catalog USING (sku)
),
weighed AS (SELECT *, CASE WHEN slope IS NOT NULL THEN 1 / (se * se + 0.0025) END AS w FROM own),
centres AS (SELECT category, sum(w * slope) / sum(w) AS centre FROM weighed GROUP BY category),
spreads AS (
    SELECT category, greatest(0.01, coalesce(
        CASE WHEN count(w) > 1 THEN (sum(w * (slope - centre) * (slope - centre)) - count(w) + 1)
             / (sum(w) - sum(w * w) / sum(w)) END, 0)) AS spread
    FROM weighed JOIN centres USING (category) GROUP BY category
),
groups AS (
    SELECT category, any_value(spread) AS spread,
           sum(slope / (se * se + spread)) / sum(1 / (se * se + spread)) AS response
    FROM own JOIN spreads USING (category) GROUP BY category
)
SELECT sku, category, n_days, slope AS own_response, se AS std_error, response AS category_response,
       coalesce(response + (slope - response) * spread / (spread + se * se), response) AS response
FROM own LEFT JOIN groups USING (category)"""
