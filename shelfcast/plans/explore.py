"""Exploration views over demand rows: best sellers, distributions, seasonality grids and
correlations. Each is one or two aggregates with map-side combining, so a hot product or
month costs no more than any other key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.calendar import calendar_columns
from shelfcast.functions.text import norm_category
from shelfcast.operators.aggregates import (bounded_quantiles, box_stats, correlation_pairs,
                                            grid_means, group_mean, top_k, top_k_global)
from shelfcast.plans import sqltext
from shelfcast.plans.demand import demand_rows
from shelfcast.sources.tables import read_table


def sku_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sku").agg(F.sum("units_sold").cast("bigint").alias("total_units"))


def top_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the most units sold, ties by sku."""
    return top_k_global(sku_totals(demand_rows(spark, tables_dir)), "sku", "total_units", k)


TOP_PRODUCTS_SQL = "WITH " + sqltext.DEMAND_ROWS + """,
totals AS (SELECT sku, CAST(sum(units_sold) AS BIGINT) AS total_units FROM demand_rows GROUP BY sku)
SELECT CAST(row_number() OVER (ORDER BY total_units DESC, sku) AS INTEGER) AS rank, sku, total_units
FROM totals QUALIFY rank <= 10"""


def top_products_by_category(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best sellers within each catalog category (``Unknown`` for products missing
    from the catalog or without a category). The catalog is joined to per-sku totals, one
    row per product, never to sales lines."""
    totals = sku_totals(demand_rows(spark, tables_dir))
    catalog = read_table(spark, tables_dir, "product_catalog").select("sku", "category")
    labelled = totals.join(catalog, "sku", "left").withColumn(
        "category", F.coalesce(F.col("category"), F.lit("Unknown")))
    return top_k(labelled, ["category"], "sku", "total_units", k)


TOP_PRODUCTS_BY_CATEGORY_SQL = "WITH " + sqltext.DEMAND_ROWS + """,
totals AS (SELECT sku, CAST(sum(units_sold) AS BIGINT) AS total_units FROM demand_rows GROUP BY sku),
labelled AS (
    SELECT t.sku, t.total_units, coalesce(c.category, 'Unknown') AS category
    FROM totals t LEFT JOIN product_catalog c ON t.sku = c.sku
)
SELECT category,
       CAST(row_number() OVER (PARTITION BY category ORDER BY total_units DESC, sku) AS INTEGER)
           AS rank,
       sku, total_units
FROM labelled QUALIFY rank <= 10"""


def monthly_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of units per sales line for each calendar month, years pooled."""
    rows = demand_rows(spark, tables_dir).withColumn("month", F.month("date"))
    out = box_stats(rows, ["month"], "units_sold")
    return out.select(F.col("month").cast("int"), "n", "q1", "median", "q3", "lower_whisker",
                      "upper_whisker", "n_outliers")


MONTHLY_BOX_STATS_SQL = "WITH " + sqltext.DEMAND_ROWS + """,
m AS (SELECT CAST(month(date) AS INTEGER) AS month, CAST(units_sold AS DOUBLE) AS v FROM demand_rows),
q AS (
    SELECT month, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3
    FROM m GROUP BY month
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.month, f.n, f.q1, f.median, f.q3,
       min(m.v) FILTER (WHERE m.v >= f.lo AND m.v <= f.hi) AS lower_whisker,
       max(m.v) FILTER (WHERE m.v >= f.lo AND m.v <= f.hi) AS upper_whisker,
       count(*) FILTER (WHERE m.v < f.lo OR m.v > f.hi) AS n_outliers
FROM f JOIN m ON f.month = m.month
GROUP BY f.month, f.n, f.q1, f.median, f.q3"""


def approx_box_stats(spark: SparkSession, tables_dir: str, accuracy: int = 10_000
                     ) -> DataFrame:
    """Approximate quartiles of units per sales line for every product, with exact counts
    and extremes. Each product's sketch has bounded size (rank error about n / accuracy),
    so a product with a third of all lines costs the same memory as a small one, and the
    partial sketches merge map-side."""
    rows = demand_rows(spark, tables_dir)
    v = F.col("units_sold")
    out = bounded_quantiles(rows, ["sku"], "units_sold", [0.25, 0.5, 0.75], accuracy,
                            extra_aggs=[F.min(v).cast("bigint").alias("min_units"),
                                        F.max(v).cast("bigint").alias("max_units")])
    return out.select("sku", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q3"), "min_units", "max_units")


MONTHS = list(range(1, 13))


def weekday_month_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean units per sales line as a weekday (Monday 0) by month grid, years pooled."""
    cal = calendar_columns("date", ("month", "dayofweek"))
    rows = demand_rows(spark, tables_dir).select("units_sold", cal["month"].alias("month"),
                                                 cal["dayofweek"].alias("dayofweek"))
    return grid_means(rows, "dayofweek", "month", "units_sold", MONTHS,
                      [f"m{m}" for m in MONTHS])


WEEKDAY_MONTH_PIVOT_SQL = "WITH " + sqltext.DEMAND_ROWS + """
SELECT CAST(isodow(date) - 1 AS INTEGER) AS dayofweek,
""" + ",\n".join(
    f"       avg(units_sold) FILTER (WHERE month(date) = {m}) AS m{m}" for m in MONTHS
) + "\nFROM demand_rows GROUP BY 1"


CORRELATION_COLUMNS = ("units_sold", "unit_price", "discount_pct")


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of quantity, price and discount over sales lines, every ordered
    pair, null (never an error) for fewer than two rows or a constant column."""
    rows = demand_rows(spark, tables_dir)
    return correlation_pairs(rows, CORRELATION_COLUMNS)


CORRELATION_MATRIX_SQL = "WITH " + sqltext.DEMAND_ROWS + ",\npairs AS (\n" + "\nUNION ALL\n".join(
    f"""    SELECT '{a}' AS col_a, '{b}' AS col_b,
           count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
           corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) AS r,
           var_pop(CAST({a} AS DOUBLE)) FILTER (WHERE {b} IS NOT NULL) AS va,
           var_pop(CAST({b} AS DOUBLE)) FILTER (WHERE {a} IS NOT NULL) AS vb
    FROM demand_rows"""
    for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS
) + """
)
SELECT col_a, col_b, n,
       CASE WHEN n >= 2 AND va > 0 AND vb > 0 THEN greatest(-1.0, least(1.0, r)) END AS r
FROM pairs"""


def monthly_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean units per sales line by calendar month for each product, years pooled."""
    rows = demand_rows(spark, tables_dir).withColumn("month", F.month("date").cast("int"))
    return group_mean(rows, ["sku", "month"], "units_sold", "mean_units", "n_rows")


MONTHLY_SEASONALITY_SQL = "WITH " + sqltext.DEMAND_ROWS + """
SELECT sku, CAST(month(date) AS INTEGER) AS month, avg(units_sold) AS mean_units, count(*) AS n_rows
FROM demand_rows GROUP BY ALL"""


def promo_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean units per sales line on and off promotion per category label, and their ratio
    (null when either side has no lines). Lines with unknown promotion flag are left out."""
    rows = demand_rows(spark, tables_dir).where(F.col("on_promo").isNotNull()).withColumn(
        "category", norm_category("category", "Unknown"))
    v = F.col("units_sold").cast("double")
    out = rows.groupBy("category").agg(
        F.count_if(F.col("on_promo")).alias("promo_lines"),
        F.avg(F.when(F.col("on_promo"), v)).alias("promo_mean_units"),
        F.count_if(~F.col("on_promo")).alias("regular_lines"),
        F.avg(F.when(~F.col("on_promo"), v)).alias("regular_mean_units"))
    return out.withColumn("uplift", F.try_divide(F.col("promo_mean_units"),
                                                 F.col("regular_mean_units")))


PROMO_UPLIFT_SQL = "WITH " + sqltext.DEMAND_ROWS + f"""
SELECT {sqltext.category_label('category')} AS category,
       count(*) FILTER (WHERE on_promo) AS promo_lines,
       avg(units_sold) FILTER (WHERE on_promo) AS promo_mean_units,
       count(*) FILTER (WHERE NOT on_promo) AS regular_lines,
       avg(units_sold) FILTER (WHERE NOT on_promo) AS regular_mean_units,
       CASE WHEN avg(units_sold) FILTER (WHERE NOT on_promo) <> 0
            THEN avg(units_sold) FILTER (WHERE on_promo)
                 / avg(units_sold) FILTER (WHERE NOT on_promo) END AS uplift
FROM demand_rows WHERE on_promo IS NOT NULL GROUP BY 1"""
