"""Demand rows and the daily demand series every analysis starts from.

A sales line can be delivered several times (repeats) and corrected (higher revisions). The
current version of a line is its highest revision; it is a *demand row* when its canonical
sku (trimmed, upper-cased) is present and ``units_sold`` is not null. An invalid current
version drops the line: an older revision never stands in for it.

Every function named like a job takes ``(spark, tables_dir)`` and returns a lazy DataFrame;
``tables_dir`` holds one ``<table>.parquet`` per table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.calendar import calendar_columns, utc_date
from shelfcast.functions.text import norm_category, norm_sku
from shelfcast.operators.aggregates import series_totals
from shelfcast.operators.filters import slice_filter
from shelfcast.operators.versions import latest_per_key
from shelfcast.plans import sqltext
from shelfcast.sources.files import saved
from shelfcast.sources.tables import read_table


# --------------------------------------------------------------------------- building blocks

def current_versions(feed: DataFrame) -> DataFrame:
    """The highest revision of every line_id (copies of one revision are identical)."""
    return latest_per_key(feed, ["line_id"], [F.col("revision").desc()])


def demand_rows_of(feed: DataFrame) -> DataFrame:
    """Valid current versions with canonical ``sku`` and the UTC sale ``date``."""
    cur = current_versions(feed).withColumn("sku", norm_sku("sku"))
    return cur.where(F.col("sku").isNotNull() & F.col("units_sold").isNotNull()).withColumn(
        "date", utc_date("sold_at")
    )


def demand_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand_rows_of(read_table(spark, tables_dir, "demand_lines"))


def daily_demand_of(rows: DataFrame, by=("sku",)) -> DataFrame:
    """One row per series and date with sales: ``units`` (returns included) and ``lines``."""
    return series_totals(rows, list(by), "date", "units_sold", "units", "lines")


def daily_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_demand_of(demand_rows(spark, tables_dir))


# --------------------------------------------------------------------------- jobs

def demand_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily demand per product: units sold and number of sales lines per day."""
    return daily_demand(spark, tables_dir).select("sku", "date", "units", "lines")


DEMAND_TREND_SQL = "WITH " + sqltext.DAILY_DEMAND + "\nSELECT sku, date, units, lines FROM daily"


def demand_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily units per category label (trimmed, title-cased; missing is ``Unknown``)."""
    rows = demand_rows(spark, tables_dir).withColumn("category",
                                                     norm_category("category", "Unknown"))
    return series_totals(rows, ["category"], "date", "units_sold", "units", None).select(
        "date", "category", "units"
    )


DEMAND_BY_CATEGORY_SQL = "WITH " + sqltext.DEMAND_ROWS + f"""
SELECT date, {sqltext.category_label('category')} AS category,
       CAST(sum(units_sold) AS BIGINT) AS units
FROM demand_rows GROUP BY ALL"""


def store_sku_daily_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily units per store and product with the store's sales area. The store directory is
    joined after aggregation, so the join sees one row per (store, sku, day)."""
    daily = daily_demand_of(demand_rows(spark, tables_dir), by=("store_code", "sku"))
    stores = read_table(spark, tables_dir, "store_directory").select("store_code", "area")
    return daily.join(stores, "store_code", "left").select(
        "store_code", "sku", "date", "area", "units", "lines"
    )


STORE_SKU_DAILY_DEMAND_SQL = "WITH " + sqltext.DEMAND_ROWS + """
SELECT d.store_code, d.sku, d.date, s.area,
       CAST(sum(d.units_sold) AS BIGINT) AS units, count(*) AS lines
FROM demand_rows d LEFT JOIN store_directory s ON d.store_code = s.store_code
GROUP BY d.store_code, d.sku, d.date, s.area"""


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar fields of each sales line's UTC sale date."""
    rows = demand_rows(spark, tables_dir)
    cols = calendar_columns("date")
    return rows.select("line_id", "date", *[cols[n].alias(n) for n in
                                            ("year", "month", "week", "day", "dayofweek",
                                             "quarter", "is_weekend")])


CALENDAR_FEATURES_SQL = "WITH " + sqltext.DEMAND_ROWS + """
SELECT line_id, date,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(weekofyear(date) AS INTEGER) AS week, CAST(day(date) AS INTEGER) AS day,
       CAST(isodow(date) - 1 AS INTEGER) AS dayofweek, CAST(quarter(date) AS INTEGER) AS quarter,
       CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM demand_rows"""


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sale date and number of selling days per product."""
    days = demand_rows(spark, tables_dir).select("sku", "date").distinct()
    return days.groupBy("sku").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("active_days"),
    )


DATE_BOUNDS_SQL = "WITH " + sqltext.DEMAND_ROWS + """
SELECT sku, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS active_days
FROM demand_rows GROUP BY sku"""


def dimension_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct product codes and category labels, the value lists of the slice filters."""
    pairs = demand_rows(spark, tables_dir).select(
        "sku", norm_category("category").alias("category")).distinct()
    return (pairs.select(F.explode(F.array(
        F.struct(F.lit("product").alias("dimension"), F.col("sku").alias("value")),
        F.struct(F.lit("category").alias("dimension"), F.col("category").alias("value")))).alias("x"))
        .select("x.*").where("value is not null").distinct())


DIMENSION_VALUES_SQL = "WITH " + sqltext.DEMAND_ROWS + f"""
SELECT DISTINCT 'product' AS dimension, sku AS value FROM demand_rows
UNION
SELECT DISTINCT 'category' AS dimension, {sqltext.title(sqltext.trim('category'))} AS value
FROM demand_rows
WHERE category IS NOT NULL AND {sqltext.trim('category')} <> ''"""


def eligible_series_of(rows: DataFrame, min_rows: int = 60) -> DataFrame:
    """Products with at least ``min_rows`` sales lines (before daily aggregation)."""
    per_day = rows.groupBy("sku", "date").agg(F.count(F.lit(1)).alias("_n"))
    return per_day.groupBy("sku").agg(
        F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_days")
    ).where(F.col("n_rows") >= min_rows)


def eligible_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with enough sales history to forecast: at least 60 sales lines."""
    return eligible_series_of(demand_rows(spark, tables_dir))


ELIGIBLE_SERIES_SQL = "WITH " + sqltext.DEMAND_ROWS + """
SELECT sku, count(*) AS n_rows, count(DISTINCT date) AS n_days
FROM demand_rows GROUP BY sku HAVING count(*) >= 60"""


# --------------------------------------------------------------------------- slice filters

LINE_COLUMNS = ("line_id", "sold_at", "sku", "units_sold")


def demand_slice(spark: SparkSession, tables_dir: str, **wanted) -> DataFrame:
    """Demand rows in a slice (see :func:`slice_filter`).

    Only the current version of a line counts, so all versions of a line must meet. The lines of
    which any version lies in the slice are found first and stored; with their size known, a short
    list is broadcast, and just the versions of these lines are shuffled."""
    feed = read_table(spark, tables_dir, "demand_lines")
    versions = slice_filter(feed.withColumns({"sku": norm_sku("sku"), "date": utc_date("sold_at")}), **wanted)
    touched = saved(versions.select("line_id").distinct(), "slice-lines")
    return slice_filter(demand_rows_of(feed.join(touched, "line_id", "left_semi")), **wanted)


def filter_date_range(spark: SparkSession, tables_dir: str, start=dt.date(2023, 3, 1),
                      end=dt.date(2023, 5, 31)) -> DataFrame:
    """Sales lines whose UTC sale date lies in ``[start, end]``, the whole last day included."""
    return demand_slice(spark, tables_dir, start=start, end=end).select(
        *LINE_COLUMNS)


FILTER_DATE_RANGE_SQL = "WITH " + sqltext.DEMAND_ROWS + """
SELECT line_id, sold_at, sku, units_sold FROM demand_rows
WHERE date BETWEEN DATE '2023-03-01' AND DATE '2023-05-31'"""


def filter_product(spark: SparkSession, tables_dir: str, product="SKU-100000") -> DataFrame:
    """Sales lines of one product (canonical code; ``All`` or None keeps everything)."""
    return demand_slice(spark, tables_dir, product=product).select(*LINE_COLUMNS)


FILTER_PRODUCT_SQL = "WITH " + sqltext.DEMAND_ROWS + """
SELECT line_id, sold_at, sku, units_sold FROM demand_rows WHERE sku = 'SKU-100000'"""


def filter_category(spark: SparkSession, tables_dir: str, category="Home & Kitchen"
                    ) -> DataFrame:
    """Sales lines of one category label (``All`` or None keeps everything)."""
    return demand_slice(spark, tables_dir, category=category).select(*LINE_COLUMNS)


FILTER_CATEGORY_SQL = "WITH " + sqltext.DEMAND_ROWS + f"""
SELECT line_id, sold_at, sku, units_sold FROM demand_rows
WHERE {sqltext.title(sqltext.trim('category'))} = 'Home & Kitchen'"""


def filter_slice(spark: SparkSession, tables_dir: str, start=dt.date(2022, 11, 1),
                 end=dt.date(2023, 1, 31), product="SKU-100000", category="All") -> DataFrame:
    """The combined slice: date range, product and category, each optional, ANDed."""
    rows = demand_slice(spark, tables_dir, start=start, end=end, product=product,
                        category=category)
    return rows.select("line_id", "sold_at", "sku", "category", "units_sold")


FILTER_SLICE_SQL = "WITH " + sqltext.DEMAND_ROWS + """
SELECT line_id, sold_at, sku, category, units_sold FROM demand_rows
WHERE date BETWEEN DATE '2022-11-01' AND DATE '2023-01-31' AND sku = 'SKU-100000'"""
