"""Declared schemas of the planning tables and their Parquet scans.

Reading with a declared schema skips footer-based inference and fails fast when an upstream
export changes a column type. Each table lives at ``<tables_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEMAND_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("sold_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("store_code", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("units_sold", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("discount_pct", T.DoubleType()),
    T.StructField("on_promo", T.BooleanType()),
    T.StructField("note", T.StringType()),
])

SALES_UPLOAD = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("order_date", "product_id", "product_category", "units_sold", "unit_price",
                 "discount", "store_region", "on_promo", "comments")
])

PRODUCT_CATALOG = T.StructType([
    T.StructField("sku", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("list_price", T.DoubleType()),
    T.StructField("unit_cost", T.DoubleType()),
    T.StructField("launch_date", T.DateType()),
    T.StructField("is_active", T.BooleanType()),
])

STORE_DIRECTORY = T.StructType([
    T.StructField("store_code", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("closed_on", T.DateType()),
    T.StructField("floor_area_m2", T.IntegerType()),
])

REPLENISHMENT_SETTINGS = T.StructType([
    T.StructField("setting_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("lead_time_days", T.IntegerType()),
    T.StructField("service_level", T.DoubleType()),
    T.StructField("ordering_cost", T.DoubleType()),
    T.StructField("holding_cost", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("updated_by", T.StringType()),
])

STOCK_COUNTS = T.StructType([
    T.StructField("count_id", T.LongType()),
    T.StructField("store_code", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("counted_at", T.TimestampType()),
    T.StructField("on_hand", T.IntegerType()),
    T.StructField("count_type", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

RECEIPTS = T.StructType([
    T.StructField("receipt_id", T.LongType()),
    T.StructField("store_code", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("ordered_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("units", T.IntegerType()),
])

SCHEMAS = {
    "demand_lines": DEMAND_LINES,
    "sales_upload": SALES_UPLOAD,
    "product_catalog": PRODUCT_CATALOG,
    "store_directory": STORE_DIRECTORY,
    "replenishment_settings": REPLENISHMENT_SETTINGS,
    "stock_counts": STOCK_COUNTS,
    "receipts": RECEIPTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema (column pruning and filters reach Parquet)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def table_glob(tables_dir: str, name: str) -> str:
    """A path pattern matching the table whether it is stored as one Parquet file or as a
    folder of files; a file stream source needs a folder or a pattern, not a file path."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet*"
