"""Inventory planning jobs: demand statistics, safety stock, reorder point, order quantity,
stock status and the recommendation export, for every product (or store and product) in one
job. Dimension tables (catalog, settings, store directory, current stock) are joined to
per-series statistics, never to sales lines, so joins stay one row per series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import policy as P
from shelfcast.operators import inventory as inv
from shelfcast.operators.budget import orders_in_budget
from shelfcast.operators.inventory import (apply_policy, current_stock_table,
                                           default_settings_for, effective_settings,
                                           recommendations, stock_by_sku)
from shelfcast.operators.merge import merge_latest
from shelfcast.plans import sqltext
from shelfcast.plans.demand import daily_demand, demand_rows
from shelfcast.session import job_dir
from shelfcast.sources.files import saved, write_csv, write_table
from shelfcast.sources.tables import read_table


def daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.demand_stats(daily_demand(spark, tables_dir), ["sku"], "units", "n_days")


def demand_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and spread of daily demand per product, with the annual demand for sizing."""
    return daily_stats(spark, tables_dir).select("sku", "n_days", "mean", "sd", "annual")


_DAILY_STATS = "WITH " + sqltext.DAILY_DEMAND + ",\nstats AS (" + sqltext.stats_of(
    "daily", "units", "sku") + ")"

DEMAND_STATS_SQL = _DAILY_STATS + "\nSELECT sku, n_obs AS n_days, mean, sd, annual FROM stats"


def safety_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Safety stock per product at the default lead time and service level."""
    pol = apply_policy(daily_stats(spark, tables_dir), lead_time=P.DEFAULT_LEAD_TIME_DAYS,
                       service_level=P.DEFAULT_SERVICE_LEVEL,
                       ordering_cost=P.DEFAULT_ORDERING_COST,
                       holding_cost=P.DEFAULT_HOLDING_COST)
    return pol.select("sku", "sd", "safety_stock")


SAFETY_STOCK_SQL = _DAILY_STATS + "\nSELECT sku, sd, 1.65 * sd * sqrt(14) AS safety_stock FROM stats"


def reorder_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reorder point per product at the default lead time and service level."""
    pol = apply_policy(daily_stats(spark, tables_dir), lead_time=P.DEFAULT_LEAD_TIME_DAYS,
                       service_level=P.DEFAULT_SERVICE_LEVEL,
                       ordering_cost=P.DEFAULT_ORDERING_COST,
                       holding_cost=P.DEFAULT_HOLDING_COST)
    return pol.select("sku", "mean", "reorder_point")


REORDER_POINT_SQL = _DAILY_STATS + (
    "\nSELECT sku, mean, mean * 14 + 1.65 * sd * sqrt(14) AS reorder_point FROM stats")


def economic_order_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Economic order quantity per product at the default ordering and holding costs."""
    pol = apply_policy(daily_stats(spark, tables_dir), lead_time=P.DEFAULT_LEAD_TIME_DAYS,
                       service_level=P.DEFAULT_SERVICE_LEVEL,
                       ordering_cost=P.DEFAULT_ORDERING_COST,
                       holding_cost=P.DEFAULT_HOLDING_COST)
    return pol.select("sku", "annual", "eoq")


ECONOMIC_ORDER_QUANTITY_SQL = _DAILY_STATS + (
    "\nSELECT sku, annual, sqrt(2 * annual * 100 / greatest(5, 1e-6)) AS eoq FROM stats")


def current_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest accepted count per (store_code, sku)."""
    return current_stock_table(read_table(spark, tables_dir, "stock_counts"))


def stock_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of each product's total current stock at default parameters."""
    stock = stock_by_sku(current_stock(spark, tables_dir))
    stats = daily_stats(spark, tables_dir).join(stock, "sku", "left")
    pol = apply_policy(stats, lead_time=P.DEFAULT_LEAD_TIME_DAYS,
                       service_level=P.DEFAULT_SERVICE_LEVEL,
                       ordering_cost=P.DEFAULT_ORDERING_COST,
                       holding_cost=P.DEFAULT_HOLDING_COST, current_stock="current_stock")
    return pol.select("sku", "current_stock", "safety_stock", "reorder_point", "status")


STOCK_STATUS_SQL = _DAILY_STATS + ",\n" + sqltext.CURRENT_STOCK + """,
pol AS (
    SELECT s.sku, k.current_stock, 1.65 * s.sd * sqrt(14) AS safety_stock,
           s.mean * 14 + 1.65 * s.sd * sqrt(14) AS reorder_point
    FROM stats s LEFT JOIN sku_stock k ON s.sku = k.sku
)
SELECT sku, current_stock, safety_stock, reorder_point, """ + sqltext.status_of(
    "current_stock", "safety_stock", "reorder_point") + " AS status FROM pol"


def service_level_z(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Safety factor of every stored service level by the step table (no rescaling of
    values written as percent)."""
    s = read_table(spark, tables_dir, "replenishment_settings")
    return s.select("setting_id", "service_level",
                    P.service_level_z("service_level").alias("z"))


SERVICE_LEVEL_Z_SQL = ("SELECT setting_id, service_level, " + sqltext.z_of("service_level")
                       + " AS z FROM replenishment_settings")


def settings_for_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective settings per catalog product."""
    return effective_settings(read_table(spark, tables_dir, "replenishment_settings"),
                              read_table(spark, tables_dir, "product_catalog"))


def service_level_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Safety stock and reorder point of every product at service levels 0.80 to 0.99. The
    20 levels are generated per product row (an explode, not a join)."""
    settings = settings_for_stats(spark, tables_dir).select("sku", "lead_time_days")
    stats = default_settings_for(daily_stats(spark, tables_dir).join(settings, "sku", "left"))
    levels = stats.withColumn("_k", F.explode(F.sequence(F.lit(80), F.lit(99)))).withColumn(
        "level", F.col("_k") / 100.0)
    pol = apply_policy(levels, lead_time="lead_time_days", service_level="level",
                       ordering_cost=P.DEFAULT_ORDERING_COST,
                       holding_cost=P.DEFAULT_HOLDING_COST)
    return pol.select("sku", "level", "z", "lead_time_days", "safety_stock", "reorder_point")


SERVICE_LEVEL_SWEEP_SQL = _DAILY_STATS + ",\n" + sqltext.EFFECTIVE_SETTINGS + """,
lv AS (SELECT k / 100.0 AS level FROM range(80, 100) t(k)),
x AS (
    SELECT s.sku, CAST(lv.level AS DOUBLE) AS level, s.mean, s.sd,
           coalesce(e.lead_time_days, 14) AS lead_time_days
    FROM stats s LEFT JOIN effective e ON s.sku = e.sku, lv
)
SELECT sku, level, """ + sqltext.z_of("level") + """ AS z, lead_time_days,
       (""" + sqltext.z_of("level") + """) * sd * sqrt(lead_time_days) AS safety_stock,
       mean * lead_time_days + (""" + sqltext.z_of("level") + """) * sd * sqrt(lead_time_days)
           AS reorder_point
FROM x"""


def policy_for(stats: DataFrame, settings: DataFrame, stock: DataFrame, keys) -> DataFrame:
    joined = stats.join(settings, "sku", "left").join(stock, list(keys), "left")
    return apply_policy(default_settings_for(joined), current_stock="current_stock")


def inventory_policy_of(spark: SparkSession, tables_dir: str, grain: str = "day") -> DataFrame:
    """Policy per product. ``grain="day"`` takes statistics over daily sums (days without
    sales absent); ``grain="row"`` over individual sales lines, the original arithmetic."""
    if grain == "day":
        stats = daily_stats(spark, tables_dir)
    elif grain == "row":
        stats = inv.demand_stats(demand_rows(spark, tables_dir), ["sku"], "units_sold", "n_rows")
    else:
        raise ValueError(f"unknown grain {grain!r}: use 'day' or 'row'")
    settings = settings_for_stats(spark, tables_dir).drop("setting_id", "defaulted", "rejected")
    stock = stock_by_sku(current_stock(spark, tables_dir))
    return policy_for(stats, settings, stock, ["sku"])


def inventory_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand statistics, safety stock, reorder point, order quantity, current stock and
    stock status for every product with sales."""
    return inventory_policy_of(spark, tables_dir, "day").select(
        "sku", "mean", "sd", "annual", "lead_time_days", "service_level", "z", "safety_stock",
        "reorder_point", "eoq", "current_stock", "status")


def _policy_sql(stats_source: str, value: str) -> str:
    return f"""
stats AS ({sqltext.stats_of(stats_source, value, 'sku')}),
""" + sqltext.EFFECTIVE_SETTINGS + ",\n" + sqltext.CURRENT_STOCK + """,
p AS (
    SELECT s.sku, s.mean, s.sd, s.annual,
           coalesce(e.lead_time_days, 14) AS lead_time_days,
           coalesce(e.service_level, 0.95) AS service_level,
           coalesce(e.ordering_cost, 100.0) AS ordering_cost,
           coalesce(e.holding_cost, 5.0) AS holding_cost, k.current_stock
    FROM stats s LEFT JOIN effective e ON s.sku = e.sku LEFT JOIN sku_stock k ON s.sku = k.sku
),
q AS (
    SELECT *, """ + sqltext.z_of("service_level") + """ AS z FROM p
),
r AS (
    SELECT *, z * sd * sqrt(lead_time_days) AS safety_stock,
           mean * lead_time_days + z * sd * sqrt(lead_time_days) AS reorder_point,
           sqrt(2 * annual * ordering_cost / greatest(holding_cost, 1e-6)) AS eoq
    FROM q
)"""


INVENTORY_POLICY_SQL = "WITH " + sqltext.DAILY_DEMAND + "," + _policy_sql("daily", "units") + """
SELECT sku, mean, sd, annual, lead_time_days, service_level, z, safety_stock, reorder_point, eoq,
       current_stock, """ + sqltext.status_of("current_stock", "safety_stock", "reorder_point") \
    + " AS status FROM r"


def inventory_policy_row_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory policy with statistics over sales lines instead of days."""
    return inventory_policy_of(spark, tables_dir, "row").select(
        "sku", "mean", "sd", "safety_stock", "reorder_point", "eoq", "current_stock", "status")


INVENTORY_POLICY_ROW_GRAIN_SQL = "WITH " + sqltext.DEMAND_ROWS + "," + _policy_sql(
    "demand_rows", "units_sold") + """
SELECT sku, mean, sd, safety_stock, reorder_point, eoq, current_stock, """ \
    + sqltext.status_of("current_stock", "safety_stock", "reorder_point") + " AS status FROM r"


def inventory_policy_store_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy and stock status for every (store, product) pair with sales, from store-level
    daily demand and the pair's own counted stock."""
    from shelfcast.plans.demand import store_sku_daily_demand

    daily = store_sku_daily_demand(spark, tables_dir)
    stats = inv.demand_stats(daily, ["store_code", "sku"], "units", "n_days")
    settings = settings_for_stats(spark, tables_dir).drop("setting_id", "defaulted", "rejected")
    stock = current_stock(spark, tables_dir).select(
        "store_code", "sku",
        F.greatest(F.col("on_hand"), F.lit(0)).cast("bigint").alias("current_stock"))
    pol = policy_for(stats, settings, stock, ["store_code", "sku"])
    return pol.select("store_code", "sku", "mean", "sd", "safety_stock", "reorder_point", "eoq",
                      "current_stock", "status")


INVENTORY_POLICY_STORE_SKU_SQL = "WITH " + sqltext.DEMAND_ROWS + """,
pair_daily AS (
    SELECT store_code, sku, date, sum(units_sold) AS units FROM demand_rows GROUP BY ALL
),
stats AS (""" + sqltext.stats_of("pair_daily", "units", "store_code, sku") + "),\n" \
    + sqltext.EFFECTIVE_SETTINGS + ",\n" + sqltext.CURRENT_STOCK + """,
p AS (
    SELECT s.store_code, s.sku, s.mean, s.sd, s.annual,
           coalesce(e.lead_time_days, 14) AS lead_time_days,
           coalesce(e.service_level, 0.95) AS service_level,
           coalesce(e.ordering_cost, 100.0) AS ordering_cost,
           coalesce(e.holding_cost, 5.0) AS holding_cost,
           CAST(CASE WHEN c.on_hand IS NULL THEN NULL ELSE greatest(c.on_hand, 0) END AS BIGINT)
               AS current_stock
    FROM stats s LEFT JOIN effective e ON s.sku = e.sku
    LEFT JOIN current_stock c ON s.store_code = c.store_code AND s.sku = c.sku
),
q AS (SELECT *, """ + sqltext.z_of("service_level") + """ AS z FROM p),
r AS (
    SELECT *, z * sd * sqrt(lead_time_days) AS safety_stock,
           mean * lead_time_days + z * sd * sqrt(lead_time_days) AS reorder_point,
           sqrt(2 * annual * ordering_cost / greatest(holding_cost, 1e-6)) AS eoq
    FROM q
)
SELECT store_code, sku, mean, sd, safety_stock, reorder_point, eoq, current_stock, """ \
    + sqltext.status_of("current_stock", "safety_stock", "reorder_point") + " AS status FROM r"


def inventory_recommendations(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                              ) -> DataFrame:
    """The inventory job: six recommendation figures per product. Writes the
    recommendations table (Parquet) and a headed UTF-8 CSV export of ``metric,value`` per
    product (one folder per sku), then returns the table as written."""
    out = out_dir or job_dir(spark, "inventory_recommendations")
    recs = recommendations(inventory_policy(spark, tables_dir), ["sku"])
    table = write_table(recs, f"{out}/recommendations")
    written = spark.read.parquet(table)
    # Few bytes but a folder per product: rebalancing by size would leave them all to one task.
    spread = written.repartition(spark.sparkContext.defaultParallelism, "sku")
    write_csv(spread, f"{out}/recommendations_csv", partition_by=["sku"], rebalance=False)
    return written


INVENTORY_RECOMMENDATIONS_SQL = "WITH " + sqltext.DAILY_DEMAND + "," + _policy_sql(
    "daily", "units") + """
SELECT sku, metric, value FROM (
    SELECT sku, CAST(mean AS DOUBLE) AS avg_daily_demand, CAST(sd AS DOUBLE) AS std_daily_demand,
           CAST(safety_stock AS DOUBLE) AS safety_stock,
           CAST(reorder_point AS DOUBLE) AS reorder_point, CAST(eoq AS DOUBLE) AS eoq,
           CAST(current_stock AS DOUBLE) AS current_stock
    FROM r
) UNPIVOT INCLUDE NULLS (value FOR metric IN (avg_daily_demand, std_daily_demand, safety_stock,
                                              reorder_point, eoq, current_stock))"""


def load_replenishment_settings(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Resolve one effective parameter set per catalog product from the settings history.
    Writes the effective settings table and a report of every defaulted field with its
    rejected value (null when the field or the whole setting was missing)."""
    out = out_dir or job_dir(spark, "replenishment_settings")
    eff = settings_for_stats(spark, tables_dir)
    table = write_table(eff, f"{out}/effective_settings")
    written = spark.read.parquet(table)
    report = written.select("sku", "setting_id", F.explode("rejected").alias("r")).select(
        "sku", "setting_id", "r.field", "r.rejected_value")
    write_table(report, f"{out}/defaulted_fields")
    return written.select("sku", "setting_id", "lead_time_days", "service_level",
                          "ordering_cost", "holding_cost", "defaulted")


LOAD_REPLENISHMENT_SETTINGS_SQL = "WITH " + sqltext.EFFECTIVE_SETTINGS + """
SELECT sku, setting_id, lead_time_days, service_level, ordering_cost, holding_cost, defaulted
FROM effective"""


def upsert_current_stock(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Merge stock counts into the current-stock table keyed by (store_code, sku). Counts
    with null ``on_hand`` go to quarantine; the latest ``counted_at`` wins, ties to the
    higher ``count_id``, so a late load of an old count never overwrites a newer one.
    Merging is idempotent and order-independent."""
    out = out_dir or job_dir(spark, "current_stock")
    counts = read_table(spark, tables_dir, "stock_counts")
    write_table(counts.where(F.col("on_hand").isNull()).withColumn(
        "reason", F.lit("null on_hand")), f"{out}/quarantine")
    empty = spark.createDataFrame([], "store_code string, sku string, on_hand int, "
                                      "counted_at timestamp, count_id bigint")
    merged = merge_latest(empty, counts.where(F.col("on_hand").isNotNull()).select(
        "store_code", "sku", "on_hand", "counted_at", "count_id"),
        ["store_code", "sku"], ["counted_at", "count_id"])
    table = write_table(merged, f"{out}/current_stock")
    return spark.read.parquet(table)


UPSERT_CURRENT_STOCK_SQL = "WITH " + sqltext.CURRENT_STOCK + """
SELECT store_code, sku, on_hand, counted_at, count_id FROM current_stock"""


def order_plan_in_budget(spark: SparkSession, tables_dir: str, budget: float | None = None
                         ) -> DataFrame:
    """Order quantities of all products due for reorder that together fit one purchasing budget at
    the lowest yearly ordering and holding cost. Without ``budget`` it is half of what the economic
    order quantities cost. Products without a unit cost get null and stay outside the budget."""
    costs = read_table(spark, tables_dir, "product_catalog").select("sku", "unit_cost")
    due = inventory_policy_of(spark, tables_dir).where(F.col("status").isin("critical", "replenish"))
    orders = saved(due.select("sku", "eoq", "holding_cost").join(costs, "sku", "left"), "orders-due")
    return orders_in_budget(orders, budget).select(
        "sku", "eoq", "unit_cost", "order_units",
        (F.col("unit_cost") * F.col("order_units")).alias("order_cost"))


def reorder_due_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replenishment due per sales area: the (store, product) pairs whose counted stock is
    below the reorder point (status critical or replenish), how many are critical, and the
    total order quantity (one economic order quantity per pair). Pairs of stores missing
    from the directory fall under area ``Unknown``."""
    pol = inventory_policy_store_sku(spark, tables_dir).where(
        F.col("status").isin("critical", "replenish"))
    stores = read_table(spark, tables_dir, "store_directory").select("store_code", "area")
    return pol.join(stores, "store_code", "left").withColumn(
        "area", F.coalesce("area", F.lit("Unknown"))).groupBy("area").agg(
        F.count(F.lit(1)).alias("pairs_due"),
        F.count_if(F.col("status") == "critical").alias("critical_pairs"),
        F.sum("eoq").alias("order_units"))


REORDER_DUE_BY_AREA_SQL = "WITH pol AS (" + INVENTORY_POLICY_STORE_SKU_SQL + """)
SELECT coalesce(s.area, 'Unknown') AS area, count(*) AS pairs_due,
       count(*) FILTER (WHERE p.status = 'critical') AS critical_pairs,
       sum(p.eoq) AS order_units
FROM pol p LEFT JOIN store_directory s ON p.store_code = s.store_code
WHERE p.status IN ('critical', 'replenish')
GROUP BY 1"""
