"""The stock book: what counts, receipts and sales together say about each store's stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import seconds_between
from shelfcast.functions.policy import DEFAULT_LEAD_TIME_DAYS, stock_status
from shelfcast.plans import inventory, sqltext
from shelfcast.plans.demand import demand_rows
from shelfcast.sources.tables import read_table

PAIR = ["store_code", "sku"]


def movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goods received (``units_in``) and sold (``units_out``) per store, product and moment."""
    received = read_table(spark, tables_dir, "receipts").select(
        *PAIR, F.col("received_at").alias("at"), F.col("units").alias("units_in"))
    sold = demand_rows(spark, tables_dir).select(
        *PAIR, F.col("sold_at").alias("at"), F.col("units_sold").alias("units_out"))
    return received.unionByName(sold, allowMissingColumns=True).groupBy(*PAIR, "at").agg(
        F.sum("units_in").alias("units_in"), F.sum("units_out").alias("units_out"))


def stock_shrinkage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock lost or found at every count after a pair's first, valued at cost.

    A count is compared with the one before it plus receipts less sales since. Both are running
    totals of one merged, sorted history, so no count is joined with single movements."""
    counts = read_table(spark, tables_dir, "stock_counts").where("on_hand is not null").groupBy(
        *PAIR, F.col("counted_at").alias("at")).agg(
        F.max(F.struct("count_id", "on_hand")).alias("count"))
    # At one moment, movements come before the count, which includes them.
    history = movements(spark, tables_dir).withColumn("count", F.lit(None).cast(
        counts.schema["count"].dataType)).unionByName(counts, allowMissingColumns=True)
    upto = Window.partitionBy(*PAIR).orderBy("at", F.col("count").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    net = F.coalesce("units_in", F.lit(0)) - F.coalesce("units_out", F.lit(0))
    order = Window.partitionBy(*PAIR).orderBy("at")
    off = F.col("count.on_hand") - F.col("moved")  # stock less all movements since the start
    checked = history.withColumn("moved", F.sum(net).over(upto)).where("count is not null").withColumn(
        "before", F.lag(off).over(order)).where("before is not null")
    costs = read_table(spark, tables_dir, "product_catalog").select("sku", "unit_cost")
    expected = F.col("before") + F.col("moved")
    return checked.join(costs, "sku", "left").select(
        "count.count_id", *PAIR, F.col("at").alias("counted_at"), "count.on_hand",
        expected.alias("expected"), (F.col("count.on_hand") - expected).alias("difference"),
        ((F.col("count.on_hand") - expected) * F.col("unit_cost")).alias("value"))


STOCK_SHRINKAGE_SQL = "WITH " + sqltext.DEMAND_ROWS + """,
kept AS (
    SELECT * FROM stock_counts WHERE on_hand IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_code, sku, counted_at ORDER BY count_id DESC) = 1
),
spans AS (
    SELECT *, lag(on_hand) OVER w AS before, lag(counted_at) OVER w AS since
    FROM kept WINDOW w AS (PARTITION BY store_code, sku ORDER BY counted_at)
),
moves AS (
    SELECT store_code, sku, received_at AS at, units FROM receipts
    UNION ALL SELECT store_code, sku, sold_at, -units_sold FROM demand_rows
),
x AS (
    SELECT s.count_id, s.store_code, s.sku, s.counted_at, s.on_hand,
           (before + coalesce(sum(m.units), 0))::BIGINT AS expected
    FROM spans s LEFT JOIN moves m ON m.store_code = s.store_code AND m.sku = s.sku
         AND m.at > since AND m.at <= counted_at
    WHERE since IS NOT NULL GROUP BY s.count_id, s.store_code, s.sku, s.counted_at, s.on_hand, before
)
SELECT x.*, on_hand - expected AS difference, (on_hand - expected) * unit_cost AS value
FROM x LEFT JOIN product_catalog USING (sku)"""


def roll_stock_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every store's last count plus goods received less units sold since, with its status."""
    last = inventory.current_stock(spark, tables_dir).select(*PAIR, "counted_at", "on_hand")
    since = (movements(spark, tables_dir).join(last.select(*PAIR, "counted_at"), PAIR)
             .where("at > counted_at").groupBy(*PAIR).agg(
                 F.sum("units_in").alias("received"), F.sum("units_out").alias("sold")))
    policy = inventory.inventory_policy_store_sku(spark, tables_dir).select(
        *PAIR, "safety_stock", "reorder_point")
    book = last.join(since, PAIR, "left").na.fill(0, ["received", "sold"]).withColumn(
        "book_stock", F.col("on_hand") + F.col("received") - F.col("sold"))
    level = F.greatest("book_stock", F.lit(0))
    return book.join(policy, PAIR, "left").select(
        *PAIR, "counted_at", "on_hand", "received", "sold", "book_stock",
        F.when(F.col("reorder_point").isNotNull(), stock_status(level, "safety_stock", "reorder_point"))
        .alias("status"))


ROLL_STOCK_FORWARD_SQL = "WITH pol AS (" + inventory.INVENTORY_POLICY_STORE_SKU_SQL + "),\n" \
    + sqltext.DEMAND_ROWS + ",\n" + sqltext.CURRENT_STOCK + """,
book AS (
    SELECT store_code, sku, counted_at, on_hand,
           coalesce((SELECT sum(units) FROM receipts r WHERE r.store_code = c.store_code
                     AND r.sku = c.sku AND received_at > counted_at), 0)::BIGINT AS received,
           coalesce((SELECT sum(units_sold) FROM demand_rows d WHERE d.store_code = c.store_code
                     AND d.sku = c.sku AND sold_at > counted_at), 0)::BIGINT AS sold
    FROM current_stock c
),
x AS (SELECT *, on_hand + received - sold AS book_stock FROM book)
SELECT x.*, CASE WHEN reorder_point IS NOT NULL THEN """ + sqltext.status_of(
    "greatest(book_stock, 0)", "safety_stock", "reorder_point") + """ END AS status
FROM x LEFT JOIN (SELECT store_code, sku, safety_stock, reorder_point FROM pol)
     USING (store_code, sku)"""


def lead_time_review(spark: SparkSession, tables_dir: str, covered: float = 0.95) -> DataFrame:
    """Lead times that suppliers keep beside those that planners work with, per product.

    ``covering_days`` are the whole days within which a share of ``covered`` receipts arrived."""
    days = seconds_between("received_at", "ordered_at") / 86400.0
    took = read_table(spark, tables_dir, "receipts").where(
        "units > 0 and ordered_at <= received_at").select("sku", days.alias("days"))
    planned = inventory.settings_for_stats(spark, tables_dir).select(
        "sku", F.col("lead_time_days").alias("planned_days"))
    # Whole days are few, so receipts are counted per product and day first.
    rows = took.join(planned, "sku", "left").na.fill(DEFAULT_LEAD_TIME_DAYS, ["planned_days"])
    stats = rows.groupBy("sku", "planned_days").agg(
        F.count("*").alias("n_receipts"), F.avg("days").alias("mean_days"),
        F.stddev_samp("days").alias("sd_days"),
        F.avg((F.col("days") > F.col("planned_days")).cast("double")).alias("late_share"))
    upto = Window.partitionBy("sku").orderBy("whole")
    covering = (took.groupBy("sku", F.ceil("days").alias("whole")).agg(F.count("*").alias("n"))
                .withColumn("within", F.sum("n").over(upto))
                .withColumn("all", F.sum("n").over(Window.partitionBy("sku")))
                .where(F.col("within") >= F.lit(covered) * F.col("all") - 1e-9)
                .groupBy("sku").agg(F.min("whole").cast("int").alias("covering_days")))
    return stats.join(covering, "sku").select("sku", "n_receipts", "mean_days", "sd_days", "planned_days",
                                              "late_share", "covering_days")


LEAD_TIME_REVIEW_SQL = "WITH " + sqltext.EFFECTIVE_SETTINGS + """,
took AS (
    SELECT sku, (epoch_us(received_at) - epoch_us(ordered_at)) / 86400e6 AS days
    FROM receipts WHERE units > 0 AND ordered_at <= received_at
),
x AS (SELECT t.*, coalesce(lead_time_days, 14) AS planned_days FROM took t LEFT JOIN effective USING (sku))
SELECT sku, count(*) AS n_receipts, avg(days) AS mean_days, stddev_samp(days) AS sd_days, planned_days,
       avg((days > planned_days)::INT) AS late_share,
       quantile_disc(ceil(days), 0.95)::INT AS covering_days
FROM x GROUP BY sku, planned_days"""
