"""Streaming current stock and store-level stock alerts.

Stock counts arrive as files in load order. Per (store_code, sku) the accepted count with
the latest ``counted_at`` (ties to the higher ``count_id``) is the current stock; a count
loaded late with an older time changes nothing, and counts without ``on_hand`` go to
quarantine. Alerts join the current stock of the pairs touched by a micro-batch to the
pair's fixed policy (safety stock and reorder point from demand history)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.policy import stock_status
from shelfcast.session import job_dir
from shelfcast.sources.tables import STOCK_COUNTS, table_glob
from shelfcast.streaming.tables import (append_rows, current_rows, current_table, keep_current,
                                        set_aside, stored)

CURRENT_STOCK = "store_code string, sku string, on_hand int, counted_at timestamp, count_id long"
QUARANTINE = ("count_id long, store_code string, sku string, counted_at timestamp, "
              "on_hand int, count_type string, loaded_at timestamp")
ALERTS = ("store_code string, sku string, current_stock long, status string, alert boolean, "
          "counted_at timestamp, count_id long")
POLICY = "store_code string, sku string, safety_stock double, reorder_point double"
KEYS = ["store_code", "sku"]
NEWEST = ["counted_at", "count_id"]


def counts_stream(spark: SparkSession, source: str, files_per_batch: int | None = None
                  ) -> DataFrame:
    reader = spark.readStream.schema(STOCK_COUNTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def newest_counts(counts: DataFrame) -> DataFrame:
    """The newest accepted count of every pair in a stream of counts."""
    accepted = counts.where(F.col("on_hand").isNotNull())
    return current_rows(accepted.select(*KEYS, "on_hand", *NEWEST), KEYS, NEWEST)


def current_stock_stream(spark: SparkSession, source: str, work_dir: str,
                         files_per_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Bring the current-stock table in ``work_dir`` up to date with the counts at ``source``;
    returns it and the counts in quarantine."""
    counts = counts_stream(spark, source, files_per_batch)
    set_aside(counts.where(F.col("on_hand").isNull()), f"{work_dir}/quarantine",
              f"{work_dir}/quarantine_checkpoint")
    keep_current(newest_counts(counts), f"{work_dir}/current_stock", f"{work_dir}/checkpoint")
    return (current_table(spark, f"{work_dir}/current_stock", CURRENT_STOCK, KEYS, NEWEST),
            stored(spark, f"{work_dir}/quarantine", QUARANTINE))


def stream_stock_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None
                        ) -> DataFrame:
    """The current-stock table maintained from stock counts read as a stream."""
    work = work_dir or job_dir(spark, "stream_stock_counts")
    return current_stock_stream(spark, table_glob(tables_dir, "stock_counts"), work)[0]


def stock_alerts_stream(spark: SparkSession, source: str, policy: DataFrame, work_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Keep an alert row per (store, sku) pair of ``policy`` that has a current count.
    ``policy`` holds store_code, sku, safety_stock and reorder_point; the first start writes it
    to the work folder, and every micro-batch and restart joins that table."""
    if stored(spark, f"{work_dir}/policy", POLICY).isEmpty():
        append_rows(policy.select(*KEYS, "safety_stock", "reorder_point"), f"{work_dir}/policy")
    fixed = stored(spark, f"{work_dir}/policy", POLICY)
    on_hand = F.greatest(F.col("on_hand"), F.lit(0))
    status = stock_status(on_hand, "safety_stock", "reorder_point")
    alerts = newest_counts(counts_stream(spark, source, files_per_batch)).join(fixed, KEYS).select(
        *KEYS, on_hand.cast("long").alias("current_stock"), status.alias("status"),
        status.isin("critical", "replenish").alias("alert"), *NEWEST)
    keep_current(alerts, f"{work_dir}/alerts", f"{work_dir}/checkpoint")
    return current_table(spark, f"{work_dir}/alerts", ALERTS, KEYS, NEWEST).drop(*NEWEST)


def stream_stock_alerts(spark: SparkSession, tables_dir: str, work_dir: str | None = None
                        ) -> DataFrame:
    """Store-level stock status alerts kept current as stock counts stream in; demand and
    planner settings are fixed inputs."""
    from shelfcast.plans.inventory import inventory_policy_store_sku

    work = work_dir or job_dir(spark, "stream_stock_alerts")
    policy = inventory_policy_store_sku(spark, tables_dir)
    return stock_alerts_stream(spark, table_glob(tables_dir, "stock_counts"), policy, work)


# Reference SQL: the streamed tables equal these batch results over all counts.
def _sql():
    from shelfcast.plans import inventory

    current = inventory.UPSERT_CURRENT_STOCK_SQL
    policy = inventory.INVENTORY_POLICY_STORE_SKU_SQL
    alerts = ("SELECT store_code, sku, current_stock, status, "
              "status IN ('critical', 'replenish') AS alert FROM (" + policy + ") "
              "WHERE current_stock IS NOT NULL")
    return current, alerts


STREAM_STOCK_COUNTS_SQL, STREAM_STOCK_ALERTS_SQL = _sql()
