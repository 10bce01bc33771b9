"""Streaming loads of the sales feed: the curated line table and daily units per product.

The feed is read with its declared schema as a file stream (new files are new records, in
delivery order). The stream's state holds the highest revision of every line (see ``tables``), so
a re-delivered record changes nothing, and a restart resumes after the last finished batch."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.calendar import seconds_between, utc_date
from shelfcast.plans.feed import CURATED_COLUMNS, INGEST_DEMAND_LINES_SQL, with_validity
from shelfcast.session import job_dir
from shelfcast.sources.files import write_table
from shelfcast.sources.tables import DEMAND_LINES, table_glob
from shelfcast.streaming.tables import (current_rows, current_table, keep_current, set_aside,
                                        stored)

CURATED_LINES = ("line_id long, revision int, sold_at timestamp, sale_date date, "
                 "ingested_at timestamp, store_code string, channel string, sku string, "
                 "category string, units_sold int, unit_price double, discount_pct double, "
                 "on_promo boolean, quarantine_reason string")
COUNTED_LINES = ("line_id long, revision int, sku string, sale_date date, units_sold int, "
                 "quarantine_reason string")
LATE_RECORDS = "line_id long, revision int, sold_at timestamp, ingested_at timestamp"

LATE_AFTER_SECONDS = 7 * 86_400


def feed_stream(spark: SparkSession, source: str, files_per_batch: int | None = None
                ) -> DataFrame:
    reader = spark.readStream.schema(DEMAND_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def curated_lines_stream(spark: SparkSession, source: str, work_dir: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Bring the curated line table in ``work_dir`` up to date with the feed at ``source`` and
    return it: every line's current version, valid or not, so that an older revision arriving
    late cannot bring back a line whose newest revision is invalid. See :func:`valid_lines` and
    :func:`quarantined_lines`."""
    lines = current_rows(feed_stream(spark, source, files_per_batch), ["line_id"], ["revision"])
    keep_current(with_validity(lines).select(*CURATED_COLUMNS, "quarantine_reason"),
                 f"{work_dir}/lines", f"{work_dir}/checkpoint")
    return current_table(spark, f"{work_dir}/lines", CURATED_LINES, ["line_id"], ["revision"])


def valid_lines(lines: DataFrame) -> DataFrame:
    """One valid current version per line."""
    return lines.where(F.col("quarantine_reason").isNull()).select(*CURATED_COLUMNS)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """The lines whose current version is invalid, each once however often it was delivered."""
    return lines.where(F.col("quarantine_reason").isNotNull())


def stream_demand_lines(spark: SparkSession, tables_dir: str, work_dir: str | None = None
                        ) -> DataFrame:
    """The curated table (one valid current version per line) maintained from the feed read
    as a stream; returns the table after the stream is drained."""
    work = work_dir or job_dir(spark, "stream_demand_lines")
    lines = curated_lines_stream(spark, table_glob(tables_dir, "demand_lines"), work)
    write_table(quarantined_lines(lines), f"{work}/quarantine/{uuid.uuid4().hex}")
    return valid_lines(lines)


# --------------------------------------------------------------------------- daily units

def daily_units_stream(spark: SparkSession, source: str, work_dir: str,
                       files_per_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Bring daily units per (sku, sale_date) up to date with the feed; returns them and the
    records set aside because they came more than seven days after the sale.

    A line counts with its highest on-time revision. The table sums the current lines, so a
    correction moves a line's units even to another product or day."""
    feed = feed_stream(spark, source, files_per_batch)
    delay = seconds_between("ingested_at", "sold_at")
    set_aside(feed.where(delay > LATE_AFTER_SECONDS).select(
        "line_id", "revision", "sold_at", "ingested_at"),
        f"{work_dir}/late_records", f"{work_dir}/late_checkpoint")
    on_time = feed.where(delay <= LATE_AFTER_SECONDS).select(
        "line_id", "revision", "sku", "category", "sold_at", "units_sold")
    keep_current(with_validity(current_rows(on_time, ["line_id"], ["revision"])).select(
        "line_id", "revision", "sku", "sale_date", "units_sold", "quarantine_reason"),
        f"{work_dir}/counted_lines", f"{work_dir}/checkpoint")
    lines = current_table(spark, f"{work_dir}/counted_lines", COUNTED_LINES, ["line_id"],
                          ["revision"])
    daily = lines.where(F.col("quarantine_reason").isNull()).groupBy("sku", "sale_date").agg(
        F.sum("units_sold").alias("units"), F.count("*").alias("lines"))
    return daily, stored(spark, f"{work_dir}/late_records", LATE_RECORDS)


def stream_daily_units(spark: SparkSession, tables_dir: str, work_dir: str | None = None
                       ) -> DataFrame:
    """Daily units per product and day from the feed read as a stream, corrections applied
    and records over seven days late set aside; returns the daily table when drained."""
    work = work_dir or job_dir(spark, "stream_daily_units")
    daily, late = daily_units_stream(spark, table_glob(tables_dir, "demand_lines"), work)
    write_table(late_record_counts(late), f"{work}/late_counts/{uuid.uuid4().hex}")
    return daily


def late_record_counts(late: DataFrame) -> DataFrame:
    """Too-late records per sale date."""
    return late.groupBy(utc_date("sold_at").alias("sale_date")).agg(
        F.count("*").alias("late_records"))


# Reference SQL: the streamed tables equal these batch results over the whole feed.
STREAM_DEMAND_LINES_SQL = INGEST_DEMAND_LINES_SQL

STREAM_DAILY_UNITS_SQL = r"""
WITH on_time AS (
    SELECT * FROM demand_lines WHERE epoch_us(ingested_at) - epoch_us(sold_at) <= 604800000000
),
cur AS (
    SELECT * FROM on_time
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY revision DESC) = 1
),
valid AS (
    SELECT upper(regexp_replace(sku, '^\s+|\s+$', '', 'g')) AS sku,
           CAST(timezone('UTC', sold_at) AS DATE) AS sale_date, units_sold
    FROM cur
    WHERE units_sold IS NOT NULL AND upper(regexp_replace(sku, '^\s+|\s+$', '', 'g')) <> ''
)
SELECT sku, sale_date, CAST(sum(units_sold) AS BIGINT) AS units, count(*) AS lines
FROM valid GROUP BY sku, sale_date"""
