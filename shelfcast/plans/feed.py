"""Jobs over the point-of-sale feed as delivered: scanning, profiling, data-quality figures,
delivery delays, column cleaning, the CSV sink and the batch load into the curated table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.calendar import seconds_between, utc_date
from shelfcast.functions.text import norm_sku, standardize_text, trim_ws
from shelfcast.operators import cleaning
from shelfcast.operators.aggregates import bounded_quantiles
from shelfcast.plans import sqltext
from shelfcast.plans.demand import current_versions, daily_demand
from shelfcast.session import job_dir
from shelfcast.sources.files import read_csv, write_csv, write_table
from shelfcast.sources.tables import read_table

FEED_NUMBERS = ("units_sold", "unit_price", "discount_pct")

# Rows per task of the quality report, which bounds the keys that a task holds.
QUALITY_TASK_ROWS = 500_000


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales feed read from Parquet with its declared schema, every row unchanged."""
    return read_table(spark, tables_dir, "demand_lines")


SCAN_PARQUET_SQL = "SELECT * FROM demand_lines"


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and null count of every column of the feed (blank text is not null). One
    aggregate pass for all columns."""
    feed = read_table(spark, tables_dir, "demand_lines")
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(c) for c in feed.columns]
    wide = feed.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f.name).alias("null_count"),
                 (F.col("_rows") - F.col(f.name)).alias("non_null_count"))
        for f in feed.schema.fields
    ])).alias("p")).select("p.*")


_SPARK_TYPE = {"line_id": "bigint", "revision": "int", "sold_at": "timestamp",
               "ingested_at": "timestamp", "store_code": "string", "channel": "string",
               "sku": "string", "category": "string", "units_sold": "int",
               "unit_price": "double", "discount_pct": "double", "on_promo": "boolean",
               "note": "string"}

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL) AS non_null_count FROM demand_lines"
    for c, t in _SPARK_TYPE.items())


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The first ``n`` rows of the feed by line_id, then revision, with their position.
    Each task keeps only its own first ``n`` rows (a top-k, not a global sort)."""
    feed = read_table(spark, tables_dir, "demand_lines").select(
        "line_id", "revision", "sold_at", "sku", "units_sold")
    top = feed.orderBy("line_id", "revision").limit(n)
    w = Window.orderBy("line_id", "revision")
    return top.select(F.row_number().over(w).cast("int").alias("position"), *feed.columns)


PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY line_id, revision) AS INTEGER) AS position,
       line_id, revision, sold_at, sku, units_sold
FROM demand_lines ORDER BY line_id, revision LIMIT 50"""


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily data-quality figures of the feed by UTC sale date: rows, repeated rows, lines,
    corrected lines, rows without sku or units, returns and records delivered more than a
    day after the sale. Rows equal in (line_id, revision) are copies, so distinct rows are
    counted as distinct (line_id, revision) pairs instead of over every column.

    Nearly every row has its own pair, so combining before the shuffle would only fill memory.
    Rows are dealt by line once, over more tasks the more rows there are."""
    feed = read_table(spark, tables_dir, "demand_lines")
    tasks = max(spark.sparkContext.defaultParallelism, -(-feed.count() // QUALITY_TASK_ROWS))
    feed = feed.select(
        utc_date("sold_at").alias("sale_date"), "line_id", "revision",
        (F.col("sku").isNull() | (trim_ws("sku") == "")).alias("_no_sku"),
        F.col("units_sold").isNull().alias("_no_units"),
        (F.col("units_sold") < 0).alias("_neg"),
        (seconds_between("ingested_at", "sold_at") > 86_400).alias("_late")).repartition(tasks, "line_id")
    per_version = feed.groupBy("sale_date", "line_id", "revision").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("_no_sku").alias("no_sku"), F.count_if("_no_units").alias("no_units"),
        F.count_if(F.coalesce("_neg", F.lit(False))).alias("neg"),
        F.count_if("_late").alias("late"))
    per_line = per_version.groupBy("sale_date", "line_id").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("versions"),
        F.max(F.col("revision") > 0).alias("corrected"),
        F.sum("no_sku").alias("no_sku"), F.sum("no_units").alias("no_units"),
        F.sum("neg").alias("neg"), F.sum("late").alias("late"))
    return per_line.groupBy("sale_date").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum(F.col("n") - F.col("versions")).cast("bigint").alias("repeat_rows"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("corrected").alias("corrected_lines"),
        F.sum("no_sku").cast("bigint").alias("null_sku_rows"),
        F.sum("no_units").cast("bigint").alias("null_units_rows"),
        F.sum("neg").cast("bigint").alias("negative_units_rows"),
        F.sum("late").cast("bigint").alias("late_rows"))


FEED_QUALITY_REPORT_SQL = r"""
WITH f AS (SELECT *, CAST(timezone('UTC', sold_at) AS DATE) AS sale_date FROM demand_lines),
d AS (SELECT sale_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM f) GROUP BY sale_date),
c AS (
    SELECT sale_date, count(DISTINCT line_id) FILTER (WHERE revision > 0) AS corrected_lines
    FROM f GROUP BY sale_date
)
SELECT f.sale_date, count(*) AS n_rows, count(*) - any_value(d.distinct_rows) AS repeat_rows,
       count(DISTINCT line_id) AS lines, any_value(c.corrected_lines) AS corrected_lines,
       count(*) FILTER (WHERE sku IS NULL OR regexp_replace(sku, '^\s+|\s+$', '', 'g') = '')
           AS null_sku_rows,
       count(*) FILTER (WHERE units_sold IS NULL) AS null_units_rows,
       count(*) FILTER (WHERE units_sold < 0) AS negative_units_rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(sold_at) > 86400000000)
           AS late_rows
FROM f JOIN d ON f.sale_date = d.sale_date JOIN c ON f.sale_date = c.sale_date
GROUP BY f.sale_date"""


def ingest_delay_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000
                           ) -> DataFrame:
    """Approximate delivery-delay percentiles (seconds) per channel and sale month, with
    exact counts and maxima, for choosing lateness thresholds. Sketches keep memory per
    group bounded and merge map-side."""
    feed = read_table(spark, tables_dir, "demand_lines").select(
        "channel", F.trunc(utc_date("sold_at"), "MM").alias("sale_month"),
        seconds_between("ingested_at", "sold_at").alias("delay"))
    out = bounded_quantiles(feed, ["channel", "sale_month"], "delay", [0.5, 0.9, 0.99],
                            accuracy, extra_aggs=[F.max("delay").alias("max_delay")])
    return out.select("channel", "sale_month", "n", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"), "max_delay")


# --------------------------------------------------------------------------- column cleaning

def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity, price and discount of every delivered row with nulls replaced by the
    column median (identifiers untouched)."""
    feed = read_table(spark, tables_dir, "demand_lines").select("line_id", "revision",
                                                                 *FEED_NUMBERS)
    return cleaning.impute_median(feed, FEED_NUMBERS)


IMPUTE_MEDIAN_SQL = """
WITH m AS (SELECT """ + ", ".join(f"median({c}::DOUBLE) AS m_{c}" for c in FEED_NUMBERS) + """
           FROM demand_lines)
SELECT line_id, revision, """ + ", ".join(
    f"coalesce({c}::DOUBLE, m_{c}) AS {c}" for c in FEED_NUMBERS) + " FROM demand_lines, m"


def impute_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sku, category and note of every delivered row with nulls replaced by Unknown."""
    feed = read_table(spark, tables_dir, "demand_lines").select(
        "line_id", "revision", "sku", "category", "note")
    return cleaning.impute_unknown(feed, ["sku", "category", "note"])


IMPUTE_UNKNOWN_SQL = """
SELECT line_id, revision, coalesce(sku, 'Unknown') AS sku,
       coalesce(category, 'Unknown') AS category, coalesce(note, 'Unknown') AS note
FROM demand_lines"""


def clip_outliers_iqr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity, price and discount clipped to their interquartile fences, no row dropped."""
    feed = read_table(spark, tables_dir, "demand_lines").select("line_id", "revision",
                                                                 *FEED_NUMBERS)
    return cleaning.clip_outliers_iqr(feed, FEED_NUMBERS)


def _clip_sql(c: str) -> str:
    lo, hi = f"(q1_{c} - 1.5 * (q3_{c} - q1_{c}))", f"(q3_{c} + 1.5 * (q3_{c} - q1_{c}))"
    return (f"CASE WHEN q3_{c} - q1_{c} <> 0 AND {c} < {lo} THEN {lo} "
            f"WHEN q3_{c} - q1_{c} <> 0 AND {c} > {hi} THEN {hi} ELSE {c}::DOUBLE END AS {c}")


CLIP_OUTLIERS_IQR_SQL = """
WITH q AS (SELECT """ + ", ".join(
    f"quantile_cont({c}::DOUBLE, 0.25) AS q1_{c}, quantile_cont({c}::DOUBLE, 0.75) AS q3_{c}"
    for c in FEED_NUMBERS) + """ FROM demand_lines)
SELECT line_id, revision, """ + ", ".join(_clip_sql(c) for c in FEED_NUMBERS) \
    + " FROM demand_lines, q"


def approx_clip_bounds(spark: SparkSession, tables_dir: str, accuracy: int = 10_000
                       ) -> DataFrame:
    """Approximate interquartile fences of quantity, price and discount, for tables too
    large for exact quantiles: one pass of bounded sketches, exact counts."""
    feed = read_table(spark, tables_dir, "demand_lines")
    wide = feed.agg(*[
        F.struct(F.lit(c).alias("column_name"), F.count(c).alias("n"),
                 F.percentile_approx(F.col(c).cast("double"), [0.25, 0.75], accuracy).alias("q")
                 ).alias(c)
        for c in FEED_NUMBERS])
    rows = wide.select(F.explode(F.array(*[F.col(c) for c in FEED_NUMBERS])).alias("s"))
    q1, q3 = F.col("s.q")[0], F.col("s.q")[1]
    lo, hi = cleaning.iqr_fences(q1, q3)
    return rows.select("s.column_name", "s.n", q1.alias("q1"), q3.alias("q3"),
                       lo.alias("lower"), hi.alias("upper"))


# --------------------------------------------------------------------------- sink

SINK_SCHEMA = T.StructType([T.StructField("sku", T.StringType()),
                            T.StructField("sale_date", T.DateType()),
                            T.StructField("units", T.LongType())])


def sink_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write daily demand per product as a headed UTF-8 CSV folder (sku,sale_date,units;
    dates as yyyy-MM-dd) and return the folder read back with that header and types. Stops with
    an error when what is read back differs from what was written."""
    out = out_dir or job_dir(spark, "daily_demand_csv")
    daily = daily_demand(spark, tables_dir).select(
        "sku", F.col("date").alias("sale_date"), "units")
    path = write_csv(daily, f"{out}/daily_demand")
    back = read_csv(spark, path, SINK_SCHEMA, missing_tokens=None)
    wrote, got = (df.agg(F.count("*"), F.sum(F.xxhash64("sku", "sale_date", F.col("units").cast(
        "long")).cast("decimal(38,0)"))).first() for df in (daily, back))
    if wrote != got:
        raise RuntimeError(f"{path} does not read back as written: {wrote} and {got}")
    return back


SINK_CSV_SQL = "WITH " + sqltext.DAILY_DEMAND + "\nSELECT sku, date AS sale_date, units FROM daily"


# --------------------------------------------------------------------------- curated load

CURATED_COLUMNS = ("line_id", "revision", "sold_at", "sale_date", "ingested_at", "store_code",
                   "channel", "sku", "category", "units_sold", "unit_price", "discount_pct",
                   "on_promo")


def with_validity(lines: DataFrame) -> DataFrame:
    """Sales lines with normalised keys, a sale date and a validity reason (null when valid)."""
    lines = lines.withColumns({
        "sku": norm_sku("sku"), "category": standardize_text("category"),
        "sale_date": utc_date("sold_at")})
    reason = (F.when(F.col("sku").isNull(), F.lit("missing sku"))
              .when(F.col("units_sold").isNull(), F.lit("missing units_sold")))
    return lines.withColumn("quarantine_reason", reason)


def curate(feed: DataFrame) -> DataFrame:
    """Current version of each line, described by :func:`with_validity`."""
    return with_validity(current_versions(feed))


def ingest_demand_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Batch load of the feed into the curated table: one current version per line,
    normalised keys; a line whose current version is invalid goes to quarantine with its
    reason (an older revision never stands in). Writes the curated table partitioned by
    sale month (so date filters prune files) and the quarantine table, then returns the
    curated table as written. Re-running on the same input writes the same rows."""
    out = out_dir or job_dir(spark, "curated_demand_lines")
    # Both outputs come from one pass: keep the curated versions (disk-backed) for the two
    # writes instead of shuffling the feed twice.
    curated = curate(read_table(spark, tables_dir, "demand_lines")).persist(
        StorageLevel.MEMORY_AND_DISK)
    write_table(curated.where(F.col("quarantine_reason").isNotNull()).select(
        *CURATED_COLUMNS, "quarantine_reason"), f"{out}/quarantine")
    # Month partitions, each rebalanced by AQE into files of the advisory size and sorted by
    # day inside, so a date filter prunes to the month and then skips row groups by their
    # sale_date statistics. (Day partitions would mean ~365 tiny files a year for a small
    # feed; months keep the file count proportional to the data.)
    valid = curated.where(F.col("quarantine_reason").isNull()).select(*CURATED_COLUMNS)
    valid = valid.withColumn("sale_month", F.trunc("sale_date", "MM"))
    path = write_table(valid.hint("rebalance", "sale_month").sortWithinPartitions(
        "sale_date", "line_id"), f"{out}/demand_lines", partition_by=["sale_month"],
        rebalance=False)
    curated.unpersist()
    return spark.read.parquet(path).select(*CURATED_COLUMNS)


INGEST_DEMAND_LINES_SQL = """
WITH cur AS (
    SELECT * FROM demand_lines
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY revision DESC) = 1
)
SELECT line_id, revision, sold_at, CAST(timezone('UTC', sold_at) AS DATE) AS sale_date,
       ingested_at, store_code, channel, upper(""" + sqltext.trim("sku") + """) AS sku,
       """ + sqltext.title(sqltext.trim("category")) + """ AS category,
       units_sold, unit_price, discount_pct, on_promo
FROM cur
WHERE units_sold IS NOT NULL AND upper(""" + sqltext.trim("sku") + """) <> ''"""
