"""Jobs that clean a sales file exported by a store system (every value as text) and prepare
it for analysis, and the single cleaning steps on their own.

The cleaning order is fixed: rename columns, null the missing-value tokens, drop repeated
rows, parse the time column (dropping rows that fail), promote mostly-numeric text columns,
standardise the remaining text, impute numeric nulls with medians and text nulls with
``Unknown``, then clip numeric columns to their interquartile fences. Statistics of each
step see only the rows left at that step."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.calendar import calendar_columns, parse_utc_timestamp, utc_date
from shelfcast.functions.text import MISSING_TOKENS, decimal_or_null
from shelfcast.operators import cleaning as C
from shelfcast.operators.sequences import LAGS, WINDOWS, sequence_features
from shelfcast.plans import sqltext
from shelfcast.session import job_dir, shared_dir
from shelfcast.sources.files import write_csv, write_table
from shelfcast.sources.tables import read_table

TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")
PREPARED_BLOCK_ROWS = 1_000_000


def raw_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sales_upload")


# --------------------------------------------------------------------------- single steps

def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upload with lower snake-case column names; rows unchanged."""
    return C.normalize_columns(raw_upload(spark, tables_dir))


NORMALIZE_COLUMNS_SQL = "SELECT * FROM sales_upload"


def bind_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upload projected onto its time, target, product and category columns."""
    df = C.normalize_columns(raw_upload(spark, tables_dir))
    return C.bind_roles(df, C.detect_roles(df.columns))


BIND_ROLES_SQL = """
SELECT order_date AS time_value, units_sold AS target_value, product_id AS product,
       product_category AS category
FROM sales_upload"""


def drop_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct upload row once (exact comparison, null equal to null)."""
    return C.drop_duplicate_rows(raw_upload(spark, tables_dir))


DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM sales_upload"


def parse_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload rows with order_date parsed as a UTC timestamp; unreadable dates dropped."""
    return C.parse_time(C.normalize_columns(raw_upload(spark, tables_dir)), "order_date",
                        TIME_FORMATS)


def _parse_sql(x: str) -> str:
    return (rf"CASE WHEN regexp_full_match({x}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') "
            rf"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') "
            rf"WHEN regexp_full_match({x}, '\d{{4}}-\d{{2}}-\d{{2}}') "
            rf"THEN try_strptime({x}, '%Y-%m-%d') END")


PARSE_TIME_SQL = f"""
SELECT * REPLACE (timezone('UTC', {_parse_sql('order_date')}) AS order_date) FROM sales_upload
WHERE {_parse_sql('order_date')} IS NOT NULL"""

UPLOAD_TEXT = ("product_id", "product_category", "store_region", "on_promo", "comments")
NEVER_PROMOTED = ("order_date", "product_id", "product_category")


def promote_numeric(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which text columns of the upload are mostly numbers: per candidate column, how many
    values parse as decimal literals and whether that is strictly more than 90 % of all
    rows. The table with those columns as doubles is written to ``out_dir`` (by default a fresh
    folder of the job folder)."""
    df = C.normalize_columns(raw_upload(spark, tables_dir))
    candidates = [c for c in df.columns if c not in NEVER_PROMOTED]
    converted, decision = C.promote_numeric(df, candidates)
    converted.write.parquet(f"{out_dir or job_dir(spark, 'promoted_upload')}/promoted")
    return decision


_DECIMAL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _parses(x: str) -> str:
    return f"coalesce(regexp_full_match({sqltext.trim(x)}, {_DECIMAL}), false)"


PROMOTE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {_parses(c)}) AS parsed,
       count(*) FILTER (WHERE {_parses(c)}) / count(*) AS ratio,
       count(*) FILTER (WHERE {_parses(c)}) / count(*) > 0.9 AS promoted,
       count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {_parses(c)}) AS nulled
FROM sales_upload"""
    for c in ("units_sold", "unit_price", "discount", "store_region", "on_promo", "comments"))


def standardize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload text fields trimmed and title-cased; nulls kept, other columns unchanged."""
    df = C.normalize_columns(raw_upload(spark, tables_dir))
    return C.standardize_columns(df, UPLOAD_TEXT)


STANDARDIZE_TEXT_SQL = "SELECT * REPLACE (" + ", ".join(
    f"{sqltext.title(sqltext.trim(c))} AS {c}" for c in UPLOAD_TEXT) + ") FROM sales_upload"


# --------------------------------------------------------------------------- full cleaning

@dataclass
class Cleaned:
    """Result of :func:`clean_sales`: the cleaned rows, the step report, the promotion
    decision, the detected roles, and the raw shape."""
    table: DataFrame
    report: DataFrame
    promotion: DataFrame
    roles: C.Roles
    raw_rows: int
    raw_columns: int


def clean_sales(raw: DataFrame, time_formats=TIME_FORMATS, **roles) -> Cleaned:
    """Run every cleaning step on a raw sales table and count what each step changed.

    Fails before reading any row when no time or target column is found. One shuffle
    removes repeated rows and keeps each distinct row's number of copies; one aggregate
    over the distinct rows then gives every count the report needs and the numeric
    promotion decision (the schema of the result depends on it). The standardised rows are
    checkpointed before the median and quartile passes that follow."""
    spark = raw.sparkSession
    df = C.normalize_columns(raw)
    found = C.detect_roles(df.columns, **roles)
    columns = list(df.columns)

    tokens_nulled = C.null_tokens(df)
    distinct = tokens_nulled.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies")) \
        .withColumn("_time", parse_utc_timestamp(F.col(found.time), time_formats)) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    ok = F.col("_time").isNotNull()
    exempt = {found.time, found.product, found.category}
    candidates = [f.name for f in df.schema.fields
                  if isinstance(f.dataType, T.StringType) and f.name not in exempt]
    others = [c for c in columns if c != found.time]
    aggs = [F.sum("_copies").alias("_raw"), F.count(F.lit(1)).alias("_distinct"),
            F.count_if(ok).alias("_timed")]
    for i, c in enumerate(candidates):
        parses = C.is_decimal_literal(c)
        aggs.append(F.count_if(ok & parses).alias(f"_p{i}"))
        aggs.append(F.count_if(ok & F.col(c).isNotNull() & ~parses).alias(f"_x{i}"))
        # Nulls once promoted: a literal beyond the range of a double becomes one as well.
        aggs.append(F.count_if(ok & decimal_or_null(c).isNull()).alias(f"_d{i}"))
    for i, c in enumerate(others):
        aggs.append(F.count_if(ok & F.col(c).isNull()).alias(f"_n{i}"))
    st = distinct.agg(*aggs).first()
    n_raw, n_dedup, n_timed = st["_raw"] or 0, st["_distinct"], st["_timed"]

    decided = []
    for i, c in enumerate(candidates):
        parsed, nulled = st[f"_p{i}"], st[f"_x{i}"]
        ratio = parsed / n_timed if n_timed else None
        decided.append((c, n_timed, parsed, ratio, bool(ratio is not None and ratio > 0.9),
                        nulled))
    decision = spark.createDataFrame(
        decided, "column_name string, n_rows bigint, parsed bigint, ratio double, "
                 "promoted boolean, nulled bigint")
    promoted = [d[0] for d in decided if d[4]]

    timed = distinct.where(ok).withColumn(found.time, F.col("_time")).select(*columns)
    promoted_df = timed.withColumns({c: decimal_or_null(c) for c in promoted})
    keep_text = [f.name for f in promoted_df.schema.fields
                 if isinstance(f.dataType, T.StringType) and f.name != found.time]
    numeric = C.numeric_columns(promoted_df, exclude=[c for c in exempt if c])
    # Cut the lineage here (a reliable checkpoint in the shared folder): the median and
    # quartile subqueries below would otherwise each re-plan every step above them.
    shared_dir(spark)
    standardized = C.standardize_columns(promoted_df, keep_text).checkpoint(eager=True)
    distinct.unpersist()
    imputed = C.impute_unknown(C.impute_median(standardized, numeric), keep_text)
    clipped = C.clip_outliers_iqr(imputed, numeric, flag_prefix="_clipped_")

    nulled_by = {d[0]: d[5] for d in decided if d[4]}
    report_rows = [(1, "duplicate_rows", None, n_raw - n_dedup),
                   (2, "invalid_time", found.time, n_dedup - n_timed)]
    report_rows += [(3, "promoted", c, nulled_by[c]) for c in promoted]
    null_when_promoted = {c: st[f"_d{i}"] for i, c in enumerate(candidates) if c in nulled_by}
    report_rows += [(4, "imputed", c, null_when_promoted.get(c, st[f"_n{i}"]))
                    for i, c in enumerate(others)]
    report = spark.createDataFrame(
        report_rows, "step_no int, step string, column_name string, affected bigint")
    if numeric:
        clip_counts = clipped.agg(*[F.count_if(f"_clipped_{c}").alias(c) for c in numeric])
        clip_rows = clip_counts.select(F.explode(F.array(*[
            F.struct(F.lit(5).alias("step_no"), F.lit("clipped").alias("step"),
                     F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("affected"))
            for c in numeric])).alias("r")).select("r.*")
        report = report.unionByName(clip_rows)
    return Cleaned(clipped.select(*columns), report, decision, found, n_raw, len(columns))


def clean_sales_upload_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                           ) -> tuple[DataFrame, DataFrame]:
    """Clean the upload and write the cleaned table (Parquet), its CSV export and the
    cleaning report; returns the cleaned table and the report as written."""
    out = out_dir or job_dir(spark, "clean_sales_upload")
    result = clean_sales(raw_upload(spark, tables_dir))
    table = write_table(result.table, f"{out}/cleaned")
    written = spark.read.parquet(table)
    write_csv(written, f"{out}/cleaned_csv")
    report = write_table(result.report, f"{out}/cleaning_report")
    return written, spark.read.parquet(report)


def clean_sales_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning job: the cleaned upload, also written as a table and a CSV export."""
    return clean_sales_upload_run(spark, tables_dir)[0]


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each cleaning step changed: removed repeats, unreadable dates, values nulled by
    numeric promotion, imputed nulls and clipped values, per column."""
    return clean_sales(raw_upload(spark, tables_dir)).report


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the upload before and after cleaning."""
    df = C.normalize_columns(raw_upload(spark, tables_dir))
    time, columns = C.detect_roles(df.columns).time, df.columns
    # Only these two steps of the cleaning remove rows: repeats and unreadable dates.
    counts = C.null_tokens(df).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("raw"),
        F.count_if(parse_utc_timestamp(F.col(time), TIME_FORMATS).isNotNull()).alias("cleaned"))
    stages = [F.struct(F.lit(c).alias("stage"), F.col(c).alias("n_rows"),
                       F.lit(len(columns)).alias("n_columns")) for c in ("raw", "cleaned")]
    return counts.select(F.inline(F.array(*stages)))


# Reference SQL of the full cleaning, for an upload whose quantity, price and discount
# columns are promoted (the case the cleaned schema describes).
_NUMS = ("units_sold", "unit_price", "discount")
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_ALL = ("order_date", "product_id", "product_category", "units_sold", "unit_price", "discount",
        "store_region", "on_promo", "comments")

_CLEAN_CTE = "t AS (SELECT " + ", ".join(
    f"CASE WHEN {c} = '' OR {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in _ALL) \
    + """ FROM sales_upload),
d AS (SELECT DISTINCT * FROM t),
p AS (SELECT * REPLACE (timezone('UTC', """ + _parse_sql("order_date") + """) AS order_date) FROM d
      WHERE """ + _parse_sql("order_date") + """ IS NOT NULL),
n AS (SELECT * REPLACE (""" + ", ".join(
    f"CASE WHEN {_parses(c)} THEN CAST({sqltext.trim(c)} AS DOUBLE) END AS {c}" for c in _NUMS) \
    + ", " + ", ".join(f"{sqltext.title(sqltext.trim(c))} AS {c}" for c in UPLOAD_TEXT) \
    + """) FROM p),
m AS (SELECT """ + ", ".join(f"median({c}) AS m_{c}" for c in _NUMS) + """ FROM n),
i AS (SELECT n.* REPLACE (""" + ", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in _NUMS) \
    + ", " + ", ".join(f"coalesce({c}, 'Unknown') AS {c}" for c in UPLOAD_TEXT) + """) FROM n, m),
q AS (SELECT """ + ", ".join(
    f"quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.75) AS q3_{c}" for c in _NUMS) \
    + """ FROM i),
c AS (SELECT i.* REPLACE (""" + ", ".join(
    f"CASE WHEN q3_{c} - q1_{c} <> 0 AND {c} < q1_{c} - 1.5 * (q3_{c} - q1_{c}) "
    f"THEN q1_{c} - 1.5 * (q3_{c} - q1_{c}) WHEN q3_{c} - q1_{c} <> 0 AND "
    f"{c} > q3_{c} + 1.5 * (q3_{c} - q1_{c}) THEN q3_{c} + 1.5 * (q3_{c} - q1_{c}) ELSE {c} END "
    f"AS {c}" for c in _NUMS) + """) FROM i, q)"""

CLEAN_SALES_UPLOAD_SQL = "WITH " + _CLEAN_CTE + "\nSELECT " + ", ".join(_ALL) + " FROM c"

TABLE_SHAPE_SQL = "WITH " + _CLEAN_CTE + """
SELECT 'raw' AS stage, (SELECT count(*) FROM sales_upload) AS n_rows, 9 AS n_columns
UNION ALL
SELECT 'cleaned' AS stage, (SELECT count(*) FROM c) AS n_rows, 9 AS n_columns"""

CLEANING_REPORT_SQL = "WITH " + _CLEAN_CTE + """
SELECT 1 AS step_no, 'duplicate_rows' AS step, NULL AS column_name,
       (SELECT count(*) FROM t) - (SELECT count(*) FROM d) AS affected
UNION ALL
SELECT 2, 'invalid_time', 'order_date', (SELECT count(*) FROM d) - (SELECT count(*) FROM p)
UNION ALL
""" + "\nUNION ALL\n".join(
    f"SELECT 3, 'promoted', '{c}', (SELECT count(*) FROM p WHERE {c} IS NOT NULL AND NOT "
    f"{_parses(c)})" for c in _NUMS) + "\nUNION ALL\n" + "\nUNION ALL\n".join(
    f"SELECT 4, 'imputed', '{c}', (SELECT count(*) FROM n WHERE {c} IS NULL)"
    for c in _ALL if c != "order_date") + "\nUNION ALL\n" + "\nUNION ALL\n".join(
    f"SELECT 5, 'clipped', '{c}', (SELECT count(*) FROM i, q WHERE q3_{c} - q1_{c} <> 0 AND "
    f"({c} < q1_{c} - 1.5 * (q3_{c} - q1_{c}) OR {c} > q3_{c} + 1.5 * (q3_{c} - q1_{c})))"
    for c in _NUMS)


# --------------------------------------------------------------------------- preparation

def prepare(cleaned: DataFrame, roles: C.Roles, block_rows: int = PREPARED_BLOCK_ROWS
            ) -> DataFrame:
    """Calendar fields of the time column plus lags and trailing means of the target per
    product (ordered by time, then the remaining columns in table order), warm-up gaps
    filled within the product. Without a product column the whole table is one series."""
    cal = calendar_columns(utc_date(roles.time))
    framed = cleaned.withColumns(cal)
    by = [roles.product] if roles.product else []
    rest = [c for c in cleaned.columns if c not in (roles.time, roles.product)]
    if not by:
        framed = framed.withColumn("_series", F.lit(0))
        by = ["_series"]
    out = sequence_features(framed, by, [roles.time, *rest], roles.target, LAGS, WINDOWS,
                            fill=True, block_rows=block_rows, lag_type="double")
    return out.drop("_series")


PREPARED_COLUMNS = (list(_ALL) + ["year", "month", "week", "day", "dayofweek", "quarter",
                                  "is_weekend"]
                    + [f"lag_{k}" for k in LAGS] + [f"rolling_mean_{k}" for k in WINDOWS])


def prepare_sales(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                  ) -> DataFrame:
    """The preparation job: clean the upload, add calendar, lag and trailing-mean features
    per product, and write the cleaned table, the prepared table and the cleaning report."""
    out = out_dir or job_dir(spark, "prepare_sales")
    result = clean_sales(raw_upload(spark, tables_dir))
    write_table(result.report, f"{out}/cleaning_report")
    # The feature plan reads the cleaned rows several times; reading them from the written
    # table cuts the cleaning lineage (and its statistics subqueries) out of every read.
    cleaned = spark.read.parquet(write_table(result.table, f"{out}/cleaned"))
    prepared = prepare(cleaned, result.roles)
    cols = [c for c in PREPARED_COLUMNS if c in prepared.columns]
    path = write_table(prepared.select(*cols), f"{out}/prepared")
    return spark.read.parquet(path)


_PREP_ORDER = ("PARTITION BY product_id ORDER BY order_date, product_category, units_sold, "
               "unit_price, discount, store_region, on_promo, comments")
_PREP_FEATURES = [f"lag_{k}" for k in LAGS] + [f"rolling_mean_{k}" for k in WINDOWS]

PREPARE_SALES_SQL = "WITH " + _CLEAN_CTE + """,
f AS (
    SELECT *, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
           CAST(weekofyear(order_date) AS INTEGER) AS week, CAST(day(order_date) AS INTEGER) AS day,
           CAST(isodow(order_date) - 1 AS INTEGER) AS dayofweek,
           CAST(quarter(order_date) AS INTEGER) AS quarter,
           CASE WHEN isodow(order_date) >= 6 THEN 1 ELSE 0 END AS is_weekend, """ + ", ".join(
    f"CAST(lag(units_sold, {k}) OVER ({_PREP_ORDER}) AS DOUBLE) AS lag_{k}" for k in LAGS) + ", " \
    + ", ".join(f"avg(units_sold) OVER ({_PREP_ORDER} ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING) "
                f"AS rolling_mean_{k}" for k in WINDOWS) + """
    FROM c
)
SELECT """ + ", ".join(_ALL) + ", year, month, week, day, dayofweek, quarter, is_weekend, " \
    + ", ".join(
        f"coalesce({x}, first_value({x} IGNORE NULLS) OVER ({_PREP_ORDER} ROWS BETWEEN CURRENT "
        f"ROW AND UNBOUNDED FOLLOWING), last_value({x} IGNORE NULLS) OVER ({_PREP_ORDER} ROWS "
        f"BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS {x}" for x in _PREP_FEATURES) \
    + " FROM f"
