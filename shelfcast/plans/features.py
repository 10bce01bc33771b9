"""Feature jobs: row-offset lags and trailing means over sales lines, the daily feature
frame the tree forecasters learn from, its feature vectors, and the train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.calendar import calendar_columns
from shelfcast.operators.forecasting import with_split
from shelfcast.operators.sequences import LAGS, WINDOWS, sequence_features
from shelfcast.plans import sqltext
from shelfcast.plans.demand import daily_demand, demand_rows
from shelfcast.session import shared_dir

# Rows per block when a product's sales lines are numbered for row-offset features: bounds
# the rows one window task holds, however hot the product.
LINE_BLOCK_ROWS = 1_000_000

LINE_ORDER = ("sold_at", "line_id")


def line_features(spark: SparkSession, tables_dir: str, fill: bool,
                  block_rows: int = LINE_BLOCK_ROWS) -> DataFrame:
    # The blocked plan reads its input four times (bucket counts, blocks, first values,
    # rows); a reliable checkpoint computes the current versions of the feed once instead of
    # re-shuffling the raw feed for every read.
    shared_dir(spark)
    rows = demand_rows(spark, tables_dir).select(
        "line_id", "sku", "sold_at", "units_sold").checkpoint(eager=True)
    return sequence_features(rows, ["sku"], LINE_ORDER, "units_sold", fill=fill,
                             block_rows=block_rows)


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of the same product 1, 7, 14 and 28 sales lines earlier (by sale time, then
    line_id); null where the product has no such line."""
    return line_features(spark, tables_dir, fill=False).select(
        "line_id", "sku", "sold_at", "units_sold", *[f"lag_{k}" for k in LAGS])


_LINE_WINDOW = "PARTITION BY sku ORDER BY sold_at, line_id"

LAG_FEATURES_SQL = "WITH " + sqltext.DEMAND_ROWS + "\nSELECT line_id, sku, sold_at, units_sold, " \
    + ", ".join(f"lag(units_sold, {k}) OVER ({_LINE_WINDOW}) AS lag_{k}" for k in LAGS) \
    + "\nFROM demand_rows"


def rolling_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean units of up to 1, 7, 14 and 28 previous sales lines of the same product, the
    current line excluded; null for a product's first line."""
    return line_features(spark, tables_dir, fill=False).select(
        "line_id", "sku", *[f"rolling_mean_{k}" for k in WINDOWS])


ROLLING_MEANS_SQL = "WITH " + sqltext.DEMAND_ROWS + "\nSELECT line_id, sku, " + ", ".join(
    f"avg(units_sold) OVER ({_LINE_WINDOW} ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING) "
    f"AS rolling_mean_{k}" for k in WINDOWS) + "\nFROM demand_rows"


def fill_nulls_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag and trailing-mean features with warm-up gaps filled from the nearest later
    non-null value of the same product, else the nearest earlier one."""
    return line_features(spark, tables_dir, fill=True).select(
        "line_id", "sku", *[f"lag_{k}" for k in LAGS], *[f"rolling_mean_{k}" for k in WINDOWS])


_FEATURE_COLS = [f"lag_{k}" for k in LAGS] + [f"rolling_mean_{k}" for k in WINDOWS]

FILL_NULLS_ORDERED_SQL = "WITH " + sqltext.DEMAND_ROWS + ",\nraw AS (\n    SELECT line_id, sku, sold_at, " \
    + ", ".join(f"lag(units_sold, {k}) OVER ({_LINE_WINDOW}) AS lag_{k}" for k in LAGS) + ", " \
    + ", ".join(
        f"avg(units_sold) OVER ({_LINE_WINDOW} ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING) "
        f"AS rolling_mean_{k}" for k in WINDOWS) + "\n    FROM demand_rows\n)\nSELECT line_id, sku, " \
    + ", ".join(
        f"coalesce({c}, first_value({c} IGNORE NULLS) OVER ({_LINE_WINDOW} ROWS BETWEEN CURRENT "
        f"ROW AND UNBOUNDED FOLLOWING), last_value({c} IGNORE NULLS) OVER ({_LINE_WINDOW} ROWS "
        f"BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS {c}" for c in _FEATURE_COLS) \
    + "\nFROM raw"


# --------------------------------------------------------------------------- daily frame

DAILY_FEATURES = ("year", "month", "day", "dayofweek", "week", "lag_1", "rolling_mean_7")


def daily_feature_frame_of(daily: DataFrame, by=("sku",)) -> DataFrame:
    """Calendar fields, ``lag_1`` and ``rolling_mean_7`` over a daily series, with warm-up
    gaps filled within the series. A series is bounded by the calendar, so a plain window
    per series is right here."""
    cal = calendar_columns("date", ("year", "month", "day", "dayofweek", "week"))
    framed = daily.select(*by, "date", "units", *[cal[c].alias(c) for c in cal])
    return sequence_features(framed, list(by), ["date"], "units", lags=(1,), windows=(7,))


def daily_feature_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily demand per product with calendar, lag and trailing-mean features."""
    daily = daily_demand(spark, tables_dir)
    return daily_feature_frame_of(daily).select("sku", "date", "units", *DAILY_FEATURES)


_DAY_WINDOW = "PARTITION BY sku ORDER BY date"

DAILY_FEATURE_FRAME_SQL = "WITH " + sqltext.DAILY_DEMAND + f""",
raw AS (
    SELECT sku, date, units,
           CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
           CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) - 1 AS INTEGER) AS dayofweek,
           CAST(weekofyear(date) AS INTEGER) AS week,
           lag(units, 1) OVER ({_DAY_WINDOW}) AS lag_1,
           avg(units) OVER ({_DAY_WINDOW} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_mean_7
    FROM daily
)
SELECT sku, date, units, year, month, day, dayofweek, week, """ + ", ".join(
    f"coalesce({c}, first_value({c} IGNORE NULLS) OVER ({_DAY_WINDOW} ROWS BETWEEN CURRENT ROW "
    f"AND UNBOUNDED FOLLOWING), last_value({c} IGNORE NULLS) OVER ({_DAY_WINDOW} ROWS BETWEEN "
    f"UNBOUNDED PRECEDING AND CURRENT ROW)) AS {c}" for c in ("lag_1", "rolling_mean_7")) \
    + "\nFROM raw"


def feature_vectors(frame: DataFrame, features=DAILY_FEATURES) -> DataFrame:
    """``label`` (units as double) and the ``features`` array of doubles, nulls as 0."""
    if not features:
        raise ValueError("no feature column remains to train on")
    return frame.withColumn("label", F.col("units").cast("double")).withColumn(
        "features", F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0))
                              for c in features]))


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric feature vectors for the tree forecasters, one per product and day."""
    return feature_vectors(daily_feature_frame(spark, tables_dir)).select(
        "sku", "date", "label", "features")


FEATURE_MATRIX_SQL = "WITH " + DAILY_FEATURE_FRAME_SQL[len("WITH "):].replace(
    "\nSELECT sku, date, units, year,", "\n, frame AS (SELECT sku, date, units, year,", 1) \
    + ")\nSELECT sku, date, CAST(units AS DOUBLE) AS label, [" + ", ".join(
        f"coalesce(CAST({c} AS DOUBLE), 0.0)" for c in DAILY_FEATURES) + "] AS features FROM frame"


# --------------------------------------------------------------------------- time split

def time_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's daily demand split into an earlier training and a later test part."""
    return with_split(daily_demand(spark, tables_dir)).select("sku", "date", "units", "is_test")


TIME_SPLIT_SQL = "WITH " + sqltext.DAILY_DEMAND + """
SELECT sku, date, units,
       row_number() OVER (PARTITION BY sku ORDER BY date)
           > floor(CAST(count(*) OVER (PARTITION BY sku) AS DOUBLE) * (1.0::DOUBLE - 0.2::DOUBLE))
           AS is_test
FROM daily"""
