"""Forecasts per store, area and chain that add up, and shifts in the level of demand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.hierarchy import projected, reconciled
from shelfcast.operators.neighbours import nearest_items
from shelfcast.operators.profiles import (SLOTS, common_profile, leaned, sales_profiles,
                                          slots_of)
from shelfcast.operators.seasons import split_seasons
from shelfcast.operators.segments import level_starts
from shelfcast.operators.shelf import smoothed_sales
from shelfcast.plans.demand import daily_demand_of, demand_rows
from shelfcast.sources.files import saved
from shelfcast.sources.tables import read_table
from shelfcast.workers import ship_package


def reconciled_forecasts(spark: SparkSession, tables_dir: str, horizon: int = 30) -> DataFrame:
    """Daily forecasts of each product with enough history, for stores, areas and the whole chain.

    Total and areas sell on most days and are forecast with trend and seasons. Single stores often
    do not, so theirs come from how often and how much they sell; the areas then lend them their
    seasons when all levels are made to add up."""
    rows = demand_rows(spark, tables_dir)
    stores = read_table(spark, tables_dir, "store_directory").select("store_code", "area")
    daily = saved(daily_demand_of(rows, by=("store_code", "sku")).join(stores, "store_code", "left"),
                  "store-sales")
    last = daily.agg(F.max("date")).first()[0]
    if last is None:  # nothing was sold yet, so there is nothing to forecast
        last = dt.date(1970, 1, 1)
    enough = daily.groupBy("sku").agg(F.sum("lines").alias("n")).where("n >= 60").select("sku")
    daily = daily.join(enough, "sku", "left_semi")
    total = projected(daily.groupBy("sku", "date").agg(F.sum("units").alias("units")), ["sku"], last,
                      horizon)
    area = projected(daily.groupBy("sku", "area", "date").agg(F.sum("units").alias("units")),
                     ["sku", "area"], last, horizon)
    store = (smoothed_sales(daily, ["sku", "area", "store_code"], F.lit(last))
             .select("sku", "area", "store_code",
                     F.array_repeat("daily_forecast", horizon).alias("base")))
    base = None
    for level, part in (("total", total), ("area", area), ("store", store)):
        part = part.withColumn("level", F.lit(level))
        base = part if base is None else base.unionByName(part, allowMissingColumns=True)
    return reconciled(base.select("sku", "level", "area", "store_code", "base"), "sku", last)


def product_days(spark: SparkSession, tables_dir: str, min_lines: int = 60) -> DataFrame:
    """One row per product with at least ``min_lines`` sales lines: its selling days (as day
    numbers), their units, and the last day of any product. The calendar bounds a row's size,
    however much the product sells."""
    rows = demand_rows(spark, tables_dir).groupBy("sku", "date").agg(
        F.sum("units_sold").alias("units"), F.count("*").alias("lines"))
    products = saved(rows.groupBy("sku").agg(
        F.collect_list(F.struct(F.unix_date("date").alias("day"), "units")).alias("sold"),
        F.max("date").alias("last"), F.sum("lines").alias("lines")), "product-days")
    return products.withColumn("last", F.unix_date(products.agg(F.max("last")).scalar())).where(
        F.col("lines") >= min_lines).select("sku", "last", "sold.day", "sold.units")


def demand_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The levels of weekly demand of each product with enough history, and when each began. Only
    whole weeks, Monday to Sunday, count."""
    ship_package(spark)

    def cut(batches):
        for batch in batches:
            found = []
            for sku, last, days, units in zip(*(c.to_pylist() for c in batch.columns)):
                # Day 4 of the epoch is a Monday.
                first, stop = -((4 - min(days)) // 7), (last + 1 - 4) // 7
                if stop <= first:
                    continue
                week = (np.array(days) - 4) // 7 - first
                inside = (week >= 0) & (week < stop - first)
                weekly = np.bincount(week[inside], np.array(units, float)[inside], stop - first)
                starts = level_starts(weekly)
                found += [(sku, 4 + 7 * (first + a), b - a, float(weekly[a:b].mean()))
                          for a, b in zip(starts, [*starts[1:], len(weekly)])]
            columns = list(zip(*found)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int32()).cast(pa.date32()),
                 pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.float64())],
                names=["sku", "first_week", "weeks", "mean_units"])

    return product_days(spark, tables_dir).mapInArrow(
        cut, "sku string, first_week date, weeks bigint, mean_units double")


def seasonal_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily demand of each product with enough history as trend, season and rest."""
    ship_package(spark)

    def split(batches):
        for batch in batches:
            for sku, last, days, units in zip(*(c.to_pylist() for c in batch.columns)):
                first = min(days)
                daily = np.zeros(last - first + 1, np.int64)
                daily[np.array(days) - first] = units
                dates = pa.array(np.arange(first, last + 1, dtype=np.int32)).cast(pa.date32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([sku] * len(daily)), dates, pa.array(daily),
                     *map(pa.array, split_seasons(daily.astype(float)))],
                    names=["sku", "date", "units", "trend", "season", "rest"])

    return product_days(spark, tables_dir).mapInArrow(
        split, "sku string, date date, units bigint, trend double, season double, rest double")


def profiled_products(daily: DataFrame, catalog: DataFrame, min_lines: int) -> DataFrame:
    """Every product sold or listed, with its sales profile (see ``operators.profiles``), whether it
    is ``established``, and ``vector``: its profile, leaned on its category, and its price."""
    own = sales_profiles(daily, "sku", daily.agg(F.max("date")).scalar())
    even = F.array_repeat(F.lit(0.0), SLOTS)
    products = own.join(catalog.select("sku", "category", "list_price"), "sku", "full").select(
        "sku", F.coalesce("category", F.lit("Unknown")).alias("category"), "list_price",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_lines", "n_days", "units")],
        F.coalesce("level", F.lit(0.0)).alias("level"), F.coalesce("sold", even).alias("sold"),
        F.coalesce("expected", even).alias("expected")).withColumn(
        "established", F.col("n_lines") >= min_lines)
    products = saved(products, "product-profiles")
    common = common_profile(products.where("established"), "category")
    # A tenfold price sets products as far apart as a slot with half the usual sales.
    price = F.log10(F.greatest(F.coalesce("list_price", F.lit(1.0)), F.lit(0.01))) / 2
    return saved(products.join(common, "category", "left").withColumn(
        "common", F.coalesce("common", F.array_repeat(F.lit(1.0), SLOTS))).withColumn(
        "profile", leaned("common")).withColumn("vector", F.concat("profile", F.array(price))),
        "product-vectors")


def thin_forecasts(products: DataFrame, last: dt.date, horizon: int = 30, k: int = 10,
                   trust: float = 28.0) -> DataFrame:
    """Forecasts of the products that are not established, from :func:`profiled_products`.

    The ``k`` established products with the nearest profiles and prices lend their level, which
    counts for ``trust`` days of own history, and their weekdays and months. Without established
    products a product keeps its own level and its category's profile."""
    thin, old = products.where("not established"), products.where("established")
    near = nearest_items(thin.select("sku", "vector"), old.select("sku", "vector"), "sku", k)
    lent = (near.select("sku", F.explode("near.item").alias("like"))
            .join(old.select(F.col("sku").alias("like"), F.col("level").alias("_level"),
                             F.col("profile").alias("_profile")), "like")
            .groupBy("sku").agg(
                F.avg("_level").alias("like_level"), F.array_sort(F.collect_list("like")).alias("like"),
                F.array(*[F.avg(F.get("_profile", F.lit(j))) for j in range(SLOTS)]).alias("_near")))
    level = (F.col("units") + trust * F.coalesce("like_level", "level")) / (F.col("n_days") + trust)
    weekday, month = slots_of(F.col("date"))
    return (thin.join(lent, "sku", "left").withColumn("_near", F.coalesce("_near", "common"))
            .select("sku", "n_lines", "like", level.alias("level"), leaned("_near").alias("_shape"),
                    F.explode(F.sequence(F.lit(last + dt.timedelta(1)),
                                         F.lit(last + dt.timedelta(horizon)))).alias("date"))
            .select("sku", "date", (F.col("level") * F.get("_shape", weekday)
                                    * F.get("_shape", month)).alias("daily_forecast"),
                    "level", "n_lines", F.coalesce("like", F.array().cast("array<string>")).alias("like")))


def forecast_new_products(spark: SparkSession, tables_dir: str, min_lines: int = 60) -> DataFrame:
    """Thirty days of demand for every product with under ``min_lines`` sales lines, listed products
    without any sale included, from established products that sell alike."""
    daily = saved(daily_demand_of(demand_rows(spark, tables_dir)), "daily-demand")
    last = daily.agg(F.max("date")).first()[0]
    if last is None:  # nothing was sold yet, so there is nothing to learn from
        last = dt.date(1970, 1, 1)
    products = profiled_products(daily, read_table(spark, tables_dir, "product_catalog"), min_lines)
    return thin_forecasts(products, last)
