"""Demand behind thin or interrupted sales: series of days per store and product.

A series runs from its first sales day to one common last day; days without a row count as 0."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import utc_date
from shelfcast.workers import ship_package


def smoothed_sales(sales: DataFrame, by: Sequence[str], last: Column, rate: float = 0.1) -> DataFrame:
    """Per series the smoothed chance of a sale on a day, size of a sale, and their product.

    ``sales`` has ``date`` and ``units``. Both figures start at the series' plain average and move
    ``rate`` of the way to each new day's (or each new sale's) value. Written out, a value k steps
    before the end weighs ``rate * (1 - rate) ** k``, so sums do the work of the recursion."""
    keep = F.lit(1 - rate)
    latest = Window.partitionBy(*by).orderBy(F.desc("date"))
    sold = F.col("units") > 0
    ages = sales.withColumns({"_last": last, "_sale": F.when(sold, 1)}).withColumn(
        "_later", F.count("_sale").over(latest.rowsBetween(Window.unboundedPreceding, -1)))
    sums = ages.groupBy(*by).agg(
        (F.datediff(F.max("_last"), F.min("date")) + 1).alias("n_days"), F.count("_sale").alias("n_sales"),
        F.sum(F.when(sold, F.pow(keep, F.datediff("_last", "date")))).alias("_days"),
        F.sum(F.when(sold, F.col("units") * F.pow(keep, "_later"))).alias("_units"),
        F.avg(F.when(sold, F.col("units"))).alias("_mean"))
    chance = F.pow(keep, "n_days") * F.col("n_sales") / F.col("n_days") + rate * F.col("_days")
    size = F.pow(keep, "n_sales") * F.col("_mean") + rate * F.col("_units")
    return sums.select(*by, F.coalesce(chance, F.lit(0.0)).alias("sale_chance"),
                       F.coalesce(size, F.lit(0.0)).alias("sale_size")).withColumn(
        "daily_forecast", F.col("sale_chance") * F.col("sale_size"))


def shelf_days(sales: DataFrame, events: DataFrame, by: Sequence[str], last: Column) -> DataFrame:
    """Per series: n_days, empty_days, all units sold, those sold on other than empty days, and the
    sales above 0 of each empty day.

    ``events`` has ``at``, ``order`` (sorts events of one moment) and ``empty``: what the shelf
    looked like. A day is empty when the latest event before its end says so. Days are never
    spelled out: each event or sale stands for the days up to the next one."""
    marks = events.groupBy(*by, utc_date("at").alias("date")).agg(
        F.max_by("empty", F.struct("at", "order")).alias("empty"))
    days = (sales.select(*by, "date", F.greatest("units", F.lit(0)).alias("units"))
            .unionByName(marks, allowMissingColumns=True)
            .groupBy(*by, "date").agg(F.max("units").alias("units"), F.max("empty").alias("empty")))
    order = Window.partitionBy(*by).orderBy("date")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = (days.withColumns({
        "empty": F.coalesce(F.last("empty", ignorenulls=True).over(upto), F.lit(False)),
        "_first": F.min(F.when(F.col("units").isNotNull(), F.col("date"))).over(Window.partitionBy(*by)),
        "_next": F.lead("date").over(order), "_stop": F.date_add(last, 1)})
        .withColumn("_days", F.greatest(F.lit(0), F.datediff(
            F.least("_next", "_stop"), F.greatest("date", "_first")))))
    return spans.where("_first is not null").groupBy(*by).agg(
        F.datediff(F.max("_stop"), F.min("_first")).cast("bigint").alias("n_days"),
        F.sum(F.when(F.col("empty"), F.col("_days")).otherwise(0)).alias("empty_days"),
        F.sum("units").alias("sold"),
        F.sum(F.when(~F.col("empty"), F.col("units")).otherwise(0)).alias("sold_open"),
        F.collect_list(F.when(F.col("empty") & (F.col("units") > 0), F.col("units").cast("double")))
        .alias("held"))


def excess_share(rate: float, sold: float) -> float:
    """Chance of exactly ``sold`` units of Poisson demand, given that it is no lower."""
    total = term = 1.0
    k = sold
    while term > 1e-17 * total and total < 1e300:
        k += 1
        term *= rate / k
        total += term
    return 1.0 / total


def poisson_rate(days: float, sold: float, held: Sequence[float]) -> float:
    """Most likely Poisson rate when ``days`` days sold ``sold`` units in all, and further days at
    least ``held`` units each.

    The likelihood's slope falls with the rate and changes sign between the mean of the open days
    and the same with all held sales added, so halving finds the rate."""
    low, high = sold / days, (sold + sum(held)) / days
    while True:
        rate = (low + high) / 2
        if rate <= low or rate >= high:
            return rate
        if sold + sum(x * excess_share(rate, x) for x in held) > days * rate:
            low = rate
        else:
            high = rate


def true_demand(shelf: DataFrame) -> DataFrame:
    """``shelf`` (from :func:`shelf_days`) with ``observed``, the mean sales per day, and
    ``daily_demand``, the most likely Poisson rate when sales on empty days are only a lower bound.
    It is null when every day is empty."""
    ship_package(shelf.sparkSession)

    @F.pandas_udf("double")
    def rate(days: pd.Series, sold: pd.Series, held: pd.Series) -> pd.Series:
        return pd.Series([poisson_rate(n, s, list(h)) if n and len(h) else s / n if n else None
                          for n, s, h in zip(days, sold, held)], dtype="float64")

    return shelf.withColumns({
        "observed": F.col("sold") / F.col("n_days"),
        "daily_demand": rate((F.col("n_days") - F.col("empty_days")).cast("double"),
                             F.col("sold_open").cast("double"), "held")})
