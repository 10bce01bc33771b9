"""Price slopes per product from distributed sums, steadied by those of similar products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_ERROR = 0.05  # no slope counts as surer than this when the spread in a group is judged
LEAST_SPREAD = 0.1  # products of a group are taken to differ at least this much


def price_slopes(days: DataFrame, key: str) -> DataFrame:
    """Least-squares slope of ln(units) on ln(price) per key, with n_days and std_error.

    Both are null with fewer than 3 days or when prices differ by less than 0.0001. All sums are
    combined within tasks first, so a product with most of the days costs no more than others."""
    x, y = F.log("price"), F.log("units")
    sums = days.groupBy(key).agg(
        F.count("*").alias("n_days"), (F.max("price") - F.min("price")).alias("_range"),
        F.regr_sxx(y, x).alias("_sxx"), F.regr_syy(y, x).alias("_syy"), F.regr_sxy(y, x).alias("_sxy"))
    enough = (F.col("n_days") >= 3) & (F.col("_range") >= 0.0001)
    slope = F.when(enough, F.col("_sxy") / F.col("_sxx"))
    rest = F.greatest(F.col("_syy") - F.col("_sxy") * F.col("_sxy") / F.col("_sxx"), F.lit(0.0))
    return sums.select(key, "n_days", slope.alias("slope"), F.when(
        enough, F.sqrt(rest / (F.col("n_days") - 2) / F.col("_sxx"))).alias("std_error"))


def leaned_on_group(slopes: DataFrame, group: str) -> DataFrame:
    """``slopes`` with ``group_slope`` and ``leaned``, the slope pulled towards it.

    How far products of a group really differ is what their slopes differ more than their errors
    explain. The larger a slope's error beside that, the more it is pulled. The group's slope is
    the mean of its products' slopes, surer ones weighing more. There is one row per product."""
    error = F.col("std_error") * F.col("std_error")
    all_of = Window.partitionBy(group)

    def total(x):
        return F.sum(x).over(all_of)

    weighed = slopes.withColumn("_w", F.when(F.col("slope").isNotNull(), 1 / (error + LEAST_ERROR ** 2)))
    centred = weighed.withColumn("_off", F.col("slope") - total(F.col("_w") * F.col("slope")) / total("_w"))
    beyond = F.try_divide(total(F.col("_w") * F.col("_off") * F.col("_off")) - F.count("_w").over(all_of) + 1,
                          total("_w") - total(F.col("_w") * F.col("_w")) / total("_w"))
    more = F.count("_w").over(all_of) > 1
    spread = centred.withColumn("_spread", F.greatest(F.lit(LEAST_SPREAD ** 2), F.when(more, beyond)))
    grouped = spread.withColumn("group_slope", total(F.col("slope") / (error + F.col("_spread")))
                                / total(F.when(F.col("slope").isNotNull(), 1 / (error + F.col("_spread")))))
    pulled = F.col("group_slope") + (F.col("slope") - F.col("group_slope")) * F.col("_spread") / (
        F.col("_spread") + error)
    return grouped.withColumn("leaned", F.coalesce(pulled, "group_slope")).drop("_w", "_off", "_spread")
