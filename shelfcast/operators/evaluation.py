"""Scoring and projecting forecasts for every series at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def clamp_at_zero(c: Column | str) -> Column:
    """Floor a point forecast at 0 (a null stays null, unlike ``greatest``)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col < 0, F.lit(0.0)).otherwise(col.cast("double"))


def forecast_metrics(df: DataFrame, by: Sequence[str], actual: str = "units",
                     forecast: str = "forecast") -> DataFrame:
    """MAE, RMSE and MAPE (percent) per series. A zero actual takes the MAPE denominator
    1e-9, so one miss on a zero day dominates; ``n_zero_actuals`` reports how many."""
    y = F.col(actual).cast("double")
    e = y - F.col(forecast).cast("double")
    d = F.when(y == 0, F.lit(1e-9)).otherwise(y)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.lit(100.0) * F.avg(F.abs(e / d))).alias("mape"),
        F.count_if(y == 0).alias("n_zero_actuals"),
    )


def project_forward(preds: DataFrame, by: Sequence[str], forecast: str = "forecast",
                    horizon: int = 30) -> DataFrame:
    """Extend each series' last predictions along a straight line for ``horizon`` days:
    with p1..pn in date order, ``slope = (pn - p(n-6)) / 6`` when n > 7, else 0, and step
    i is dated ``i`` days after pn with value ``max(pn + i * slope, 0)``. The window runs
    over predictions, one row per series and day, and the horizon is generated per series
    by an explode."""
    w_desc = Window.partitionBy(*by).orderBy(F.col("date").desc())
    ranked = preds.withColumn("_r", F.row_number().over(w_desc)).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy(*by)))
    tail = ranked.where(F.col("_r").isin(1, 7)).groupBy(*by).agg(
        F.max(F.when(F.col("_r") == 1, F.col(forecast))).alias("_pn"),
        F.max(F.when(F.col("_r") == 7, F.col(forecast))).alias("_p7"),
        F.max(F.when(F.col("_r") == 1, F.col("date"))).alias("_last_date"),
        F.max("_n").alias("_n"),
    )
    slope = F.when(F.col("_n") > 7, (F.col("_pn") - F.col("_p7")) / 6.0).otherwise(F.lit(0.0))
    steps = tail.withColumn("_slope", slope).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    value = F.col("_pn") + F.col("step") * F.col("_slope")
    return steps.select(
        *by, F.col("step").cast("int"), F.date_add(F.col("_last_date"), F.col("step")).alias("date"),
        F.when(value < 0, F.lit(0.0)).otherwise(value).alias("forecast_demand"),
    )
