"""Unusual demand: two-sided z-score test of each point against its own series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zscore_anomalies(df: DataFrame, by: Sequence[str], value: str, threshold: float = 2.5,
                     sd_floor: float = 1e-9) -> DataFrame:
    """Rows whose ``z = (value - mean) / max(sample sd, sd_floor)`` exceeds ``threshold`` in
    absolute value, with a ``z_score`` column; mean and sd are over each series.

    Statistics come from a grouped aggregate joined back on the series key rather than an
    unordered window, so a series never has to sit in one task: the per-series table has
    one row per series and is broadcast when small. With no keys the single statistics row
    is broadcast to every task."""
    v = F.col(value).cast("double")
    keys = list(by) or ["_all"]
    base = df if by else df.withColumn("_all", F.lit(0))
    stats = base.groupBy(*keys).agg(F.avg(v).alias("_mean"), F.stddev_samp(v).alias("_sd"))
    joined = base.join(stats if by else F.broadcast(stats), keys)
    z = (v - F.col("_mean")) / F.greatest(F.coalesce(F.col("_sd"), F.lit(0.0)), F.lit(sd_floor))
    flagged = joined.withColumn("z_score", F.when(F.col("_sd").isNotNull(), z))
    return flagged.where(F.abs(F.col("z_score")) > threshold).drop("_mean", "_sd", "_all")
