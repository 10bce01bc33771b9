"""Exact quantiles of whole columns against numpy, from one value to more than a sketch holds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import exact_quantiles

PROBS = [0.25, 0.5, 0.75]


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 6, 7, 10, 101, 30_000])
def test_quantiles_of_distinct_tied_and_missing_values(spark, n):
    df = spark.range(n).select(
        F.pmod(F.xxhash64("id"), F.lit(1_000_003)).alias("wide"),
        F.when(F.col("id") % 3 > 0, F.lit(7.5)).otherwise(F.col("id") * 1.0).alias("tied"),
        F.when(F.col("id") % 2 == 0, F.col("id")).alias("gaps"))
    got = exact_quantiles(df, df.columns, PROBS).first()["q"]
    rows = df.toPandas()
    for name in df.columns:
        expected = np.quantile(rows[name].dropna().to_numpy(float), PROBS)
        assert got[name] == pytest.approx(expected, rel=1e-12), name


def test_columns_without_values_have_no_quantiles(spark):
    df = spark.range(3).select(F.lit(None).cast("double").alias("none"), "id")
    assert exact_quantiles(df, ["none", "id"], [0.5]).first()["q"].asDict() == {
        "none": [None], "id": [1.0]}
    assert exact_quantiles(df.limit(0), ["id"], [0.5]).first()["q"]["id"] == [None]
