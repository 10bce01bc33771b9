"""Pick one current record per key from a history of versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, for each key, the row that sorts first by ``order`` (give descending columns for
    "latest wins"). One hash exchange on the keys; the window needs no global sort, and
    Spark's window group limit drops losers before the exchange where it can. Ties must be
    broken by ``order`` or be identical rows."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_version_rank", F.row_number().over(w)).where(
        F.col("_version_rank") == 1
    ).drop("_version_rank")
