"""When a product sells: its demand by weekday and month against its own average day.

A profile has 19 slots, Monday to Sunday and January to December. Little evidence in a slot leans
on what similar products show there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 19
EVIDENCE = 20.0  # units that the profile leaned on counts for in each slot


def slots_of(date: Column) -> tuple[Column, Column]:
    """The numbers of a date's weekday slot and month slot."""
    return F.weekday(date), F.month(date) + 6


def in_slot(date: Column, slot: int) -> Column:
    weekday, month = slots_of(date)
    return (weekday if slot < 7 else month) == slot


def days_in_slot(days: str, slot: int) -> Column:
    return F.size(F.filter(days, lambda d: in_slot(d, slot)))


def sales_profiles(daily: DataFrame, by: str, last: Column) -> DataFrame:
    """Per series of ``daily`` (date, units, lines): n_lines, n_days up to ``last``, units, level
    (units per day), and by slot the units ``sold`` and those ``expected`` of even sales."""
    units = F.greatest("units", F.lit(0))
    sold = [F.sum(F.when(in_slot(F.col("date"), j), units).otherwise(0)).cast("double")
            for j in range(SLOTS)]
    series = daily.groupBy(by).agg(
        F.sum("lines").alias("n_lines"), F.sum(units).alias("units"), F.array(*sold).alias("sold"),
        F.min("date").alias("_first")).withColumn("_days", F.sequence("_first", last))
    days = [days_in_slot("_days", j) for j in range(SLOTS)]
    return (series.withColumn("n_days", F.size("_days"))
            .withColumn("level", F.col("units") / F.col("n_days"))
            .withColumn("expected", F.transform(F.array(*days), lambda n: n * F.col("level")))
            .drop("_first", "_days"))


def leaned(towards: str) -> Column:
    """The profile of ``sold`` against ``expected`` units, leaned on the profile ``towards``."""
    return F.transform(towards, lambda t, j: (F.get("sold", j) + EVIDENCE * t)
                       / (F.get("expected", j) + EVIDENCE))


def common_profile(rows: DataFrame, by: str) -> DataFrame:
    """The profile ``common`` of all series of a group together."""
    return rows.groupBy(by).agg(F.array(*[
        (F.sum(F.get("sold", F.lit(j))) + EVIDENCE) / (F.sum(F.get("expected", F.lit(j))) + EVIDENCE)
        for j in range(SLOTS)]).alias("common"))
