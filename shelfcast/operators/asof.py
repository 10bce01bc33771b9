"""As-of join: each event with the record that was in force at its time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_force(events: DataFrame, history: DataFrame, key: str, until: Column, *, tie: str,
             at: str = "at", since: str = "since", block: str = "month") -> DataFrame:
    """``events`` with ``found``: the record of ``history`` (as a struct) with the same key and the
    latest ``since`` not after the event's ``at``, ties to the higher ``tie``; null before the first.

    Both tables are merged and sorted by time, and each event takes the last record before it. So
    that a key with a large share of all events is not sorted by one task, time is cut into blocks
    and every record is repeated at the start of each later block in which it is still in force.
    ``until`` is a time no event lies after. Events with a null key or time find nothing."""
    record = F.struct(*history.columns)
    order = Window.partitionBy(key).orderBy(since, tie)
    records = history.where(F.col(since).isNotNull()).select(
        key, F.col(since).alias("_at"), F.col(tie).alias("_tie"), record.alias("found"),
        F.coalesce(F.lead(since).over(order), until).alias("_end"))
    step = F.expr(f"interval 1 {block}")
    after = F.date_trunc(block, "_at") + step
    later = records.where(after <= F.col("_end")).withColumn(
        "_at", F.explode(F.sequence(after, F.date_trunc(block, "_end"), step)))
    # At one moment: the record carried over, then new ones, then events.
    merged = (later.withColumn("_kind", F.lit(0)).unionByName(records.withColumn("_kind", F.lit(1)))
              .drop("_end").unionByName(events.select(
                  key, F.col(at).alias("_at"), F.lit(2).alias("_kind"),
                  F.struct(*events.columns).alias("_event")), allowMissingColumns=True))
    past = (Window.partitionBy(key, F.date_trunc(block, "_at")).orderBy("_at", "_kind", "_tie")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (merged.withColumn("found", F.last("found", ignorenulls=True).over(past))
            .where("_kind = 2").select("_event.*", F.when(
                F.col(key).isNotNull() & F.col("_at").isNotNull(), F.col("found")).alias("found")))
