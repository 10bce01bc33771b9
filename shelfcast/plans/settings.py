"""What happened under each planner setting while it was in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.operators.asof import in_force
from shelfcast.plans import sqltext
from shelfcast.plans.demand import demand_rows
from shelfcast.sources.tables import read_table


def settings_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per setting: the time it was in force, and the sales lines, units, stock counts and counts of
    empty shelves of its product in that time."""
    settings = read_table(spark, tables_dir, "replenishment_settings").select(
        "setting_id", "sku", F.col("updated_at").alias("since"))
    counts = read_table(spark, tables_dir, "stock_counts")
    events = demand_rows(spark, tables_dir).select(
        "sku", F.col("sold_at").alias("at"), F.col("units_sold").alias("units")).unionByName(
        counts.where("on_hand is not null").select("sku", F.col("counted_at").alias("at"), "on_hand"),
        allowMissingColumns=True)
    until = F.greatest(read_table(spark, tables_dir, "demand_lines").agg(F.max("sold_at")).scalar(),
                       counts.agg(F.max("counted_at")).scalar())
    figures = (in_force(events, settings, "sku", until, tie="setting_id").where("found is not null")
               .groupBy("found.setting_id").agg(
                   F.count("units").alias("lines"), F.sum("units").alias("units"),
                   F.count("on_hand").alias("counts"), F.count_if(F.col("on_hand") <= 0).alias("empty_counts")))
    order = Window.partitionBy("sku").orderBy("since", "setting_id")
    return (settings.withColumn("valid_to", F.lead("since").over(order)).join(figures, "setting_id", "left")
            .select("setting_id", "sku", F.col("since").alias("valid_from"), "valid_to",
                    *[F.coalesce(c, F.lit(0)).alias(c)
                      for c in ("lines", "units", "counts", "empty_counts")]))


SETTINGS_EFFECT_SQL = "WITH " + sqltext.DEMAND_ROWS + """,
spans AS (
    SELECT setting_id, sku, updated_at AS valid_from,
           lead(updated_at) OVER (PARTITION BY sku ORDER BY updated_at, setting_id) AS valid_to
    FROM replenishment_settings
),
sold AS (
    SELECT setting_id, count(*) AS lines, sum(units_sold)::BIGINT AS units
    FROM spans s JOIN demand_rows d ON s.sku = d.sku AND d.sold_at >= valid_from
         AND (valid_to IS NULL OR d.sold_at < valid_to)
    GROUP BY ALL
),
counted AS (
    SELECT setting_id, count(*) AS counts, count(*) FILTER (on_hand <= 0) AS empty_counts
    FROM spans s JOIN stock_counts c ON s.sku = c.sku AND c.counted_at >= valid_from
         AND (valid_to IS NULL OR c.counted_at < valid_to)
    WHERE on_hand IS NOT NULL GROUP BY ALL
)
SELECT s.*, coalesce(lines, 0) AS lines, coalesce(units, 0) AS units,
       coalesce(counts, 0) AS counts, coalesce(empty_counts, 0) AS empty_counts
FROM spans s LEFT JOIN sold USING (setting_id) LEFT JOIN counted USING (setting_id)"""
