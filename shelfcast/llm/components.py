"""Connected components of a graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import saved


def star(edges: DataFrame, large: bool) -> DataFrame:
    """One contraction of ``edges`` (a > b). Every node's larger neighbours (``large``), or the
    node itself and its smaller ones, are tied to the smallest node among them all."""
    pairs = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
                              ) if large else edges
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    tied = pairs.join(least, "a")
    new = (tied.where("b > a") if large else tied).select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not large:
        new = new.unionByName(least.select("a", F.col("m").alias("b")))
    return new.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every linked node but the roots
    themselves. ``links`` has two long columns ``a`` and ``b``.

    Each round is written to the shared folder, which cuts the lineage. Rounds end when every
    node hangs on its root; their number grows with the logarithm of the graph's diameter."""
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a > b").distinct(), "component-edges")
    mark = None
    while True:
        edges = saved(star(star(edges, True), False), "component-edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = now
