"""Nearest neighbours among many vectors, through an index of cells.

A few hundred centres, learned from a bounded sample, divide the space into cells. Every item lies
in the cell of its nearest centre; a query looks through the cells whose centres are nearest to it.
Cells are compared in blocks of bounded size, so no task holds a whole cell, however full it is."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.workers import ship_package

SAMPLE = 20_000  # items that the centres are learned from
MOST_CELLS = 256
BLOCK = 4096


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def cell_centres(vectors: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Centres of ``cells`` groups of ``vectors``: each moves to the mean of those nearest to it."""
    centres = vectors[np.linspace(0, len(vectors) - 1, cells).astype(int)]
    for _ in range(rounds):
        nearest = squared_distances(vectors, centres).argmin(1)
        for cell in np.unique(nearest):
            centres[cell] = vectors[nearest == cell].mean(0)
    return centres


def nearest_items(queries: DataFrame, items: DataFrame, key: str, k: int = 10,
                  searched: float = 0.35) -> DataFrame:
    """``key`` of every query and ``near``, its up to ``k`` nearest items as (distance, item), nearest
    first and ties by key.

    Both tables have ``key`` (text, unique) and ``vector`` (doubles, one length). ``searched`` is
    the share of cells a query looks through. Without items no query has a row."""
    ship_package(queries.sparkSession)
    sample = items.orderBy(F.xxhash64(key), key).limit(SAMPLE).select("vector").collect()
    taught = np.array([r.vector for r in sample] or np.empty((0, 1)), float)
    cells = min(MOST_CELLS, int(np.ceil(np.sqrt(len(taught)))))
    centres = cell_centres(taught, cells) if cells else taught

    def cells_of(count: int):
        @F.pandas_udf("array<int>")
        def nearest(vectors: pd.Series) -> pd.Series:
            if not len(vectors) or not len(centres):
                return pd.Series([[]] * len(vectors), dtype=object)
            order = squared_distances(np.stack(vectors.to_list()), centres).argsort(1, "stable")
            return pd.Series(list(order[:, :count].astype(np.int32)))

        return F.explode(nearest("vector"))

    def in_blocks(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        # One row per cell, so never more than MOST_CELLS.
        sizes = rows.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias(f"{name}_blocks"))
        dealt = rows.join(F.broadcast(sizes), "cell").withColumn(
            name, F.pmod(F.xxhash64(key), F.col(f"{name}_blocks")))
        return dealt.drop(f"{name}_blocks"), sizes

    asked, asked_sizes = in_blocks(queries.select(
        key, "vector", cells_of(int(np.ceil(searched * cells))).alias("cell")), "query")
    # Columns of their own, as both tables may be parts of one.
    held, held_sizes = in_blocks(items.select(
        F.col(key).alias(key), F.col("vector").alias("vector"), cells_of(1).alias("cell")), "item")
    # Each block of queries meets each block of items of its cell.
    asked = asked.join(F.broadcast(held_sizes), "cell").withColumn(
        "item", F.explode(F.expr("sequence(0L, item_blocks - 1)"))).drop("item_blocks")
    held = held.join(F.broadcast(asked_sizes), "cell").withColumn(
        "query", F.explode(F.expr("sequence(0L, query_blocks - 1)"))).drop("query_blocks")

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({key: [], "distance": [], "item": []})
        right = right.sort_values(key)
        far = squared_distances(np.stack(left["vector"].to_list()), np.stack(right["vector"].to_list()))
        best = far.argsort(1, "stable")[:, :k]
        return pd.DataFrame({key: np.repeat(left[key].to_numpy(), best.shape[1]),
                             "distance": np.sqrt(np.take_along_axis(far, best, 1)).ravel(),
                             "item": right[key].to_numpy()[best].ravel()})

    block = ["cell", "query", "item"]
    found = asked.groupBy(*block).cogroup(held.groupBy(*block)).applyInPandas(
        compare, f"`{key}` string, distance double, item string")
    return found.groupBy(key).agg(F.slice(
        F.sort_array(F.collect_list(F.struct("distance", "item"))), 1, k).alias("near"))
