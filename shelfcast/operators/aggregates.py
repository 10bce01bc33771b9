"""Grouped aggregates behind the exploration views: totals, top-k, box-plot numbers,
weekday-by-month grids and correlation matrices. All are partial/final hash aggregates, so a
hot key is combined map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def series_totals(df: DataFrame, by: Sequence[str], time_col: str, value_col: str,
                  total_name: str = "units", count_name: str | None = "lines") -> DataFrame:
    """Sum of ``value_col`` (and optionally the row count) per series and time value."""
    aggs = [F.sum(value_col).cast("bigint").alias(total_name)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(*by, time_col).agg(*aggs)


def top_k(df: DataFrame, by: Sequence[str], key: str, value: str, k: int = 10,
          rank_name: str = "rank") -> DataFrame:
    """The ``k`` largest ``value`` per group of ``by`` (the whole table when empty), ties by
    ``key`` ascending. Without groups Spark plans this as a single TakeOrderedAndProject;
    with groups, a ranked window that Spark limits per partition before shuffling."""
    w = Window.partitionBy(*by).orderBy(F.col(value).desc(), F.col(key).asc())
    ranked = df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
    return ranked.select(*by, F.col(rank_name).cast("int").alias(rank_name), key, value)


def top_k_global(df: DataFrame, key: str, value: str, k: int = 10,
                 rank_name: str = "rank") -> DataFrame:
    """Top ``k`` over the whole table: each task keeps its local top k, the driver merges
    k x tasks rows, then ranks them."""
    top = df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias(rank_name), key, value)


def box_stats(df: DataFrame, by: Sequence[str], value: str, approx_accuracy: int | None = None
              ) -> DataFrame:
    """Box-plot numbers per group: q1, median, q3 (linear interpolation between order
    statistics), Tukey fences at 1.5 IQR, whiskers at the most extreme values inside the
    fences, the outlier count and n.

    Exact quantiles keep one counter per distinct value and group; pass ``approx_accuracy``
    to use bounded-memory sketches for value columns with very many distinct values."""
    if not by:
        out = box_stats(df.withColumn("_all", F.lit(0)), ["_all"], value, approx_accuracy)
        return out.drop("_all")
    v = F.col(value).cast("double")
    if approx_accuracy:
        qs = F.percentile_approx(v, [0.25, 0.5, 0.75], approx_accuracy)
    else:
        qs = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    quart = df.groupBy(*by).agg(qs.alias("_q"), F.count(v).alias("n")).select(
        *by, "n",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    ).withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    # The quartile table has one row per group; joining it back is a second pass over the
    # values (fences need the quartiles first). Catalyst broadcasts it when it is small and
    # falls back to a shuffle join when it is not.
    joined = df.select(*by, v.alias("_v")).join(quart.select(*by, "_lo", "_hi"), list(by))
    inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    fences = joined.groupBy(*by).agg(
        F.min(F.when(inside, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("_v"))).alias("upper_whisker"),
        F.count_if(F.col("_v").isNotNull() & ~inside).alias("n_outliers"),
    )
    return quart.drop("_lo", "_hi").join(fences, list(by))


def grid_means(df: DataFrame, row: str, col: str, value: str, col_values: Sequence,
               col_names: Sequence[str]) -> DataFrame:
    """Mean of ``value`` by ``row`` x ``col`` as a wide grid, one column per listed value;
    empty cells are null. Conditional averages in one aggregate, no pivot-discovery job."""
    return df.groupBy(row).agg(*[
        F.avg(F.when(F.col(col) == F.lit(cv), F.col(value))).cast("double").alias(name)
        for cv, name in zip(col_values, col_names)
    ])


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair (a column with itself included) over rows where both
    are non-null, with that row count. Null rather than an error when fewer than two rows
    or a column is constant, using regression sums and ``try_divide``. One global aggregate
    of partial sums; the result has len(columns)^2 rows."""
    aggs = []
    for a in columns:
        for b in columns:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            both = x.isNotNull() & y.isNotNull()
            xa, yb = F.when(both, x), F.when(both, y)
            aggs.append(F.struct(
                F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                F.count_if(both).alias("n"),
                F.regr_sxy(yb, xa).alias("sxy"),
                F.regr_sxx(yb, xa).alias("sxx"),
                F.regr_syy(yb, xa).alias("syy"),
            ).alias(f"_{a}__{b}"))
    wide = df.agg(*aggs)
    pairs = wide.select(F.explode(F.array(*[F.col(c) for c in wide.columns])).alias("p"))
    r = F.try_divide(F.col("p.sxy"), F.sqrt(F.col("p.sxx") * F.col("p.syy")))
    r = F.when((F.col("p.n") >= 2) & (F.col("p.sxx") > 0) & (F.col("p.syy") > 0),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    return pairs.select("p.col_a", "p.col_b", F.col("p.n").cast("bigint").alias("n"),
                        r.cast("double").alias("r"))


def group_mean(df: DataFrame, by: Sequence[str], value: str, mean_name: str,
               count_name: str) -> DataFrame:
    return df.groupBy(*by).agg(
        F.avg(F.col(value).cast("double")).alias(mean_name),
        F.count(F.lit(1)).alias(count_name),
    )


def bounded_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float],
                      accuracy: int = 10_000, ranks: int = 1_000, extra_aggs: Sequence = ()
                      ) -> DataFrame:
    """Interpolated quantiles per group with bounded memory, by one formula for all sizes.

    One sketch per group, combined map-side, gives the values at ``ranks`` evenly spaced ranks.
    The two order statistics around each quantile are read from that grid and interpolated; in
    a group smaller than the grid they are exact. Returns the keys, ``n``, ``_q`` (array in
    ``probs`` order) and any ``extra_aggs``."""
    v = F.col(value).cast("double")
    out = df.groupBy(*by).agg(
        F.count(v).alias("n"),
        F.percentile_approx(v, [(i + 0.5) / ranks for i in range(ranks)], accuracy).alias("_grid"),
        *extra_aggs)

    def at(j):
        place = F.floor((j + 0.5) / F.col("n") * ranks)
        return F.get("_grid", F.least(place, F.lit(ranks - 1)).cast("int"))

    def quantile(p):
        h = F.lit(p) * (F.col("n") - 1)
        k = F.floor(h)
        return at(k) + (h - k) * (at(F.least(k + 1, F.col("n") - 1)) - at(k))

    return out.withColumn("_q", F.when(F.col("n") > 0, F.array(*map(quantile, probs)))).drop("_grid")
