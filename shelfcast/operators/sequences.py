"""Row-offset features over ordered series: lags, trailing means and the warm-up fill.

``lag_k`` is the value ``k`` rows earlier in the series and ``rolling_mean_k`` the mean of up
to ``k`` rows before the current one (the current row excluded). Offsets count rows, not
days. Afterwards each warm-up null takes the nearest later non-null value of its column in
the series, else the nearest earlier one.

Two plans compute the same result:

* ``block_rows=None``: one window partitioned by the series key. Right for short series
  such as daily sums, whose length is bounded by the calendar.
* ``block_rows=N``: for raw sales lines, where one product can hold a third of all rows.
  Each series is cut into consecutive blocks of about ``N`` rows: rows are counted per
  (series, hour) bucket, a running sum over that small count table gives every bucket its
  offset, and buckets are grouped into blocks by offset. Every block receives a copy of
  the ``max(k)`` rows that precede it (its halo), so the windows run per (series, block)
  and no task holds more than about ``N`` rows plus the largest single hour of one
  series. The warm-up fill has a closed form (a series' first value and its length), so
  it needs no scan across blocks either.

The blocked plan requires a non-null value column (true for demand rows and for imputed
cleaned data); use the series window otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LAGS = (1, 7, 14, 28)
WINDOWS = (1, 7, 14, 28)


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def sequence_features(df: DataFrame, by: Sequence[str], order: Sequence[str | Column],
                      value: str, lags: Sequence[int] = LAGS, windows: Sequence[int] = WINDOWS,
                      fill: bool = True, block_rows: int | None = None,
                      bucket: Column | None = None, lag_type: str | None = None) -> DataFrame:
    """Add ``lag_k`` and ``rolling_mean_k`` columns (and fill warm-up gaps when ``fill``).

    ``order`` must totally order the rows of a series (ties only between identical rows).
    ``bucket`` (blocked plan only) is a coarse, order-preserving key derived from the first
    order column; by default its hour."""
    lag_type = lag_type or dict(df.dtypes)[value]
    if block_rows is None:
        out = _series_window(df, by, order, value, lags, windows, lag_type)
        return _fill_by_window(out, by, order, lags, windows) if fill else out
    out = _blocked(df, by, order, value, lags, windows, block_rows, bucket, lag_type)
    return _fill_closed_form(out, lags, windows) if fill else out.drop(
        "_idx", "_n", "_first")


def _feature_exprs(w: Window, value: str, lags, windows, lag_type: str) -> dict[str, Column]:
    exprs = {f"lag_{k}": F.lag(F.col(value), k).over(w).cast(lag_type) for k in lags}
    for k in windows:
        exprs[f"rolling_mean_{k}"] = F.avg(F.col(value).cast("double")).over(
            w.rowsBetween(-k, -1))
    return exprs


def _series_window(df, by, order, value, lags, windows, lag_type):
    w = Window.partitionBy(*by).orderBy(*_order_cols(order))
    return df.withColumns(_feature_exprs(w, value, lags, windows, lag_type))


def _fill_by_window(df, by, order, lags, windows):
    """Nearest later non-null, else nearest earlier, per column within the series: a running
    ``last(ignorenulls)`` over the reversed order (linear, unlike a shrinking frame) and one
    over the forward order."""
    cols = [f"lag_{k}" for k in lags] + [f"rolling_mean_{k}" for k in windows]
    fwd = Window.partitionBy(*by).orderBy(*_order_cols(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rev_order = [c.desc() for c in _order_cols(order)]
    rev = Window.partitionBy(*by).orderBy(*rev_order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    later = {f"_later_{c}": F.last(F.col(c), ignorenulls=True).over(rev) for c in cols}
    earlier = {f"_earlier_{c}": F.last(F.col(c), ignorenulls=True).over(fwd) for c in cols}
    out = df.withColumns(later).withColumns(earlier)
    return out.withColumns({
        c: F.coalesce(F.col(c), F.col(f"_later_{c}"), F.col(f"_earlier_{c}")) for c in cols
    }).drop(*later, *earlier)


def _blocked(df, by, order, value, lags, windows, block_rows, bucket, lag_type):
    by = list(by)
    ocols = _order_cols(order)
    halo = max(list(lags) + list(windows))
    bucket = bucket if bucket is not None else F.date_trunc("hour", ocols[0])
    rows = df.withColumn("_bucket", bucket)

    # Bucket table: one row per (series, bucket), built by partial/final aggregation, so a
    # hot series is combined map-side. Offsets and block ids come from windows over this
    # small table, partitioned by series (a series has at most one row per hour).
    counts = rows.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    per_series = Window.partitionBy(*by).orderBy("_bucket")
    counts = counts.withColumn(
        "_start", F.coalesce(F.sum("_cnt").over(
            per_series.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long")
    ).withColumn("_block", F.floor(F.col("_start") / F.lit(block_rows)).cast("long")
    ).withColumn("_n", F.sum("_cnt").over(Window.partitionBy(*by)).cast("long"))

    blocks = counts.groupBy(*by, "_block").agg(
        F.min("_start").alias("_block_start"), F.max("_n").alias("_n"))
    per_series_blocks = Window.partitionBy(*by).orderBy("_block")
    # A block that starts within `halo` rows after the end of another needs rows from it.
    blocks = blocks.withColumn(
        "_next_start", F.coalesce(F.lead("_block_start").over(per_series_blocks), F.col("_n"))
    ).withColumn(
        "_followers", F.filter(
            F.collect_list(F.struct(F.col("_block").alias("block"),
                                    F.col("_block_start").alias("start")))
            .over(per_series_blocks.rowsBetween(1, halo)),
            lambda b: b["start"] < F.col("_next_start") + F.lit(halo))
    )
    # First value of every series (for the closed-form fill), by partial aggregation.
    firsts = rows.groupBy(*by).agg(F.min_by(F.col(value), F.struct(*ocols)).alias("_first"))
    bucket_table = counts.select(*by, "_bucket", "_block").join(
        blocks.select(*by, "_block", "_block_start", "_followers", "_n"),
        by + ["_block"]).join(firsts, by)

    located = rows.join(bucket_table, by + ["_bucket"])
    in_block = Window.partitionBy(*by, "_block").orderBy(*ocols)
    located = located.withColumn(
        "_idx", F.col("_block_start") + F.row_number().over(in_block) - F.lit(1))

    # Each row goes to its own block and, as part of their halo, to the following blocks that
    # start at most `halo` rows after it.
    reached = F.transform(F.filter("_followers", lambda b: (b["start"] > F.col("_idx")) & (
        b["start"] <= F.col("_idx") + F.lit(halo))), lambda b: b["block"])
    both = located.withColumn("_home", F.col("_block")).withColumn(
        "_block", F.explode(F.concat(F.array("_home"), reached)))
    w = Window.partitionBy(*by, "_block").orderBy("_idx")
    feats = both.withColumns(_feature_exprs(w, value, lags, windows, lag_type))
    return feats.where("_block = _home").drop(
        "_bucket", "_block", "_block_start", "_followers", "_home")


def _fill_closed_form(df, lags, windows):
    """Warm-up fill without a scan: in a series of n rows with a non-null value column,
    ``lag_k`` is null exactly at positions 0..k-1 and its nearest later non-null is the
    series' first value (when n > k); ``rolling_mean_k`` is null only at position 0 and
    is filled with the first value (when n > 1)."""
    exprs = {}
    for k in lags:
        c = f"lag_{k}"
        exprs[c] = F.when(F.col(c).isNotNull(), F.col(c)).when(
            F.col("_n") > k, F.col("_first").cast(dict(df.dtypes)[c]))
    for k in windows:
        c = f"rolling_mean_{k}"
        exprs[c] = F.when(F.col(c).isNotNull(), F.col(c)).when(
            F.col("_n") > 1, F.col("_first").cast("double"))
    return df.withColumns(exprs).drop("_idx", "_n", "_first")
