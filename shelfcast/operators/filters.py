"""Slice filters: date range, product and category, each optional and combined with AND.

``None`` or ``"All"`` skips a filter, and a date range applies only when both ends are given.
The range is written on the date column so that, on a table stored partitioned by date,
Spark prunes partitions; on timestamps it becomes a half-open range that Parquet row-group
statistics can skip."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.text import standardize_text

ALL = "All"


def _skip(value) -> bool:
    return value is None or value == ALL


def date_range_predicate(date_col: str, start, end) -> Column | None:
    """``start <= date <= end`` on a date column, or None when either end is missing."""
    if start is None or end is None:
        return None
    start = dt.date.fromisoformat(start) if isinstance(start, str) else start
    end = dt.date.fromisoformat(end) if isinstance(end, str) else end
    return (F.col(date_col) >= F.lit(start)) & (F.col(date_col) <= F.lit(end))


def slice_filter(df: DataFrame, start=None, end=None, product=None, category=None,
                 date_col: str = "date", product_col: str = "sku",
                 category_col: str = "category") -> DataFrame:
    """Keep rows passing every applied filter. Product matches the column exactly (as a
    string); category matches the trimmed, title-cased label of the column, so case and
    padding do not matter, and a null category never matches."""
    preds = []
    rng = date_range_predicate(date_col, start, end)
    if rng is not None:
        preds.append(rng)
    if not _skip(product) and product_col in df.columns:
        preds.append(F.col(product_col).cast("string") == F.lit(str(product)))
    if not _skip(category) and category_col in df.columns:
        preds.append(standardize_text(F.col(category_col).cast("string")) == F.lit(str(category)))
    for p in preds:
        df = df.where(p)
    return df
