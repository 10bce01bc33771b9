"""Forecasts for stores, sales areas and the whole chain that add up.

Each level is forecast from its own history, so the levels disagree at first. The forecasts that
add up and are nearest to all of them, by squared differences, replace them."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.workers import ship_package

LEVELS = ("total", "area", "store")


def projected(sales: DataFrame, by: list[str], last: dt.date, horizon: int = 30) -> DataFrame:
    """Additive trend-and-season forecast of every series, at least 0: one row per series, whose
    ``base`` holds the ``horizon`` days after ``last``.

    ``sales`` has ``date`` and ``units``, one row per day with sales; other days count as 0."""
    ship_package(sales.sparkSession)
    end = (last - dt.date(1970, 1, 1)).days

    @F.pandas_udf("array<double>")
    def ahead(days: pd.Series, units: pd.Series) -> pd.Series:
        from shelfcast.operators.models import additive

        found = []
        for day, sold in zip(days, units):
            first = int(day.min())
            known = np.zeros(end - first + 1)
            known[day - first] = sold
            point = additive.projection(first, end, horizon) @ known
            found.append(np.maximum(np.nan_to_num(point), 0.0))
        return pd.Series(found, dtype=object)

    series = sales.groupBy(*by).agg(F.collect_list(
        F.struct(F.unix_date("date").alias("day"), F.col("units").cast("double").alias("units"))).alias("_sold"))
    return series.select(*by, ahead("_sold.day", "_sold.units").alias("base"))


def nearest_sums(total: np.ndarray, areas: np.ndarray, stores: np.ndarray, area_of: np.ndarray
                 ) -> np.ndarray:
    """Store values, at least 0, whose sums come nearest to all given values (columns are days).

    At the solution a store's value is its own forecast plus what its area and the total still
    lack. With the stores above 0 known, those gaps follow from one linear equation per day. Stores
    that come out negative are set to 0, which only lowers the others, so each is set once."""
    member = (area_of == np.arange(len(areas))[:, None]).astype(float)
    used = np.ones(stores.shape, bool)
    while True:
        n = member @ used
        own = member @ (stores * used)
        fixed, free = (own + n * areas) / (1 + n), n / (1 + n)
        lack = total - (fixed.sum(0) + total * free.sum(0)) / (1 + free.sum(0))
        values = stores + member.T @ (areas - (fixed + free * lack) + lack)
        bad = used & (values < 0)
        if not bad.any():
            return np.where(used, values, 0.0)
        used &= ~bad


def reconciled(base: DataFrame, key: str, last: dt.date) -> DataFrame:
    """One row per series and day after ``last`` with ``base_forecast`` and ``forecast``: levels that
    add up, nearest to the base forecasts.

    ``base`` has a row per series: key, level (one of ``LEVELS``), area, store_code and the array
    ``base``, as long for every series. A null area is an area of its own."""
    ship_package(base.sparkSession)

    def adjust(batches):
        for batch in batches:
            of_key = batch.column("series")
            series, stops = of_key.flatten(), np.append(0, np.cumsum(of_key.value_lengths().to_numpy()))
            level, area, values = (pc.struct_field(series, c) for c in ("level", "area", "base"))
            level = pc.index_in(level, pa.array(LEVELS)).to_numpy()
            area = area.dictionary_encode(null_encoding="encode").indices.to_numpy()
            values = values.flatten().to_numpy().reshape(len(series), -1)
            fitted = np.empty_like(values)
            for start, stop in zip(stops, stops[1:]):
                total, areas, stores = (start + np.flatnonzero(level[start:stop] == k) for k in range(3))
                areas = areas[np.argsort(area[areas])]
                area_of = np.searchsorted(area[areas], area[stores])
                fitted[stores] = nearest_sums(values[total[0]], values[areas], values[stores], area_of)
                sums = np.zeros((len(areas), values.shape[1]))
                np.add.at(sums, area_of, fitted[stores])
                fitted[areas], fitted[total] = sums, sums.sum(0)
            days = pa.array(np.arange(len(series) + 1) * values.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(
                    pa.array(stops, pa.int32()), pa.ListArray.from_arrays(days, pa.array(fitted.ravel())))],
                names=[*batch.schema.names, "fitted"])

    grouped = base.groupBy(key).agg(F.collect_list(F.struct("level", "area", "store_code", "base")).alias("series"))
    kinds = ", ".join(f"{n} {t}" for n, t in grouped.dtypes)
    return (grouped.mapInArrow(adjust, f"{kinds}, fitted array<array<double>>")
            .select(key, F.explode(F.arrays_zip("series", "fitted")).alias("s"))
            .select(key, "s.series.*", F.posexplode(F.arrays_zip("s.series.base", "s.fitted")).alias("_day", "_both"))
            .select(key, F.date_add(F.lit(last), F.col("_day") + 1).alias("date"), "level", "area", "store_code",
                    F.col("_both")["base"].alias("base_forecast"), F.col("_both")["fitted"].alias("forecast")))
