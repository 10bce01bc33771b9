"""Inventory planning for every series at once: demand statistics, safety stock, reorder
point, economic order quantity and stock status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import policy as P
from shelfcast.operators.versions import latest_per_key


def demand_stats(df: DataFrame, by: Sequence[str], value: str, count_name: str = "n_days"
                 ) -> DataFrame:
    """Per series: mean, guarded sample sd (1.0 when undefined or 0), annual demand
    ``max(365 * mean, 1)`` and the observation count. One partial/final hash aggregate."""
    v = F.col(value).cast("double")
    return df.groupBy(*by).agg(
        F.count(v).alias(count_name), F.avg(v).alias("mean"), F.stddev_samp(v).alias("_sd")
    ).select(
        *by, count_name, "mean",
        P.guarded_sd("_sd").alias("sd"), P.annual_demand("mean").alias("annual"),
    )


def apply_policy(stats: DataFrame, lead_time="lead_time_days", service_level="service_level",
                 ordering_cost="ordering_cost", holding_cost="holding_cost",
                 current_stock=None) -> DataFrame:
    """Add z, safety_stock, reorder_point, eoq and (with ``current_stock``) status and reason.
    Parameters are literals or column names of ``stats`` (e.g. a joined settings table)."""
    z = P.service_level_z(service_level)
    out = stats.withColumn("z", z)
    out = out.withColumn("safety_stock", P.safety_stock("z", "sd", lead_time))
    out = out.withColumn("reorder_point", P.reorder_point("mean", lead_time, "safety_stock"))
    out = out.withColumn("eoq", P.economic_order_quantity("annual", ordering_cost, holding_cost))
    if current_stock is not None:
        out = out.withColumn("status", P.stock_status(current_stock, "safety_stock",
                                                      "reorder_point"))
        out = out.withColumn("reason", P.stock_reason(current_stock, "safety_stock",
                                                      "reorder_point"))
    return out


RECOMMENDATION_METRICS = ("avg_daily_demand", "std_daily_demand", "safety_stock",
                          "reorder_point", "eoq", "current_stock")


def recommendations(policy: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot a policy row into the six recommendation figures ``(metric, value)``."""
    wide = policy.select(
        *by,
        F.col("mean").cast("double").alias("avg_daily_demand"),
        F.col("sd").cast("double").alias("std_daily_demand"),
        F.col("safety_stock").cast("double"),
        F.col("reorder_point").cast("double"),
        F.col("eoq").cast("double"),
        F.col("current_stock").cast("double"),
    )
    return wide.unpivot(list(by), list(RECOMMENDATION_METRICS), "metric", "value")


def effective_settings(settings: DataFrame, products: DataFrame, key: str = "sku") -> DataFrame:
    """One governing parameter set per product of ``products``: the product's setting with the
    latest ``updated_at`` (ties to the higher ``setting_id``); each field taken when present
    and within range, else the planner default. ``defaulted`` counts the defaulted fields
    and ``rejected`` lists them with the rejected value.

    Both inputs are dimensions (one row per product, a few settings per product), so this
    is a small shuffle that does not grow with sales history."""
    gov = latest_per_key(settings, [key], [F.col("updated_at").desc(),
                                           F.col("setting_id").desc()])
    joined = products.select(key).join(gov, key, "left")

    def pick(name, ok, default):
        c = F.col(name)
        return F.when(c.isNotNull() & ok(c), c).otherwise(F.lit(default))

    lt_lo, lt_hi = P.LEAD_TIME_RANGE
    sl_lo, sl_hi = P.SERVICE_LEVEL_RANGE
    fields = {
        "lead_time_days": (lambda c: c.between(lt_lo, lt_hi), P.DEFAULT_LEAD_TIME_DAYS, "int"),
        "service_level": (lambda c: c.between(sl_lo, sl_hi), P.DEFAULT_SERVICE_LEVEL, "double"),
        "ordering_cost": (lambda c: c >= P.MIN_ORDERING_COST, P.DEFAULT_ORDERING_COST, "double"),
        "holding_cost": (lambda c: c >= P.MIN_HOLDING_COST, P.DEFAULT_HOLDING_COST, "double"),
    }
    took_default = {
        name: ~(F.col(name).isNotNull() & ok(F.col(name))) for name, (ok, _, _) in fields.items()
    }
    rejected = F.filter(F.array(*[
        F.when(flag, F.struct(F.lit(name).alias("field"),
                              F.col(name).cast("string").alias("rejected_value")))
        for name, flag in took_default.items()
    ]), lambda x: x.isNotNull())
    return joined.select(
        key,
        F.col("setting_id"),
        *[pick(name, ok, d).cast(t).alias(name) for name, (ok, d, t) in fields.items()],
        sum(F.when(flag, 1).otherwise(0) for flag in took_default.values()).cast("int")
        .alias("defaulted"),
        rejected.alias("rejected"),
    )


def default_settings_for(df: DataFrame) -> DataFrame:
    """Fill parameters for series without a settings row with the planner defaults."""
    defaults = {
        "lead_time_days": P.DEFAULT_LEAD_TIME_DAYS,
        "service_level": P.DEFAULT_SERVICE_LEVEL,
        "ordering_cost": P.DEFAULT_ORDERING_COST,
        "holding_cost": P.DEFAULT_HOLDING_COST,
    }
    return df.fillna({k: v for k, v in defaults.items() if k in df.columns})


def current_stock_table(counts: DataFrame) -> DataFrame:
    """Latest accepted count per (store_code, sku): latest ``counted_at``, ties to the higher
    ``count_id``; counts with null ``on_hand`` never take part. The result of merging all
    counts in any order or batch split."""
    accepted = counts.where(F.col("on_hand").isNotNull())
    latest = latest_per_key(accepted, ["store_code", "sku"],
                            [F.col("counted_at").desc(), F.col("count_id").desc()])
    return latest.select("store_code", "sku", "on_hand", "counted_at", "count_id")


def stock_by_sku(current: DataFrame) -> DataFrame:
    """Sum over stores of ``max(on_hand, 0)`` per sku."""
    return current.groupBy("sku").agg(
        F.sum(F.greatest(F.col("on_hand"), F.lit(0))).cast("bigint").alias("current_stock")
    )
