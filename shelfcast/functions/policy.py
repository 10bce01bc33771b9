"""Inventory-policy arithmetic as column expressions, so it runs for every series in one
projection. Every parameter may be a literal or a column of a joined settings table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Safety factor by service level: a step table, not an inverse normal.
# (minimum service level, z), checked from the top; anything lower gets 1.0.
SERVICE_LEVEL_STEPS = ((0.99, 2.33), (0.98, 2.05), (0.95, 1.65), (0.90, 1.28))
SERVICE_LEVEL_FLOOR_Z = 1.0

# Planner defaults and the accepted ranges of each setting (inclusive).
DEFAULT_LEAD_TIME_DAYS = 14
DEFAULT_SERVICE_LEVEL = 0.95
DEFAULT_ORDERING_COST = 100.0
DEFAULT_HOLDING_COST = 5.0
LEAD_TIME_RANGE = (1, 90)
SERVICE_LEVEL_RANGE = (0.80, 0.99)
MIN_ORDERING_COST = 1.0
MIN_HOLDING_COST = 0.1


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def service_level_z(level) -> Column:
    """Step-table safety factor; null level gives null."""
    lv = _c(level)
    expr = F.lit(SERVICE_LEVEL_FLOOR_Z)
    for threshold, z in reversed(SERVICE_LEVEL_STEPS):
        expr = F.when(lv >= F.lit(threshold), F.lit(z)).otherwise(expr)
    return F.when(lv.isNull(), F.lit(None).cast("double")).otherwise(expr)


def guarded_sd(sd) -> Column:
    """Sample standard deviation, or 1.0 when it is undefined (one observation) or 0."""
    s = _c(sd)
    return F.when(s.isNull() | (s == 0), F.lit(1.0)).otherwise(s)


def annual_demand(mean) -> Column:
    """Yearly demand used for order sizing: ``max(365 * mean, 1)``."""
    return F.greatest(F.lit(365.0) * _c(mean), F.lit(1.0))


def safety_stock(z, sd, lead_time_days) -> Column:
    return _c(z) * _c(sd) * F.sqrt(_c(lead_time_days).cast("double"))


def reorder_point(mean, lead_time_days, safety) -> Column:
    return _c(mean) * _c(lead_time_days) + _c(safety)


def economic_order_quantity(annual, ordering_cost, holding_cost) -> Column:
    """``sqrt(2 * annual * ordering_cost / max(holding_cost, 1e-6))``."""
    return F.sqrt(
        F.lit(2.0) * _c(annual) * _c(ordering_cost) / F.greatest(_c(holding_cost), F.lit(1e-6))
    )


def stock_status(stock, safety, reorder) -> Column:
    """First match wins, all comparisons strict: below safety stock is ``critical``; below the
    reorder point ``replenish``; above twice the reorder point ``overstock``; else
    ``optimal``. Null stock gives null."""
    s, ss, rp = _c(stock), _c(safety), _c(reorder)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s < ss, "critical")
        .when(s < rp, "replenish")
        .when(s > F.lit(2.0) * rp, "overstock")
        .otherwise("optimal")
    )


def stock_reason(stock, safety, reorder) -> Column:
    """Human-readable reason for :func:`stock_status`."""
    s, ss, rp = _c(stock), _c(safety), _c(reorder)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s < ss, "stock below safety stock: order now")
        .when(s < rp, "stock below reorder point: replenish")
        .when(s > F.lit(2.0) * rp, "stock above twice the reorder point: overstock")
        .otherwise("stock between reorder point and twice the reorder point")
    )
