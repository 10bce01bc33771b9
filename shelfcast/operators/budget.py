"""Order quantities under one purchasing budget.

Every product's own best order is its economic order quantity. When all of them together cost too
much, money gets a price that is the same for every product: an extra yearly cost per unit of
money bound in an order. The higher the price, the smaller the orders; the right price is the one at
which the orders cost what the budget holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shrunk(price: float) -> Column:
    """Order quantity when money costs ``price``, from eoq, holding_cost and unit_cost."""
    return F.col("eoq") * F.sqrt(F.col("holding_cost") / (
        F.col("holding_cost") + 2 * F.lit(price) * F.col("unit_cost")))


def price_of_money(orders: DataFrame, budget: float, tolerance: float = 1e-12,
                   max_steps: int = 200) -> tuple[float, float]:
    """The price at which ``orders`` cost the budget, and what they cost then.

    One distributed sum per step. The inverse square of the total cost is a concave, rising function
    of the price, so Newton steps from 0 approach its solution from below and never pass it; a
    few suffice."""
    price = 0.0
    for _ in range(max_steps):
        cost = F.col("unit_cost") * shrunk(price)
        spent, slope = orders.agg(F.sum(cost), F.sum(cost * F.col("unit_cost") / (
            F.col("holding_cost") + 2 * F.lit(price) * F.col("unit_cost")))).first()
        if not spent or spent <= budget * (1 + tolerance):
            return price, spent or 0.0
        step = ((spent / budget) ** 2 - 1) * spent / (2 * slope)
        if price + step == price:
            return price, spent
        price += step
    raise ArithmeticError(f"orders still cost {spent} of {budget} after {max_steps} steps")


def orders_in_budget(orders: DataFrame, budget: float | None = None, share: float = 0.5) -> DataFrame:
    """``orders`` with ``order_units``: of all quantities that the budget pays for, those with the
    lowest yearly ordering and holding cost.

    ``orders`` has eoq, holding_cost (above 0) and unit_cost, and should be a stored table, because
    each step reads it. Without ``budget`` it is ``share`` of what all economic order quantities
    cost. Rows whose unit_cost is not above 0 get null and stay outside the budget."""
    priced = orders.where("unit_cost > 0 and not isnan(unit_cost)")
    if budget is None:
        budget = share * (priced.agg(F.sum(F.col("unit_cost") * F.col("eoq"))).first()[0] or 1.0)
    if budget <= 0:
        raise ValueError("the budget must be above 0")
    price, spent = price_of_money(priced, budget)
    fit = min(1.0, budget / spent) if spent else 1.0
    return orders.withColumn("order_units", F.when(
        (F.col("unit_cost") > 0) & ~F.isnan("unit_cost"), shrunk(price) * F.lit(fit)))
