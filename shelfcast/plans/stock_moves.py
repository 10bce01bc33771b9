"""Stock jobs across stores and time: days of cover, transfers between stores, and a replay of
past demand under the recommended policy."""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.operators.inventory import default_settings_for
from shelfcast.plans import inventory, sqltext
from shelfcast.plans.demand import daily_demand, store_sku_daily_demand
from shelfcast.sources.tables import read_table
from shelfcast.workers import ship_package

ROUNDING = 1e-6


def whole_units(x: Column) -> Column:
    """``x`` rounded up; a value within ``ROUNDING`` above a whole number counts as it."""
    return F.ceil(x - F.lit(ROUNDING)).cast("bigint")


# --------------------------------------------------------------------------- days of cover

def stockout_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of cover per (store, product) pair with sales, and whether the counted stock runs
    out before an order placed now arrives. The comparison multiplies whole numbers instead of
    dividing, so a stock that lasts exactly the lead time does not run out."""
    pairs = store_sku_daily_demand(spark, tables_dir).groupBy("store_code", "sku").agg(
        F.sum("units").cast("bigint").alias("_units"), F.count(F.lit(1)).alias("_days"),
        F.avg(F.col("units").cast("double")).alias("mean"))
    stock = inventory.current_stock(spark, tables_dir).select(
        "store_code", "sku",
        F.greatest(F.col("on_hand"), F.lit(0)).cast("bigint").alias("current_stock"))
    lead = inventory.settings_for_stats(spark, tables_dir).select("sku", "lead_time_days")
    joined = default_settings_for(pairs.join(stock, ["store_code", "sku"], "left")
                                  .join(lead, "sku", "left"))
    short = F.col("current_stock") * F.col("_days") < F.col("lead_time_days") * F.col("_units")
    return joined.select(
        "store_code", "sku", "mean", "current_stock", "lead_time_days",
        F.when(F.col("_units") > 0, F.col("current_stock") / F.col("mean")).alias("days_of_cover"),
        F.when(F.col("current_stock").isNotNull(), (F.col("_units") > 0) & short)
        .alias("runs_out"))


STOCKOUT_EXPOSURE_SQL = "WITH " + sqltext.DEMAND_ROWS + """,
pair_daily AS (
    SELECT store_code, sku, date, sum(units_sold) AS units FROM demand_rows GROUP BY ALL
),
pairs AS (
    SELECT store_code, sku, sum(units) AS total, count(*) AS days, avg(units) AS mean
    FROM pair_daily GROUP BY ALL
),
""" + sqltext.EFFECTIVE_SETTINGS + ",\n" + sqltext.CURRENT_STOCK + """,
x AS (
    SELECT p.*, CASE WHEN c.on_hand IS NOT NULL THEN greatest(c.on_hand, 0) END AS stock,
           coalesce(e.lead_time_days, 14) AS lead_time_days
    FROM pairs p LEFT JOIN effective e ON p.sku = e.sku
    LEFT JOIN current_stock c ON p.store_code = c.store_code AND p.sku = c.sku
)
SELECT store_code, sku, mean, stock AS current_stock, lead_time_days,
       CASE WHEN total > 0 THEN stock / mean END AS days_of_cover,
       CASE WHEN stock IS NOT NULL THEN total > 0 AND stock * days < lead_time_days * total END
           AS runs_out
FROM x"""


# --------------------------------------------------------------------------- transfers

def match_transfers(balances: DataFrame) -> DataFrame:
    """Moves (sku, from_store, to_store, units) that fill ``need`` from ``spare``.

    ``balances`` has one row per (sku, store_code) with whole ``need`` and ``spare`` units. Per
    product both sides are laid end to end, largest first (ties by store), on one line of units;
    each stretch between two neighbouring ends belongs to one needing and one sparing store.
    So the moves come from sorting the ends, with no pairing of stores."""
    sides = []
    for side in ("need", "spare"):
        line = Window.partitionBy("sku").orderBy(F.desc(side), "store_code").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        sides.append(balances.where(F.col(side) > 0).select(
            "sku", F.sum(side).over(line).alias("end"),
            *[(F.col("store_code") if s == side else F.lit(None).cast("string")).alias(s)
              for s in ("need", "spare")]))
    ends = sides[0].unionByName(sides[1]).groupBy("sku", "end").agg(
        F.max("need").alias("need"), F.max("spare").alias("spare"))
    order = Window.partitionBy("sku").orderBy("end")
    ahead = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    stretches = ends.select(
        "sku", F.first("spare", ignorenulls=True).over(ahead).alias("from_store"),
        F.first("need", ignorenulls=True).over(ahead).alias("to_store"),
        (F.col("end") - F.lag("end", 1, 0).over(order)).cast("bigint").alias("units"))
    return stretches.where(F.col("from_store").isNotNull() & F.col("to_store").isNotNull())


def stock_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves of surplus stock (above twice the reorder point) to stores below their reorder
    point, per product. Closed stores give stock away but receive none."""
    closed = read_table(spark, tables_dir, "store_directory").where(
        F.col("closed_on").isNotNull()).select("store_code", F.lit(True).alias("closed")).distinct()
    pairs = inventory.inventory_policy_store_sku(spark, tables_dir).where(
        F.col("current_stock").isNotNull()).join(closed, "store_code", "left")
    short = whole_units(F.col("reorder_point")) - F.col("current_stock")
    enough = whole_units(F.greatest(2 * F.col("reorder_point"), F.lit(0.0)))
    return match_transfers(pairs.select(
        "sku", "store_code", F.when(F.col("closed").isNull(), short).alias("need"),
        (F.col("current_stock") - enough).alias("spare")))


STOCK_TRANSFERS_SQL = "WITH pol AS (" + inventory.INVENTORY_POLICY_STORE_SKU_SQL + """),
b AS (
    SELECT sku, store_code,
           CASE WHEN store_code IN (SELECT store_code FROM store_directory
                                    WHERE closed_on IS NOT NULL) THEN 0
                ELSE ceil(reorder_point - 1e-6) - current_stock END AS need,
           current_stock - ceil(greatest(2 * reorder_point, 0) - 1e-6) AS spare
    FROM pol WHERE current_stock IS NOT NULL
),
needs AS (SELECT sku, store_code, need, sum(need) OVER (PARTITION BY sku
              ORDER BY need DESC, store_code ROWS UNBOUNDED PRECEDING) AS upto
          FROM b WHERE need > 0),
spares AS (SELECT sku, store_code, spare, sum(spare) OVER (PARTITION BY sku
               ORDER BY spare DESC, store_code ROWS UNBOUNDED PRECEDING) AS upto
           FROM b WHERE spare > 0)
SELECT n.sku, s.store_code AS from_store, n.store_code AS to_store,
       CAST(least(n.upto, s.upto) - greatest(n.upto - need, s.upto - spare) AS BIGINT) AS units
FROM needs n JOIN spares s ON n.sku = s.sku
WHERE least(n.upto, s.upto) > greatest(n.upto - need, s.upto - spare)"""


# --------------------------------------------------------------------------- replay

def replay(demand: np.ndarray, lead: int, reorder: int, lot: int) -> tuple[int, int, int, float]:
    """Lost units, days with lost units, lots ordered and mean closing stock when ``demand`` (one
    value per day) is served from ``reorder + lot`` units at first, and lots that arrive ``lead``
    days later are ordered whenever stock plus units on order is below ``reorder``."""
    stock, on_order, lost, short_days, lots, held = reorder + lot, 0, 0, 0, 0, 0
    coming = deque([0] * lead)
    for wanted in demand.tolist():
        arrived = coming.popleft()
        stock, on_order = stock + arrived, on_order - arrived
        served = min(stock, wanted)
        stock -= served
        lost += wanted - served
        short_days += wanted > served
        held += stock
        n = max(-((stock + on_order - reorder) // lot), 0)
        lots, on_order = lots + n, on_order + n * lot
        coming.append(n * lot)
    return lost, short_days, lots, held / len(demand)


def replay_policy(daily: DataFrame, policy: DataFrame) -> DataFrame:
    """:func:`replay` for every product, from its first to its last day with sales. ``daily``
    holds (sku, date, units), ``policy`` (sku, lead, reorder, lot). A group is one product's
    days, bounded by the calendar and not by its sales."""
    ship_package(daily.sparkSession)

    def run(days: pd.DataFrame) -> pd.DataFrame:
        at = pd.to_datetime(days["date"])
        at = (at - at.min()).dt.days.to_numpy()
        demand = np.zeros(at.max() + 1, np.int64)
        demand[at] = np.maximum(days["units"].to_numpy(), 0)
        first = days.iloc[0]
        lost, short_days, lots, mean_stock = replay(
            demand, int(first["lead"]), int(first["reorder"]), int(first["lot"]))
        total = int(demand.sum())
        return pd.DataFrame([(first["sku"], len(demand), total, lost, short_days, lots, mean_stock,
                              1.0 - lost / total if total else 1.0)])

    return daily.select("sku", "date", "units").join(policy, "sku").groupBy("sku").applyInPandas(
        run, "sku string, n_days bigint, demand_units bigint, lost_units bigint, "
             "stockout_days bigint, lots bigint, mean_stock double, fill_rate double")


def replay_reorder_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the recommended reorder point and order quantity would have served past demand:
    lost units, days short, lots ordered and stock held per product."""
    policy = inventory.inventory_policy(spark, tables_dir).select(
        "sku", F.col("lead_time_days").alias("lead"),
        whole_units(F.greatest(F.col("reorder_point"), F.lit(0.0))).alias("reorder"),
        F.greatest(whole_units(F.col("eoq")), F.lit(1)).alias("lot"))
    return replay_policy(daily_demand(spark, tables_dir), policy)
