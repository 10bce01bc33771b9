"""Shared fragments of the DuckDB reference SQL that tests compare jobs against.

Each job module keeps its own full SQL text beside its code; these are the pieces that
several of them spell the same way: trimming, title case, and the current demand rows."""

TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"

TITLE = (
    r"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
    r"regexp_extract_all({x}, '\p{{L}}+|\P{{L}}+'), "
    r"lambda t: CASE WHEN regexp_matches(t, '^\p{{L}}') THEN upper(t[1]) || lower(t[2:]) "
    r"ELSE t END), '') END"
)


def trim(x: str) -> str:
    return TRIM.format(x=x)


def title(x: str) -> str:
    return TITLE.format(x=x)


def category_label(x: str, missing: str = "Unknown") -> str:
    t = title(trim(x))
    return f"CASE WHEN {x} IS NULL OR {t} = '' THEN '{missing}' ELSE {t} END"


# Current version of each sales line, kept when valid, with the canonical sku and UTC date.
DEMAND_ROWS = rf"""
current_lines AS (
    SELECT * FROM demand_lines
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY revision DESC) = 1
),
demand_rows AS (
    SELECT line_id, revision, sold_at, ingested_at, store_code, channel,
           upper({trim('sku')}) AS sku, category, units_sold, unit_price, discount_pct,
           on_promo, CAST(timezone('UTC', sold_at) AS DATE) AS date
    FROM current_lines
    WHERE units_sold IS NOT NULL AND upper({trim('sku')}) <> ''
)"""

# Daily demand per sku: sum of units and number of lines per (sku, date).
DAILY_DEMAND = DEMAND_ROWS + r""",
daily AS (
    SELECT sku, date, CAST(sum(units_sold) AS BIGINT) AS units, count(*) AS lines
    FROM demand_rows GROUP BY sku, date
)"""

# Effective replenishment settings per catalog sku: the latest setting, each field checked
# against its range and replaced by the default when missing or out of range.
EFFECTIVE_SETTINGS = r"""
governing AS (
    SELECT * FROM replenishment_settings
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY updated_at DESC, setting_id DESC) = 1
),
effective AS (
    SELECT p.sku, g.setting_id,
           CAST(CASE WHEN g.lead_time_days BETWEEN 1 AND 90 THEN g.lead_time_days ELSE 14 END
                AS INTEGER) AS lead_time_days,
           CASE WHEN g.service_level BETWEEN 0.80 AND 0.99 THEN g.service_level ELSE 0.95 END
               AS service_level,
           CASE WHEN g.ordering_cost >= 1 THEN g.ordering_cost ELSE 100.0 END AS ordering_cost,
           CASE WHEN g.holding_cost >= 0.1 THEN g.holding_cost ELSE 5.0 END AS holding_cost,
           CAST((CASE WHEN g.lead_time_days BETWEEN 1 AND 90 THEN 0 ELSE 1 END)
              + (CASE WHEN g.service_level BETWEEN 0.80 AND 0.99 THEN 0 ELSE 1 END)
              + (CASE WHEN g.ordering_cost >= 1 THEN 0 ELSE 1 END)
              + (CASE WHEN g.holding_cost >= 0.1 THEN 0 ELSE 1 END) AS INTEGER) AS defaulted
    FROM product_catalog p LEFT JOIN governing g ON p.sku = g.sku
)"""

# Latest accepted stock count per (store_code, sku).
CURRENT_STOCK = r"""
current_stock AS (
    SELECT store_code, sku, on_hand, counted_at, count_id FROM stock_counts
    WHERE on_hand IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_code, sku
                               ORDER BY counted_at DESC, count_id DESC) = 1
),
sku_stock AS (
    SELECT sku, CAST(sum(greatest(on_hand, 0)) AS BIGINT) AS current_stock
    FROM current_stock GROUP BY sku
)"""


def z_of(x: str) -> str:
    """Step-table safety factor of a service level expression."""
    return (f"CAST(CASE WHEN {x} IS NULL THEN NULL WHEN {x} >= 0.99 THEN 2.33 WHEN {x} >= 0.98 "
            f"THEN 2.05 WHEN {x} >= 0.95 THEN 1.65 WHEN {x} >= 0.90 THEN 1.28 ELSE 1.0 END "
            f"AS DOUBLE)")


def status_of(stock: str, ss: str, rp: str) -> str:
    return (f"CASE WHEN {stock} IS NULL THEN NULL WHEN {stock} < {ss} THEN 'critical' "
            f"WHEN {stock} < {rp} THEN 'replenish' WHEN {stock} > 2 * {rp} THEN 'overstock' "
            f"ELSE 'optimal' END")


def stats_of(source: str, value: str, by: str) -> str:
    """Mean, guarded sample sd and annual demand of ``value`` per ``by``."""
    return (f"SELECT {by}, count(*) AS n_obs, avg({value}) AS mean, "
            f"CASE WHEN stddev_samp({value}) IS NULL OR stddev_samp({value}) = 0 THEN 1.0 "
            f"ELSE stddev_samp({value}) END AS sd, greatest(365 * avg({value}), 1) AS annual "
            f"FROM {source} GROUP BY {by}")
