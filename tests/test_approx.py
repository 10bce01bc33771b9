"""Approximate quantile jobs stay within one percentage point of the exact quantiles (linear
interpolation, computed by DuckDB), with exact counts and extremes."""

from __future__ import annotations

import pytest

from shelfcast.plans import explore, feed, sqltext
from tests.conftest import data_dir, duck_for

EPS = 1e-9


@pytest.mark.parametrize("dataset", ["sf0.001", "odd", "sf0.01"])
def test_approx_box_stats_bounds(spark, dataset):
    tables = data_dir(dataset)
    got = {r["sku"]: r for r in explore.approx_box_stats(spark, tables).collect()}
    sql = "WITH " + sqltext.DEMAND_ROWS + """
    SELECT sku, count(*) AS n, min(units_sold) AS lo, max(units_sold) AS hi,
           quantile_cont(units_sold, [0.24, 0.26, 0.49, 0.51, 0.74, 0.76]) AS q
    FROM demand_rows GROUP BY sku"""
    want = duck_for(tables).execute(sql).fetchall()
    assert len(got) == len(want)
    for sku, n, lo, hi, q in want:
        r = got[sku]
        assert (r["n"], r["min_units"], r["max_units"]) == (n, lo, hi)
        for value, (a, b) in ((r["q1"], q[0:2]), (r["median"], q[2:4]), (r["q3"], q[4:6])):
            assert a - EPS <= value <= b + EPS
        assert r["q1"] <= r["median"] <= r["q3"]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_approx_clip_bounds(spark, dataset):
    tables = data_dir(dataset)
    got = {r["column_name"]: r for r in feed.approx_clip_bounds(spark, tables).collect()}
    con = duck_for(tables)
    for c in feed.FEED_NUMBERS:
        n, q = con.execute(f"SELECT count({c}), quantile_cont({c}, [0.24, 0.26, 0.74, 0.76]) "
                           f"FROM demand_lines").fetchone()
        r = got[c]
        assert r["n"] == n
        assert q[0] - EPS <= r["q1"] <= q[1] + EPS and q[2] - EPS <= r["q3"] <= q[3] + EPS
        assert r["lower"] == pytest.approx(r["q1"] - 1.5 * (r["q3"] - r["q1"]))
        assert r["upper"] == pytest.approx(r["q3"] + 1.5 * (r["q3"] - r["q1"]))


def test_ingest_delay_quantiles(spark):
    tables = data_dir("sf0.001")
    got = {(r["channel"], r["sale_month"]): r
           for r in feed.ingest_delay_quantiles(spark, tables).collect()}
    sql = """
    SELECT channel, CAST(date_trunc('month', timezone('UTC', sold_at)) AS DATE) AS m, count(*),
           max((epoch_us(ingested_at) - epoch_us(sold_at)) / 1e6),
           quantile_cont((epoch_us(ingested_at) - epoch_us(sold_at)) / 1e6,
                         [0.49, 0.51, 0.89, 0.91, 0.98, 1.0])
    FROM demand_lines GROUP BY 1, 2"""
    want = duck_for(tables).execute(sql).fetchall()
    assert len(got) == len(want)
    for channel, month, n, mx, q in want:
        r = got[(channel, month)]
        assert r["n"] == n and r["max_delay"] == pytest.approx(mx)
        for value, (a, b) in ((r["p50"], q[0:2]), (r["p90"], q[2:4]), (r["p99"], q[4:6])):
            assert a - 1e-6 <= value <= b + 1e-6
        assert r["p50"] <= r["p90"] <= r["p99"] <= r["max_delay"] + 1e-6
