"""Hand-worked cases for thresholds, formulas and text rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfcast.functions import policy as P
from shelfcast.functions.calendar import calendar_columns, parse_utc_timestamp
from shelfcast.functions.text import decimal_or_null, normalize_name, standardize_text
from shelfcast.operators import cleaning as C
from shelfcast.operators import evaluation as ev
from shelfcast.operators.anomalies import zscore_anomalies
from shelfcast.operators.forecasting import with_split
from shelfcast.operators.inventory import apply_policy, demand_stats


def test_normalize_name():
    assert normalize_name(" Units Sold ") == "units_sold"
    assert normalize_name("Price ($)") == "price"
    assert normalize_name("Product-ID") == "product_id"


def test_normalize_columns_rejects_collisions_and_empty(spark):
    with pytest.raises(ValueError):
        C.normalize_columns(spark.createDataFrame([(1, 2)], ["A b", "a-B"]))
    with pytest.raises(ValueError):
        C.normalize_columns(spark.createDataFrame([(1,)], ["$$"]))


def test_detect_roles():
    roles = C.detect_roles(["holiday", "date", "qty"])
    assert roles.time == "holiday" and roles.target == "qty"
    with pytest.raises(ValueError):
        C.detect_roles(["price", "qty"])
    with pytest.raises(ValueError):
        C.detect_roles(["sales_date"])


def test_title_case(spark):
    df = spark.createDataFrame([(" o'neil ",), ("a-b_c",), ("3RD ave",), (None,), ("\tMETRO\n",)],
                               "s string")
    got = [r[0] for r in df.select(standardize_text("s")).collect()]
    assert got == ["O'Neil", "A-B_C", "3Rd Ave", None, "Metro"]


def test_decimal_literals(spark):
    df = spark.createDataFrame([("12",), (" 1.5 ",), (".5",), ("-3e2",), ("nan",), ("$4.99",),
                                ("2 units",), ("1d",), ("inf",), (None,)], "s string")
    got = [r[0] for r in df.select(decimal_or_null("s")).collect()]
    assert got == [12.0, 1.5, 0.5, -300.0, None, None, None, None, None, None]


def test_promotion_threshold_is_strict(spark):
    nine = [(str(i),) for i in range(9)] + [("x",)]
    ten = [(str(i),) for i in range(10)] + [("x",)]
    _, d9 = C.promote_numeric(spark.createDataFrame(nine, "v string"), ["v"])
    _, d10 = C.promote_numeric(spark.createDataFrame(ten, "v string"), ["v"])
    assert d9.first()["promoted"] is False and d10.first()["promoted"] is True


def test_parse_time_formats(spark):
    df = spark.createDataFrame([("2023-01-13",), ("2022-08-19 13:06:32",), ("13/01/2023",),
                                ("not a date",), (" 2023-01-13",), ("2023-02-30",), (None,)],
                               "s string")
    got = [r[0] for r in df.select(parse_utc_timestamp("s")).collect()]
    assert got[0] == dt.datetime(2023, 1, 13)
    assert got[1] == dt.datetime(2022, 8, 19, 13, 6, 32)
    assert got[2:] == [None] * 5


def test_calendar_fields(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2024, 1, 6),)], "d date")
    rows = df.select(*[c.alias(n) for n, c in calendar_columns("d").items()]).collect()
    assert (rows[0]["year"], rows[0]["week"], rows[0]["dayofweek"]) == (2021, 53, 4)
    assert (rows[1]["dayofweek"], rows[1]["is_weekend"]) == (5, 1)


def test_impute_median_and_clip(spark):
    df = spark.createDataFrame([(1,), (None,), (2,), (10,)], "v int")
    assert [r[0] for r in C.impute_median(df, ["v"]).collect()] == [1.0, 2.0, 2.0, 10.0]
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4, 5, 100)], "v double")
    assert [r[0] for r in C.clip_outliers_iqr(df, ["v"]).collect()][-1] == pytest.approx(8.5)
    flat = spark.createDataFrame([(5.0,), (5.0,), (5.0,), (5.0,), (99.0,)], "v double")
    assert [r[0] for r in C.clip_outliers_iqr(flat, ["v"]).collect()][-1] == 99.0


def test_service_level_steps(spark):
    df = spark.createDataFrame([(0.89,), (0.90,), (0.97,), (0.98,), (0.99,), (95.0,), (None,)],
                               "s double")
    got = [r[0] for r in df.select(P.service_level_z("s")).collect()]
    assert got == [1.0, 1.28, 1.65, 2.05, 2.33, 2.33, None]


def test_policy_formulas(spark):
    daily = spark.createDataFrame([("a", 10), ("a", 20), ("a", 30), ("b", 7)], "sku string, u int")
    stats = demand_stats(daily, ["sku"], "u")
    pol = {r["sku"]: r for r in apply_policy(stats, 14, 0.95, 100.0, 5.0).collect()}
    assert pol["a"]["safety_stock"] == pytest.approx(61.7373, abs=1e-4)
    assert pol["a"]["reorder_point"] == pytest.approx(341.7373, abs=1e-4)
    assert pol["a"]["eoq"] == pytest.approx(540.3702, abs=1e-4)
    assert pol["b"]["sd"] == 1.0


def test_stock_status_boundaries(spark):
    df = spark.createDataFrame([(s,) for s in (50.0, 200.0, 500.0, 700.0, None)], "s double")
    got = [r[0] for r in df.select(P.stock_status("s", F.lit(61.7373),
                                                  F.lit(341.7373))).collect()]
    assert got == ["critical", "replenish", "optimal", "overstock", None]


def test_split_positions(spark):
    df = spark.createDataFrame([("a", dt.date(2020, 1, 1) + dt.timedelta(days=i)) for i in range(90)],
                               "sku string, date date")
    train = with_split(df, ["sku"], 0.3).where(~F.col("is_test")).count()
    assert train == 62


def test_metrics_and_projection(spark):
    df = spark.createDataFrame([("a", 10, 12.0), ("a", 20, 18.0), ("a", 40, 30.0)],
                               "sku string, units int, forecast double")
    m = ev.forecast_metrics(df, ["sku"]).first()
    assert (m["mae"], m["rmse"], m["mape"]) == pytest.approx((4.6667, 6.0, 18.3333), abs=1e-4)
    preds = [16, 14, 12, 10, 8, 6, 4, 3]
    p = spark.createDataFrame([("a", dt.date(2024, 1, 1) + dt.timedelta(days=i), float(v))
                               for i, v in enumerate(preds)], "sku string, date date, forecast double")
    out = sorted(ev.project_forward(p, ["sku"], horizon=7).collect(), key=lambda r: r["step"])
    assert out[0]["forecast_demand"] == pytest.approx(3 - 11 / 6)
    assert [r["forecast_demand"] for r in out[1:]] == [0.0] * 6
    assert out[0]["date"] == dt.date(2024, 1, 9)


def test_anomaly_worked_case(spark):
    rows = [(dt.date(2024, 1, d), 10) for d in range(1, 10)] + [(dt.date(2024, 1, 10), 100)]
    df = spark.createDataFrame(rows, "date date, units long")
    out = zscore_anomalies(df, [], "units").collect()
    assert len(out) == 1 and out[0]["z_score"] == pytest.approx(2.8460, abs=1e-4)
    single = spark.createDataFrame([(dt.date(2024, 1, 1), 5)], "date date, units long")
    assert zscore_anomalies(single, [], "units").count() == 0


def test_time_with_line_break_is_no_time(spark):
    from shelfcast.functions.calendar import parse_utc_timestamp
    rows = spark.createDataFrame([("2023-01-13",), ("2023-01-13\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_utc_timestamp("t", ["yyyy-MM-dd"])).collect()] == [False, True]


def test_standardized_text_stays_the_same(spark):
    from shelfcast.functions.text import standardize_text
    once = spark.createDataFrame([("\u00dfa",), (" o'neil ",)], "t string").select(
        standardize_text("t").alias("t"))
    assert [r[0] for r in once.collect()] == ["Ssa", "O'Neil"]
    assert [r[0] for r in once.select(standardize_text("t")).collect()] == ["Ssa", "O'Neil"]


def test_quantiles_follow_one_rule_at_any_size(spark):
    import numpy as np
    from shelfcast.operators.aggregates import bounded_quantiles
    values = {n: np.random.RandomState(n).gamma(2, 9, n) for n in (1, 2, 5, 999, 1000, 1001, 30_000)}
    rows = spark.createDataFrame([(n, float(x)) for n, v in values.items() for x in v], "g int, x double")
    for r in bounded_quantiles(rows, ["g"], "x", [0.25, 0.5, 0.9]).collect():
        for p, got in zip([0.25, 0.5, 0.9], r["_q"]):
            low, high = np.quantile(values[r["g"]], [p - 0.01, p + 0.01])
            assert low - 1e-9 <= got <= high + 1e-9
