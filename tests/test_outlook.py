"""Forecasts that add up, level shifts and price response, against exhaustive versions and laws."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from shelfcast.operators.elasticity import leaned_on_group, price_slopes
from shelfcast.operators.hierarchy import nearest_sums, projected
from shelfcast.operators.models import additive
from shelfcast.operators.seasons import split_seasons
from shelfcast.operators.segments import level_starts
from shelfcast.plans.outlook import demand_level_shifts, reconciled_forecasts, seasonal_split
from shelfcast.plans.pricing import price_response
from tests.conftest import data_dir


def best_of_all_supports(total, areas, stores, area_of):
    """The least-squares solution over every choice of stores held at 0."""
    rows = [np.ones(len(stores)), *(area_of == np.arange(len(areas))[:, None]), *np.eye(len(stores))]
    a, b = np.array(rows, float), np.concatenate([[total], areas, stores])
    best = None
    for used in itertools.product([False, True], repeat=len(stores)):
        x = np.zeros(len(stores))
        if any(used):
            x[list(used)] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
        error = ((a @ x - b) ** 2).sum()
        if (x >= -1e-12).all() and (best is None or error < best[0] - 1e-12):
            best = error, x
    return best[1]


def test_sums_are_nearest():
    draw = np.random.default_rng(1)
    for _ in range(60):
        area_of = np.sort(np.append(draw.integers(0, 3, 3), [0, 1, 2]))
        total, areas, stores = draw.exponential(4, 1), draw.exponential(3, 3), draw.exponential(3, 6)
        got = nearest_sums(total, areas[:, None], stores[:, None], area_of)[:, 0]
        assert got == pytest.approx(best_of_all_supports(total[0], areas, stores, area_of), abs=1e-9)
    worked = nearest_sums(np.array([10.0]), np.array([[10.0]]), np.array([[3.0], [5.0]]), np.array([0, 0]))
    assert worked[:, 0] == pytest.approx([3.8, 5.8])


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_forecasts_add_up(spark, dataset):
    rows = reconciled_forecasts(spark, data_dir(dataset)).toPandas()
    assert len(rows) and np.isfinite(rows["base_forecast"]).all()
    assert (rows[["base_forecast", "forecast"]] >= 0).all().all()
    assert not rows.duplicated(["sku", "date", "level", "area", "store_code"]).any()
    key = ["sku", "date"]
    levels = {k: v for k, v in rows.groupby("level")}
    total = levels["total"].set_index(key)["forecast"]
    assert (total.groupby("sku").size() == 30).all()
    for level in ("area", "store"):
        sums = levels[level].groupby(key)["forecast"].sum()
        assert np.allclose(sums.reindex(total.index), total)
    by_area = levels["store"].groupby([*key, "area"], dropna=False)["forecast"].sum()
    assert np.allclose(by_area.sort_index(),
                       levels["area"].set_index([*key, "area"])["forecast"].sort_index())


def test_series_over_the_same_days_share_one_fit(spark, monkeypatch):
    draw = np.random.default_rng(4)
    last, days = dt.date(2024, 3, 31), 200
    sold = {f"p{k}": draw.poisson(3 + k, days) for k in range(6)}
    rows = [(sku, last - dt.timedelta(days - 1 - i), int(v))
            for sku, values in sold.items() for i, v in enumerate(values) if v or i == 0]
    got = projected(spark.createDataFrame(rows, "sku string, date date, units long"), ["sku"], last)
    end = (last - dt.date(1970, 1, 1)).days
    known = np.arange(end - days + 1, end + 1)
    for r in got.collect():
        point, _, _ = additive.fit_predict(known, sold[r["sku"]], end + np.arange(1, 31))
        assert r["base"] == pytest.approx(np.maximum(point, 0), abs=1e-6)
    additive.projection.cache_clear()
    fits = []
    monkeypatch.setattr(additive, "_fitted", lambda d, fit=additive._fitted: fits.append(1) or fit(d))
    for values in sold.values():
        additive.projection(int(known[0]), end, 30) @ values
    assert len(fits) == 1


def every_cut(values):
    """Least (cost, segments, last starts) over all cuts."""
    n = len(values)
    penalty = np.mean(np.diff(values) ** 2) * np.log(n) if n > 1 else 0.0
    found = []
    for inner in itertools.product([0, 1], repeat=n - 1):
        starts = [0, *(i + 1 for i, cut in enumerate(inner) if cut)]
        cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + penalty
                   for a, b in zip(starts, [*starts[1:], n]))
        found.append((cost, len(starts), starts[::-1]))
    least = min(found)[0]
    return min((x for x in found if x[0] <= least * (1 + 1e-9)), key=lambda x: x[1:])[2][::-1]


def test_cuts_match_all_cuts():
    draw = np.random.default_rng(2)
    assert level_starts(np.array([5.0] * 4 + [9.0] * 4)) == [0, 4]
    assert level_starts(np.full(100, 7.0)) == [0] and level_starts(np.array([3.0])) == [0]
    for n in range(1, 12):
        for top in (2, 4, 30):
            for _ in range(6):
                values = draw.integers(0, top, n) + 6.0 * (np.arange(n) > draw.integers(0, 12))
                assert level_starts(values) == every_cut(values), values


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_levels_cover_whole_weeks(spark, dataset):
    rows = demand_level_shifts(spark, data_dir(dataset)).toPandas().sort_values(["sku", "first_week"])
    assert len(rows) and all(d.weekday() == 0 for d in rows["first_week"])
    for _, part in rows.groupby("sku"):
        gaps = [(b - a).days // 7 for a, b in zip(part["first_week"], part["first_week"][1:])]
        assert gaps == part["weeks"].tolist()[:-1]


def test_elasticities_are_recovered(spark):
    """Made-up products whose demand follows a known power of the price."""
    draw, rows, real = np.random.default_rng(3), [], {}
    for i in range(60):
        real[i] = -1.5 + 0.3 * draw.standard_normal()
        for _ in range(400 if i % 2 else 12):
            price = float(draw.uniform(5, 10))
            rows.append((i, price, float(50 * price ** real[i] * np.exp(0.3 * draw.standard_normal()))))
    days = spark.createDataFrame(rows, "sku int, price double, units double")
    got = leaned_on_group(price_slopes(days, "sku").selectExpr("*", "'x' as category"), "category").collect()
    sure = [r for r in got if r.sku % 2]
    assert max(abs(r.slope - real[r.sku]) / r.std_error for r in sure) < 4
    thin = [r for r in got if not r.sku % 2]
    assert np.mean([abs(r.leaned - real[r.sku]) for r in thin]) < 0.8 * np.mean(
        [abs(r.slope - real[r.sku]) for r in thin])


def test_response_lies_between(spark):
    rows = price_response(spark, data_dir("odd")).collect()
    own = {}
    for r in rows:
        if r.own_response is not None:
            own.setdefault(r.category, []).append(r.own_response)
            low, high = sorted((r.own_response, r.category_response))
            assert low - 1e-9 <= r.response <= high + 1e-9
    for r in rows:
        if r.category in own:
            assert min(own[r.category]) - 1e-9 <= r.category_response <= max(own[r.category]) + 1e-9
        else:
            assert r.category_response is None and r.response is None


@pytest.mark.parametrize("days", [140, 146, 900])
def test_seasons_ignore_one_odd_day(days):
    draw = np.random.default_rng(6)
    steady = np.resize(draw.integers(0, 40, 7).astype(float), days)
    trend, season, rest = split_seasons(steady)
    assert np.abs(rest).max() < 1e-9 and np.abs(trend - steady[:7].mean()).max() < 1e-9
    for day in (0, 3, 70, days - 1):
        odd = steady.copy()
        odd[day] += 5000
        parts = split_seasons(odd)
        assert np.allclose(parts[0], trend) and np.allclose(parts[1], season)
        assert parts[2][day] == pytest.approx(5000)


def test_seasons_of_short_and_yearly_series():
    for n in (1, 2, 8, 30):
        trend, season, rest = split_seasons(np.full(n, 4.0))
        assert (trend == 4).all() and (season == 0).all() and (rest == 0).all()
    day = np.arange(1092)
    year = 20 * np.sin(2 * np.pi * day / 364)
    trend, season, _ = split_seasons(100 + 0.02 * day + year)
    assert np.corrcoef(season, year)[0, 1] > 0.98 and np.ptp(trend) < 40


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_parts_add_up(spark, dataset):
    rows = seasonal_split(spark, data_dir(dataset)).toPandas()
    assert len(rows) and np.allclose(rows[["trend", "season", "rest"]].sum(axis=1), rows["units"])
    assert not rows.duplicated(["sku", "date"]).any()
