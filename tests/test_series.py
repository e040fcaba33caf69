"""Trend, season and forecast of made-up series."""

import datetime as dt

import numpy as np
import pytest

from spendcast.operators import series

START = dt.date(2012, 1, 1)


def season(days: np.ndarray) -> np.ndarray:
    return 30 * np.sin(2 * np.pi * days / 365) + 20 * (days % 365 > 330)


@pytest.fixture(scope="module")
def daily(spark):
    """Two years of two keys without noise, where one lacks its quiet days, and a short one."""
    days = np.arange(731)
    rows = [("steady", START + dt.timedelta(int(d)), float(v)) for d, v in zip(days, 100 + 0.1 * days + season(days))]
    rows += [("gaps", START + dt.timedelta(int(d)), 7.0) for d in days if d % 7]
    rows += [("short", START + dt.timedelta(d), 5.0) for d in range(40)] + [("short", None, 1.0), (None, START, None)]
    return spark.createDataFrame(rows, "name string, at date, amount double")


def test_the_parts_add_up_and_the_planted_season_is_found(daily):
    parts = series.seasonal_decomposition(daily, "name", "at", "amount").toPandas()
    assert np.allclose(parts.amount, parts.trend + parts.season + parts.remainder)
    steady = parts[parts.name == "steady"].sort_values("at")
    days = np.arange(731)
    planted = season(days) - season(np.arange(365)).mean()
    assert np.abs(steady.season - planted).max() < 3 and np.corrcoef(steady.season, planted)[0, 1] > 0.999
    gaps = parts[parts.name == "gaps"].sort_values("at")
    assert len(gaps) == 730 and (gaps.amount == 0).sum() == 104
    short = parts[parts.name == "short"]
    assert len(short) == 40 and (short.season == 0).all() and np.allclose(short.trend, 5)
    assert len(parts[parts.name.isna()]) == 1


def test_forecasts_repeat_the_season_and_nest_their_intervals(daily):
    ahead = series.seasonal_forecast(daily, "name", "at", "amount").toPandas()
    assert ahead.groupby("name", dropna=False).at.agg(["min", "max", "size"]).drop_duplicates().values.tolist() == [
        [dt.date(2014, 1, 1), dt.date(2014, 12, 31), 365]]
    assert ((ahead.lower_95 <= ahead.lower_80) & (ahead.lower_80 <= ahead.fit)
            & (ahead.fit <= ahead.upper_80) & (ahead.upper_80 <= ahead.upper_95)).all()
    steady = ahead[ahead.name == "steady"].sort_values("at")
    assert np.corrcoef(steady.fit, season(np.arange(731, 1096)))[0, 1] > 0.99


def test_intervals_hold_as_often_as_they_say():
    draw, days, inside = np.random.default_rng(7), np.arange(1096), []
    for _ in range(12):
        level = 50 + np.cumsum(draw.normal(0, 0.3, 1096))
        y = level + season(days) + draw.normal(0, 5, 1096)
        mean, sd = series.forecast(y[:731], 365)
        inside.append([np.mean(np.abs(y[731:] - mean) <= z * sd) for z in (series.Z80, series.Z95)])
    low, high = np.mean(inside, 0)
    assert 0.7 < low < 0.9 and 0.88 < high < 0.995


def test_a_quadratic_is_its_own_smooth_curve(spark):
    rows = [("q", float(x), 2.0 + 3 * x - 0.5 * x * x) for x in range(1, 60)] + [("two", 1.0, 1.0), ("two", 4.0, 2.0)]
    found = series.smoothed_trend(spark.createDataFrame(rows, "k string, x double, y double"), ["k"], "x", "y").toPandas()
    curve = found[found.k == "q"]
    assert len(curve) == 10 and np.allclose(curve.value, 2 + 3 * curve.x0 - 0.5 * curve.x0 ** 2)
    assert found[found.k == "two"].value.isna().all()
