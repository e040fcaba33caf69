"""Daily series per key: smoothed curves, seasonal decomposition and forecasts.

A series has one row a day, so the calendar bounds its length, and each is worked
on as one group. The smoothed curve is written in columns; decomposition and
forecast run in NumPy inside the group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEASON = 365
#: Standard normal quantiles of the two-sided 80% and 95% intervals.
Z80, Z95 = 1.2815515655446004, 1.959963984540054


def smoothed_trend(daily: DataFrame, by: Sequence[str], x: str, y: str, points: int = 10, span: float = 0.5) -> DataFrame:
    """``y`` as a smooth function of ``x`` at ``points`` evenly spaced places of each series.

    At each place a quadratic is fitted to the nearest ``span`` of the rows, with
    tricube weights that reach zero at the farthest of them. The value is null for
    fewer than three rows, and where the weights leave the quadratic open.
    """
    by = list(by)
    rows = daily.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *by, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    whole = Window.partitionBy(*by)
    low, high = F.min("_x").over(whole), F.max("_x").over(whole)
    near = rows.withColumns({"_lo": low, "_step": (high - low) / (points - 1), "_n": F.count("*").over(whole)}).withColumn(
        "point", F.explode(F.sequence(F.lit(1), F.lit(points)))).withColumn(
        "x0", F.col("_lo") + F.col("_step") * (F.col("point") - 1)).withColumn("_u", F.col("_x") - F.col("x0"))
    key = [*by, "point"]
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(F.abs("_u")))
    reach = F.max(F.when(F.col("_rank") == F.ceil(F.lit(span) * F.col("_n")), F.abs("_u"))).over(Window.partitionBy(*key))
    near = near.withColumn("_rank", rank).withColumn("_d", reach)
    near = near.withColumn("_v", F.try_divide("_u", "_d")).withColumn(
        "_w", F.when(F.abs("_v") < 1, F.pow(1 - F.pow(F.abs("_v"), 3), 3)).otherwise(0.0))
    w, v = F.col("_w"), F.col("_v")
    sums = near.groupBy(*key, "x0", "_n").agg(
        *[F.sum(w * F.pow(v, i)).alias(f"s{i}") for i in range(5)],
        *[F.sum(w * F.pow(v, i) * F.col("_y")).alias(f"t{i}") for i in range(3)],
        F.count(F.when(w > 0, 1)).alias("_used"), F.avg(F.when(F.col("_u") == 0, F.col("_y"))).alias("_here"))
    # the fitted constant, by Cramer's rule
    a, b, c = "(s2 * s4 - s3 * s3)", "(s1 * s4 - s2 * s3)", "(s1 * s3 - s2 * s2)"
    value = F.expr(f"try_divide(t0 * {a} - t1 * {b} + t2 * {c}, s0 * {a} - s1 * {b} + s2 * {c})")
    return sums.select(*by, F.col("point").cast("int").alias("point"), "x0", F.when(
        F.col("_n") >= 3, F.when(F.col("_used") >= 3, value).otherwise(F.col("_here"))).alias("value"))


def local_line(y: np.ndarray, width: int, at: np.ndarray | None = None) -> np.ndarray:
    """Values at ``at`` (default: every index) of straight lines fitted to the ``width`` nearest values of ``y``.

    Weights are tricube. A window wider than the series reaches as much farther.
    """
    n = len(y)
    at = np.arange(n) if at is None else at
    size = min(width, n)
    start = np.clip(at - size // 2, 0, n - size)
    index = start[:, None] + np.arange(size)
    u = (index - at[:, None]).astype(float)
    reach = np.abs(u).max(1) + 0.5 + max(width - n, 0) / 2
    w = (1 - (np.abs(u) / reach[:, None]) ** 3) ** 3
    w /= w.sum(1)[:, None]
    values, centre = y[index], (w * u).sum(1)
    spread = (w * (u - centre[:, None]) ** 2).sum(1)
    slope = np.divide((w * (u - centre[:, None]) * values).sum(1), spread, out=np.zeros(len(at)), where=spread > 1e-12)
    return (w * values).sum(1) - slope * centre


def decompose(y: np.ndarray, period: int = SEASON, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """(trend, season) of a series; the season is the same in every period and adds up to 0 over one.

    Each round takes the mean of every phase of the detrended series as the season,
    and a smooth curve through the rest as the trend; over the rounds, a slope moves
    from the season to the trend. A series shorter than two periods has no season.
    """
    n, width = len(y), int(1.5 * period) | 1
    if n < 2 * period:
        return local_line(y, width), np.zeros(n)
    trend, phase = np.zeros(n), np.arange(n) % period
    for _ in range(rounds):
        cycle = np.bincount(phase, y - trend) / np.bincount(phase)
        season = (cycle - cycle.mean())[phase]
        trend = local_line(y - season, width)
    return trend, season


def daily_values(rows: pd.DataFrame) -> pd.Series:
    """One value a day from the first to the last day; days without a row are 0."""
    daily = rows.groupby(pd.to_datetime(rows["day"]))["value"].sum()
    return daily.reindex(pd.date_range(daily.index.min(), daily.index.max()), fill_value=0.0)


def as_series(daily: DataFrame, key: str, day: str, value: str) -> DataFrame:
    return daily.where(F.col(day).isNotNull()).select(
        F.col(key).alias("series"), F.col(day).alias("day"), F.coalesce(F.col(value).cast("double"), F.lit(0.0)).alias("value"))


def seasonal_decomposition(daily: DataFrame, key: str, day: str, value: str, period: int = SEASON) -> DataFrame:
    """``value`` of every day of each series as ``trend + season + remainder``; days without a row count as 0."""
    def split(rows: pd.DataFrame) -> pd.DataFrame:
        y = daily_values(rows)
        trend, season = decompose(y.to_numpy(), period)
        return pd.DataFrame({"series": rows["series"].iloc[0], "day": y.index.date, "value": y.to_numpy(), "trend": trend,
                             "season": season, "remainder": y.to_numpy() - trend - season})

    parts = as_series(daily, key, day, value).groupBy("series").applyInPandas(
        split, "series STRING, day DATE, value DOUBLE, trend DOUBLE, season DOUBLE, remainder DOUBLE")
    return parts.withColumnsRenamed({"series": key, "day": day, "value": value})


def smooth_level(y: np.ndarray, rate: float) -> tuple[float, float]:
    """(last level, mean squared error one day ahead) of exponential smoothing from the mean of the first days."""
    level, error = float(np.mean(y[:14])), 0.0
    for v in y.tolist():
        miss = v - level
        error += miss * miss
        level += rate * miss
    return level, error / len(y)


def forecast(y: np.ndarray, days: int, period: int = SEASON) -> tuple[np.ndarray, np.ndarray]:
    """(mean, standard deviation) of each of the next ``days``.

    The series without its season is smoothed exponentially, at the rate with the
    least error a day ahead, and its last level carries on under the season. The
    variance grows by the share of each day's error that stays in the level. Where
    there is a season, the spread of its estimate is added.
    """
    _, season = decompose(y, period)
    rates = np.concatenate([[0.001, 0.005], np.arange(0.01, 1, 0.03)])
    fits = [smooth_level(y - season, r) for r in rates]
    best = int(np.argmin([error for _, error in fits]))
    (level, error), rate = fits[best], rates[best]
    ahead, seasonal = np.arange(days), len(y) >= 2 * period
    # the season has absorbed a part of the errors, one mean per phase
    cycles = len(y) / period
    error *= cycles / (cycles - 1) * (1 + 1 / cycles) if seasonal else 1
    again = season[len(y) - period + ahead % period] if seasonal else 0.0
    return level + again, np.sqrt(error * (1 + ahead * rate ** 2))


def seasonal_forecast(daily: DataFrame, key: str, day: str, value: str, days: int = 365, period: int = SEASON) -> DataFrame:
    """The next ``days`` of each series with 80% and 95% intervals.

    All series start on the day after the last one of any series.
    """
    rows = as_series(daily, key, day, value)
    last = rows.agg(F.max("day").alias("last"))  # one row
    rows = rows.crossJoin(F.broadcast(last))

    def ahead(part: pd.DataFrame) -> pd.DataFrame:
        end = part["last"].iloc[0]
        if part["day"].max() < end:  # quiet days up to the common end
            part = pd.concat([part, part.tail(1).assign(day=end, value=0.0)])
        mean, sd = forecast(daily_values(part).to_numpy(), days, period)
        dates = pd.date_range(pd.Timestamp(end) + pd.Timedelta(days=1), periods=days)
        return pd.DataFrame({"series": part["series"].iloc[0], "day": dates.date, "fit": mean, "lower_80": mean - Z80 * sd,
                             "upper_80": mean + Z80 * sd, "lower_95": mean - Z95 * sd, "upper_95": mean + Z95 * sd})

    out = rows.groupBy("series").applyInPandas(
        ahead, "series STRING, day DATE, fit DOUBLE, lower_80 DOUBLE, upper_80 DOUBLE, lower_95 DOUBLE, upper_95 DOUBLE")
    return out.withColumnsRenamed({"series": key, "day": day})
