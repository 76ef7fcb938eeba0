"""Forecasts from a piecewise-linear trend plus yearly seasons, for every series of a table.

A small fit gives each series its trend changes and seasonal waves. Predictions are
column expressions over these, and the paths that show how the trend may change
in the future are simulated in blocks, each from a row of its own.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.session import materialize, spread

CHANGES, WAVES, YEAR = 25, 10, 365.25
CHANGE_SCALE, WAVE_SCALE = 0.05, 10.0
STEPS = 3000
FIT = T.StructType([T.StructField(name, T.DoubleType()) for name in ("base", "slope", "noise")]
                   + [T.StructField(name, T.ArrayType(T.DoubleType())) for name in ("change_at", "change", "sine", "cosine")])


def fit_trend_and_season(days: np.ndarray, y: np.ndarray) -> tuple:
    """Trend and seasonal coefficients of one series, on time scaled to 0..1 over its dates.

    The trend may change its slope at 25 even points of the first 80% of the dates; changes
    have a Laplace prior, which keeps most at zero, and seasonal waves a wide normal
    prior. The most probable coefficients are found by accelerated proximal gradient steps.
    """
    size = float(np.abs(y).max()) or 1.0
    target, time = y / size, (days - days.min()) / max(np.ptp(days), 1.0)
    at = np.linspace(0, np.quantile(time, 0.8), min(CHANGES, len(y) - 2) + 2)[1:-1]
    angle = 2 * np.pi * np.outer(days, np.arange(1, WAVES + 1)) / YEAR
    x = np.column_stack([np.ones(len(y)), time, np.maximum(time[:, None] - at, 0), np.sin(angle), np.cos(angle)])
    is_change = np.arange(x.shape[1]) - 2 < len(at)
    is_change[:2] = False
    ridge = np.where(np.arange(x.shape[1]) < 2 + len(at), 0.0, WAVE_SCALE ** -2)
    cross, right = x.T @ x / len(y), x.T @ target / len(y)
    step = 1 / (np.linalg.eigvalsh(cross)[-1] + ridge.max())
    coef, ahead, pace, variance = np.zeros(x.shape[1]), np.zeros(x.shape[1]), 1.0, max(float(target.var()), 1e-6)
    for i in range(1, STEPS + 1):
        moved = ahead - step * (cross @ ahead - right + ridge * ahead)
        shrink = step * is_change * variance / (CHANGE_SCALE * len(y))
        moved = np.sign(moved) * np.maximum(np.abs(moved) - shrink, 0)
        faster = (1 + math.sqrt(1 + 4 * pace * pace)) / 2
        ahead, coef, pace = moved + (pace - 1) / faster * (moved - coef), moved, faster
        if i % 500 == 0:
            variance = max(float(((x @ coef - target) ** 2).mean()), 1e-8)
    noise = math.sqrt(((x @ coef - target) ** 2).mean())
    base, slope, change, sine, cosine = np.split(coef * size, np.cumsum([1, 1, len(at), WAVES]))
    return base[0], slope[0], noise * size, at, change, sine, cosine


def simulate_changes(times: np.ndarray, at: np.ndarray, change: np.ndarray, noise: float, paths: int, seed: int) -> np.ndarray:
    """Deviations from the forecast at future scaled ``times``, one row a path.

    New trend changes come as often and are on average as large as those in the past.
    """
    rng, beyond = np.random.default_rng(seed), max(times.max() - 1, 0.0)
    out = rng.normal(0, noise, (paths, len(times)))
    if len(at) and np.abs(change).mean() > 0:
        path = np.repeat(np.arange(paths), rng.poisson(len(at) / max(at[-1], 1e-9) * beyond, paths))
        start, size = rng.uniform(1, 1 + beyond, len(path)), rng.laplace(0, np.abs(change).mean(), len(path))
        np.add.at(out, path, size[:, None] * np.maximum(times - start[:, None], 0))
    return out


@F.pandas_udf(FIT)
def fitted(days: pd.Series, values: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([fit_trend_and_season(d.astype(float), y) for d, y in zip(days, values)],
                        columns=FIT.names)


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def predicted(day: Column, time: Column) -> Column:
    """The fitted value on a day from the columns of a fit."""
    trend = F.zip_with("change_at", "change", lambda at, change: change * F.greatest(time - at, F.lit(0.0)))
    angle = lambda i: (i + 1) * day * (2 * math.pi / YEAR)
    return (F.col("base") + F.col("slope") * time + total(trend) + total(F.transform("sine", lambda a, i: a * F.sin(angle(i))))
            + total(F.transform("cosine", lambda a, i: a * F.cos(angle(i)))))


def additive_forecast(history: DataFrame, future: DataFrame, *, by: Sequence[str] = ("court_id",), interval: float = 0.8,
                      paths: int = 1000, blocks: int = 20) -> DataFrame:
    """Trend-plus-season fit of each series' ``history`` (ds, y), predicted on history and ``future`` dates.

    Returns ``(by, series, ds, y, yhat, yhat_lower, yhat_upper, future)``. Up to the last observed date
    the bounds come from the noise alone, after it from ``paths`` simulated paths of future trend changes
    with noise, dealt out in ``blocks`` rows a series. A series with under three observed values has no predictions.
    """
    keys, tail = [*by, "series"], (1 - interval) / 2
    day = F.datediff("ds", F.lit("1970-01-01"))
    rows = (history.select(*keys, "ds", F.col("y").cast("double"), F.lit(False).alias("future"))
            .unionByName(future.select(*keys, "ds", F.lit(True).alias("future")), allowMissingColumns=True))
    seen = F.sort_array(F.collect_list(F.struct(day.alias("day"), F.col("y").cast("double").alias("y"))))
    series = (history.where(F.col("y").isNotNull()).groupBy(*keys).agg(seen.alias("seen")).where(F.size("seen") >= 3)
              .select(*keys, F.col("seen.day").alias("days"), F.col("seen.y").alias("values")))
    fits = materialize(spread(series, *keys).select(*keys, F.array_min("days").alias("first_day"), F.array_max("days").alias("last_day"),
                                                    fitted("days", "values").alias("fit")).select("*", "fit.*").drop("fit"))
    time = (day - F.col("first_day")) / F.greatest(F.col("last_day") - F.col("first_day"), F.lit(1))

    @F.pandas_udf("array<array<double>>")
    def simulated(times: pd.Series, at: pd.Series, change: pd.Series, noise: pd.Series, seed: pd.Series) -> pd.Series:
        drawn = (simulate_changes(*row[:4], -(-paths // blocks), row[4]) for row in zip(times, at, change, noise, seed))
        return pd.Series([list(block.T) for block in drawn])

    coming = (rows.join(fits, keys).where(day > F.col("last_day")).groupBy(*keys)
              .agg(F.sort_array(F.collect_set(F.struct(time.alias("time"), "ds"))).alias("dates"),
                   *[F.first(c).alias(c) for c in ("change_at", "change", "noise")])
              .withColumn("block", F.explode(F.sequence(F.lit(1), F.lit(blocks)))))
    seed = F.xxhash64(*keys, "block").bitwiseAND(F.lit((1 << 63) - 1))
    drawn = spread(coming, *keys, "block").select(
        *keys, "dates", simulated("dates.time", "change_at", "change", "noise", seed).alias("deviations"))
    bounds = (drawn.select(*keys, F.explode(F.arrays_zip(F.col("dates.ds").alias("ds"), "deviations")).alias("at"))
              .select(*keys, "at.ds", F.explode("at.deviations").alias("deviation")).groupBy(*keys, "ds")
              .agg(F.percentile("deviation", F.array(F.lit(tail), F.lit(1 - tail))).alias("bounds")))
    width = NormalDist().inv_cdf(1 - tail) * F.col("noise")
    yhat = F.col("yhat")
    return (rows.join(fits, keys, "left").withColumn("yhat", predicted(day, time)).join(bounds, [*keys, "ds"], "left")
            .select(*keys, "ds", "y", "yhat", (yhat + F.coalesce(F.col("bounds")[0], -width)).alias("yhat_lower"),
                    (yhat + F.coalesce(F.col("bounds")[1], width)).alias("yhat_upper"), "future"))
