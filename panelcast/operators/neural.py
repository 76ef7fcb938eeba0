"""Neural autoregression of every series of a table.

Each network of each series is trained from a row of its own, so the training
spreads over the cluster; Spark then gathers a series' networks, whose average
forecasts one month after another.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.stats import ols
from panelcast.session import spread

STEPS, RATE = 400, 0.02


def lag_order(y: np.ndarray) -> int:
    """Order of the linear autoregression with the lowest AIC, up to floor(10 log10 n).

    No order over a quarter of the length is tried, so that each coefficient rests on
    several rows; this shortens the search for series under 72 dates.
    """
    n = len(y)
    longest = max(1, min(n // 4, math.floor(10 * math.log10(n))))
    lags = np.column_stack([np.ones(n - longest), *(y[longest - i:n - i] for i in range(1, longest + 1))])
    scores = {}
    for p in range(1, longest + 1):
        fit = ols(lags[:, :p + 1], y[longest:])
        if fit is not None:
            scores[p] = len(lags) * math.log(max(fit[2] / len(lags), 1e-300)) + 2 * (p + 1)
    return min(scores, key=scores.get, default=1)


def unpack(weights: np.ndarray, p: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hidden weights (with the bias as last row), output weights and output bias of one or more networks."""
    hidden = (weights.shape[-1] - 1) // (p + 2)
    inner = weights[..., :(p + 1) * hidden].reshape(*weights.shape[:-1], p + 1, hidden)
    return inner, weights[..., (p + 1) * hidden:-1], weights[..., -1]


def train(z: np.ndarray, p: int, seed: int) -> np.ndarray:
    """Weights of a network with one hidden layer that predicts a scaled series from its last ``p`` values."""
    n, hidden = len(z), max(1, round((p + 1) / 2))
    x = np.column_stack([*(z[p - i:n - i] for i in range(1, p + 1)), np.ones(n - p)])
    weights = np.random.default_rng(seed).uniform(-0.5, 0.5, (p + 2) * hidden + 1)
    weights[-1] = 0.0
    mean, square = np.zeros((2, len(weights)))
    for step in range(1, STEPS + 1):
        inner, outer, bias = unpack(weights, p)
        active = np.tanh(x @ inner)
        miss = 2 * (active @ outer + bias - z[p:]) / (n - p)
        slope = np.concatenate([(x.T @ (miss[:, None] * outer * (1 - active ** 2))).ravel(), active.T @ miss, [miss.sum()]])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        weights = weights - RATE * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights


def continue_series(z: np.ndarray, p: int, networks: np.ndarray, steps: int) -> list[float]:
    """The next values of a scaled series, each the average of all networks' predictions from those before it."""
    inner, outer, bias = unpack(networks, p)
    values = list(z[-p:])
    for _ in range(steps):
        active = np.tanh(np.array([*values[:-p - 1:-1], 1.0]) @ inner)
        values.append(float(((active * outer).sum(-1) + bias).mean()))
    return values[p:]


@F.pandas_udf(T.IntegerType())
def lag_orders(series: pd.Series) -> pd.Series:
    return series.map(lag_order)


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def trained(series: pd.Series, orders: pd.Series, seeds: pd.Series) -> pd.Series:
    return pd.Series([train(*row) for row in zip(series, orders, seeds)], dtype=object)


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def continued(series: pd.Series, orders: pd.Series, networks: pd.Series, steps: pd.Series) -> pd.Series:
    return pd.Series([continue_series(z, p, np.stack(nets), h) for z, p, nets, h in zip(series, orders, networks, steps)],
                     dtype=object)


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def neural_forecasts(panel: DataFrame, horizon: Column, *, by: Sequence[str] = ("court_id",), networks: int = 20) -> DataFrame:
    """Point forecasts of every series by the average of ``networks`` seeded networks.

    Returns ``(by, series, form, last_ds, h, yhat, status)``; form names the lags and hidden units.
    A series without a forecast has one row, whose status is too_short (under four dates),
    missing_values or no_horizon (under one step). Seeds follow from the series' keys, so results
    don't depend on partitioning.
    """
    keys = [*by, "series"]
    points = F.sort_array(F.collect_list(F.struct("ds", F.col("value").cast("double").alias("value"))))
    series = (panel.groupBy(*keys).agg(points.alias("points"), F.max(horizon).alias("steps"), F.max("ds").alias("last_ds"))
              .withColumn("y", F.col("points.value")).drop("points")
              .withColumn("status", F.when(F.size("y") < 4, "too_short")
                          .when(F.exists("y", lambda v: v.isNull() | F.isnan(v)), "missing_values")
                          .when(F.coalesce("steps", F.lit(0)) < 1, "no_horizon").otherwise("ok")))
    n = F.size("y")
    scaled = (series.where("status = 'ok'").withColumn("mean", total(F.col("y")) / n)
              .withColumn("sd", F.sqrt(total(F.transform("y", lambda v: (v - F.col("mean")) ** 2)) / n))
              .withColumn("sd", F.when(F.col("sd") > 0, F.col("sd")).otherwise(1.0))
              .withColumn("z", F.transform("y", lambda v: (v - F.col("mean")) / F.col("sd"))))
    ordered = spread(scaled.drop("y"), *keys).withColumn("p", lag_orders("z"))
    seed = F.xxhash64(*keys, "network").bitwiseAND(F.lit((1 << 63) - 1))
    each = spread(ordered.withColumn("network", F.explode(F.sequence(F.lit(1), F.lit(networks)))), *keys, "network")
    nets = each.withColumn("weights", trained("z", "p", seed)).groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("network", "weights"))).alias("nets"),
        *[F.first(c).alias(c) for c in ("z", "p", "steps", "mean", "sd", "last_ds")])
    hidden = F.greatest(F.lit(1), F.bround((F.col("p") + 1) / 2).cast("int"))
    paths = nets.withColumn("path", continued("z", "p", F.col("nets.weights"), "steps"))
    forecasts = paths.select(*keys, F.format_string("NNAR(%d,%d)", "p", hidden).alias("form"), "last_ds", "mean", "sd",
                             F.posexplode("path").alias("at", "next"))
    return (forecasts.select(*keys, "form", "last_ds", (F.col("at") + 1).alias("h"),
                             (F.col("next") * F.col("sd") + F.col("mean")).alias("yhat"), F.lit("ok").alias("status"))
            .unionByName(series.where("status <> 'ok'").select(*keys, "last_ds", "status"), allowMissingColumns=True))
