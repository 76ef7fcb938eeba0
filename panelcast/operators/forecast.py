"""Univariate forecasting of every series of a table in one Spark job.

Each (series, candidate) pair is one row that holds the whole series, so the search over ARIMA
orders and over the forms of exponential smoothing spreads over the cluster. A task fits the rows
of a batch side by side: their loops over the dates run on arrays over all of them. The best
candidate per series and method is then chosen in the JVM by the candidates' criteria, and only its
forecast becomes rows by step. A row's series is bounded by the calendar. Neural networks have no
candidates to choose from; each network is a row instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import forecasters as fc
from panelcast.operators.neural import neural_forecasts
from panelcast.session import spread

BY = ("court_id",)
NEURAL = "neural_ar"
METHODS = ("arima", "ets", "tbats", NEURAL)
BOUNDS = ("yhat_lower_80", "yhat_upper_80", "yhat_lower_95", "yhat_upper_95", "criterion")


def candidates(method: str) -> dict[str, Callable[..., fc.Forecast | None]]:
    """The forms among which a method chooses, by name; each takes (values, h=steps)."""
    if method == "arima":
        return {f"arima:{p}:{q}": partial(fc.fit_arima_order, p=p, q=q) for p, q in fc.arima_candidates(5)}
    if method == "ets":
        return {f"ets:{error}:{trend}": partial(fc.fit_ets, error=error, trend=trend) for error, trend in fc.ETS_FORMS}
    if method == "tbats":
        return {f"tbats:{lam:g}:{trend}": partial(fc.fit_tbats, lam=lam, trend=trend) for lam, trend in fc.TBATS_FORMS}
    raise ValueError(f"unknown method {method}")


def forecast_series(panel: DataFrame, methods: Sequence[str] = METHODS, horizon: int | str = 24,
                    *, method_column: str | None = None, by: Sequence[str] = BY) -> DataFrame:
    """Forecasts of every series of ``panel`` by every method, ``horizon`` steps past its last date.

    With ``method_column`` each series is forecast only by the method which that column names.

    ``panel`` has ``(by, series, ds, value)`` on a regular monthly calendar with
    no NULL values. ``horizon`` is a number or the name of an integer column
    giving each series its own horizon. Output: ``(by, series, model, form, h,
    ds, yhat, yhat_lower_80, yhat_upper_80, yhat_lower_95, yhat_upper_95, criterion, status)``, with status ok. A series that a
    method can't forecast has one row without a forecast, whose status is too_short (under
    four dates), missing_values, no_horizon (under one step) or no_fit.
    """
    by = list(by)
    keys = by + ["series"]
    horizon_col = F.col(horizon) if isinstance(horizon, str) else F.lit(int(horizon))
    if NEURAL in methods:
        mine = panel.where(F.col(method_column) == NEURAL) if method_column else panel
        forecasts = neural_forecasts(mine, horizon_col.cast("int"), by=by)
        neural = forecasts.select(*keys, F.lit(NEURAL).alias("model"), "form", "h", F.add_months("last_ds", F.col("h")).alias("ds"),
                                  "yhat", *[F.lit(None).cast("double").alias(c) for c in BOUNDS], "status")
        others = [m for m in methods if m != NEURAL]
        if not others:
            return neural
        return forecast_series(panel, others, horizon, method_column=method_column, by=by).unionByName(neural)
    cands = {c: (m, fit) for m in methods for c, fit in candidates(m).items()}
    only = F.col(method_column) if method_column else F.lit(None).cast("string")
    points = F.sort_array(F.collect_list(F.struct("ds", F.col("value").cast("double").alias("value"))))
    series = (panel.select(*keys, "ds", "value", horizon_col.cast("int").alias("horizon"), only.alias("only"))
              .groupBy(*keys, "only").agg(points.alias("points"), F.max("horizon").alias("horizon"))
              .select(*keys, "only", "horizon", F.element_at("points.ds", -1).alias("last_ds"), F.col("points.value").alias("y"))
              .withColumn("status", F.when(F.size("y") < 4, "too_short")
                          .when(F.exists("y", lambda v: v.isNull() | F.isnan(v)), "missing_values")
                          .when(F.coalesce("horizon", F.lit(0)) < 1, "no_horizon").otherwise("ok")))
    tagged = series.withColumn("spec", F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.lit(c).alias("candidate"))
                                                           for c, (m, _) in cands.items()])))
    if method_column:
        tagged = tagged.where(F.col("only") == F.col("spec.model"))
    tagged = tagged.select(*keys, "spec.model", "spec.candidate", "horizon", "last_ds", "status",
                           F.when(F.col("status") == "ok", F.col("y")).alias("y"))

    @F.pandas_udf("form string, yhat array<double>, " + ", ".join(f"{c} array<double>" for c in BOUNDS[:4]) + ", criterion double")
    def fitted(candidate: pd.Series, y: pd.Series, horizon: pd.Series) -> pd.DataFrame:
        due = y.notna().to_numpy()
        found = iter(fc.fit_together([(cands[c][1], np.asarray(v, dtype=float), int(h))
                                      for c, v, h in zip(candidate[due], y[due], horizon[due])]))
        rows = [next(found) if ready else None for ready in due]
        finite = lambda path: [float(v) if np.isfinite(v) else None for v in path]
        return pd.DataFrame([(None,) * 7 if r is None else
                             (r.label, *map(finite, (r.yhat, r.lower80, r.upper80, r.lower95, r.upper95)), *finite([r.criterion]))
                             for r in rows], columns=["form", "yhat", *BOUNDS]).astype({"criterion": float})

    fits = spread(tagged, *keys, "candidate").withColumn("fit", fitted("candidate", "y", "horizon")).drop("y")
    fits = fits.withColumn("status", F.when((F.col("status") == "ok") & F.col("fit.form").isNull(), "no_fit").otherwise(F.col("status")))
    order = F.struct(F.col("status") != "ok", F.coalesce("fit.criterion", F.lit(float("inf"))), "candidate")
    best = fits.groupBy(*keys, "model").agg(F.min_by(F.struct("fit", "last_ds", "status"), order).alias("best"))
    paths = ["yhat", *BOUNDS[:4]]
    steps = best.select(*keys, "model", "best.*").select(
        *keys, "model", "last_ds", "status", "fit.form", "fit.criterion",
        F.posexplode_outer(F.arrays_zip(*[F.col(f"fit.{c}").alias(c) for c in paths])).alias("at", "step"))
    h = F.col("at") + 1
    return steps.select(*keys, "model", "form", h.alias("h"), F.add_months("last_ds", h).alias("ds"),
                        *[F.col(f"step.{c}").alias(c) for c in paths], "criterion", "status")
