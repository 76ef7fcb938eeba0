"""Per-series gap filling and decomposition.

Iterative smoothers (STL, seasonal imputation, the Hodrick-Prescott solve) run
in Arrow-batched grouped pandas functions, one group per series. A group is one
series over its calendar (a few hundred months), so its size is bounded by the
calendar, never by the raw row count. The classical moving-average
decomposition needs only windows and averages, so it stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.seasonal import seasonal_fill
from panelcast.functions.stats import hp_trend
from panelcast.functions.stl import stl
from panelcast.session import materialize, spread

BY = ("court_id",)


def _key_schema(df: DataFrame, keys: Sequence[str]) -> str:
    return ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)


def impute_seasonal(regular: DataFrame, method: str = "linear", period: int = 12,
                    *, by: Sequence[str] = BY) -> DataFrame:
    """Fill the NULL values of regular series (``t`` ordered); ``imputed`` marks filled rows."""
    keys = list(by) + ["series"]
    schema = f"{_key_schema(regular, keys)}, ds date, t int, value double, imputed boolean"

    def fill(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        v = pdf["value"].to_numpy(dtype=float, na_value=np.nan)
        out = seasonal_fill(v, period, method)
        res = pdf[keys + ["ds", "t"]].copy()
        res["value"] = out
        res["imputed"] = np.isnan(v) & ~np.isnan(out)
        return res

    return spread(regular.select(*keys, "ds", "t", "value"), *keys).groupBy(*keys).applyInPandas(fill, schema)


def stl_decompose(complete: DataFrame, period: int = 12, s_window: int = 12, robust: bool = False,
                  min_points: int = 25, *, by: Sequence[str] = BY) -> DataFrame:
    """Seasonal, trend and remainder of each complete series (rows in ``ds`` order).

    Series shorter than ``min_points`` or holding a NULL produce no rows.
    """
    keys = list(by) + ["series"]
    schema = (f"{_key_schema(complete, keys)}, ds date, value double, seasonal double, trend double, "
              "remainder double")

    def decompose(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        v = pdf["value"].to_numpy(dtype=float, na_value=np.nan)
        if len(v) < min_points or np.isnan(v).any():
            return pd.DataFrame(columns=keys + ["ds", "value", "seasonal", "trend", "remainder"])
        s, t, r = stl(v, period, s_window, robust=robust)
        res = pdf[keys + ["ds"]].copy()
        res["value"], res["seasonal"], res["trend"], res["remainder"] = v, s, t, r
        return res

    return spread(complete.select(*keys, "ds", "value"), *keys).groupBy(*keys).applyInPandas(decompose, schema)


def hp_filter(panel: DataFrame, lam: float = 1600.0, *, by: Sequence[str] = BY) -> DataFrame:
    """Hodrick-Prescott trend and cycle of each series over its rows in ``ds`` order."""
    keys = list(by) + ["series"]
    schema = f"{_key_schema(panel, keys)}, ds date, value double, trend double, cycle double"

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        y = pdf["value"].to_numpy(dtype=float)
        trend = hp_trend(y, lam)
        res = pdf[keys + ["ds"]].copy()
        res["value"], res["trend"], res["cycle"] = y, trend, y - trend
        return res

    return spread(panel.select(*keys, "ds", "value"), *keys).groupBy(*keys).applyInPandas(smooth, schema)


def classical_decompose(complete: DataFrame, period: int = 12, *, by: Sequence[str] = BY) -> DataFrame:
    """Moving-average decomposition, additive and multiplicative, as windows and averages.

    The trend is the centred 2 x period moving average (NULL for the first and
    last period/2 points); the figure of each phase is the mean of its
    detrended values, centred (additive) or normalized (multiplicative).
    Series shorter than two periods produce no rows.
    """
    keys = list(by) + ["series"]
    half = period // 2
    # Both forms and the figure join read the input; compute it once.
    complete = materialize(complete)
    order = Window.partitionBy(*keys).orderBy("ds")
    span = order.rowsBetween(-half, half)
    whole = Window.partitionBy(*keys)
    base = (complete.select(*keys, "ds", "value")
            .withColumn("pos", F.row_number().over(order) - 1)
            .withColumn("n", F.count(F.lit(1)).over(whole))
            .where(F.col("n") >= 2 * period)
            .withColumn("phase", F.col("pos") % period))
    edge = F.lag("value", half).over(order) + F.lead("value", half).over(order)
    trend = F.when(F.lag("value", half).over(order).isNotNull() & F.lead("value", half).over(order).isNotNull(),
                   (F.sum("value").over(span) - 0.5 * edge) / period)
    with_trend = base.withColumn("trend", trend)
    phase_w = Window.partitionBy(*keys, "phase")

    def one(kind: str) -> DataFrame:
        detr = F.col("value") - F.col("trend") if kind == "additive" else F.try_divide(F.col("value"), F.col("trend"))
        fig = with_trend.withColumn("figure", F.avg(detr).over(phase_w))
        # Centre or normalize the figures by the mean over the distinct phases.
        phases = fig.select(*keys, "phase", "figure").distinct()
        mean_fig = phases.groupBy(*keys).agg(F.avg("figure").alias("mean_figure"))
        out = fig.join(mean_fig, keys)
        if kind == "additive":
            seasonal = F.col("figure") - F.col("mean_figure")
            remainder = F.col("value") - F.col("trend") - F.col("seasonal")
        else:
            seasonal = F.try_divide(F.col("figure"), F.col("mean_figure"))
            remainder = F.try_divide(F.col("value"), F.col("trend") * F.col("seasonal"))
        return (out.withColumn("seasonal", seasonal).withColumn("remainder", remainder)
                .select(*keys, F.lit(kind).alias("type"), "ds", "value", "trend", "seasonal", "remainder"))

    return one("additive").unionByName(one("multiplicative"))
