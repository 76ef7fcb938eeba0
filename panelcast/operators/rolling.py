"""Vector autoregressions over long or growing panels, from merged triangular factors.

Least squares needs no more of a panel than the triangular factor of its design
rows, whose size doesn't grow with the panel. Long daily panels are cut into blocks of
dates that separate tasks reduce, and the factors are merged before any order is
looked at. Backtests take in one year after another, so each origin adds its own
months to the factor of the origin before it.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions import var_math as vm
from panelcast.operators.var import BY, HORIZON, THRESHOLD, Spec, kept_terms, key_schema, mark_best
from panelcast.session import spread

#: Days in a block: four years, so that a block has many more rows than regressors.
BLOCK_ROWS = 1461
FACTOR_SCHEMA = "block int, series array<string>, head array<array<double>>, n_rows int, factor array<array<double>>"


def wide_rows(panel: DataFrame, *, by: Sequence[str] = BY) -> DataFrame:
    """One row per date with the values of all series as an array ``y``, in the order of ``s_idx``."""
    cells = F.array_sort(F.collect_list(F.struct("s_idx", "series", "value")))
    return panel.groupBy(*by, "t", "ds").agg(cells.alias("cells")).select(
        *by, "t", "ds", F.col("cells.series").alias("series"), F.col("cells.value").alias("y"))


def block_factors(panel: DataFrame, lag_max: int, deterministic: str = "both", season: int | None = None,
                  block_rows: int = BLOCK_ROWS, *, by: Sequence[str] = BY) -> DataFrame:
    """Triangular factor of the design rows of every block of dates; no task holds more than one block.

    Each block also gets the ``lag_max`` rows before it, as lags. The first block's
    ``head`` holds the rows that only lower orders have as targets.
    """
    by = list(by)
    in_block = lambda ahead: F.floor((F.col("t") - 1 + ahead) / block_rows).cast("int")
    rows = wide_rows(panel, by=by).withColumn("block", F.explode(F.array_distinct(F.array(in_block(0), in_block(lag_max)))))
    # The last rows have no block after them to serve.
    last = panel.groupBy(*by).agg(F.floor((F.max("t") - 1) / block_rows).cast("int").alias("last"))
    rows = rows.join(last, by).where("block <= last").drop("last", "ds")

    def reduce_block(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        y, first, block = np.stack(pdf["y"]).astype(float), int(pdf["t"].iloc[0]), int(pdf["block"].iloc[0])
        part = vm.Reduced(y[:lag_max], lag_max, deterministic, season)
        design = part.block(y, first)
        if len(design):
            part.merge(design, len(design))
        return pd.DataFrame([{**{c: pdf[c].iloc[0] for c in by}, "block": block, "series": pdf["series"].iloc[0],
                              "head": part.head.tolist() if block == 0 else None, "n_rows": part.rows,
                              "factor": part.factor.tolist() if len(design) else []}])

    return spread(rows, *by, "block").groupBy(*by, "block").applyInPandas(reduce_block, f"{key_schema(panel, by)}, {FACTOR_SCHEMA}")


def merged(pdf: pd.DataFrame, lag_max: int, deterministic: str, season: int | None) -> vm.Reduced:
    """The problem of a whole panel from the factors of its blocks."""
    pdf = pdf.sort_values("block")
    whole = vm.Reduced(np.stack(pdf["head"].iloc[0]).astype(float), lag_max, deterministic, season)
    for n_rows, factor in zip(pdf["n_rows"], pdf["factor"]):
        if n_rows:
            whole.merge(np.stack(factor).astype(float), int(n_rows))
    return whole


def select_order_by_blocks(panel: DataFrame, lag_max: int, season: int | None = None, *,
                           by: Sequence[str] = BY) -> DataFrame:
    """As ``var.select_order_table`` for one maximum, every order read off one merged factor per panel."""
    by = list(by)

    def orders(pdf: pd.DataFrame) -> pd.DataFrame:
        whole = merged(pdf, lag_max, "both", season)
        rows = whole.criteria() if whole.rows else []
        out = pd.DataFrame(rows, columns=["p", "aic", "hq", "sc", "fpe"])
        out.insert(0, "lag_max", lag_max)
        for i, c in enumerate(by):
            out.insert(i, c, pdf[c].iloc[0])
        return out

    factors = block_factors(panel, lag_max, "both", season, by=by)
    return mark_best(factors.groupBy(*by).applyInPandas(
        orders, f"{key_schema(panel, by)}, lag_max int, p int, aic double, hq double, sc double, fpe double"), by=by)


TERM_SCHEMA = """version string, p int, equation string, regressor string, lag int, estimate double, std_error double,
t_value double, status string"""


def term_rows(whole: vm.Reduced, series: Sequence[str], threshold: float) -> Iterator[dict]:
    """Terms of the model whose order has the smallest SC, and of its pruned form."""
    p = vm.best_order(whole.criteria(), 3) if whole.rows else None
    for version in ("plain", "pruned"):
        fit = None
        if p is not None:
            x, y, n_obs = whole.system(p)
            mask = None if version == "plain" else vm.prune_by_threshold(x, y, threshold, n_obs)[0]
            fit = vm.Fit(x, y, mask, pvalues=False, n_obs=n_obs)
        if fit is None or not fit.ok:
            yield {"version": version, "status": "failed"}
            continue
        for i, j in zip(*np.nonzero(fit.mask)):
            yield {"version": version, "p": p, "equation": series[i], "regressor": series[j % len(series)],
                   "lag": int(j // len(series)) + 1, "estimate": fit.coef[i, j], "std_error": fit.se[i, j],
                   "t_value": fit.tval[i, j], "status": "ok"}


def fit_by_blocks(panel: DataFrame, lag_max: int, threshold: float = THRESHOLD, *, by: Sequence[str] = BY) -> DataFrame:
    """Terms of each panel's VAR without a constant: 'plain', and 'pruned' to terms with |t| >= ``threshold``.

    A version that can't be fit has one row with status 'failed'.
    """
    by = list(by)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        names = [c.split()[0] for c in TERM_SCHEMA.split(",")]
        rows = term_rows(merged(pdf, lag_max, "none", None), list(pdf["series"].iloc[0]), threshold)
        # Failed versions have no whole numbers; as objects these columns can hold None.
        out = pd.DataFrame(list(rows), columns=names, dtype=object)
        for i, c in enumerate(by):
            out.insert(i, c, pdf[c].iloc[0])
        return out

    factors = block_factors(panel, lag_max, "none", by=by)
    return factors.groupBy(*by).applyInPandas(fit, f"{key_schema(panel, by)}, {TERM_SCHEMA}")


# ------------------------------------------------------------------ backtests

ORIGIN_SCHEMA = """origin date, last_ds date, n int, series array<string>, head array<array<double>>,
latest array<array<double>>, factor array<array<double>>"""


def year_end_origins(panel: DataFrame, lag_max: int, min_rows: int, *, by: Sequence[str] = BY) -> DataFrame:
    """One row per panel and year end with at least ``min_rows`` dates up to it and one after it.

    Each row carries the factor of all dates up to the origin, made from that of the
    origin before and the dates between, and the latest observations to forecast from.
    """
    by = list(by)

    def roll(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        y, dates = np.stack(pdf["y"]).astype(float), pdf["ds"].tolist()
        years = [d.year for d in dates]
        whole, done, rows = vm.Reduced(y[:lag_max], lag_max), lag_max, []
        for year in range(years[0], years[-1]):
            n = bisect_right(years, year)
            if n > done:
                whole.merge(whole.block(y[done - lag_max:n], done - lag_max + 1), n - done)
                done = n
            if n >= max(min_rows, lag_max + 1):
                rows.append({**{c: pdf[c].iloc[0] for c in by}, "origin": dt.date(year, 12, 31), "last_ds": dates[n - 1],
                             "n": n, "series": pdf["series"].iloc[0], "head": whole.head.tolist(),
                             "latest": y[n - lag_max:n].tolist(), "factor": whole.factor.tolist()})
        return pd.DataFrame(rows, columns=[*by, *(c.split()[0] for c in ORIGIN_SCHEMA.split(","))])

    return spread(wide_rows(panel, by=by), *by).groupBy(*by).applyInPandas(roll, f"{key_schema(panel, by)}, {ORIGIN_SCHEMA}")


def fit_reduced(whole: vm.Reduced, spec: Spec, series: Sequence[str]) -> tuple[int, np.ndarray] | None:
    """Order and coefficients of one spec, by the rules of ``var.fit_spec``; None if it can't be fit."""
    p = spec.p if spec.kind in ("fixed", "mask", "terms") else vm.best_order(whole.criteria(), 1)
    if p is None:
        return None
    x, y, n_obs = whole.system(p)
    names = [(j, lag) for lag in range(1, p + 1) for j in range(whole.k)] + [("const", 0), ("trend", 0)]
    mask = kept_terms(spec, series, names)
    if spec.kind == "threshold":
        mask, status = vm.prune_by_threshold(x, y, THRESHOLD, n_obs)
        if status != "ok":
            return None
    fit = vm.Fit(x, y, mask, pvalues=False, n_obs=n_obs)
    return (p, fit.coef) if fit.ok else None


def backtest_forecasts(origins: DataFrame, specs: Sequence[Spec], lag_max: int, horizon: int = HORIZON, *,
                       by: Sequence[str] = BY) -> DataFrame:
    """Forecasts of all ``specs`` from every origin; none from an origin where one of them can't be fit.

    Every spec must have the order or largest order ``lag_max``. Columns: by, origin, model, series, h, ds, yhat.
    """
    by = list(by)

    def forecast(pdf: pd.DataFrame) -> pd.DataFrame:
        row = pdf.iloc[0]
        series, whole = list(row["series"]), vm.Reduced(np.stack(row["head"]).astype(float), lag_max)
        whole.factor, whole.rows = np.stack(row["factor"]).astype(float), int(row["n"]) - lag_max
        latest, parts = np.stack(row["latest"]).astype(float), []
        for spec in specs:
            fit = fit_reduced(whole, spec, series)
            if fit is None:
                parts = []
                break
            yhat = vm.project(latest, fit[1], fit[0], "both", horizon, int(row["n"]))
            h, j = np.indices(yhat.shape).reshape(2, -1)
            parts.append(pd.DataFrame({**{c: row[c] for c in [*by, "origin", "last_ds"]}, "model": spec.model,
                                       "series": np.array(series, dtype=object)[j], "h": h + 1, "yhat": yhat.ravel()}))
        columns = [*by, "origin", "last_ds", "model", "series", "h", "yhat"]
        return pd.concat(parts)[columns] if parts else pd.DataFrame(columns=columns)

    schema = f"{key_schema(origins, by)}, origin date, last_ds date, model string, series string, h int, yhat double"
    made = spread(origins, *by, "origin").groupBy(*by, "origin").applyInPandas(forecast, schema)
    return made.select(*by, "origin", "model", "series", "h", F.add_months("last_ds", F.col("h")).alias("ds"), "yhat")


def errors_by_horizon(forecasts: DataFrame, observed: DataFrame, *, by: Sequence[str] = BY) -> DataFrame:
    """Errors of each model at each horizon, over all series and origins with an observed value."""
    keys = list(by) + ["series", "ds"]
    error = F.col("value") - F.col("yhat")
    return (forecasts.join(observed.where("value is not null").select(*keys, "value"), keys)
            .groupBy(*by, "model", "h").agg(
                F.countDistinct("origin").cast("int").alias("n_origins"), F.count("*").alias("n"),
                F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse")))
