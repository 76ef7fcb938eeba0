"""Vector autoregressions for every panel at once.

Model specifications are rows: either the same few for every panel, or a table
that gives each panel its own. The aligned training panel of each court is joined
to its specifications and grouped by ``(by, model)``: each group is one court's
panel (months x K values) and one spec, so fits run in parallel across courts and
specs. The grouped function returns one wide model row holding coefficients, residuals,
criteria, forecasts and impulse responses as arrays; the result tables are
plain explodes and aggregates of those rows in the JVM.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass, field, fields

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from panelcast.functions import var_math as vm
from panelcast.functions.stats import acf_ccf, pacf_from_acf
from panelcast.session import spread

BY = ("court_id",)
HORIZON = 24
IRF_STEPS = 20
THRESHOLD = 1.65


@dataclass(frozen=True)
class Spec:
    """One model to fit per panel.

    kind: 'fixed' (order p), 'auto' (order by AIC up to lag_max), 'threshold'
    (auto, then pruned by |t|), 'mask' (order p keeping only ``lags``), 'terms'
    (order p keeping only ``terms``: equation, regressor and lag).
    ``season`` adds centred seasonal dummies to the order selection only.
    """
    model: str
    kind: str
    p: int = 0
    lag_max: int = 0
    season: int = 0
    deterministic: str = "both"
    lags: tuple = field(default_factory=tuple)
    terms: tuple = field(default_factory=tuple)


SPEC_SCHEMA = """model string, kind string, p int, lag_max int, season int, deterministic string, lags array<int>,
terms array<struct<equation: string, regressor: string, lag: int>>"""


def fixed(p: int = 1, deterministic: str = "both") -> Spec:
    return Spec(f"var_p{p}_{deterministic}", "fixed", p=p, deterministic=deterministic)


def auto(lag_max: int, season: int = 0, name: str | None = None) -> Spec:
    default = f"auto_{lag_max}" if not season else f"auto_s{season}_{lag_max}"
    return Spec(name or default, "auto", lag_max=lag_max, season=season)


def threshold(lag_max: int, season: int = 0) -> Spec:
    name = f"threshold_{lag_max}" if not season else f"threshold_s{season}_{lag_max}"
    return Spec(name, "threshold", lag_max=lag_max, season=season)


def mask(lags: Sequence[int], p: int = 12) -> Spec:
    return Spec("mask_" + "_".join(str(x) for x in lags), "mask", p=p, lags=tuple(lags))


COMPARED = (auto(12, name="plain_12"), threshold(12), mask((1, 3, 6, 12)), mask((1, 3, 6)), mask((1, 3)))

def spec_table(spark: SparkSession, specs: Sequence[Spec]) -> DataFrame:
    """Specifications as rows, to be joined to the panels that they are for."""
    return spark.createDataFrame([astuple(s) for s in specs], SPEC_SCHEMA)


def term_specs(terms: DataFrame, p: int, *, by: Sequence[str] = BY) -> DataFrame:
    """Specifications that keep the given terms only, from rows of (by, model, equation, regressor, lag).

    'const' and 'trend' have lag 0. A panel has at most K * (K * p + 2) terms a model.
    """
    return terms.groupBy(*by, "model").agg(F.collect_list(F.struct("equation", "regressor", "lag")).alias("terms")).select(
        *by, "model", F.lit("terms").alias("kind"), F.lit(p).alias("p"), F.lit(0).alias("lag_max"), F.lit(0).alias("season"),
        F.lit("both").alias("deterministic"), F.array().cast("array<int>").alias("lags"), "terms")


MODEL_SCHEMA = """model string, kind string, series array<string>, p int, lag_max int, season int,
deterministic string, n_obs int, m int, n_coef int, regressors array<string>, reg_lags array<int>,
coef array<array<double>>, std_error array<array<double>>, t_value array<array<double>>,
p_value array<array<double>>, kept array<array<boolean>>, n_terms array<int>,
resid_t array<int>, resid_ds array<date>, actual array<array<double>>, fitted array<array<double>>,
resid_cov array<array<double>>, roots array<double>, log_lik double, aic double, bic double,
fc_yhat array<array<double>>, fc_half array<array<double>>, irf array<array<double>>,
acf array<array<double>>, pacf array<array<double>>, last_ds date, status string"""

EMPTY_ARRAYS = ("series", "regressors", "reg_lags", "coef", "std_error", "t_value", "p_value", "kept", "n_terms",
                "resid_t", "resid_ds", "actual", "fitted", "resid_cov", "roots", "fc_yhat", "fc_half", "irf",
                "acf", "pacf")


def key_schema(panel: DataFrame, by: Sequence[str]) -> str:
    """The panel's key columns with their types, as a schema string."""
    return ", ".join(f"{c} {panel.schema[c].dataType.simpleString()}" for c in by)


def _clean(a) -> list:
    """Nested lists with NaN turned into None."""
    arr = np.asarray(a, dtype=float)
    if arr.ndim == 1:
        return [None if not np.isfinite(v) else float(v) for v in arr]
    return [_clean(r) for r in arr]


def _choose_order(y, spec: Spec):
    crit = vm.select_order(y, spec.lag_max, "both", spec.season or None)
    return vm.best_order(crit, 1)


def kept_terms(spec: Spec, series: Sequence[str], names: list[tuple]) -> np.ndarray | None:
    """Which regressors each equation keeps (K x m), or None for all; ``names`` as in ``var_math.design``."""
    if spec.kind == "mask":
        return np.tile([isinstance(r, str) or lag in spec.lags for r, lag in names], (len(series), 1))
    if spec.kind == "terms":
        kept = {tuple(term) for term in spec.terms}
        return np.array([[(equation, r if isinstance(r, str) else series[r], lag) in kept for r, lag in names]
                         for equation in series])
    return None


def fit_spec(y: np.ndarray, spec: Spec, series: Sequence[str]):
    """Fit one spec on the panel ``y`` (n x K). Returns (p, design, Fit or None, status)."""
    n, k = y.shape
    if spec.kind in ("fixed", "mask", "terms"):
        p = spec.p
    else:
        # Orders that the panel is too short for have no criterion and are passed over.
        p = _choose_order(y, spec) if n > spec.lag_max else None
        if p is None:
            fewest = k + 2 + max(spec.season - 1, 0)
            return None, None, None, "too_short" if n - spec.lag_max <= fewest else "singular"
    det = spec.deterministic
    if n - p <= 0:
        return p, None, None, "too_short"
    x, yy, t, names = vm.design(y, p, det)
    keep = kept_terms(spec, series, names)
    if spec.kind == "threshold":
        keep, status = vm.prune_by_threshold(x, yy, THRESHOLD)
        if status not in ("ok", "empty_equation"):
            return p, (x, yy, t, names), None, status
    fit = vm.Fit(x, yy, keep)
    return p, (x, yy, t, names), fit, fit.status


def model_row(key: dict, spec: Spec, series: list[str], y: np.ndarray, ds: list, horizon: int = HORIZON,
              irf_steps: int = IRF_STEPS) -> dict:
    """Everything the result tables need about one fitted model, as one row."""
    n, k = y.shape
    row = dict(key)
    row.update(model=spec.model, kind=spec.kind, series=series, p=None, lag_max=spec.lag_max or None,
               season=spec.season or None, deterministic=spec.deterministic, n_obs=None, m=None, n_coef=None,
               log_lik=None, aic=None, bic=None, last_ds=ds[-1] if ds else None)
    for c in EMPTY_ARRAYS:
        row[c] = None
    row["series"] = series
    p, des, fit, status = fit_spec(y, spec, series)
    row["p"], row["status"] = p, status
    if des is not None:
        row["n_obs"] = int(des[1].shape[0])
        row["m"] = int(des[0].shape[1])
    if fit is None or not (fit.ok or status == "empty_equation"):
        return row
    x, yy, t, names = des
    tt, m = x.shape
    row["regressors"] = [series[r] if not isinstance(r, str) else r for r, _ in names]
    row["reg_lags"] = [int(lag) for _, lag in names]
    row["kept"] = [[bool(v) for v in r] for r in fit.mask]
    if not fit.ok:
        return row
    row["coef"], row["std_error"] = _clean(fit.coef), _clean(fit.se)
    row["t_value"], row["p_value"] = _clean(fit.tval), _clean(fit.pval)
    row["n_terms"] = [int(v) for v in fit.mask.sum(axis=1)]
    n_coef = int(fit.mask.sum())
    row["n_coef"] = n_coef
    row["resid_t"] = [int(v) for v in t]
    row["resid_ds"] = [ds[i - 1] for i in t]
    row["actual"], row["fitted"] = _clean(yy), _clean(fit.fitted)
    u = fit.resid
    # Without spare rows for the full design the residual covariance and the forecast bounds are null.
    sigma_u = u.T @ u / (tt - m) if tt > m else np.full((k, k), np.nan)
    row["resid_cov"] = _clean(sigma_u)
    a = vm.lag_matrices(fit.coef, k, p)
    row["roots"] = _clean(vm.companion_roots(a, k))
    row["log_lik"], row["aic"], row["bic"] = [float(v) if np.isfinite(v) else None
                                              for v in vm.criteria(u, n_coef)]
    yhat, half = vm.forecast(y, fit.coef, p, spec.deterministic, horizon, sigma_u)
    row["fc_yhat"], row["fc_half"] = _clean(yhat), _clean(half)
    phi = vm.phi_matrices(a, k, irf_steps)
    row["irf"] = [_clean(ph.reshape(-1)) for ph in phi]  # row-major: [response * k + impulse]
    lag_n = int(math.floor(10 * math.log10(tt))) if tt > 0 else 0
    acfs, pacfs = [], []
    for j in range(k):
        full = acf_ccf(u[:, j], u[:, j], min(lag_n, tt - 1))
        acf = full[len(full) // 2:]
        acfs.append(_clean(acf))
        pacfs.append([None] + _clean(pacf_from_acf(acf)))
    row["acf"], row["pacf"] = acfs, pacfs
    return row


def _panel_matrix(pdf: pd.DataFrame):
    """Pivot one group's long rows into (series names, y n x K, dates) in series order."""
    order = pdf[["series", "s_idx"]].drop_duplicates().sort_values("s_idx")
    series = order["series"].tolist()
    wide = pdf.pivot_table(index=["t", "ds"], columns="series", values="value", aggfunc="first").sort_index()
    wide = wide[series]
    return series, wide.to_numpy(dtype=float), [d for _, d in wide.index]


def fit_models(panel: DataFrame, specs: Sequence[Spec] | DataFrame, *, by: Sequence[str] = BY,
               horizon: int = HORIZON, irf_steps: int = IRF_STEPS) -> DataFrame:
    """Model table: one row per panel and spec.

    ``panel`` holds ``(by, series, s_idx, ds, t, value)``: complete aligned
    series, ``s_idx`` fixing the order of the series in every array. ``specs`` are
    fit to every panel, or, as a table with the panel's key and the columns of
    ``spec_table``, each to its own panel; panels without a spec have no rows.
    """
    by, names = list(by), [f.name for f in fields(Spec)]
    rows = panel.select(*by, "series", "s_idx", "ds", "t", "value")
    if isinstance(specs, DataFrame):
        tagged = rows.join(specs.select(*by, F.col("model"), F.struct(*names).alias("spec")), by)
        lookup = None
    else:
        lookup = {s.model: s for s in specs}
        tagged = rows.select("*", F.explode(F.array(*[F.lit(s.model) for s in specs])).alias("model"))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        key = {c: pdf[c].iloc[0] for c in by}
        spec = read_spec(pdf["spec"].iloc[0]) if lookup is None else lookup[pdf["model"].iloc[0]]
        series, y, ds = _panel_matrix(pdf)
        return pd.DataFrame([model_row(key, spec, series, y, ds, horizon, irf_steps)])

    return spread(tagged, *by, "model").groupBy(*by, "model").applyInPandas(run, f"{key_schema(panel, by)}, {MODEL_SCHEMA}")


def read_spec(row: dict) -> Spec:
    """A Spec from its row, whose terms come as dictionaries."""
    terms = tuple((t["equation"], t["regressor"], int(t["lag"])) for t in row["terms"])
    return Spec(**{**row, "lags": tuple(int(lag) for lag in row["lags"]), "terms": terms})


def select_order_table(panel: DataFrame, lag_maxes: Sequence[int] = (1, 3, 6, 12), season: int = 0,
                       *, by: Sequence[str] = BY) -> DataFrame:
    """Criteria of every order up to each maximum, on the common sample, with the picks."""
    by = list(by)
    schema = key_schema(panel, by) + \
        ", lag_max int, p int, aic double, hq double, sc double, fpe double"
    tagged = panel.select(*by, "series", "s_idx", "ds", "t", "value",
                          F.explode(F.array(*[F.lit(v) for v in lag_maxes])).alias("lag_max"))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        key = {c: pdf[c].iloc[0] for c in by}
        lag_max = int(pdf["lag_max"].iloc[0])
        _, y, _ = _panel_matrix(pdf)
        n, k = y.shape
        rows = []
        if n - lag_max > 0:
            for p, aic, hq, sc, fpe in vm.select_order(y, lag_max, "both", season or None):
                rows.append({**key, "lag_max": lag_max, "p": p, "aic": aic, "hq": hq, "sc": sc, "fpe": fpe})
        out = pd.DataFrame(rows, columns=by + ["lag_max", "p", "aic", "hq", "sc", "fpe"])
        return out.replace([np.inf, -np.inf], np.nan)

    return mark_best(spread(tagged, *by, "lag_max").groupBy(*by, "lag_max").applyInPandas(run, schema), by=by)


def mark_best(crit: DataFrame, *, by: Sequence[str] = BY) -> DataFrame:
    """Criteria by order, NaN as null, with a flag for the order that each criterion picks."""
    crit = crit.select(*by, "lag_max", "p", *[F.nanvl(c, F.lit(None).cast("double")).alias(c)
                                             for c in ("aic", "hq", "sc", "fpe")])
    w = Window.partitionBy(*by, "lag_max")
    for c in ("aic", "hq", "sc", "fpe"):
        # The smallest criterion wins; ties go to the smaller order.
        winner = F.min(F.when(F.col(c).isNotNull(), F.struct(F.col(c).alias("v"), F.col("p").alias("p")))).over(w)
        crit = crit.withColumn(f"best_{c}", F.coalesce(winner["p"] == F.col("p"), F.lit(False)))
    return crit


# ------------------------------------------------------------------ result tables

def coefficients(models: DataFrame, *, by: Sequence[str] = BY, kept_only: bool = True) -> DataFrame:
    """One row per model, equation and (kept) term with estimate, standard error, t and p."""
    by = list(by)
    eq = models.where(F.col("status") == "ok").select(
        *by, "model", "series", "regressors", "reg_lags",
        F.posexplode(F.arrays_zip("coef", "std_error", "t_value", "p_value", "kept")).alias("i", "e"))
    terms = eq.select(*by, "model", F.col("series")[F.col("i")].alias("equation"),
                      F.posexplode(F.arrays_zip(F.col("regressors"), F.col("reg_lags"), F.col("e.coef"),
                                                F.col("e.std_error"), F.col("e.t_value"), F.col("e.p_value"),
                                                F.col("e.kept"))).alias("j", "term"))
    out = terms.select(*by, "model", "equation", F.col("term.regressors").alias("regressor"),
                       F.col("term.reg_lags").alias("lag"), F.col("term.coef").alias("estimate"),
                       F.col("term.std_error").alias("std_error"), F.col("term.t_value").alias("t_value"),
                       F.col("term.p_value").alias("p_value"), F.col("term.kept").alias("kept"))
    return out.where(F.col("kept")).drop("kept") if kept_only else out


def residuals(models: DataFrame, *, by: Sequence[str] = BY) -> DataFrame:
    """Fitted values and residuals by date for every equation of every fitted model."""
    by = list(by)
    rows = models.where(F.col("status") == "ok").select(
        *by, "model", "series",
        F.posexplode(F.arrays_zip("resid_t", "resid_ds", "actual", "fitted")).alias("r", "v"))
    return (rows.select(*by, "model", F.col("v.resid_t").alias("t"), F.col("v.resid_ds").alias("ds"),
                        F.posexplode(F.arrays_zip(F.col("series"), F.col("v.actual"), F.col("v.fitted")))
                        .alias("j", "e"))
            .select(*by, "model", F.col("e.series").alias("equation"), "t", "ds",
                    F.col("e.actual").alias("actual"), F.col("e.fitted").alias("fitted"),
                    (F.col("e.actual") - F.col("e.fitted")).alias("residual")))


def diagnostics(models: DataFrame, *, by: Sequence[str] = BY) -> DataFrame:
    """Residual covariance and correlation between equations and companion-root moduli."""
    by = list(by)
    ok = models.where(F.col("status") == "ok")
    cov = ok.select(*by, "model", "resid_cov", F.posexplode("resid_cov").alias("i0", "row")).select(
        *by, "model", "resid_cov", "i0", F.posexplode("row").alias("j0", "value"))
    cov = cov.select(*by, "model", (F.col("i0") + 1).alias("i"), (F.col("j0") + 1).alias("j"), "value",
                     (F.col("value") / F.sqrt(F.col("resid_cov")[F.col("i0")][F.col("i0")]
                                              * F.col("resid_cov")[F.col("j0")][F.col("j0")])).alias("cor"))
    roots = ok.select(*by, "model", F.posexplode("roots").alias("i0", "value")).select(
        *by, "model", F.lit("root").alias("kind"), (F.col("i0") + 1).alias("i"), F.lit(None).cast("int").alias("j"),
        "value")
    return (cov.select(*by, "model", F.lit("cov").alias("kind"), "i", "j", "value")
            .unionByName(cov.select(*by, "model", F.lit("cor").alias("kind"), "i", "j", F.col("cor").alias("value")))
            .unionByName(roots)
            .select(*by, "model", "kind", F.col("i").cast("int"), F.col("j").cast("int"), "value"))


def correlogram(models: DataFrame, *, by: Sequence[str] = BY) -> DataFrame:
    """Autocorrelation and partial autocorrelation of each equation's residuals."""
    by = list(by)
    eq = models.where(F.col("status") == "ok").select(
        *by, "model", "n_obs", F.posexplode(F.arrays_zip("series", "acf", "pacf")).alias("i", "e"))
    return eq.select(*by, "model", F.col("e.series").alias("equation"), "n_obs",
                     F.posexplode(F.arrays_zip(F.col("e.acf"), F.col("e.pacf"))).alias("lag", "v")).select(
        *by, "model", "equation", F.col("lag").cast("int"), F.col("v.acf").alias("acf"),
        F.col("v.pacf").alias("pacf"), (F.lit(1.96) / F.sqrt("n_obs")).alias("band"))


def model_criteria(models: DataFrame, *, by: Sequence[str] = BY) -> DataFrame:
    """Log-likelihood, AIC and BIC of each fitted system."""
    return models.select(*by, "model", "n_obs", F.col("n_coef").cast("int"), "log_lik", "aic", "bic")


def forecasts(models: DataFrame, *, by: Sequence[str] = BY) -> DataFrame:
    """Recursive forecasts with 95% bounds, dated from the last fitted month."""
    by = list(by)
    steps = models.where(F.col("status") == "ok").select(
        *by, "model", "series", "last_ds", F.posexplode(F.arrays_zip("fc_yhat", "fc_half")).alias("h0", "f"))
    return (steps.select(*by, "model", "last_ds", (F.col("h0") + 1).alias("h"),
                         F.posexplode(F.arrays_zip(F.col("series"), F.col("f.fc_yhat"), F.col("f.fc_half")))
                         .alias("j", "e"))
            .select(*by, "model", F.col("e.series").alias("series"), F.col("h").cast("int"),
                    F.add_months("last_ds", F.col("h")).alias("ds"), F.col("e.fc_yhat").alias("yhat"),
                    (F.col("e.fc_yhat") - F.col("e.fc_half")).alias("yhat_lower"),
                    (F.col("e.fc_yhat") + F.col("e.fc_half")).alias("yhat_upper")))


def impulse_responses(models: DataFrame, *, by: Sequence[str] = BY) -> DataFrame:
    """Non-orthogonal responses Phi_h[response, impulse] for h = 0..steps."""
    by = list(by)
    steps = models.where(F.col("status") == "ok").select(
        *by, "model", "series", F.size("series").alias("k"), F.posexplode("irf").alias("h", "flat"))
    cells = steps.select(*by, "model", "series", "k", "h", F.posexplode("flat").alias("cell", "value"))
    return cells.select(*by, "model",
                        F.col("series")[(F.col("cell") % F.col("k")).cast("int")].alias("impulse"),
                        F.col("series")[(F.floor(F.col("cell") / F.col("k"))).cast("int")].alias("response"),
                        F.col("h").cast("int"), "value")


def cumulate_responses(irf: DataFrame, *, by: Sequence[str] = BY) -> DataFrame:
    """Running sum of each response over steps."""
    w = (Window.partitionBy(*by, "model", "impulse", "response").orderBy("h")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return irf.withColumn("value", F.sum("value").over(w))


def stable_seed(*parts) -> int:
    """A 32-bit seed from a stable hash of its parts (same on every executor)."""
    digest = hashlib.sha256("|".join(str(p) for p in parts).encode()).digest()
    return int.from_bytes(digest[:4], "little")


def bootstrap_responses(panel: DataFrame, specs: Sequence[Spec], runs: int = 100, blocks: int = 10,
                        seed: int = 1, *, by: Sequence[str] = BY, irf_steps: int = IRF_STEPS, by_cell: bool = False) -> DataFrame:
    """Impulse responses of residual-bootstrap refits, one row per replicate, cell and step.

    Each replicate rebuilds a series from the fitted model and resampled centred
    residuals, refits it with the original order and kept terms, and computes
    its responses. A panel and model are fitted once, in one group; its replicates are
    rebuilt and refitted together in ``blocks`` portions, which bounds their memory. Each
    replicate's seed depends only on ``(seed, panel, model, replicate)``.

    With ``by_cell`` there is one row per cell and step, whose replicate, value and
    cumulative are arrays over the replicates: ``runs`` times fewer rows.
    """
    by = list(by)
    lookup = {s.model: s for s in specs}
    per_block = int(math.ceil(runs / blocks))
    tagged = panel.select(*by, "series", "s_idx", "ds", "t", "value",
                          F.explode(F.array(*[F.lit(s.model) for s in specs])).alias("model"))
    cols = by + ["model", "impulse", "response", "h", "replicate", "value", "cumulative"]
    schema = key_schema(panel, by) + (", model string, impulse string, response string, h int, "
                                      "replicate array<int>, value array<double>, cumulative array<double>")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        key = {c: pdf[c].iloc[0] for c in by}
        spec = lookup[pdf["model"].iloc[0]]
        series, y, _ = _panel_matrix(pdf)
        k = y.shape[1]
        p, des, fit, status = fit_spec(y, spec, series)
        if fit is None or not fit.ok:
            return pd.DataFrame(columns=cols)
        found = [_refitted_responses(y, p, des[0], fit, spec, range(start, min(runs, start + per_block)),
                                     (seed, *key.values(), spec.model), irf_steps) for start in range(0, runs, per_block)]
        replicates = np.concatenate([r for r, _ in found])
        if not len(replicates):
            return pd.DataFrame(columns=cols)
        values, names = np.concatenate([v for _, v in found]), np.array(series, dtype=object)
        h, response, impulse = np.indices(values.shape[1:]).reshape(3, -1)
        across = lambda v: list(np.ascontiguousarray(v.reshape(len(replicates), -1).T))
        return pd.DataFrame({**key, "model": spec.model, "impulse": names[impulse], "response": names[response], "h": h,
                             "replicate": [replicates] * len(h), "value": across(values),
                             "cumulative": across(values.cumsum(axis=1))})[cols]

    cells = spread(tagged, *by, "model").groupBy(*by, "model").applyInPandas(run, schema)
    if by_cell:
        return cells
    return cells.select(*by, "model", "impulse", "response", "h", F.explode(F.arrays_zip("replicate", "value", "cumulative")).alias("r")).select(
        *by, "model", "r.replicate", "impulse", "response", "h", "r.value", "r.cumulative")


def _refitted_responses(y: np.ndarray, p: int, x: np.ndarray, fit: vm.Fit, spec: Spec, replicates: Sequence[int],
                        seed: tuple, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """The replicates whose refit succeeds and their responses (replicate, step, response, impulse)."""
    n, k = y.shape
    resid = fit.resid - fit.resid.mean(axis=0)
    draws = [np.random.default_rng(stable_seed(*seed, r)).integers(0, len(resid), len(resid)) for r in replicates]
    shocks = resid[np.reshape(draws, (len(draws), len(resid)))] + x[:, k * p:] @ fit.coef[:, k * p:].T
    # All replicates advance together, one month at a time.
    rebuilt = np.zeros((len(draws), n, k))
    rebuilt[:, :p] = y[:p]
    for i in range(p, n):
        latest_first = rebuilt[:, i - p:i][:, ::-1].reshape(len(draws), k * p)
        rebuilt[:, i] = latest_first @ fit.coef[:, :k * p].T + shocks[:, i - p]
    lags = [rebuilt[:, p - lag:n - lag] for lag in range(1, p + 1)]
    same = np.broadcast_to(x[:, k * p:], (len(draws), *x[:, k * p:].shape))
    coef, ok = vm.refit(np.concatenate([*lags, same], axis=2), rebuilt[:, p:], fit.mask)
    a = [coef[:, :, (lag - 1) * k:lag * k] for lag in range(1, p + 1)]
    return np.array(replicates, dtype=np.int32)[ok], np.stack(vm.phi_matrices(a, k, steps), axis=1)


def response_bands(boot: DataFrame, level: float = 0.95, *, by: Sequence[str] = BY) -> DataFrame:
    """Percentile bands over replicates of plain and cumulative responses, from either form of ``bootstrap_responses``."""
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    cell = [*by, "model", "impulse", "response", "h"]
    if isinstance(boot.schema["value"].dataType, ArrayType):
        in_order = {c: F.array_sort(F.filter(c, lambda v: v.isNotNull() & ~F.isnan(v))) for c in ("value", "cumulative")}
        ordered = boot.select(*cell, F.size("replicate").cast("long").alias("runs"), *[v.alias(c) for c, v in in_order.items()])
        return ordered.select(*cell, "runs", percentile_of("value", lo).alias("lower"), percentile_of("value", hi).alias("upper"),
                              percentile_of("cumulative", lo).alias("cum_lower"), percentile_of("cumulative", hi).alias("cum_upper"))
    return (boot.groupBy(*cell)
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.percentile("value", lo).alias("lower"), F.percentile("value", hi).alias("upper"),
                 F.percentile("cumulative", lo).alias("cum_lower"),
                 F.percentile("cumulative", hi).alias("cum_upper")))


def percentile_of(ordered: str, share: float) -> Column:
    """The percentile of an ascending array column, linear between neighbours; null if it is empty."""
    at = (F.size(ordered) - 1) * F.lit(share)
    below, above = F.get(ordered, F.floor(at).cast("int")), F.get(ordered, F.ceil(at).cast("int"))
    return below + (at - F.floor(at)) * (above - below)
