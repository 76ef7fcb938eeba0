"""Jobs that fit, compare, forecast and score vector autoregressions per court.

The VAR panel of a court is its five largest series of the daily feed (ties
broken by name), taken from the monthly feed, aligned on their common months,
gap-filled by seasonal linear interpolation, and cut to the training months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators import decompose as dc
from panelcast.operators import evaluate as ev
from panelcast.operators import reshape as rs
from panelcast.operators import rolling as rl
from panelcast.operators import var as vr
from panelcast.plans.feeds import TRAIN_CUTOFF, day_panel, month_panel
from panelcast.plans.sql import DAY_PANEL_SQL, MONTH_PANEL_SQL
from panelcast.session import materialize

K = 5
LAG_MAXES = (1, 3, 6, 12)
SEASONS = (6, 12)


def largest_series(panel: DataFrame, k: int = K, by: str = "court_id") -> DataFrame:
    """Each panel's ``k`` series with the largest totals, ties by name, and their order index ``s_idx`` from 0."""
    w = Window.partitionBy(by).orderBy(F.desc("total"), F.asc("series"))
    return (panel.groupBy(by, "series").agg(F.sum("value").alias("total"))
            .withColumn("s_idx", (F.row_number().over(w) - 1).cast("int"))
            .where(F.col("s_idx") < k).select(by, "series", "s_idx"))


def var_series(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """The series of each court's models: its ``k`` largest of the daily feed.

    Kept once computed, as a panel and its held-out values both start from them.
    """
    return materialize(largest_series(day_panel(spark, data_dir), k))


def model_panel(months: DataFrame, chosen: DataFrame, k: int = K, by: str = "court_id") -> DataFrame:
    """Aligned, gap-filled months of each panel's ``chosen`` series: ``(by, series, s_idx, ds, t, value)``.

    Panels with fewer than ``k`` such series are left out.
    """
    aligned = rs.align_series(months.join(chosen.select(by, "series"), [by, "series"], "left_semi"), by=[by])
    regular = aligned.withColumn("t", F.row_number().over(Window.partitionBy(by, "series").orderBy("ds")).cast("int"))
    filled = dc.impute_seasonal(regular, "linear", 12, by=[by]).select(by, "series", "ds", "t", "value")
    return (filled.join(chosen, [by, "series"])
            .withColumn("n_series", F.size(F.collect_set("series").over(Window.partitionBy(by))))
            .where(F.col("n_series") == k).select(by, "series", "s_idx", "ds", "t", "value"))


def until(panel: DataFrame, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    return panel.where(F.col("ds") <= F.lit(cutoff).cast("date"))


def var_panel(spark: SparkSession, data_dir: str, chosen: DataFrame | None = None) -> DataFrame:
    """Training months of each court's VAR panel."""
    chosen = var_series(spark, data_dir) if chosen is None else chosen
    return until(model_panel(month_panel(spark, data_dir), chosen))


def test_values(months: DataFrame, chosen: DataFrame, cutoff: str = TRAIN_CUTOFF, by: str = "court_id") -> DataFrame:
    """Observed months after ``cutoff`` of the chosen series."""
    return (months.join(chosen.select(by, "series"), [by, "series"], "left_semi")
            .where(F.col("ds") > F.lit(cutoff).cast("date")))


def models_of(spark: SparkSession, data_dir: str, specs) -> DataFrame:
    """The model table of ``specs`` for every court, fitted once and read back by each consumer."""
    return materialize(vr.fit_models(var_panel(spark, data_dir), specs))


def compared_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return models_of(spark, data_dir, vr.COMPARED)


# ---------------------------------------------------------------- design tables

def lag_design(spark: SparkSession, data_dir: str, p: int = 12) -> DataFrame:
    """VAR design rows per court: values at t, then lag-major lags 1..p, constant and trend."""
    return design_rows(var_panel(spark, data_dir), p)


def design_rows(panel: DataFrame, p: int) -> DataFrame:
    wide = (panel.groupBy("court_id", "t", "ds")
            .agg(F.array_sort(F.collect_list(F.struct("s_idx", "series", "value"))).alias("cells"))
            .select("court_id", "t", "ds", F.col("cells.series").alias("series"), F.col("cells.value").alias("y")))
    w = Window.partitionBy("court_id").orderBy("t")
    lags = [F.lag("y", i).over(w) for i in range(1, p + 1)]
    x = F.concat(F.flatten(F.array(*lags)), F.array(F.lit(1.0), F.col("t").cast("double")))
    return (wide.withColumn("x", x).where(F.col("t") > p)
            .select("court_id", "t", "ds", "series", "y", "x"))


def seasonal_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred seasonal indicators (seasons 6 and 12) for every position of each court's VAR panel."""
    positions = var_panel(spark, data_dir).select("court_id", "t").distinct()
    s = F.explode(F.array(*[F.lit(v) for v in SEASONS])).alias("season")
    with_s = positions.select("court_id", "t", s)
    rows = with_s.select("court_id", "season", "t", F.explode(F.sequence(F.lit(1), F.col("season") - 1)).alias("j"))
    phase = ((F.col("t") - 1) % F.col("season")) + 1
    value = F.when(phase == F.col("j"), 1.0 - 1.0 / F.col("season")).otherwise(-1.0 / F.col("season"))
    return rows.select("court_id", F.col("season").cast("int"), "t", F.col("j").cast("int"), value.alias("value"))


# ---------------------------------------------------------------- fits

def var_select_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """AIC, HQ, SC and FPE of each order up to 1, 3, 6 and 12 lags, with each criterion's pick."""
    return vr.select_order_table(var_panel(spark, data_dir), LAG_MAXES)


def var_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-1 least-squares VAR with constant and trend, and without, for every court."""
    m = models_of(spark, data_dir, [vr.fixed(1, "both"), vr.fixed(1, "none")])
    return m.select("court_id", "model", "series", "p", "deterministic", "n_obs", "coef", "last_ds", "status")


def var_fit_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """VAR with the order picked by AIC up to 1, 3, 6 and 12 lags, refit on all usable rows."""
    m = models_of(spark, data_dir, [vr.auto(v) for v in LAG_MAXES])
    return m.select("court_id", "model", "lag_max", "p", "n_obs", "coef", "status")


COEFFICIENT_MODELS = (vr.auto(12), vr.fixed(1, "both"), vr.fixed(1, "none"))


def var_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, standard error, t and p of every term of the AIC(12) and order-1 models."""
    return vr.coefficients(models_of(spark, data_dir, COEFFICIENT_MODELS))


def all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The models of the coefficient table and the five compared ones; 'auto_12' and 'plain_12' are one fit."""
    first, *others = vr.COMPARED
    models = models_of(spark, data_dir, [*COEFFICIENT_MODELS, *others])
    same = F.when(F.col("model") == COEFFICIENT_MODELS[0].model, F.array("model", F.lit(first.model)))
    return models.withColumn("model", F.explode(same.otherwise(F.array("model"))))


def var_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted values and residuals of every equation of every fitted model."""
    return vr.residuals(all_models(spark, data_dir))


def var_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual covariance and correlation, and companion-root moduli, per fitted model."""
    return vr.diagnostics(all_models(spark, data_dir))


def residual_correlogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual autocorrelation and partial autocorrelation of every equation."""
    return vr.correlogram(all_models(spark, data_dir))


def var_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood, AIC and BIC of every fitted system, restricted ones included."""
    return vr.model_criteria(all_models(spark, data_dir).where("status = 'ok'"))


def var_restrict_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms of each equation that survive pruning by |t| >= 1.65 of the AIC(12) model."""
    models = models_of(spark, data_dir, [vr.threshold(12)])
    ok = vr.coefficients(models).withColumn("status", F.lit("ok")).drop("p_value")
    equations = models.where(F.col("status") == "empty_equation").select(
        "court_id", "model", "regressors", "reg_lags", "status", F.inline(F.arrays_zip("series", "kept")))
    terms = equations.select("court_id", "model", F.col("series").alias("equation"), "status",
                             F.inline(F.arrays_zip("regressors", "reg_lags", "kept"))).where("kept")
    failed = terms.select("court_id", "model", "equation", F.col("regressors").alias("regressor"),
                          F.col("reg_lags").alias("lag"),
                          *(F.lit(None).cast("double").alias(c) for c in ("estimate", "std_error", "t_value")), "status")
    return ok.unionByName(failed)


MASKS = (vr.mask((1, 3, 6, 12)), vr.mask((1, 3, 6)), vr.mask((1, 3)))


def var_restrict_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-12 VAR refit keeping only lags {1,3,6,12}, {1,3,6} or {1,3} of every series."""
    return vr.coefficients(models_of(spark, data_dir, MASKS))


def _grid(models: DataFrame, season: bool) -> DataFrame:
    keys = ["court_id"] + (["season"] if season else []) + ["lag_max"]
    plain = models.where(F.col("kind") == "auto").select(*keys, "p", "aic", "bic", F.col("status").alias("s1"))
    pruned = models.where(F.col("kind") == "threshold").select(
        *keys, F.col("aic").alias("aic_restricted"), F.col("bic").alias("bic_restricted"), F.col("status").alias("s2"))
    status = F.when((F.col("s1") == "ok") & (F.col("s2") != "ok"), F.col("s2")).otherwise(F.col("s1"))
    return (plain.join(pruned, keys, "full")
            .select(*keys, "p", "aic", "bic", "aic_restricted", "bic_restricted", status.alias("status")))


def var_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """For lag maxima 1, 3, 6 and 12: AIC and BIC of the chosen model and of its pruned form."""
    specs = [vr.auto(v) for v in LAG_MAXES] + [vr.threshold(v) for v in LAG_MAXES]
    return _grid(models_of(spark, data_dir, specs), season=False)


def var_seasonal_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order grid with seasonal dummies (6 and 12) used when choosing the order."""
    specs = [vr.auto(v, s) for s in SEASONS for v in LAG_MAXES] + \
            [vr.threshold(v, s) for s in SEASONS for v in LAG_MAXES]
    return _grid(models_of(spark, data_dir, specs), season=True)


def var_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """24-month forecasts with 95% bounds of the five compared models of every court."""
    return vr.forecasts(compared_models(spark, data_dir))


def impulse_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses of each series to a unit shock in each series over 20 steps, per compared model."""
    return vr.impulse_responses(compared_models(spark, data_dir))


def cumulative_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sums over steps of the impulse responses."""
    return vr.cumulate_responses(vr.impulse_responses(compared_models(spark, data_dir)))


def response_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% bands of plain and cumulative responses from 100 residual-bootstrap refits."""
    panel = materialize(var_panel(spark, data_dir))
    boot = vr.bootstrap_responses(panel, vr.COMPARED, runs=100, blocks=10, seed=1, by_cell=True)
    bands = vr.response_bands(boot, 0.95)
    point = vr.impulse_responses(materialize(vr.fit_models(panel, vr.COMPARED)))
    point = point.join(vr.cumulate_responses(point).withColumnRenamed("value", "cumulative"),
                       ["court_id", "model", "impulse", "response", "h"])
    keys = ["court_id", "model", "impulse", "response", "h"]
    return (point.join(bands, keys, "left")
            .select(*keys, "value", "lower", "upper", "cumulative", "cum_lower", "cum_upper", "runs"))


# ---------------------------------------------------------------- scores

def actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out monthly values beside each compared model's forecast."""
    chosen = var_series(spark, data_dir)
    models = materialize(vr.fit_models(var_panel(spark, data_dir, chosen), vr.COMPARED))
    return ev.actual_vs_forecast(vr.forecasts(models), test_values(month_panel(spark, data_dir), chosen))


def score_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error per court and model, pooled over series and months."""
    return ev.score(actual_vs_forecast(spark, data_dir), "mae")


def score_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared error per court and model."""
    return ev.score(actual_vs_forecast(spark, data_dir), "rmse")


def score_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute relative error (a fraction) per court and model."""
    return ev.score(actual_vs_forecast(spark, data_dir), "mape")


def score_mase(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE scaled by the lag-12 naive error of the held-out values, per court and model."""
    return ev.score_mase(actual_vs_forecast(spark, data_dir), 12)


def compare_models(panel: DataFrame, held_out: DataFrame, specs, by: str = "court_id") -> DataFrame:
    """Fit ``specs`` to every panel and rank them by their errors on the held-out months."""
    models = materialize(vr.fit_models(panel, specs, by=[by]))
    return ev.leaderboard(models, ev.actual_vs_forecast(vr.forecasts(models, by=[by]), held_out, by=[by]), by=[by])


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five compared models of each court with AIC, BIC, held-out errors and rank by RMSE."""
    chosen, months = var_series(spark, data_dir), month_panel(spark, data_dir)
    return compare_models(until(model_panel(months, chosen)), test_values(months, chosen), vr.COMPARED)


def equation_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """R squared, uncentred R squared, adjusted R squared and residual deviation per equation."""
    return ev.equation_fit(compared_models(spark, data_dir))


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed months beside the plain model's forecast of each series, joined on date."""
    chosen = var_series(spark, data_dir)
    observed = month_panel(spark, data_dir).join(chosen.select("court_id", "series"), ["court_id", "series"], "left_semi")
    plain = vr.forecasts(materialize(vr.fit_models(var_panel(spark, data_dir, chosen), [vr.COMPARED[0]])))
    return ev.history_with_forecast(observed, plain)


def var_forecast_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole comparison per court: align and fill the top five series, fit the five
    variants on training months, forecast 24 months and rank them by criteria and errors."""
    return model_leaderboard(spark, data_dir)


# ---------------------------------------------------------------- regression and export

def subset_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subset of a court's five VAR series as predictors of its monthly total, ranked by R squared."""
    from panelcast.operators import regression as rg
    from panelcast.plans.feeds import totals_panel
    chosen = var_series(spark, data_dir)
    cells = month_panel(spark, data_dir).join(chosen, ["court_id", "series"])
    wide = (cells.groupBy("court_id", "ds")
            .agg(F.array_sort(F.collect_list(F.struct("s_idx", "series", "value"))).alias("cells"))
            .where(F.size("cells") == K)
            .select("court_id", "ds", F.col("cells.series").alias("names"), F.col("cells.value").alias("x")))
    target = totals_panel(spark, data_dir).select("court_id", "ds", F.col("value").alias("y"))
    joined = wide.join(target, ["court_id", "ds"])
    return rg.subset_fits(rg.moments(joined, K), K)


def write_history_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write history with forecast as space-separated quoted text files, read them back and check them."""
    from panelcast.session import work_dir
    from panelcast.sources import text
    rows = history_with_forecast(spark, data_dir)
    path = out_dir or work_dir(spark, "history_forecast")
    text.write_table(rows, path)
    back = text.read_table(spark, path, rows.schema)
    text.assert_same_rows(rows, back)
    return back


SEASONAL_DUMMIES_SQL = f"""
WITH tot AS (SELECT court_id, series, sum(value) AS total FROM ({DAY_PANEL_SQL}) GROUP BY ALL),
chosen AS (SELECT court_id, series FROM (
             SELECT *, row_number() OVER (PARTITION BY court_id ORDER BY total DESC, series) AS rn FROM tot)
           WHERE rn <= {K}),
m AS (SELECT p.* FROM ({MONTH_PANEL_SQL}) p SEMI JOIN chosen USING (court_id, series)),
full_courts AS (SELECT court_id FROM (SELECT DISTINCT court_id, series FROM m) GROUP BY court_id HAVING count(*) = {K}),
months AS (SELECT DISTINCT court_id, ds FROM m
           WHERE court_id IN (SELECT court_id FROM full_courts) AND ds <= DATE '{TRAIN_CUTOFF}'),
pos AS (SELECT court_id, CAST(row_number() OVER (PARTITION BY court_id ORDER BY ds) AS INTEGER) AS t FROM months),
s AS (SELECT * FROM (VALUES (6), (12)) v(season)),
cells AS (SELECT court_id, season, t, unnest(range(1, season)) AS j FROM pos CROSS JOIN s)
SELECT court_id, CAST(season AS INTEGER) AS season, t, CAST(j AS INTEGER) AS j,
  CASE WHEN ((t - 1) % season) + 1 = j THEN 1.0 - 1.0 / season ELSE -1.0 / season END AS value
FROM cells"""


def daily_var_panel(days: DataFrame, chosen: DataFrame) -> DataFrame:
    """Each court's chosen series on every day from the first to the last of any of them.

    Gaps within a series' own span are filled with a weekly season; days outside it are 0.
    """
    days = days.join(chosen.select("court_id", "series"), ["court_id", "series"], "left_semi")
    filled = dc.impute_seasonal(rs.regularize(days, "day"), "linear", 7).select("court_id", "series", "ds", "value")
    spans = days.groupBy("court_id").agg(F.min("ds").alias("first"), F.max("ds").alias("last"))
    calendar = chosen.join(spans, "court_id").select(
        "court_id", "series", "s_idx", "first", F.explode(F.sequence("first", "last")).alias("ds"))
    return calendar.join(filled, ["court_id", "series", "ds"], "left").select(
        "court_id", "series", "s_idx", "ds", rs.position_between(F.col("first"), F.col("ds"), "day").alias("t"),
        F.coalesce("value", F.lit(0.0)).alias("value"))


def daily_panels(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Daily panels of the courts with enough series, and the other courts."""
    days = materialize(day_panel(spark, data_dir))
    chosen = materialize(largest_series(days))
    enough = chosen.groupBy("court_id").count()
    full = chosen.join(enough.where(F.col("count") == K), "court_id", "left_semi")
    return materialize(daily_var_panel(days, full)), enough.where(F.col("count") < K).select("court_id")


def var_daily_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order selection of a daily VAR per court: orders 1..10 with constant, trend and weekly
    (period 7) seasonal dummies on a common sample; best_sc marks the Schwarz criterion's pick."""
    return rl.select_order_by_blocks(daily_panels(spark, data_dir)[0], 10, season=7)


def daily_var_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms of a daily VAR per court, its order from 1 to 10 picked by the Schwarz criterion, whole and
    pruned to significant terms: which case types' recent days tell tomorrow's volumes."""
    panel, short = daily_panels(spark, data_dir)
    failed = short.select("court_id", F.explode(F.array(F.lit("plain"), F.lit("pruned"))).alias("version"),
                          F.lit("failed").alias("status"))
    return rl.fit_by_blocks(panel, 10).unionByName(failed, allowMissingColumns=True)
