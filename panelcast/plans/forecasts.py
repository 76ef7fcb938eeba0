"""Jobs that forecast every monthly series with automatic univariate methods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators import decompose as dc
from panelcast.operators import forecast as fo
from panelcast.operators import reshape as rs
from panelcast.operators.additive import additive_forecast
from panelcast.plans.feeds import totals_panel
from panelcast.plans.series import combined_months, filled_months
from panelcast.session import materialize, work_dir
from panelcast.sources import text

HORIZON = 24


def forecast_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARIMA by exhaustive AIC search (p + q <= 5, no drift) with 80% and 95% bounds, every monthly series."""
    return fo.forecast_series(_filled(spark, data_dir), ["arima"], HORIZON)


def forecast_ets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponential smoothing with error and trend form by AICc, every monthly series."""
    return fo.forecast_series(_filled(spark, data_dir), ["ets"], HORIZON)


def forecast_tbats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-Cox, trend, damping and ARMA-error state-space forecasts, every monthly series."""
    return fo.forecast_series(_filled(spark, data_dir), ["tbats"], HORIZON)


def forecast_neural_ar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded neural autoregression averaged over 20 networks, every monthly series."""
    return fo.forecast_series(_filled(spark, data_dir), ["neural_ar"], HORIZON)


def _filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return filled_months(spark, data_dir, "linear").select("court_id", "series", "ds", "value")


def filled_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each court's monthly total series on a full calendar, gaps filled seasonally."""
    regular = rs.regularize(totals_panel(spark, data_dir), "month")
    return dc.impute_seasonal(regular, "linear", 12).select("court_id", "series", "ds", "value")


def forecast_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piecewise-linear trend plus yearly seasons with 80% bounds for every monthly total series."""
    history = totals_panel(spark, data_dir).select("court_id", "series", "ds", F.col("value").alias("y"))
    last = history.groupBy("court_id", "series").agg(F.max("ds").alias("last"))
    future = last.select("court_id", "series",
                         F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("h"), "last").select(
        "court_id", "series", F.add_months("last", F.col("h")).alias("ds"))
    return additive_forecast(history, future)


def holdout_trials(spark: SparkSession, data_dir: str, train_fraction: float = 0.9):
    """Filled total series, and every method's forecasts of each series' last (1 - train_fraction)
    from the rest, joined to the held-out actual values."""
    series = materialize(filled_totals(spark, data_dir))
    keys = ["court_id", "series"]
    w = Window.partitionBy(*keys)
    pos = F.row_number().over(w.orderBy("ds"))
    cut = F.ceil(F.count(F.lit(1)).over(w) * F.lit(train_fraction))
    split = series.withColumn("pos", pos).withColumn("cut", cut)
    train = split.where(F.col("pos") <= F.col("cut"))
    held = split.where(F.col("pos") > F.col("cut")).select(*keys, "ds", F.col("value").alias("actual"))
    horizons = split.groupBy(*keys).agg((F.count(F.lit(1)) - F.max("cut")).cast("int").alias("holdout"))
    trial = fo.forecast_series(train.join(horizons, keys), fo.METHODS, "holdout")
    return series, trial.join(held, keys + ["ds"])


def forecast_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of each automatic method on the last 10% of every monthly total series:
    rows scored, mean squared, absolute and relative error, and the rank by squared error."""
    _, scored = holdout_trials(spark, data_dir)
    keys = ["court_id", "series"]
    e = F.col("actual") - F.col("yhat")
    agg = (scored.where(F.col("yhat").isNotNull()).groupBy(*keys, "model", "form")
           .agg(F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
                F.when(F.sum(F.when(F.col("actual") == 0, 1).otherwise(0)) == 0,
                       F.avg(F.abs(F.try_divide(e, F.col("actual"))))).alias("mape")))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("mse", "model")).cast("int")
    return agg.withColumn("rank", rank)


def forecast_best(spark: SparkSession, data_dir: str, train_fraction: float = 0.9) -> DataFrame:
    """Per total series, the automatic method with the lowest held-out squared error, refit on all data.

    Every method forecasts the last (1 - train_fraction) of the series from the
    rest; the method with the smallest mean squared error is refit on the
    whole series and forecasts 24 months. A series on which no method could be
    scored has one row without a forecast, with status no_holdout_score.
    """
    series, scored = holdout_trials(spark, data_dir, train_fraction)
    keys = ["court_id", "series"]
    mse = scored.groupBy(*keys, "model").agg(F.avg((F.col("actual") - F.col("yhat")) ** 2).alias("holdout_mse"))
    best = (mse.withColumn("_r", F.row_number().over(Window.partitionBy(*keys).orderBy("holdout_mse", "model")))
            .where(F.col("_r") == 1).drop("_r"))
    best = materialize(best)
    chosen = series.join(best.select(*keys, "model"), keys)
    forecasts = fo.forecast_series(chosen, fo.METHODS, HORIZON, method_column="model").join(best, keys + ["model"])
    unscored = series.select(*keys).distinct().join(best, keys, "left_anti").withColumn("status", F.lit("no_holdout_score"))
    return forecasts.unionByName(unscored, allowMissingColumns=True)


def univariate_forecast_combined(spark: SparkSession, data_dir: str, fraction: float = 0.8) -> DataFrame:
    """Each court's combined monthly series, first 80% kept, forecast 24 months by four methods."""
    combined = combined_months(spark, data_dir)
    first = rs.split_by_fraction(combined, fraction).where(F.col("split") == "train")
    return fo.forecast_series(first.select("court_id", "series", "ds", "value"), fo.METHODS, HORIZON)


def additive_forecast_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the additive forecaster to each monthly total series (as ds and y), extend three yearly
    periods, and write history with forecast as space-separated text files, returned as read back."""
    history = totals_panel(spark, data_dir).select("court_id", "series", "ds", F.col("value").alias("y"))
    calendar = rs.future_calendar(history.withColumnRenamed("y", "value"), 3, 12)
    future = calendar.where(F.col("future")).select("court_id", F.lit("total").alias("series"), "ds")
    fitted = additive_forecast(history, future).select("court_id", "ds", "y", "yhat", "yhat_lower", "yhat_upper")
    path = out_dir or work_dir(spark, "additive_forecast")
    text.write_table(fitted, path)
    return text.read_table(spark, path, fitted.schema)
