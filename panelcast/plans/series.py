"""Jobs that fill, decompose and correlate each court's monthly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators import correlate as cr
from panelcast.operators import decompose as dc
from panelcast.operators import profile as pf
from panelcast.operators import reshape as rs
from panelcast.plans.feeds import MONTH_PANEL_SQL, month_panel, top_month_panel
from panelcast.plans.sql import TOP_SERIES_SQL

COMBINED = "*"  # series name of a court's combined (all types) monthly series


def regular_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.regularize(month_panel(spark, data_dir), "month")


def filled_months(spark: SparkSession, data_dir: str, method: str = "linear") -> DataFrame:
    return dc.impute_seasonal(regular_months(spark, data_dir), method, 12)


def combined_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each court's combined monthly series (sum of all types) as series '*'."""
    return (pf.combine_series(month_panel(spark, data_dir))
            .select("court_id", F.lit(COMBINED).alias("series"), "ds", "value"))


def impute_seasonal_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of each regular monthly series filled by deseasonalized linear interpolation."""
    return filled_months(spark, data_dir, "linear")


def impute_seasonal_ma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of each regular monthly series filled by a deseasonalized weighted moving average."""
    return filled_months(spark, data_dir, "ma")


def hp_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hodrick-Prescott trend and cycle (lambda 1600) of every monthly series and each combined series."""
    return dc.hp_filter(month_panel(spark, data_dir).unionByName(combined_months(spark, data_dir)), 1600.0)


def complete_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled monthly series plus the combined series, as ``(court_id, series, ds, value)``."""
    filled = filled_months(spark, data_dir, "linear").select("court_id", "series", "ds", "value")
    return filled.unionByName(combined_months(spark, data_dir))


def stl_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loess decomposition (seasonal window 12) of every complete monthly series."""
    return dc.stl_decompose(complete_months(spark, data_dir), 12, 12)


def classical_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving-average decomposition, additive and multiplicative, of every filled monthly series."""
    filled = filled_months(spark, data_dir, "linear").select("court_id", "series", "ds", "value")
    return dc.classical_decompose(filled, 12)


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test of every complete monthly series."""
    return cr.adf_test(complete_months(spark, data_dir))


def aligned_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top monthly series aligned on their union of months and filled over those dates."""
    aligned = rs.align_series(top_month_panel(spark, data_dir))
    t = F.row_number().over(Window.partitionBy("court_id", "series").orderBy("ds")).cast("int")
    regular = aligned.withColumn("t", t)
    return dc.impute_seasonal(regular, "linear", 12).select("court_id", "series", "ds", "value")


def cross_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagged cross-correlation of every ordered pair of a court's aligned, filled top series."""
    return cr.cross_correlation(aligned_filled(spark, data_dir))


def pearson_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation test and regression line of each pair of a court's top monthly series."""
    return cr.pearson_test(top_month_panel(spark, data_dir))


def pairwise_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, covariance and correlation of every pair of series, monthly and daily."""
    from panelcast.plans.feeds import day_panel
    return rs.stack_grains({
        "month": cr.pairwise_summary(month_panel(spark, data_dir)),
        "day": cr.pairwise_summary(day_panel(spark, data_dir)),
    })


def decompose_and_correlate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per court: regularize, fill and decompose the top five monthly series, then
    cross-correlate their trends at every lag for every ordered pair."""
    regular = rs.regularize(top_month_panel(spark, data_dir), "month")
    filled = dc.impute_seasonal(regular, "linear", 12).select("court_id", "series", "ds", "value")
    trends = dc.stl_decompose(filled, 12, 12).select("court_id", "series", "ds", F.col("trend").alias("value"))
    return cr.cross_correlation(trends)


PAIRWISE_SUMMARY_SQL = f"""
WITH d AS ({MONTH_PANEL_SQL.replace('month_type_counts', 'day_type_counts').replace('year_month', 'judgment_date')}),
m AS ({MONTH_PANEL_SQL}),
p AS (SELECT 'month' AS grain, * FROM m UNION ALL SELECT 'day' AS grain, * FROM d),
names AS (SELECT DISTINCT grain, court_id, series FROM p),
pairs AS (SELECT a.grain, a.court_id, a.series AS series_x, b.series AS series_y FROM names a
          JOIN names b ON a.grain = b.grain AND a.court_id = b.court_id AND a.series <> b.series),
s AS (SELECT a.grain, a.court_id, a.series AS series_x, b.series AS series_y, count(*) AS n,
             covar_samp(a.value, b.value) AS cov, stddev_samp(a.value) AS sx, stddev_samp(b.value) AS sy,
             corr(a.value, b.value) AS c
      FROM p a JOIN p b ON a.grain = b.grain AND a.court_id = b.court_id AND a.ds = b.ds AND a.series <> b.series
      GROUP BY ALL)
SELECT pairs.grain, pairs.court_id, pairs.series_x, pairs.series_y, coalesce(s.n, 0) AS n,
  CASE WHEN s.n >= 2 THEN s.cov END AS cov,
  CASE WHEN s.n >= 2 AND s.sx > 0 AND s.sy > 0 THEN s.c END AS corr
FROM pairs LEFT JOIN s USING (grain, court_id, series_x, series_y)"""

PEARSON_TEST_CORE_SQL = f"""
WITH p AS (SELECT m.* FROM ({MONTH_PANEL_SQL}) m SEMI JOIN ({TOP_SERIES_SQL}) t USING (court_id, series))
SELECT a.court_id, a.series AS series_x, b.series AS series_y, CAST(count(*) AS INTEGER) AS n,
  CASE WHEN count(*) >= 4 AND stddev_samp(a.value) > 0 AND stddev_samp(b.value) > 0 THEN corr(a.value, b.value) END AS r,
  CASE WHEN count(*) >= 4 AND stddev_samp(a.value) > 0 AND stddev_samp(b.value) > 0 THEN regr_slope(b.value, a.value) END AS slope,
  CASE WHEN count(*) >= 4 AND stddev_samp(a.value) > 0 AND stddev_samp(b.value) > 0 THEN regr_intercept(b.value, a.value) END AS intercept
FROM p a JOIN p b ON a.court_id = b.court_id AND a.ds = b.ds AND a.series <> b.series
GROUP BY ALL"""
