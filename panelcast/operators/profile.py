"""Rank and profile the categories of each panel: totals, top-k, Pareto, peaks.

The heavy step of each operator is one hash aggregate over the panel with a
map-side partial sum. Ranking windows run on the aggregated rows, whose
partitions hold one row per series of a panel, never raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BY = ("court_id",)
CEILING_THRESHOLD = 999  # the daily feed stops counting at 1,000 records


def series_totals(panel: DataFrame, *, by: Sequence[str] = BY) -> DataFrame:
    """Sum of ``value`` per panel and series."""
    return panel.groupBy(*by, "series").agg(F.sum("value").alias("total"))


def rank_by_total(totals: DataFrame, *, by: Sequence[str] = BY) -> DataFrame:
    """Add ``rank`` = 1 + number of the panel's series with a strictly larger total."""
    w = Window.partitionBy(*by).orderBy(F.desc("total"))
    return totals.withColumn("rank", F.rank().over(w).cast("int"))


def top_series(totals: DataFrame, k: int = 5, *, by: Sequence[str] = BY) -> DataFrame:
    """The ``k`` largest series of each panel; every series tied at the boundary is kept."""
    return rank_by_total(totals, by=by).where(F.col("rank") <= k)


def top_series_panel(panel: DataFrame, top: DataFrame, *, by: Sequence[str] = BY) -> DataFrame:
    """Panel rows of the top series, each carrying its series total as ``sum_count``.

    ``top`` has one row per panel and series, so the inner join never
    duplicates a panel row. Adaptive execution broadcasts it when its measured
    size is small and falls back to a shuffled join when it is not.
    """
    keys = list(by) + ["series"]
    return panel.join(top.select(*keys, F.col("total").alias("sum_count")), keys, "inner")


def pareto_table(totals: DataFrame, k: int = 5, *, by: Sequence[str] = BY) -> DataFrame:
    """Series by descending total with running total, percent and running percent."""
    order = Window.partitionBy(*by).orderBy(F.desc("total"), F.asc("series"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*by)
    rank_w = Window.partitionBy(*by).orderBy(F.desc("total"))
    court_total = F.sum("total").over(whole)
    return (
        totals
        .withColumn("position", F.row_number().over(order).cast("int"))
        .withColumn("cum_total", F.sum("total").over(running))
        .withColumn("pct", F.try_divide(F.col("total") * 100.0, court_total))
        .withColumn("cum_pct", F.try_divide(F.col("cum_total") * 100.0, court_total))
        .withColumn("in_top", F.rank().over(rank_w) <= k)
        .select(*by, "series", "position", "total", "cum_total", "pct", "cum_pct", "in_top")
    )


def month_profile(panel: DataFrame, *, by: Sequence[str] = BY) -> DataFrame:
    """Total per series and month of the year (1 to 12)."""
    return (panel.groupBy(*by, "series", F.month("ds").alias("month"))
            .agg(F.sum("value").alias("total")))


def weekday_profile(panel: DataFrame, *, by: Sequence[str] = BY) -> DataFrame:
    """Total per series and day of the week (1 = Sunday ... 7 = Saturday)."""
    return (panel.groupBy(*by, "series", F.dayofweek("ds").alias("dow"))
            .agg(F.sum("value").alias("total")))


def combine_series(panel: DataFrame, *, by: Sequence[str] = BY) -> DataFrame:
    """One combined series per panel: the sum of all series on each date."""
    return panel.groupBy(*by, "ds").agg(F.sum("value").alias("value"))


def peak_values(panel: DataFrame, *, by: Sequence[str] = BY) -> DataFrame:
    """Largest value per series, plus one row per panel (series NULL) over all series.

    One grouping-sets aggregate computes both levels from a single scan.
    """
    by = list(by)
    return (panel.groupingSets([by + ["series"], by], *by, "series")
            .agg(F.max("value").alias("peak"))
            .select(*by, "series", "peak"))


def ceiling_days(panel: DataFrame, threshold: float = CEILING_THRESHOLD) -> DataFrame:
    """Rows whose value exceeds ``threshold``, with their day of the week."""
    return panel.where(F.col("value") > threshold).withColumn("dow", F.dayofweek("ds"))


def ceiling_hits(ceiling: DataFrame, *, by: Sequence[str] = BY) -> DataFrame:
    """Ceiling rows counted by series, by weekday and by both, in one grouping-sets pass."""
    by = list(by)
    return (ceiling.groupingSets([by + ["series"], by + ["dow"], by + ["series", "dow"]], *by, "series", "dow")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(*by, "series", "dow", "n"))


def tally_rows(panel: DataFrame, *, by: Sequence[str] = BY) -> DataFrame:
    """Number of panel rows (not the sum of values) per series."""
    return panel.groupBy(*by, "series").agg(F.count(F.lit(1)).alias("n_rows"))


def resample_ohlc(panel: DataFrame, *, by: Sequence[str] = BY) -> DataFrame:
    """First, largest, smallest and last value per series in each month, quarter and year.

    Months are aggregated from the rows once; quarters and years are rolled up
    from the monthly bars, so the raw panel is shuffled only one time.
    """
    by = list(by)
    keys = by + ["series"]
    monthly = (panel.groupBy(*keys, F.trunc("ds", "month").alias("period"))
               .agg(F.min_by("value", "ds").alias("open"), F.max("value").alias("high"),
                    F.min("value").alias("low"), F.max_by("value", "ds").alias("close")))

    def roll(unit: str) -> DataFrame:
        return (monthly.groupBy(*keys, F.trunc("period", unit).alias("period"))
                .agg(F.min_by("open", "period").alias("open"), F.max("high").alias("high"),
                     F.min("low").alias("low"), F.max_by("close", "period").alias("close"))
                .select(F.lit(unit).alias("grain"), *keys, "period", "open", "high", "low", "close"))

    month_rows = monthly.select(F.lit("month").alias("grain"), *keys, "period", "open", "high", "low", "close")
    return month_rows.unionByName(roll("quarter")).unionByName(roll("year"))


def standardize(col: str, window: Window) -> F.Column:
    """z-score of ``col`` within ``window`` with the sample deviation; NULL if undefined."""
    return F.try_divide(F.col(col) - F.avg(col).over(window), F.stddev_samp(col).over(window))


def yearly_summary(panel: DataFrame, *, by: Sequence[str] = BY) -> DataFrame:
    """Yearly sum and mean of the rows present, dated by the year's last date, plus z-scores."""
    by = list(by)
    yearly = (panel.groupBy(*by, F.year("ds").alias("year"))
              .agg(F.max("ds").alias("index"), F.sum("value").alias("value_sum"),
                   F.avg("value").alias("value_mean")))
    w = Window.partitionBy(*by)
    return yearly.select(*by, "index", "value_sum", "value_mean",
                         standardize("value_sum", w).alias("norm_sum"),
                         standardize("value_mean", w).alias("norm_mean"))


def profile_top_types(panel: DataFrame, k: int = 5, threshold: float = CEILING_THRESHOLD,
                      *, by: Sequence[str] = BY) -> DataFrame:
    """Totals, rank, shares, peak and ceiling days of each panel's top ``k`` series.

    A single aggregate gathers total, peak and ceiling count per series; the
    shares and ranks are windows over those few rows.
    """
    by = list(by)
    per_series = (panel.groupBy(*by, "series")
                  .agg(F.sum("value").alias("total"), F.max("value").alias("peak"),
                       F.count_if(F.col("value") > threshold).alias("ceiling_days")))
    whole = Window.partitionBy(*by)
    order = Window.partitionBy(*by).orderBy(F.desc("total"), F.asc("series")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rank_w = Window.partitionBy(*by).orderBy(F.desc("total"))
    share = F.try_divide(F.col("total"), F.sum("total").over(whole))
    return (per_series
            .withColumn("rank", F.rank().over(rank_w).cast("int"))
            .withColumn("share", share)
            .withColumn("cum_share", F.sum("share").over(order))
            .where(F.col("rank") <= k)
            .select(*by, "series", "total", "rank", "share", "cum_share", "peak", "ceiling_days"))
