"""Silent stretches of daily series, and how unlikely each is for its series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BY = ("court_id",)


def business_calendar(days: DataFrame, holidays: DataFrame, scope: str = "nacional") -> DataFrame:
    """Every date from the first to the last of ``days`` with the number of business days up to it and before it.

    Business days are Monday to Friday without a holiday of the given scope. The table
    has one row for each date, whatever the number of series.
    """
    closed = holidays.where(F.col("scope") == scope).select(F.col("holiday_date").alias("ds")).distinct().withColumn("closed", F.lit(1))
    dates = days.agg(F.min("ds").alias("first"), F.max("ds").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("ds"))
    open_day = (F.dayofweek("ds").between(2, 6) & F.col("closed").isNull()).cast("int")
    return dates.join(closed, "ds", "left").select("ds", open_day.alias("open")).withColumn(
        "upto", F.sum("open").over(Window.orderBy("ds")).cast("int")).withColumn("before", F.col("upto") - F.col("open"))


def silent_stretches(panel: DataFrame, holidays: DataFrame, least: int = 5, *, by: Sequence[str] = BY) -> DataFrame:
    """Gaps of at least ``least`` business days between two dates of a series.

    ``others`` counts rows of the panel's other series within the gap: none points to an
    outage of the whole feed. ``chance`` is that of as many silent business days in a row
    if days were independent, given the share on which the series has a row.
    """
    by = list(by)
    calendar = business_calendar(panel, holidays)
    rows = panel.select(*by, "series", "ds").join(calendar, "ds")
    series = Window.partitionBy(*by, "series")
    # Rows of all series up to each date; between two dates of a series only others have rows.
    per_date = rows.groupBy(*by, "ds").agg(F.count("*").alias("rows")).withColumn(
        "rows_upto", F.sum("rows").over(Window.partitionBy(*by).orderBy("ds")))
    marked = rows.join(per_date, by + ["ds"]).withColumn(
        "next", F.lead(F.struct("ds", "before", "rows", "rows_upto")).over(series.orderBy("ds"))).withColumn(
        "share", F.sum("open").over(series) / (F.max("upto").over(series) - F.min("before").over(series)))
    gap = F.col("next.before") - F.col("upto")
    return marked.where(gap >= least).select(
        *by, "series", F.col("ds").alias("last_seen"), F.col("next.ds").alias("next_seen"), gap.alias("business_days"),
        (F.col("next.rows_upto") - F.col("next.rows") - F.col("rows_upto")).alias("others"), "share",
        F.pow(1 - F.col("share"), gap).alias("chance"))
