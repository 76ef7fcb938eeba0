"""Calendar and layout operators: regular calendars, alignment, splits, enrichment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BY = ("court_id",)

GRAIN_STEP = {"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAYS", "month": "INTERVAL 1 MONTH",
              "quarter": "INTERVAL 3 MONTHS", "year": "INTERVAL 1 YEAR"}


def position_between(start: F.Column, ds: F.Column, grain: str) -> F.Column:
    """1-based position of ``ds`` on a regular ``grain`` calendar starting at ``start``."""
    if grain == "day":
        return (F.datediff(ds, start) + 1).cast("int")
    if grain == "week":
        return (F.floor(F.datediff(ds, start) / 7) + 1).cast("int")
    months = F.months_between(ds, start).cast("int")
    per = {"month": 1, "quarter": 3, "year": 12}[grain]
    return (F.floor(months / per) + 1).cast("int")


def regularize(panel: DataFrame, grain: str = "month", *, by: Sequence[str] = BY) -> DataFrame:
    """Each series on a full calendar over its own span; gaps become NULL values.

    The calendar is generated per series from its first and last date with
    ``sequence``, so its size is bounded by the span, then left-joined to the
    observed rows. ``t`` is the position, 1 at the first date.
    """
    keys = list(by) + ["series"]
    spans = panel.groupBy(*keys).agg(F.min("ds").alias("first"), F.max("ds").alias("last"))
    calendar = spans.select(
        *keys, "first",
        F.explode(F.sequence("first", "last", F.expr(GRAIN_STEP[grain]))).alias("ds"))
    return (calendar.join(panel.select(*keys, "ds", "value"), keys + ["ds"], "left")
            .select(*keys, "ds", position_between(F.col("first"), F.col("ds"), grain).alias("t"), "value"))


def index_by_position(panel: DataFrame, start: str = "2000-01-01", months_per_step: int = 1,
                      *, by: Sequence[str] = BY) -> DataFrame:
    """Re-date ordered values by position from ``start``, ignoring the dates they carry."""
    w = Window.partitionBy(*by).orderBy("ds")
    return (panel.withColumn("t", F.row_number().over(w).cast("int"))
            .select(*by, "t",
                    F.add_months(F.lit(start).cast("date"), (F.col("t") - 1) * months_per_step).alias("ds_index"),
                    "ds", "value"))


def split_at_date(panel: DataFrame, cutoff: str = "2015-12-31") -> DataFrame:
    """Label rows 'train' up to and including ``cutoff`` and 'test' after it."""
    return panel.withColumn("split", F.when(F.col("ds") <= F.lit(cutoff).cast("date"), "train").otherwise("test"))


def split_by_fraction(panel: DataFrame, fraction: float = 0.8, *, by: Sequence[str] = BY) -> DataFrame:
    """First ``ceil(fraction * n)`` rows of each series are 'train', the rest 'test'."""
    keys = list(by) + ["series"]
    w = Window.partitionBy(*keys).orderBy("ds")
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return (panel.withColumn("pos", F.row_number().over(w).cast("int"))
            .withColumn("split", F.when(F.col("pos") <= F.ceil(n * F.lit(fraction)), "train").otherwise("test"))
            .select(*keys, "ds", "pos", "value", "split"))


def head_tail(panel: DataFrame, n: int = 6, *, by: Sequence[str] = BY) -> DataFrame:
    """First and last ``n`` rows of each series, numbered from their own end."""
    keys = list(by) + ["series"]
    # One sort per series: the position from the end follows from the count.
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(F.asc("ds")))
    count = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    ranked = (panel.withColumn("head_pos", first).withColumn("_n", count)
              .withColumn("tail_pos", F.col("_n") - F.col("head_pos") + 1)).where(
        (F.col("head_pos") <= n) | (F.col("tail_pos") <= n))
    ends = F.explode(F.array(
        F.when(F.col("head_pos") <= n, F.struct(F.lit("head").alias("end"), F.col("head_pos").cast("int").alias("pos"))),
        F.when(F.col("tail_pos") <= n, F.struct(F.lit("tail").alias("end"), F.col("tail_pos").cast("int").alias("pos")))))
    return (ranked.select(*keys, "ds", "value", ends.alias("e")).where(F.col("e").isNotNull())
            .select(*keys, "e.end", "e.pos", "ds", "value"))


def align_series(panel: DataFrame, *, by: Sequence[str] = BY) -> DataFrame:
    """Every series of a panel on the union of the panel's dates; NULL where absent."""
    by = list(by)
    dates = panel.select(*by, "ds").distinct()
    names = panel.select(*by, "series").distinct()
    grid = dates.join(names, by, "inner")
    return (grid.join(panel.select(*by, "series", "ds", "value"), by + ["series", "ds"], "left")
            .select(*by, "ds", "series", "value"))


def align_zero_fill(raw: DataFrame, *, by: Sequence[str] = BY) -> DataFrame:
    """As :func:`align_series`, but a series with no row on a date gets 0.

    ``raw`` holds ``(by, series, ds, count)`` rows that may have NULL counts: a
    date that has rows whose counts are all NULL keeps a NULL value, which a
    plain ``coalesce`` would erase. A presence flag tells the two apart.
    """
    by = list(by)
    observed = (raw.groupBy(*by, "series", "ds")
                .agg(F.sum("count").cast("double").alias("value"), F.lit(True).alias("present")))
    dates = observed.select(*by, "ds").distinct()
    names = observed.select(*by, "series").distinct()
    return (dates.join(names, by, "inner")
            .join(observed, by + ["series", "ds"], "left")
            .select(*by, "ds", "series",
                    F.when(F.col("present"), F.col("value")).otherwise(F.lit(0.0)).alias("value")))


MAX_BROADCAST_DATES = 200_000  # about 550 years of distinct dates


def enrich_days(panel: DataFrame, holidays: DataFrame, scope: str = "nacional",
                max_broadcast_dates: int = MAX_BROADCAST_DATES) -> DataFrame:
    """Calendar columns for a daily panel.

    ``businessday`` is Monday to Friday regardless of holidays; ``holiday`` is a
    weekend or a date listed in ``holidays`` with the given scope, and
    ``business_day`` its negation. Holidays are reduced to distinct dates first,
    so two holidays on one day never double a row. The date list is broadcast
    when its measured size is within ``max_broadcast_dates`` (one row per
    calendar date, so a few thousand in practice); beyond that the join is
    shuffled on the date instead.
    """
    closed = (holidays.where(F.col("scope") == scope)
              .select(F.col("holiday_date").alias("ds")).distinct()
              .withColumn("listed", F.lit(True)))
    if closed.count() <= max_broadcast_dates:
        closed = F.broadcast(closed)
    dow = F.dayofweek("ds")
    weekend = dow.isin(1, 7)
    return (panel.join(closed, "ds", "left")
            .select(*[c for c in panel.columns],
                    dow.alias("dow"),
                    (~weekend).alias("businessday"),
                    F.dayofmonth("ds").alias("day"), F.month("ds").alias("month"), F.year("ds").alias("year"),
                    (weekend | F.coalesce(F.col("listed"), F.lit(False))).alias("holiday"))
            .withColumn("business_day", ~F.col("holiday")))


def future_calendar(panel: DataFrame, periods: int = 3, step_months: int = 12,
                    *, by: Sequence[str] = BY) -> DataFrame:
    """Distinct past dates of each panel plus ``periods`` future dates ``step_months`` apart."""
    by = list(by)
    past = panel.select(*by, "ds").distinct().withColumn("future", F.lit(False))
    last = panel.groupBy(*by).agg(F.max("ds").alias("last"))
    ahead = last.select(*by, F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("i"), "last").select(
        *by, F.add_months("last", F.col("i") * step_months).alias("ds"), F.lit(True).alias("future"))
    return past.unionByName(ahead)


def roll_up_regions(panel: DataFrame, courts: DataFrame) -> DataFrame:
    """Sum court panels into region panels; courts missing from ``courts`` drop out."""
    regions = courts.select("court_id", "region").dropDuplicates(["court_id"])
    return (panel.join(regions, "court_id", "inner")
            .groupBy("region", "series", "ds").agg(F.sum("value").alias("value")))


def stack_grains(parts: dict[str, DataFrame]) -> DataFrame:
    """Union panels of several grains, tagging each with a ``grain`` column."""
    frames = [df.select(F.lit(g).alias("grain"), *df.columns) for g, df in parts.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


