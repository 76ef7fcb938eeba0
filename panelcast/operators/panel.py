"""Turn raw count feeds into the long panel layout ``(by..., series, ds, value)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.labels import repair_label

BY = ("court_id",)


def load_count_panel(raw: DataFrame, date_col: str, *, type_col: str = "type",
                     count_col: str = "count", by: Sequence[str] = BY) -> DataFrame:
    """Panel of a typed count feed: repaired labels, resent rows counted once.

    Identical raw rows count once; NULL counts are ignored; two raw spellings of
    one label merge after repair. Both steps are hash aggregations with a
    map-side half: copies of a row collapse inside each input partition before
    the de-duplication shuffles, and the sum shuffles partial sums, so neither
    a large group of copies nor a busy court and date lands whole in one task.
    """
    by = list(by)
    cols = by + [date_col, type_col, count_col]
    distinct_rows = (
        raw.select(*cols)
        .where(F.col(count_col).isNotNull())
        .dropDuplicates(cols)
    )
    return (
        distinct_rows
        .groupBy(*by, repair_label(type_col).alias("series"), F.col(date_col).alias("ds"))
        .agg(F.sum(count_col).cast("double").alias("value"))
    )


def load_weekday_panel(raw: DataFrame, *, by: Sequence[str] = BY) -> DataFrame:
    """Weekday totals with repaired labels, one value per ``(by, series, weekday)``."""
    by = list(by)
    cols = by + ["type", "weekday", "count"]
    return (
        raw.select(*cols)
        .where(F.col("count").isNotNull())
        .dropDuplicates(cols)
        .groupBy(*by, repair_label("type").alias("series"), "weekday")
        .agg(F.sum("count").alias("value"))
    )


def load_totals_panel(raw: DataFrame, *, by: Sequence[str] = BY, series: str = "total") -> DataFrame:
    """All-type monthly totals as a single-series panel named ``series``."""
    by = list(by)
    cols = by + ["year_month", "count"]
    return (
        raw.select(*cols)
        .where(F.col("count").isNotNull())
        .dropDuplicates(cols)
        .groupBy(*by, F.col("year_month").alias("ds"))
        .agg(F.sum("count").cast("double").alias("value"))
        .select(*by, F.lit(series).alias("series"), "ds", "value")
    )


def label_repairs(raw_labels: DataFrame, label_col: str) -> DataFrame:
    """Distinct raw labels with their repair and the number of rows carrying each."""
    return (
        raw_labels.where(F.col(label_col).isNotNull())
        .groupBy(F.col(label_col).alias("raw"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("label", repair_label("raw"))
        .select("raw", "label", (F.col("label") != F.col("raw")).alias("repaired"), "n_rows")
    )
