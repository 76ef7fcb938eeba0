"""Forecasts of a tree of series that add up at every level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import materialize

RECENT_MONTHS = 96


def month_number(ds: str) -> F.Column:
    return F.year(ds) * 12 + F.month(ds)


def join_nodes(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on keys that may be null on both sides, as they are above their level."""
    renamed = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    matched = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return left.join(renamed, matched, how).drop(*(f"_{k}" for k in keys))


def sum_levels(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Monthly sums of every node of the tree that ``keys`` span, with its ``depth``: 0 for the root."""
    levels = [[F.col(k) for k in keys[:depth]] + [F.col("ds")] for depth in range(len(keys) + 1)]
    return panel.groupingSets(levels, *keys, "ds").agg(
        F.lit(len(keys)).cast("int").alias("_keys"), F.sum("value").alias("value"),
        sum((F.grouping(k).cast("int") for k in keys), F.lit(0)).alias("_open")).select(
        (F.col("_keys") - F.col("_open")).alias("depth"), *keys, "ds", "value")


def trend_and_season(history: DataFrame, keys: Sequence[str], first: str, months: int, recent: int = RECENT_MONTHS) -> DataFrame:
    """Forecast ``months`` months from ``first`` by a line and a level for each of the twelve calendar months.

    The slope is that of least squares, from sums within each calendar month. The levels
    are medians, which months with missing parts don't drag down. Only the ``recent`` months before a series' last count; a calendar month
    that they lack takes the mean of the others. Returns keys, ds and base.
    """
    keys = list(keys)
    last = history.groupBy(*keys).agg(F.max(month_number("ds")).alias("last"))
    rows = join_nodes(history, last, keys).where(month_number("ds") > F.col("last") - recent).select(
        *keys, F.month("ds").alias("month"), month_number("ds").alias("t"), "value")
    by_month = rows.groupBy(*keys, "month").agg(
        (F.covar_pop("t", "value") * F.count("*")).alias("tv"), (F.var_pop("t") * F.count("*")).alias("tt"))
    slopes = by_month.groupBy(*keys).agg(F.coalesce(F.try_divide(F.sum("tv"), F.sum("tt")), F.lit(0.0)).alias("slope"))
    level = F.median(F.col("value") - F.col("slope") * F.col("t")).alias("level")
    levels = join_nodes(rows, slopes, keys).groupBy(*keys, "slope", "month").agg(level)
    fits = levels.groupBy(*keys, "slope").agg(
        F.avg("level").alias("mean"), F.map_from_entries(F.collect_list(F.struct("month", "level"))).alias("months"))
    start = F.lit(first).cast("date")
    ahead = fits.select("*", F.explode(F.sequence(start, F.add_months(start, months - 1), F.expr("interval 1 month"))).alias("ds"))
    return ahead.select(*keys, "ds", (F.coalesce(F.try_element_at("months", F.month("ds")), F.col("mean"))
                                      + F.col("slope") * month_number("ds")).alias("base"))


def make_coherent(base: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``yhat``: values that add up at every level with the least sum of squared changes from ``base``.

    ``base`` has one row per node and date: depth, keys (null below the node's depth), ds and
    base. Within a subtree the least cost of a total s is weight * (s - centre)^2 plus a
    constant. One pass up the tree works out these weights and centres, one pass down
    hands each difference from the centre on to the children, in inverse proportion to
    their weights. Each pass takes a grouping or a join a level.
    """
    at = lambda depth: [*keys[:depth], "ds"]
    nodes = materialize(base)
    levels = {len(keys): nodes.where(F.col("depth") == len(keys)).select(
        *at(len(keys)), "base", F.lit(1.0).alias("weight"), F.col("base").alias("centre"),
        F.lit(0.0).alias("below"), F.lit(0.0).alias("sum"))}
    for depth in range(len(keys) - 1, -1, -1):
        children = levels[depth + 1].groupBy(*at(depth)).agg((1 / F.sum(1 / F.col("weight"))).alias("below"), F.sum("centre").alias("sum"))
        levels[depth] = materialize(nodes.where(F.col("depth") == depth).select(*at(depth), "base").join(children, at(depth)).select(
            *at(depth), "base", (F.col("below") + 1).alias("weight"),
            ((F.col("below") * F.col("sum") + F.col("base")) / (F.col("below") + 1)).alias("centre"), "below", "sum"))
    settled = levels[0].withColumn("yhat", F.col("centre"))
    out = settled
    for depth in range(1, len(keys) + 1):
        change = settled.select(*at(depth - 1), (F.col("below") * (F.col("yhat") - F.col("sum"))).alias("change"))
        settled = materialize(levels[depth].join(change, at(depth - 1)).withColumn(
            "yhat", F.col("centre") + F.col("change") / F.col("weight")).drop("change"))
        out = out.unionByName(settled.withColumn("depth", F.lit(depth)), allowMissingColumns=True)
    return out.select(F.coalesce("depth", F.lit(0)).alias("depth"), *keys, "ds", "base", "yhat")
