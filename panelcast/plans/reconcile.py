"""Compare what several sources say about the same months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.plans.feeds import day_panel, month_panel, totals_panel
from panelcast.plans.judgments import COUNT_BY_MONTH_TYPE_SQL, decision_keys
from panelcast.plans.sql import DAY_PANEL_SQL, MONTH_PANEL_SQL, TOTALS_PANEL_SQL

SOURCES = ["decisions", "daily", "monthly", "totals"]
CEILING = 999


def reconcile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volumes of each month side by side: raw decisions, daily feed, monthly feed and court totals.

    Level 'type' has a row for each court, case type and month, level 'all' for each court
    and month, with series '*'. spread is how far the sources disagree, ceiling_days how
    many daily values the feed may have cut. A source without data for a row is null.
    """
    month = F.trunc("ds", "month").alias("year_month")
    rows = {
        "decisions": decision_keys(spark, data_dir).select(
            "court_id", F.col("type").alias("series"), F.trunc("judgment_date", "month").alias("year_month"),
            F.lit(1).cast("long").alias("decisions")),
        "daily": day_panel(spark, data_dir).select(
            "court_id", "series", month, F.col("value").alias("daily"), (F.col("value") > CEILING).cast("long").alias("ceiling_days")),
        "monthly": month_panel(spark, data_dir).select("court_id", "series", month, F.col("value").alias("monthly")),
        # Totals have no type: their rows count at the level of courts only.
        "totals": totals_panel(spark, data_dir).select(
            "court_id", F.lit(None).cast("string").alias("series"), month, F.col("value").alias("totals")),
    }
    return compare_sources(rows)


def compare_sources(rows: dict[str, DataFrame]) -> DataFrame:
    """Add up the union of all sources once for both levels; each source fills its own column."""
    union = None
    for source in rows.values():
        union = source if union is None else union.unionByName(source, allowMissingColumns=True)
    keys = [F.col(c) for c in ("court_id", "series", "year_month")]
    sums = union.groupingSets([keys, [keys[0], keys[2]]], *keys).agg(
        F.grouping("series").alias("whole"), *(F.sum(source).alias(source) for source in SOURCES),
        F.coalesce(F.sum("ceiling_days"), F.lit(0)).alias("ceiling_days"))
    found = F.array_compact(F.array(*(F.col(source).cast("double") for source in SOURCES)))
    return sums.where("whole = 1 or series is not null").select(
        F.when(F.col("whole") == 1, "all").otherwise("type").alias("level"), "court_id",
        F.when(F.col("whole") == 1, "*").otherwise(F.col("series")).alias("series"), "year_month", *SOURCES, "ceiling_days",
        F.when(F.size(found) > 1, F.array_max(found) - F.array_min(found)).alias("spread"))


RECONCILE_FEEDS_SQL = f"""
WITH j AS (SELECT court_id, type AS series, year_month, n AS decisions FROM ({COUNT_BY_MONTH_TYPE_SQL})),
d AS (SELECT court_id, series, CAST(date_trunc('month', ds) AS DATE) AS year_month, sum(value) AS daily,
        count(*) FILTER (WHERE value > {CEILING}) AS ceiling_days FROM ({DAY_PANEL_SQL}) GROUP BY ALL),
m AS (SELECT court_id, series, ds AS year_month, value AS monthly FROM ({MONTH_PANEL_SQL})),
types AS (SELECT * FROM j FULL JOIN d USING (court_id, series, year_month) FULL JOIN m USING (court_id, series, year_month)),
courts AS (SELECT court_id, year_month, sum(decisions) AS decisions, sum(daily) AS daily, sum(monthly) AS monthly,
             sum(ceiling_days) AS ceiling_days FROM types GROUP BY ALL),
t AS (SELECT court_id, ds AS year_month, value AS totals FROM ({TOTALS_PANEL_SQL})),
levels AS (
  SELECT 'type' AS level, court_id, series, year_month, decisions, daily, monthly, NULL::DOUBLE AS totals, ceiling_days FROM types
  UNION ALL
  SELECT 'all', court_id, '*', year_month, decisions, daily, monthly, totals, ceiling_days
  FROM courts FULL JOIN t USING (court_id, year_month))
SELECT level, court_id, series, year_month, CAST(decisions AS BIGINT) AS decisions, daily, monthly, totals,
  CAST(coalesce(ceiling_days, 0) AS BIGINT) AS ceiling_days,
  CASE WHEN len(list_filter([decisions, daily, monthly, totals], lambda x: x IS NOT NULL)) > 1
    THEN greatest(decisions, daily, monthly, totals) - least(decisions, daily, monthly, totals) END AS spread
FROM levels"""
