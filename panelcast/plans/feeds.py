"""Jobs over the count feeds: panel loading, label repair, profiles and calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import gaps as gp
from panelcast.operators import panel as pn
from panelcast.operators import profile as pf
from panelcast.operators import reshape as rs
from panelcast.plans.sql import (DAY_PANEL_SQL, MONTH_PANEL_SQL, TOP_PANEL_SQL, TOP_SERIES_SQL,
                                 TOTALS_PANEL_SQL, repair_sql)
from panelcast.session import materialize
from panelcast.sources import read_table

TOP_K = 5
TRAIN_CUTOFF = "2015-12-31"


# ---------------------------------------------------------------- loaders

def day_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return pn.load_count_panel(read_table(spark, data_dir, "day_type_counts"), "judgment_date")


def month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return pn.load_count_panel(read_table(spark, data_dir, "month_type_counts"), "year_month")


def totals_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return pn.load_totals_panel(read_table(spark, data_dir, "court_month_totals"))


def top_series_of_days(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Each court's top ``k`` series by total over the daily feed (ties kept)."""
    return pf.top_series(pf.series_totals(day_panel(spark, data_dir)), k)


def load_day_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily feed as a panel: one value per court, repaired series and day."""
    return day_panel(spark, data_dir)


LOAD_DAY_PANEL_SQL = DAY_PANEL_SQL


def load_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly feed as a panel: one value per court, repaired series and month."""
    return month_panel(spark, data_dir)


LOAD_MONTH_PANEL_SQL = MONTH_PANEL_SQL


def load_weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday totals feed with repaired labels."""
    return pn.load_weekday_panel(read_table(spark, data_dir, "weekday_type_counts"))


LOAD_WEEKDAY_COUNTS_SQL = f"""
SELECT court_id, {repair_sql('type')} AS series, weekday, CAST(sum(count) AS BIGINT) AS value
FROM (SELECT DISTINCT court_id, type, weekday, count FROM weekday_type_counts WHERE count IS NOT NULL)
GROUP BY ALL"""


def top_weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday totals feed restricted to each court's top series of the daily feed, with their totals."""
    weekday = pn.load_weekday_panel(read_table(spark, data_dir, "weekday_type_counts"))
    top = top_series_of_days(spark, data_dir).select("court_id", "series", F.col("total").alias("sum_count"))
    return weekday.join(top, ["court_id", "series"], "inner").select(
        "court_id", "series", "weekday", "value", "sum_count")


TOP_WEEKDAY_COUNTS_SQL = f"""
SELECT w.court_id, w.series, w.weekday, w.value, t.total AS sum_count
FROM ({LOAD_WEEKDAY_COUNTS_SQL}) w JOIN ({TOP_SERIES_SQL}) t USING (court_id, series)"""


def load_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly all-type totals per court as the single series 'total'."""
    return totals_panel(spark, data_dir)


LOAD_MONTH_TOTALS_SQL = TOTALS_PANEL_SQL


def repair_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw case-type label of the judgments with its repair."""
    return pn.label_repairs(read_table(spark, data_dir, "judgments").select("case_type"), "case_type")


REPAIR_LABELS_SQL = f"""
SELECT raw, label, label <> raw AS repaired, n_rows FROM (
  SELECT case_type AS raw, {repair_sql('case_type')} AS label, count(*) AS n_rows
  FROM judgments WHERE case_type IS NOT NULL GROUP BY case_type)"""


# ---------------------------------------------------------------- profiles

def series_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total of each series per court over the daily panel."""
    return pf.series_totals(day_panel(spark, data_dir))


SERIES_TOTALS_SQL = f"SELECT court_id, series, sum(value) AS total FROM ({DAY_PANEL_SQL}) GROUP BY ALL"


def top_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest series of each court, ties at the boundary kept."""
    return top_series_of_days(spark, data_dir)


def top_series_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily panel rows of each court's top series with the series total.

    The panel is computed once and kept, as both the totals and the result read it.
    """
    panel = materialize(day_panel(spark, data_dir))
    return pf.top_series_panel(panel, pf.top_series(pf.series_totals(panel), TOP_K))


TOP_SERIES_PANEL_SQL = TOP_PANEL_SQL


def pareto_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per court, series by total with running total, percent and running percent."""
    return pf.pareto_table(pf.series_totals(day_panel(spark, data_dir)), TOP_K)


PARETO_TABLE_SQL = f"""
WITH t AS (SELECT court_id, series, sum(value) AS total FROM ({DAY_PANEL_SQL}) GROUP BY ALL)
SELECT court_id, series,
  CAST(row_number() OVER (PARTITION BY court_id ORDER BY total DESC, series) AS INTEGER) AS position,
  total,
  sum(total) OVER (PARTITION BY court_id ORDER BY total DESC, series ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_total,
  100.0 * total / sum(total) OVER (PARTITION BY court_id) AS pct,
  100.0 * sum(total) OVER (PARTITION BY court_id ORDER BY total DESC, series ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    / sum(total) OVER (PARTITION BY court_id) AS cum_pct,
  rank() OVER (PARTITION BY court_id ORDER BY total DESC) <= 5 AS in_top
FROM t"""


def month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total of each top series per court and month of the year."""
    return pf.month_profile(top_series_panel(spark, data_dir))


MONTH_PROFILE_SQL = f"""
SELECT court_id, series, CAST(month(ds) AS INTEGER) AS month, sum(value) AS total
FROM ({TOP_PANEL_SQL}) GROUP BY ALL"""


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total of each top series per court and day of the week (1 = Sunday)."""
    return pf.weekday_profile(top_series_panel(spark, data_dir))


WEEKDAY_PROFILE_SQL = f"""
SELECT court_id, series, CAST(dayofweek(ds) + 1 AS INTEGER) AS dow, sum(value) AS total
FROM ({TOP_PANEL_SQL}) GROUP BY ALL"""


def combine_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per court, the sum of all series on each date, for days and for months."""
    return rs.stack_grains({
        "day": pf.combine_series(day_panel(spark, data_dir)),
        "month": pf.combine_series(month_panel(spark, data_dir)),
    }).select("grain", "court_id", "ds", "value")


COMBINE_SERIES_SQL = f"""
SELECT 'day' AS grain, court_id, ds, sum(value) AS value FROM ({DAY_PANEL_SQL}) GROUP BY ALL
UNION ALL
SELECT 'month' AS grain, court_id, ds, sum(value) AS value FROM ({MONTH_PANEL_SQL}) GROUP BY ALL"""


def peak_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest daily value per court and series, and per court over all series."""
    return pf.peak_values(day_panel(spark, data_dir))


PEAK_VALUES_SQL = f"""
SELECT court_id, series, max(value) AS peak FROM ({DAY_PANEL_SQL}) GROUP BY ALL
UNION ALL
SELECT court_id, NULL AS series, max(value) AS peak FROM ({DAY_PANEL_SQL}) GROUP BY ALL"""


def ceiling_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows at the feed's ceiling (value above 999) with their weekday."""
    return pf.ceiling_days(day_panel(spark, data_dir))


CEILING_DAYS_SQL = f"""
SELECT court_id, series, ds, value, CAST(dayofweek(ds) + 1 AS INTEGER) AS dow
FROM ({DAY_PANEL_SQL}) WHERE value > 999"""


def ceiling_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ceiling days per court by series, by weekday and by both."""
    return pf.ceiling_hits(pf.ceiling_days(day_panel(spark, data_dir)))


CEILING_HITS_SQL = f"""
WITH c AS ({CEILING_DAYS_SQL})
SELECT court_id, series, NULL::INTEGER AS dow, count(*) AS n FROM c GROUP BY court_id, series
UNION ALL SELECT court_id, NULL AS series, dow, count(*) AS n FROM c GROUP BY court_id, dow
UNION ALL SELECT court_id, series, dow, count(*) AS n FROM c GROUP BY court_id, series, dow"""


def tally_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of daily rows per court and series."""
    return pf.tally_rows(day_panel(spark, data_dir))


TALLY_ROWS_SQL = f"SELECT court_id, series, count(*) AS n_rows FROM ({DAY_PANEL_SQL}) GROUP BY ALL"


def resample_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, high, low and close of each daily series per month, quarter and year."""
    return pf.resample_ohlc(day_panel(spark, data_dir))


RESAMPLE_OHLC_SQL = f"""
SELECT g.grain, p.court_id, p.series, CAST(date_trunc(g.grain, p.ds) AS DATE) AS period,
  arg_min(p.value, p.ds) AS open, max(p.value) AS high, min(p.value) AS low, arg_max(p.value, p.ds) AS close
FROM ({DAY_PANEL_SQL}) p CROSS JOIN (VALUES ('month'), ('quarter'), ('year')) g(grain)
GROUP BY ALL"""


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly sum and mean of the top series' daily rows per court, with z-scores."""
    return pf.yearly_summary(top_series_panel(spark, data_dir))


YEARLY_SUMMARY_SQL = f"""
WITH y AS (SELECT court_id, year(ds) AS yr, max(ds) AS index, sum(value) AS value_sum, avg(value) AS value_mean
           FROM ({TOP_PANEL_SQL}) GROUP BY court_id, year(ds))
SELECT court_id, index, value_sum, value_mean,
  CASE WHEN stddev_samp(value_sum) OVER w > 0 THEN (value_sum - avg(value_sum) OVER w) / stddev_samp(value_sum) OVER w END AS norm_sum,
  CASE WHEN stddev_samp(value_mean) OVER w > 0 THEN (value_mean - avg(value_mean) OVER w) / stddev_samp(value_mean) OVER w END AS norm_mean
FROM y WINDOW w AS (PARTITION BY court_id)"""


def profile_top_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals, rank, shares, peak and ceiling days of each court's largest case types."""
    return pf.profile_top_types(day_panel(spark, data_dir), TOP_K)


PROFILE_TOP_TYPES_SQL = f"""
WITH s AS (SELECT court_id, series, sum(value) AS total, max(value) AS peak, count(*) FILTER (WHERE value > 999) AS ceiling_days
           FROM ({DAY_PANEL_SQL}) GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY court_id ORDER BY total DESC) AS INTEGER) AS rank,
             total / sum(total) OVER (PARTITION BY court_id) AS share FROM s)
SELECT * FROM (SELECT court_id, series, total, rank, share,
  sum(share) OVER (PARTITION BY court_id ORDER BY total DESC, series ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_share,
  peak, ceiling_days FROM r) WHERE rank <= 5"""


# ---------------------------------------------------------------- layout and calendars

def head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last six months of each monthly series."""
    return rs.head_tail(month_panel(spark, data_dir), 6)


HEAD_TAIL_SQL = f"""
WITH p AS (SELECT *, row_number() OVER (PARTITION BY court_id, series ORDER BY ds) AS h,
                     row_number() OVER (PARTITION BY court_id, series ORDER BY ds DESC) AS tl FROM ({MONTH_PANEL_SQL}))
SELECT court_id, series, 'head' AS "end", CAST(h AS INTEGER) AS pos, ds, value FROM p WHERE h <= 6
UNION ALL
SELECT court_id, series, 'tail' AS "end", CAST(tl AS INTEGER) AS pos, ds, value FROM p WHERE tl <= 6"""


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rows labelled train up to 2015-12-31 and test after."""
    return rs.split_at_date(month_panel(spark, data_dir), TRAIN_CUTOFF)


SPLIT_TRAIN_TEST_SQL = f"""
SELECT *, CASE WHEN ds <= DATE '{TRAIN_CUTOFF}' THEN 'train' ELSE 'test' END AS split FROM ({MONTH_PANEL_SQL})"""


def split_first_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 80% of each monthly series labelled train, the rest test."""
    return rs.split_by_fraction(month_panel(spark, data_dir), 0.8)


SPLIT_FIRST_FRACTION_SQL = f"""
SELECT court_id, series, ds, CAST(pos AS INTEGER) AS pos, value,
  CASE WHEN pos <= ceil(0.8 * n) THEN 'train' ELSE 'test' END AS split
FROM (SELECT *, row_number() OVER (PARTITION BY court_id, series ORDER BY ds) AS pos,
             count(*) OVER (PARTITION BY court_id, series) AS n FROM ({MONTH_PANEL_SQL}))"""


def regularize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and daily series on full calendars over their own spans, gaps as NULL."""
    return rs.stack_grains({
        "month": rs.regularize(materialize(month_panel(spark, data_dir)), "month"),
        "day": rs.regularize(materialize(day_panel(spark, data_dir)), "day"),
    })


REGULARIZE_SQL = f"""
WITH m AS ({MONTH_PANEL_SQL}), d AS ({DAY_PANEL_SQL}),
ms AS (SELECT court_id, series, min(ds) AS f, max(ds) AS l FROM m GROUP BY ALL),
ds_ AS (SELECT court_id, series, min(ds) AS f, max(ds) AS l FROM d GROUP BY ALL),
mc AS (SELECT court_id, series, f, CAST(unnest(generate_series(f, l, INTERVAL 1 MONTH)) AS DATE) AS ds FROM ms),
dc AS (SELECT court_id, series, f, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS ds FROM ds_)
SELECT 'month' AS grain, c.court_id, c.series, c.ds, CAST(date_diff('month', c.f, c.ds) + 1 AS INTEGER) AS t, m.value
FROM mc c LEFT JOIN m USING (court_id, series, ds)
UNION ALL
SELECT 'day' AS grain, c.court_id, c.series, c.ds, CAST(date_diff('day', c.f, c.ds) + 1 AS INTEGER) AS t, d.value
FROM dc c LEFT JOIN d USING (court_id, series, ds)"""


def index_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals re-dated by position from 2000-01 at frequency 12."""
    return rs.index_by_position(totals_panel(spark, data_dir), "2000-01-01", 1)


INDEX_BY_POSITION_SQL = f"""
SELECT court_id, CAST(t AS INTEGER) AS t, CAST(DATE '2000-01-01' + to_months(CAST(t - 1 AS INTEGER)) AS DATE) AS ds_index, ds, value
FROM (SELECT *, row_number() OVER (PARTITION BY court_id ORDER BY ds) AS t FROM ({TOTALS_PANEL_SQL}))"""


def top_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month panel restricted to each court's top series of the daily feed."""
    top = top_series_of_days(spark, data_dir).select("court_id", "series")
    return month_panel(spark, data_dir).join(top, ["court_id", "series"], "left_semi")


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each court's top monthly series on the union of their months, NULL where absent."""
    return rs.align_series(materialize(top_month_panel(spark, data_dir)))


ALIGN_SERIES_SQL = f"""
WITH p AS (SELECT m.* FROM ({MONTH_PANEL_SQL}) m SEMI JOIN ({TOP_SERIES_SQL}) t USING (court_id, series)),
g AS (SELECT d.court_id, d.ds, s.series FROM (SELECT DISTINCT court_id, ds FROM p) d JOIN (SELECT DISTINCT court_id, series FROM p) s USING (court_id))
SELECT g.court_id, g.ds, g.series, p.value FROM g LEFT JOIN p USING (court_id, ds, series)"""


def align_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each court's monthly series on the union of months; absent rows 0, NULL counts kept NULL."""
    raw = read_table(spark, data_dir, "month_type_counts").dropDuplicates()
    rows = raw.select("court_id", pn.repair_label("type").alias("series"),
                      F.col("year_month").alias("ds"), "count")
    return rs.align_zero_fill(rows)


ALIGN_ZERO_FILL_SQL = f"""
WITH r AS (SELECT court_id, {repair_sql('type')} AS series, year_month AS ds, count
           FROM (SELECT DISTINCT * FROM month_type_counts)),
o AS (SELECT court_id, series, ds, CAST(sum(count) AS DOUBLE) AS value FROM r GROUP BY ALL),
g AS (SELECT d.court_id, d.ds, s.series FROM (SELECT DISTINCT court_id, ds FROM o) d JOIN (SELECT DISTINCT court_id, series FROM o) s USING (court_id))
SELECT g.court_id, g.ds, g.series, CASE WHEN o.court_id IS NULL THEN 0.0 ELSE o.value END AS value
FROM g LEFT JOIN o USING (court_id, ds, series)"""


def enrich_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily panel with weekday, date parts, weekend-or-national-holiday and business-day flags."""
    out = rs.enrich_days(day_panel(spark, data_dir), read_table(spark, data_dir, "holidays"))
    return out.select("court_id", "series", "ds", "value", "dow", "businessday", "day", "month", "year",
                      "holiday", "business_day")


ENRICH_DAYS_SQL = f"""
SELECT court_id, series, ds, value, CAST(dayofweek(ds) + 1 AS INTEGER) AS dow,
  dayofweek(ds) NOT IN (0, 6) AS businessday, CAST(day(ds) AS INTEGER) AS day, CAST(month(ds) AS INTEGER) AS month,
  CAST(year(ds) AS INTEGER) AS year,
  (dayofweek(ds) IN (0, 6) OR ds IN (SELECT holiday_date FROM holidays WHERE scope = 'nacional')) AS holiday,
  NOT (dayofweek(ds) IN (0, 6) OR ds IN (SELECT holiday_date FROM holidays WHERE scope = 'nacional')) AS business_day
FROM ({DAY_PANEL_SQL})"""


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of five or more business days without a row of a daily series, with signs of an outage."""
    return gp.silent_stretches(materialize(day_panel(spark, data_dir)), read_table(spark, data_dir, "holidays"))


FEED_OUTAGES_SQL = f"""
WITH p AS ({DAY_PANEL_SQL}),
open_days AS (SELECT CAST(d AS DATE) AS d FROM (SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY)) AS d FROM p)
              WHERE dayofweek(d) BETWEEN 1 AND 5 AND d NOT IN (SELECT holiday_date FROM holidays WHERE scope = 'nacional')),
g AS (SELECT court_id, series, ds AS last_seen, lead(ds) OVER (PARTITION BY court_id, series ORDER BY ds) AS next_seen FROM p),
n AS (SELECT g.*, CAST(count(*) AS INTEGER) AS business_days FROM g JOIN open_days ON d > last_seen AND d < next_seen GROUP BY ALL),
s AS (SELECT court_id, series, count(*) FILTER (WHERE seen) / count(*) AS share FROM (
        SELECT r.court_id, r.series, d, EXISTS (SELECT 1 FROM p WHERE p.court_id = r.court_id AND p.series = r.series AND p.ds = d) AS seen
        FROM (SELECT court_id, series, min(ds) AS a, max(ds) AS b FROM p GROUP BY ALL) r JOIN open_days ON d BETWEEN a AND b)
      GROUP BY ALL)
SELECT court_id, series, last_seen, next_seen, business_days,
  (SELECT count(*) FROM p WHERE p.court_id = n.court_id AND p.ds > last_seen AND p.ds < next_seen) AS others,
  share, pow(1 - share, business_days) AS chance
FROM n JOIN s USING (court_id, series) WHERE business_days >= 5"""


def future_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each court's past months of the totals series plus three yearly future dates."""
    return rs.future_calendar(totals_panel(spark, data_dir), 3, 12)


FUTURE_CALENDAR_SQL = f"""
WITH p AS ({TOTALS_PANEL_SQL})
SELECT DISTINCT court_id, ds, false AS future FROM p
UNION ALL
SELECT court_id, CAST(l + to_months(CAST(12 * i AS INTEGER)) AS DATE) AS ds, true AS future
FROM (SELECT court_id, max(ds) AS l FROM p GROUP BY court_id) CROSS JOIN range(1, 4) r(i)"""


def counts_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly feed rolled up from courts to their regions."""
    return rs.roll_up_regions(month_panel(spark, data_dir), read_table(spark, data_dir, "courts"))


COUNTS_BY_REGION_MONTH_SQL = f"""
SELECT c.region, p.series, p.ds, sum(p.value) AS value
FROM ({MONTH_PANEL_SQL}) p JOIN courts c USING (court_id) GROUP BY ALL"""
