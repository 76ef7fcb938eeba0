"""Jobs over the raw judgments: ingest current versions and count decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators import versions as vs
from panelcast.plans.sql import repair_sql
from panelcast.session import materialize, work_dir
from panelcast.sources import read_table


def current_judgments(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return vs.current_judgments(read_table(spark, data_dir, "judgments"), F.struct(*vs.FILE_PLACE))


def write_ingest(clean: DataFrame, quarantine: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the clean and quarantine tables under ``out_dir`` as Parquet."""
    clean_path, quarantine_path = f"{out_dir}/clean", f"{out_dir}/quarantine"
    clean.write.mode("errorifexists").parquet(clean_path)
    quarantine.write.mode("errorifexists").partitionBy("reason").parquet(quarantine_path)
    return clean_path, quarantine_path


def ingest_judgments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw judgments, keep each decision's current version, quarantine the rest.

    Both tables are written under ``out_dir`` (a fresh folder in the shared
    checkpoint storage by default); the clean table is returned as read back
    from storage, so later steps start from the written data.
    """
    clean, quarantine = current_judgments(spark, data_dir)
    clean_path, _ = write_ingest(clean, quarantine, out_dir or work_dir(spark, "ingest_judgments"))
    return spark.read.schema(clean.schema).parquet(clean_path)


_CURRENT_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM judgments
           WHERE judged_at IS NOT NULL AND judged_at <= recorded_at AND case_type IS NOT NULL),
r AS (SELECT *, count(*) OVER (PARTITION BY judgment_id) AS n_versions,
             max(recorded_at) OVER (PARTITION BY judgment_id) AS latest FROM v),
t AS (SELECT *, count(*) OVER (PARTITION BY judgment_id) AS n_top FROM r WHERE recorded_at = latest)
SELECT judgment_id, court_id, {repair_sql('case_type')} AS type, judged_at, CAST(judged_at AS DATE) AS judgment_date,
  recorded_at, chamber, rapporteur_code, lower(regexp_replace(outcome, '^\\s+|\\s+$', '', 'g')) AS outcome,
  n_parties, summary, subjects, origin, CAST(n_versions AS INTEGER) AS n_versions
FROM t WHERE n_top = 1"""

INGEST_JUDGMENTS_SQL = _CURRENT_SQL


def decision_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept decisions as ``(judgment_id, court_id, type, judgment_date)``, without their text."""
    return vs.current_decision_keys(read_table(spark, data_dir, "judgments"))


def count_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current decisions per court, repaired case type and day."""
    clean = decision_keys(spark, data_dir)
    return vs.count_decisions(clean, "court_id", "type", "judgment_date")


COUNT_BY_DAY_TYPE_SQL = f"SELECT court_id, type, judgment_date, count(*) AS n FROM ({_CURRENT_SQL}) GROUP BY ALL"


def count_by_month_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current decisions per court, repaired case type and calendar month."""
    clean = decision_keys(spark, data_dir)
    return vs.count_decisions(clean, "court_id", "type", F.trunc("judgment_date", "month").alias("year_month"))


COUNT_BY_MONTH_TYPE_SQL = f"""
SELECT court_id, type, CAST(date_trunc('month', judgment_date) AS DATE) AS year_month, count(*) AS n
FROM ({_CURRENT_SQL}) GROUP BY ALL"""


def count_by_weekday_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current decisions per court, repaired case type and day of the week (1 = Sunday)."""
    clean = decision_keys(spark, data_dir)
    return vs.count_decisions(clean, "court_id", "type", F.dayofweek("judgment_date").alias("weekday"))


COUNT_BY_WEEKDAY_TYPE_SQL = f"""
SELECT court_id, type, CAST(dayofweek(judgment_date) + 1 AS INTEGER) AS weekday, count(*) AS n
FROM ({_CURRENT_SQL}) GROUP BY ALL"""


def count_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current decisions per court and calendar month, all case types together."""
    clean = decision_keys(spark, data_dir)
    return vs.count_decisions(clean, "court_id", F.trunc("judgment_date", "month").alias("year_month"))


COUNT_BY_MONTH_SQL = f"""
SELECT court_id, CAST(date_trunc('month', judgment_date) AS DATE) AS year_month, count(*) AS n
FROM ({_CURRENT_SQL}) GROUP BY ALL"""


def months_apart(earlier: F.Column, later: F.Column) -> F.Column:
    """Number of month starts from one date to another."""
    return (F.year(later) * 12 + F.month(later) - F.year(earlier) * 12 - F.month(earlier)).cast("int")


def nowcast_months(spark: SparkSession, data_dir: str, known_before: str = "2018-01-01") -> DataFrame:
    """Decisions of each month as known at a given day, how many it will end up with, and how many it did.

    Late records leave recent months incomplete. How much earlier months grew from one
    age to the next tells how much the recent ones still will.
    """
    raw = read_table(spark, data_dir, "judgments")
    known = raw.where(F.col("recorded_at") < F.lit(known_before).cast("timestamp"))
    received = known.where(vs.rejection_reason().isNull()).groupBy("judgment_id").agg(F.min("recorded_at").alias("received"))
    month, last = F.trunc("judgment_date", "month").alias("year_month"), F.date_sub(F.lit(known_before).cast("date"), 1)
    counts = materialize(vs.current_decision_keys(known).join(received, "judgment_id").groupBy(
        "court_id", month, months_apart(F.col("judgment_date"), last).alias("age"),
        F.greatest(months_apart(F.col("judgment_date"), F.col("received")), F.lit(0)).alias("delay")).agg(F.count("*").alias("n")))
    growth = growth_from_age(counts)
    reported = counts.groupBy("court_id", "year_month", "age").agg(F.sum("n").alias("reported"))
    final = vs.current_decision_keys(raw).groupBy("court_id", month).agg(F.count("*").alias("final"))
    return reported.join(growth, ["court_id", "age"], "left").join(final, ["court_id", "year_month"], "left").select(
        "court_id", "year_month", "age", "reported", (F.col("reported") * F.coalesce("growth", F.lit(1.0))).alias("estimate"),
        F.coalesce("final", F.lit(0)).alias("final"))


def growth_from_age(counts: DataFrame) -> DataFrame:
    """By which factor a court's months of each age still grow: (court_id, age, growth).

    ``counts`` has decisions n by month, its age and the delay of their first record. A
    month counts for the step from age a to a + 1 if it has got past that age. Each row
    enters the sums where its delay begins to count and leaves them at the month's age.
    """
    change = lambda at, before, after: F.struct(at.alias("age"), before.alias("before"), after.alias("after"))
    none, n = F.lit(0).cast("long"), F.col("n")
    steps = counts.where("age > 0 and delay <= age").select("court_id", F.inline(F.array(
        change(F.col("delay"), n, none), change(F.greatest(F.col("delay") - 1, F.lit(0)), none, n),
        change(F.col("age"), -n, -n)))).groupBy("court_id", "age").agg(
        F.sum("before").alias("before"), F.sum("after").alias("after"))
    ages = counts.groupBy("court_id").agg(F.max("age").alias("oldest")).select(
        "court_id", F.explode(F.sequence(F.lit(0), "oldest")).alias("age"))
    up, on = Window.partitionBy("court_id").orderBy("age"), Window.partitionBy("court_id").orderBy(F.desc("age"))
    sums = ages.join(steps, ["court_id", "age"], "left").select("court_id", "age", *(
        F.coalesce(F.sum(c).over(up), F.lit(0)).alias(c) for c in ("before", "after")))
    step = F.when(F.col("before") > 0, F.ln(F.col("after") / F.col("before"))).otherwise(0.0)
    return sums.select("court_id", "age", F.exp(F.sum(step).over(on)).alias("growth"))


NOWCAST_MONTHS_SQL = f"""
WITH known AS (SELECT * FROM judgments WHERE recorded_at < TIMESTAMP '2018-01-01'),
kept AS ({_CURRENT_SQL.replace('FROM judgments', 'FROM known')}),
first AS (SELECT judgment_id, min(recorded_at) AS received FROM known
          WHERE judged_at <= recorded_at AND case_type IS NOT NULL GROUP BY ALL),
c AS (SELECT court_id, CAST(date_trunc('month', judged_at) AS DATE) AS m, date_diff('month', judged_at, DATE '2017-12-01') AS age,
        greatest(date_diff('month', judged_at, received), 0) AS delay FROM kept JOIN first USING (judgment_id)),
courts AS (SELECT court_id, max(age) AS oldest FROM c GROUP BY ALL),
g AS (SELECT court_id, a, count(*) FILTER (WHERE delay <= a) AS before, count(*) FILTER (WHERE delay <= a + 1) AS after
      FROM (SELECT court_id, unnest(range(0, oldest + 1)) AS a FROM courts) JOIN c USING (court_id) WHERE age >= a + 1 GROUP BY ALL),
r AS (SELECT court_id, m, age, count(*) AS reported FROM c GROUP BY ALL),
f AS (SELECT court_id, year_month AS m, n AS final FROM ({COUNT_BY_MONTH_SQL}))
SELECT r.court_id, r.m AS year_month, CAST(r.age AS INTEGER) AS age, reported,
  reported * coalesce((SELECT product(CASE WHEN before > 0 THEN after / before ELSE 1 END) FROM g
                       WHERE g.court_id = r.court_id AND a >= r.age), 1) AS estimate, coalesce(final, 0) AS final
FROM r LEFT JOIN f USING (court_id, m)"""
