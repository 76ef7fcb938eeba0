"""Declared schemas of the input tables and a reader that enforces them.

Reading with an explicit schema keeps the scan free of inference, fails fast
when a file disagrees, and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

JUDGMENTS = T.StructType([
    T.StructField("judgment_id", T.LongType()),
    T.StructField("court_id", T.LongType()),
    T.StructField("case_type", T.StringType()),
    T.StructField("judged_at", T.TimestampType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("chamber", T.StringType()),
    T.StructField("rapporteur_code", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("n_parties", T.IntegerType()),
    T.StructField("summary", T.StringType()),
    T.StructField("subjects", T.ArrayType(T.StringType())),
    T.StructField("origin", T.StructType([
        T.StructField("district", T.StringType()),
        T.StructField("judge_code", T.StringType()),
    ])),
])

COURTS = T.StructType([
    T.StructField("court_id", T.LongType()),
    T.StructField("court_name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("active", T.BooleanType()),
])

DAY_TYPE_COUNTS = T.StructType([
    T.StructField("court_id", T.LongType()),
    T.StructField("judgment_date", T.DateType()),
    T.StructField("type", T.StringType()),
    T.StructField("count", T.LongType()),
])

MONTH_TYPE_COUNTS = T.StructType([
    T.StructField("court_id", T.LongType()),
    T.StructField("year_month", T.DateType()),
    T.StructField("type", T.StringType()),
    T.StructField("count", T.LongType()),
])

WEEKDAY_TYPE_COUNTS = T.StructType([
    T.StructField("court_id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("weekday", T.IntegerType()),
    T.StructField("count", T.LongType()),
])

COURT_MONTH_TOTALS = T.StructType([
    T.StructField("court_id", T.LongType()),
    T.StructField("year_month", T.DateType()),
    T.StructField("count", T.LongType()),
])

HOLIDAYS = T.StructType([
    T.StructField("holiday_date", T.DateType()),
    T.StructField("name", T.StringType()),
    T.StructField("scope", T.StringType()),
    T.StructField("state", T.StringType()),
])

CASE_TYPES = T.StructType([
    T.StructField("type_code", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("main", T.BooleanType()),
])

SCHEMAS = {
    "judgments": JUDGMENTS,
    "courts": COURTS,
    "day_type_counts": DAY_TYPE_COUNTS,
    "month_type_counts": MONTH_TYPE_COUNTS,
    "weekday_type_counts": WEEKDAY_TYPE_COUNTS,
    "court_month_totals": COURT_MONTH_TOTALS,
    "holidays": HOLIDAYS,
    "case_types": CASE_TYPES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
