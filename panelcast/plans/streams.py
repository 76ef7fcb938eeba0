"""Streaming jobs over the judgments file of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import work_dir
from panelcast.streaming import upserts as up


def stream_judgment_upserts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the judgments into a target table of current decisions and return that table."""
    root = root or work_dir(spark, "judgment_stream")
    up.run_upserts(spark, f"{data_dir}/judgments.parquet*", root)
    return up.read_target(spark, root)


def stream_day_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the judgments and return the daily counts of current decisions per court and type."""
    root = root or work_dir(spark, "judgment_stream")
    up.run_upserts(spark, f"{data_dir}/judgments.parquet*", root)
    return up.read_day_counts(spark, root)
