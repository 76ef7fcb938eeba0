"""Current version of each record in a feed of resends and corrections.

A record is valid when its decision date is known, not after its receipt and
its type is known. Among the distinct valid rows of one key, the row with the
greatest receipt time is the current version; when distinct rows share that
time the key is in conflict and none of its rows is kept.

The work is done with aggregations and equi-joins, never with a window over
the key, so one key (or one group of exact copies) holding a large share of
the feed does not end up in a single task:

* exact copies collapse in the map-side half of a hash aggregation, before
  any row is shuffled;
* the per-key summary (latest receipt, rows at it, rows in all) is two
  partial aggregations over narrow columns;
* the current row is found by joining on ``(key, receipt time)``, which
  spreads the versions of a hot key over many partitions, and adaptive
  execution splits whatever skew remains.

The full-row ingest decides on narrow columns, too. Nearly every decision has one
record, so only the places of rows whose decision has several are written down.
The long text columns are then read once and filtered by that short list, which
Spark broadcasts if it is small enough and otherwise joins by shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.labels import repair_label
from panelcast.session import materialize, work_dir

#: A row's file and its number there, which don't change from one read to the next.
FILE_PLACE = ("_metadata.file_path", "_metadata.row_index")

REASONS = ("null_judged_at", "judged_after_recorded", "null_type", "conflict")


def rejection_reason() -> F.Column:
    """Why a raw judgment row is invalid, or NULL when it is valid (first reason wins)."""
    return (F.when(F.col("judged_at").isNull(), F.lit("null_judged_at"))
            .when(F.col("judged_at") > F.col("recorded_at"), F.lit("judged_after_recorded"))
            .when(F.col("case_type").isNull(), F.lit("null_type")))


def clean_outcome(col: str = "outcome") -> F.Column:
    """Outcome without surrounding white space, lower-cased; NULL stays NULL."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def version_summary(rows: DataFrame, key: str = "judgment_id", order: str = "recorded_at") -> DataFrame:
    """Per key of distinct valid ``rows``: ``latest`` receipt time, ``n_latest`` rows at it, ``n_versions`` rows."""
    per_time = rows.groupBy(key, order).agg(F.count(F.lit(1)).alias("_n_at"))
    return per_time.groupBy(key).agg(
        F.max(order).alias("latest"),
        F.max_by("_n_at", order).alias("n_latest"),
        F.sum("_n_at").cast("int").alias("n_versions"))


def split_versions(rows: DataFrame, key: str = "judgment_id",
                   order: str = "recorded_at") -> tuple[DataFrame, DataFrame]:
    """Split distinct valid ``rows`` into ``(current, conflicted)``.

    ``current`` is the single row at the latest receipt time of each key,
    with ``n_versions`` added; ``conflicted`` holds every row of each key
    whose latest receipt time is shared by several distinct rows.
    """
    summary = version_summary(rows, key, order)
    unique_latest = (summary.where(F.col("n_latest") == 1)
                     .select(key, F.col("latest").alias(order), "n_versions"))
    current = rows.join(unique_latest, [key, order])
    conflicted = rows.join(summary.where(F.col("n_latest") > 1).select(key), key, "left_semi")
    return current, conflicted


def repeated_decisions(valid: DataFrame) -> DataFrame:
    """What becomes of the valid rows whose decision has more than one row.

    Columns: _place, n_versions (0 for rows that are left out: copies, older versions
    and conflicts) and conflict, true for one row of each distinct record in conflict.
    """
    rows = valid.select("judgment_id", "recorded_at", "_place", row_fingerprint(valid.drop("_place")).alias("_fp"))
    several = rows.groupBy("judgment_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("judgment_id")
    rows = materialize(rows.join(several, "judgment_id", "left_semi"))
    # Rows with one fingerprint are identical, so the first of them stands for the group.
    distinct_rows = rows.groupBy("judgment_id", "recorded_at", "_fp").agg(F.min("_place").alias("_place"))
    current, conflicted = split_versions(distinct_rows)
    chosen = current.select("_place", "n_versions", F.lit(False).alias("conflict")).unionByName(
        conflicted.select("_place", F.lit(0).alias("n_versions"), F.lit(True).alias("conflict")))
    return rows.select("_place").join(chosen, "_place", "left").select(
        "_place", F.coalesce("n_versions", F.lit(0)).alias("n_versions"), F.coalesce("conflict", F.lit(False)).alias("conflict"))


def current_judgments(raw: DataFrame, place: F.Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Split raw judgments into the clean current versions and the quarantined rows.

    Returns ``(clean, quarantine)``. ``quarantine`` holds the raw columns plus
    ``reason``: invalid rows with the first failing rule, and every distinct
    valid row of a key in conflict with reason ``conflict``.

    ``place`` names each row in the same way whenever the table is read, such as
    ``FILE_PLACE`` for Parquet files. Without it the table is numbered and written once.
    """
    spark, raw_cols = raw.sparkSession, raw.columns
    placed = (materialize(raw.withColumn("_place", F.monotonically_increasing_id())) if place is None
              else raw.withColumn("_place", place))
    invalid = placed.drop("_place").withColumn("reason", rejection_reason()).where("reason is not null")
    valid = placed.where(rejection_reason().isNull() & F.col("judgment_id").isNotNull())
    repeated, path = repeated_decisions(valid), work_dir(spark, "repeated_decisions")
    # Written as files, whose sizes tell Spark whether to broadcast; the few conflicts have files of their own.
    repeated.write.partitionBy("conflict").parquet(path)
    repeated = spark.read.schema(repeated.schema).parquet(path)
    conflicts = (valid.join(repeated.where("conflict"), "_place", "left_semi")
                 .select(*raw_cols).withColumn("reason", F.lit("conflict")))
    current = valid.join(repeated.drop("conflict"), "_place", "left").withColumn(
        "n_versions", F.coalesce("n_versions", F.lit(1))).where("n_versions > 0")
    clean = current.select(
        "judgment_id", "court_id", repair_label("case_type").alias("type"), "judged_at",
        F.to_date("judged_at").alias("judgment_date"), "recorded_at", "chamber", "rapporteur_code",
        clean_outcome().alias("outcome"), "n_parties", "summary", "subjects", "origin", "n_versions")
    return clean, invalid.unionByName(conflicts)


def _null_shape(col: F.Column, data_type: T.DataType) -> list[F.Column]:
    """Columns that record where NULLs sit inside a value: the value itself,
    each field of a struct, and each element of an array (with its length)."""
    shape = [col.isNull()]
    if isinstance(data_type, T.StructType):
        for field in data_type.fields:
            shape += _null_shape(col[field.name], field.dataType)
    elif isinstance(data_type, T.ArrayType):
        shape.append(F.transform(col, lambda e: e.isNull()))
    return shape


def row_fingerprint(df: DataFrame) -> F.Column:
    """A 96-bit hash of a row's full content, standing in for the row.

    It joins a 64-bit xxHash and a 32-bit Murmur3 hash, both computed by Spark
    on the binary values, over every column plus the positions of its NULLs
    (the hashes skip NULLs, so without the positions a NULL could move between
    fields unseen). Two distinct versions of one record share a fingerprint
    only by a hash collision, about 2^-96 per pair, so versions can be
    de-duplicated and compared without moving their long text columns through
    a shuffle.
    """
    fields = []
    for f in df.schema.fields:
        fields.append(F.col(f.name))
        fields += _null_shape(F.col(f.name), f.dataType)
    return F.concat(F.hex(F.xxhash64(*fields)), F.lit("-"), F.hex(F.hash(*fields)))


def current_decision_keys(raw: DataFrame) -> DataFrame:
    """One row per kept decision with only ``court_id``, repaired ``type`` and ``judgment_date``.

    Same rules as :func:`current_judgments`, but every shuffle carries a
    fingerprint of each row instead of the row itself.
    """
    narrow = (raw.where(rejection_reason().isNull())
              .select("judgment_id", "court_id", "case_type", "judged_at", "recorded_at",
                      row_fingerprint(raw).alias("fingerprint"))
              .dropDuplicates())
    current, _ = split_versions(narrow)
    return current.select("judgment_id", "court_id", repair_label("case_type").alias("type"),
                          F.to_date("judged_at").alias("judgment_date"))


def count_decisions(clean: DataFrame, *keys: F.Column | str) -> DataFrame:
    """Number of distinct decisions per key. ``clean`` has one row per decision."""
    return clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
