"""Keep a table of current decisions, and their daily counts, from a stream of judgments.

Three streaming queries run one after the other, each with its own saved progress:

1. invalid records go whole to ``quarantine``;
2. valid records go to ``log``, with the columns that the target needs and a 96-bit
   fingerprint that stands for the rest;
3. the log is read as a stream into keyed state. Records are de-duplicated by decision
   and fingerprint, which spreads the versions of one decision over all partitions, and
   each decision then keeps a few values: its newest version, the number of versions, and
   whether several share the newest receipt time. Decisions that a batch changed are
   written to ``changes/batch=<id>``.

So a batch costs as much as its own rows: no earlier row is read or written again.
Batches that run again after a failure replace their own files. Readers take the latest
change of each decision. State lives in Spark's state store; for more decisions than fit
in the executors' memory, set the store's provider to RocksDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from panelcast.operators import versions as vs
from panelcast.sources.tables import JUDGMENTS

QUARANTINE = T.StructType([*JUDGMENTS.fields, T.StructField("reason", T.StringType())])
LOG = ("judgment_id long, court_id long, case_type string, judged_at timestamp, recorded_at timestamp, outcome string, "
       "fingerprint string")
CHANGES = ("judgment_id long, court_id long, type string, judgment_date date, recorded_at timestamp, outcome string, "
           "n_versions int, conflict boolean")


def newest_versions(records: DataFrame) -> DataFrame:
    """State of every decision from its distinct valid records, in aggregates that a stream can keep.

    The records at the newest receipt time are one if the largest and the smallest hash
    among them agree. The smallest is found as the largest complement.
    """
    number = F.xxhash64("fingerprint")
    version = F.struct("recorded_at", number.alias("number"), "court_id", "case_type", "judged_at", "outcome")
    states = records.groupBy("judgment_id").agg(
        F.max(version).alias("newest"), F.max(F.struct("recorded_at", F.bitwise_not(number).alias("number"))).alias("lowest"),
        F.count(F.lit(1)).cast("int").alias("n_versions"))
    return states.select(
        "judgment_id", "newest.court_id", vs.repair_label("newest.case_type").alias("type"),
        F.to_date("newest.judged_at").alias("judgment_date"), "newest.recorded_at",
        vs.clean_outcome("newest.outcome").alias("outcome"), "n_versions",
        (F.col("newest.number") != F.bitwise_not(F.col("lowest.number"))).alias("conflict"))


def finish(writer: DataStreamWriter, root: str, name: str) -> None:
    """Run one query over all rows available now, from its saved progress."""
    writer.queryName(name).option("checkpointLocation", f"{root}/_progress/{name}").trigger(availableNow=True).start().awaitTermination()


def run_upserts(spark: SparkSession, source: str, root: str, *, max_files_per_trigger: int | None = None) -> None:
    """Run the stream over the files available under ``source`` until they are all applied.

    ``root`` holds the saved progress and every table; running again with the same
    ``root`` resumes from there. A source without rows leaves empty tables.
    """
    root = root.rstrip("/")
    for name, schema in (("quarantine", QUARANTINE), ("log", LOG), ("changes/batch=-1", CHANGES)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{root}/{name}")

    reader = spark.readStream.schema(JUDGMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source).withColumn("reason", vs.rejection_reason())
    finish(rows.where("reason is not null").writeStream.format("parquet").option("path", f"{root}/quarantine"), root, "quarantine")
    valid = rows.where("reason is null").drop("reason")
    log = valid.select("judgment_id", "court_id", "case_type", "judged_at", "recorded_at", "outcome",
                       vs.row_fingerprint(valid).alias("fingerprint"))
    finish(log.writeStream.format("parquet").option("path", f"{root}/log"), root, "log")

    def write_changes(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{root}/changes/batch={batch}")

    records = spark.readStream.schema(LOG).parquet(f"{root}/log").dropDuplicates(["judgment_id", "fingerprint"])
    finish(newest_versions(records).writeStream.outputMode("update").foreachBatch(write_changes), root, "changes")


def read_states(spark: SparkSession, root: str) -> DataFrame:
    """The latest change of every decision, those in conflict included."""
    changes = spark.read.schema(f"{CHANGES}, batch long").parquet(f"{root.rstrip('/')}/changes")
    columns = [c for c in changes.columns if c not in ("judgment_id", "batch")]
    return changes.groupBy("judgment_id").agg(F.max_by(F.struct(*columns), "batch").alias("state")).select("judgment_id", "state.*")


def read_target(spark: SparkSession, root: str) -> DataFrame:
    """The current decisions kept by the stream."""
    return read_states(spark, root).where("not conflict").drop("conflict")


def read_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of current decisions per court and type."""
    return vs.count_decisions(read_target(spark, root), "court_id", "type", "judgment_date")


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records: whole invalid rows, and the logged form (with fingerprint) of rows of
    decisions in conflict."""
    root = root.rstrip("/")
    invalid = spark.read.schema(QUARANTINE).parquet(f"{root}/quarantine")
    conflicts = spark.read.schema(LOG).parquet(f"{root}/log").dropDuplicates(["judgment_id", "fingerprint"]).join(
        read_states(spark, root).where("conflict").select("judgment_id"), "judgment_id", "left_semi")
    return invalid.unionByName(conflicts.withColumn("reason", F.lit("conflict")), allowMissingColumns=True)
