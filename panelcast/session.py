"""Spark session defaults and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "panelcast",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    Timestamps in the feeds are wall-clock values without a zone, so the
    session zone is pinned to UTC to keep dates stable.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir``), which on a cluster names
    storage every executor can reach. A session on a local master, where one
    machine's disk is the shared storage, gets a fresh folder of its own when
    none is named; any other session without the setting raises.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and (sc.master == "local" or sc.master.startswith("local[")):
        configured = tempfile.mkdtemp(prefix="panelcast-checkpoints-")
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    base = spark.conf.get("spark.panelcast.workDir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for small intermediate tables produced by grouped Python functions
    (model tables, filled panels) that several branches of one job read, so the
    Python work is not repeated per branch and a lost executor re-reads the
    checkpoint instead of refitting.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df, *keys):
    """Hash-partition ``df`` on ``keys`` over all cores before a CPU-heavy grouped function.

    The inputs of model fits are small in bytes, so adaptive execution would
    coalesce them into one or two partitions and run the fits serially. An
    explicit partition count (twice the cluster's parallelism, for balance
    across uneven groups) is never coalesced, and the later ``groupBy(keys)``
    reuses this partitioning. The count is kept different from the default
    shuffle partition count, because a repartition identical to the child's
    partitioning is dropped by the planner.
    """
    spark = df.sparkSession
    n = 2 * max(spark.sparkContext.defaultParallelism, 1)
    if str(n) == spark.conf.get("spark.sql.shuffle.partitions", "200"):
        n += 1
    return df.repartition(n, *keys)
