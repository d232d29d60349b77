"""Spark session and shared-storage helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around: adaptive execution (runtime broadcast of small
# build sides, partition coalescing and skew-join splitting), Arrow transfer for the grouped
# least-squares solve, and a UTC session so that no expression depends on the host zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "tidemark",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs write lineage cuts, stream checkpoints and replaced tables below it, so on a cluster
    it must be storage every executor sees, and a deployment sets it. Only a local-mode
    session (one machine, nothing to share) without the setting gets a fresh temporary
    folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-local-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/tidemark/{name}/{uuid.uuid4().hex}"


# A task that groups and sorts this many readings needs about 300 MB.
TASK_ROWS = 400_000


def task_count(spark: SparkSession, rows: int) -> int:
    """How many parts ``rows`` readings are dealt to, so that a task's memory does not grow with the table.

    Small tables still use the cores there are, unless a part would hold under 20,000 rows.
    """
    return max(1, -(-rows // TASK_ROWS), min(spark.sparkContext.defaultParallelism, rows // 20_000))


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return it with a short lineage.

    Used by iterative plans so that a lost executor re-reads the checkpoint instead of
    replaying every earlier round.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(df.sparkSession)}/tidemark/rdd-checkpoints")
    return df.checkpoint(eager=True)
