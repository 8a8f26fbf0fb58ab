"""Spark session defaults and shared scratch locations.

Intermediate tables (staged CSV rows, collections written by jobs, stream
checkpoints) go under the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared storage on a real cluster. Only a local-mode session
without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# shuffle sizes at runtime, and splits skewed join partitions (one salesperson
# holds about a tenth of all sales).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Stored intermediates (checkpoints) are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_session(master: str | None = None, app_name: str = "docframe",
                conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let the session list many files with a few tasks for each core, unless the caller has set their number.

    Spark starts a task for every path that a pattern stands for, up to 10,000
    at a time, and a stream lists its landing folder again for every batch.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(key, None) in (None, "10000"):
        spark.conf.set(key, str(max(16, 4 * spark.sparkContext.defaultParallelism)))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data, from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh temporary folder,
    registered as its checkpoint directory. A cluster session without it is
    an error: a machine-local folder would not be visible to executors.
    """
    sc = spark.sparkContext
    registered = sc.getCheckpointDir()
    if registered:
        return registered.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="docframe-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` to the checkpoint folder and continue from the stored copy.

    Used where one intermediate result feeds several branches of a job: the
    branches read the stored rows instead of recomputing shuffles, and the
    lineage is cut, so a lost executor does not replay the whole job.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
