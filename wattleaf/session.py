"""Session settings and the shared work folder.

Jobs that write tables (marts, ledgers, staged rewrites, stream checkpoints)
put them under the folder the cluster names in ``spark.checkpoint.dir``: that
folder is shared by all executors, so a lost executor never takes written
state with it. Only a local session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. The calendar logic does not depend on
# the session time zone, but UTC keeps displayed timestamps in the data's zone.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Spark broadcasts a join side only when its measured size is below this.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Listing a day-partitioned table uses at most this many tasks, not one per folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "wattleaf",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    A local session without one gets a new temporary folder; a cluster session
    without one is an error, because a machine-local folder would not survive
    the loss of that machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if configured and not context_dir:
        spark.sparkContext.setCheckpointDir(configured)
    configured = configured or context_dir
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="wattleaf-")
        spark.sparkContext.setCheckpointDir(folder)
        spark.conf.set("spark.checkpoint.dir", folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder path for one run of ``job`` in the shared folder."""
    return f"{shared_dir(spark)}/wattleaf/{job}/{uuid.uuid4().hex}"
