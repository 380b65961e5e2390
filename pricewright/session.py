"""Session helpers: a configured session for jobs, and the shared work folder.

Jobs that write intermediate tables, checkpoints or streaming progress keep
them under the folder the cluster names in ``spark.checkpoint.dir`` (a shared
file system on a cluster). Only when no such folder is configured, as in a
local test session, do we create one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs are tuned for: adaptive execution (coalescing
# small shuffle partitions towards a target size, splitting skewed join
# partitions), input splits of a similar size, streaming state kept in
# RocksDB on local disk (checkpointed to the shared folder) rather than on
# the JVM heap, UTC times and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "pricewright", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned intermediate data.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). If
    neither is set and the session runs in local mode, a fresh local folder
    is created and registered as the checkpoint folder. On a cluster a
    machine-local folder would not be visible to other executors, so an unset
    folder is an error there.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on a shared file system")
    local = tempfile.mkdtemp(prefix="pricewright-")
    sc.setCheckpointDir(local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable (see :func:`shared_dir`)."""
    shared_dir(spark)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder with its lineage cut.

    Every frame checkpointed here ends in a shuffle, so the second pass a
    reliable checkpoint makes (after the action that triggers it) re-reads
    that shuffle's output rather than recomputing the inputs; caching first
    would cost more than it saves.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one job run."""
    return f"{shared_dir(spark)}/pricewright/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder, and read back from there.

    Like a checkpoint it cuts the lineage, but it computes ``df`` only once,
    takes a fraction of the space, and later steps read just the columns they need.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
