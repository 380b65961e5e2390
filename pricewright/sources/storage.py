"""File-system checks through Hadoop's FileSystem API.

Works for any file system the cluster is configured for (local, HDFS, object
stores); only metadata calls go through the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

# Save modes that refuse an existing destination.
REFUSING_MODES = {None, "error", "errorifexists", "default"}


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder; empty if it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def check_destinations(spark: SparkSession, paths: Iterable[str], mode: str | None) -> None:
    """Refuse to start a job whose outputs already exist, unless a mode allows it.

    All destinations are checked before anything is written, so a job with
    several outputs never leaves some written and others refused.
    """
    if mode not in REFUSING_MODES:
        return
    existing = [p for p in paths if path_exists(spark, p)]
    if existing:
        raise FileExistsError(f"output already exists: {', '.join(existing)}; pass mode='overwrite' to replace it")


def write_mode(mode: str | None) -> str:
    """The save mode for a job mode (refusing existing output by default)."""
    return "errorifexists" if mode in REFUSING_MODES else mode
