"""Addresses under which every task of a cluster can open the files of a job."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pricewright.sources.storage import _fs_and_path


def shared_url(spark: SparkSession, path: str) -> str:
    """``path`` as a URL for pyarrow's file systems.

    A path without a scheme belongs to the cluster's default file system, which
    need not be the machine's own disk.
    """
    fs, hadoop_path = _fs_and_path(spark, path)
    scheme, _, rest = fs.makeQualified(hadoop_path).toString().partition(":")
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{rest.removeprefix('//')}"
