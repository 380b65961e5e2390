"""Intermediate tables of one job, written under the shared work folder.

Writing a table cuts lineage: when an executor is lost, later steps read the
files instead of repeating the work, on any machine of the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.session import scratch_path
from pricewright.sources.storage import _fs_and_path


class WorkTables:
    """Parquet tables in a fresh folder that belongs to one run of a job."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = scratch_path(spark, job)
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Compute ``df`` once, store it and return the stored table."""
        df.write.parquet(self.path(name), compression=compression)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        """Delete tables of this run that no later step reads."""
        for name in names:
            if name in self._written:
                fs, path = _fs_and_path(self.spark, self.path(name))
                fs.delete(path, True)
                self._written.discard(name)
