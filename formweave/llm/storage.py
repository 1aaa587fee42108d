"""Intermediate tables in the folder that all executors share.

The folder comes from ``spark.checkpoint.dir``.  A written table cuts the
lineage and outlives lost executors, and later steps read only the columns
they need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from formweave.session import checkpoint_dir


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path in the shared folder; in local mode without one, in a temporary folder."""
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        base = tempfile.mkdtemp(prefix="formweave-")
        spark.conf.set("spark.checkpoint.dir", base)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


class Tables:
    """Writes intermediate tables, and deletes those that are no longer needed."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.paths = spark, name, {}

    def keep(self, df: DataFrame, compression: str = "snappy") -> DataFrame:
        """Write ``df`` and return it as read back."""
        path = shared_path(self.spark, self.name)
        df.write.parquet(path, compression=compression)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(stored)] = (stored, path)
        return stored

    def drop(self, *stored: DataFrame) -> None:
        """Delete tables written by ``keep`` that nothing reads any more."""
        context = self.spark.sparkContext
        for df in stored:
            _, path = self.paths.pop(id(df))
            where = context._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(context._jsc.hadoopConfiguration()).delete(where, True)

    def drop_except(self, *needed: DataFrame) -> None:
        """Delete all tables written by ``keep`` but these."""
        self.drop(*[stored for stored, _ in list(self.paths.values()) if not any(stored is df for df in needed)])

    def release_shuffles(self) -> None:
        """Let Spark delete the shuffle files of finished steps now; it does so when the driver collects garbage."""
        self.spark.sparkContext._jvm.System.gc()
