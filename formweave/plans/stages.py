"""Shared stages: intermediate tables that many jobs start from.

The current cells, the per-form status grid, visit anchor dates and the
subject status tables feed dozens of jobs.  Left lazy, every job would
rebuild them from the raw exports, once per place they are used; instead
each is built once per session and state of the data folder and then read; new
or changed input tables lead to new stages.

When the session names a shared checkpoint folder (``spark.checkpoint.dir``)
a stage is written there as Parquet and read back: that cuts the lineage,
survives the loss of executors, and lets later filters (on variable, form
or subject) be pushed into the scan.  Without one the stage is persisted in
executor memory and disk, and lost blocks are recomputed from lineage.

A stage is divided into tasks by the size of the participants' tables, so
that a task's rows fit in memory however many participants there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formweave.session import checkpoint_dir
from formweave.sources.tables import table_path

# Fewest pieces that one part of a partitioned stage is written in, so that a large part isn't left to one task.
PART_SPLITS = 8

# The tables that grow with the participants' answers, and how much of them one task gets as
# stored. Their rows take some fifty times as much room when a task sorts them.
ANSWER_TABLES = ["redcap_cells", "rpms_cells", "status_form_cells", "cognitive_cells"]
TASK_STORED_BYTES = 4 << 20
# Most stored bytes that one task reads, and most shuffled bytes that adaptive execution puts together for one.
TASK_BYTES = 4 << 20

_BUILT: dict[tuple[str, str, str], DataFrame] = {}
_WRITTEN: dict[str, list[str]] = {}


def stage(spark: SparkSession, root: str, name: str, build: Callable[[], DataFrame],
          partition_by: tuple[str, ...] = ()) -> DataFrame:
    """The stage ``name`` of the tables under ``root``, built on first use.

    Readers that filter on ``partition_by`` columns read only their part.
    """
    app = spark.sparkContext.applicationId
    key = (app, f"{root.rstrip('/')}@{_state(spark, root)}", name)
    df = _BUILT.get(key)
    if df is None:
        with tasks_by_size(spark, root):
            df = _materialise(spark, build(), app, key[1], name, partition_by)
        _BUILT[key] = df
    return df


@contextmanager
def tasks_by_size(spark: SparkSession, root: str) -> Iterator[None]:
    """Tables written inside are divided into as many tasks as the answers under ``root`` need.

    The session's own number of tasks is the least, and its settings return afterwards.
    """
    to_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    tasks, sizes = "spark.sql.shuffle.partitions", ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes"]
    # Rows dealt by subject are joined there by subject, visit and form without being dealt again.
    all_keys = "spark.sql.requireAllClusterKeysForCoPartition"
    before = {name: spark.conf.get(name) for name in (tasks, *sizes, all_keys)}
    spark.conf.set(all_keys, "false")
    spark.conf.set(tasks, max(int(before[tasks]), -(-_stored_bytes(spark, root) // TASK_STORED_BYTES)))
    for name in sizes:
        spark.conf.set(name, min(to_bytes(before[name]), TASK_BYTES))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _stored_bytes(spark: SparkSession, root: str) -> int:
    context, total = spark.sparkContext, 0
    for name in ANSWER_TABLES:
        path = context._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        system = path.getFileSystem(context._jsc.hadoopConfiguration())
        total += system.getContentSummary(path).getLength() if system.exists(path) else 0
    return total


def _state(spark: SparkSession, root: str) -> str:
    """A digest of the names, times and sizes of the tables in the folder."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(root)
    found = path.getFileSystem(context._jsc.hadoopConfiguration()).listStatus(path)
    listing = sorted((f.getPath().getName(), f.getModificationTime(), f.getLen()) for f in found)
    return hashlib.sha1(repr(listing).encode()).hexdigest()[:12]


def _materialise(spark: SparkSession, df: DataFrame, app: str, root: str, name: str, partition_by: tuple[str, ...]) -> DataFrame:
    base = checkpoint_dir(spark)
    if base:
        tag = hashlib.sha1(root.encode()).hexdigest()[:12]
        path = f"{base.rstrip('/')}/formweave-stages/{app}/{tag}/{name}"
        if partition_by:
            splits = max(PART_SPLITS, int(spark.conf.get("spark.sql.shuffle.partitions")) // 4)
            df = df.repartition(*partition_by, F.pmod(F.hash("subject_id"), F.lit(splits)))
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        _WRITTEN.setdefault(app, []).append(path)
        return spark.read.parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def release(spark: SparkSession) -> None:
    """Forget every stage of this session: unpersist it, and delete the
    stage folders this session wrote (and only those)."""
    app = spark.sparkContext.applicationId
    for key in [k for k in _BUILT if k[0] == app]:
        _BUILT.pop(key).unpersist()
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in _WRITTEN.pop(app, []):
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(conf).delete(hadoop_path, True)
