"""Sinks and incremental refresh.

Derived tables are rebuilt by the jobs and stored here.  The daily import
reloads only subjects whose exports changed: ``changed_subjects`` compares
each subject's newest export time with the newest one stored, and
``replace_subjects`` swaps in every row of a changed subject, so forms that
were deleted at the source disappear, while unchanged subjects keep their
stored rows as they are (``formweave.subject_table`` stores the result).
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formweave.operators.exports import render_named_csvs


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Store a frame as Parquet in ``overwrite``, ``append``, ``ignore`` or ``error`` mode."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def changed_subjects(current_mdates: DataFrame, stored: DataFrame, force: bool = False) -> DataFrame:
    """Which subjects to reload.

    ``current_mdates`` holds (subject_id, source_mdate): each subject's newest
    export time now.  A subject is reloaded when it has no stored rows, when
    its newest stored ``source_mdate`` differs, or when ``force`` is set.

    Output: subject_id, source_mdate, reloaded.
    """
    stored_mdates = (stored.groupBy("subject_id")
                     .agg(F.max("source_mdate").alias("stored_mdate")))
    joined = current_mdates.join(stored_mdates, "subject_id", "left")
    reloaded = (F.lit(True) if force else
                F.col("stored_mdate").isNull() | (F.col("stored_mdate") != F.col("source_mdate")))
    return joined.select("subject_id", "source_mdate", reloaded.alias("reloaded"))


def replace_subjects(stored: DataFrame, rebuilt: DataFrame, changed: DataFrame) -> DataFrame:
    """Stored rows of unchanged subjects plus the rebuilt rows of changed ones.

    ``changed`` lists subject ids.  Every stored row of a changed subject is
    dropped, including forms its new export no longer has.
    """
    ids = changed.select("subject_id").distinct()
    kept = stored.join(ids, "subject_id", "left_anti")
    return kept.unionByName(rebuilt.select(*stored.columns))


def write_named_csvs(df: DataFrame, path: str, name_col: str, order_cols: list[str],
                     columns: list[str] | None = None) -> DataFrame:
    """Write one ordered CSV with a header per value of ``name_col``; returns the manifest of the files."""
    lines = render_named_csvs(df, name_col, order_cols, columns)
    return write_named_files(lines.withColumn("file_name", F.concat("file_name", F.lit(".csv"))), path)


def _location(spark, path: str) -> str:
    """The path with its file system, so that tasks open the same place as the driver."""
    context = spark.sparkContext
    where = context._jvm.org.apache.hadoop.fs.Path(path)
    return str(where.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(where).toString())


def _open_folder(location: str):
    """Arrow's file system and path for a qualified location."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), "/" + location[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def write_named_files(lines: DataFrame, path: str) -> DataFrame:
    """Write the text lines (file_name, line_no, line) of many files, replacing what ``path`` held.

    Tasks write the files themselves, one after the other, in the order of
    their lines; no file is held in memory.  A file gets its name when it is
    complete, so a repeated task leaves no half-written file.  A run that stops
    halfway leaves some of the files; running it again replaces them.

    Returns the manifest, also kept in ``path``/_manifest: file_name, n_lines, n_bytes.
    """
    spark = lines.sparkSession
    spark.createDataFrame([], "value string").write.mode("overwrite").text(path)
    location = _location(spark, path)

    def write(batches):
        system, folder = _open_folder(location)
        name, out, count, part = None, None, 0, f".{uuid.uuid4().hex}"

        def finish():
            size = out.tell()
            out.close()
            system.move(f"{folder}/{part}", f"{folder}/{name}")
            return pa.RecordBatch.from_pylist([{"file_name": name, "n_lines": count, "n_bytes": size}])

        for batch in batches:
            for file_name, line in zip(batch.column("file_name").to_pylist(), batch.column("line").to_pylist()):
                if file_name != name:
                    if out is not None:
                        yield finish()
                    name, out, count = file_name, system.open_output_stream(f"{folder}/{part}"), 0
                out.write(line.encode() + b"\n")
                count += 1
        if out is not None:
            yield finish()

    written = (lines.select("file_name", "line_no", "line").repartition("file_name").sortWithinPartitions("file_name", "line_no")
               .mapInArrow(write, "file_name string, n_lines long, n_bytes long"))
    written.write.parquet(f"{path}/_manifest")
    return spark.read.parquet(f"{path}/_manifest")
