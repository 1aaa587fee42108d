"""Continuous form import with Structured Streaming.

Exports arrive as new Parquet files of raw cells (the redcap_cells layout).
The stream keeps, for every (subject, event, variable), the value of the
newest export in Spark's state store: the state is a ``max`` over
(source_mdate, value), which does not depend on arrival order, so a late
file holding an older export never replaces a newer value and a repeated
row changes nothing.

Each micro-batch emits only the cells whose latest value changed (update
output mode), and ``foreachBatch`` upserts them into the cells table as one
folder per batch id.  Spark commits a batch to the checkpoint only after
the folder is written; a batch replayed after a restart carries the same id
and overwrites its own folder, so nothing is lost or counted twice.

The forms table is derived from the cells table by ``current_forms``: the
newest value per cell across all batch folders, routed to forms by the data
dictionary and counted per (subject, form, event).  ``compact`` folds the
batch folders into one snapshot when the log grows long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formweave.functions.columns import trim_ws
from formweave.operators.cells import route_cells

RAW_CELL_SCHEMA = ("subject_id string, source_file string, source_mdate timestamp_ntz, "
                   "record_pos int, redcap_event_name string, variable string, raw_value string")

CELL_KEY = ["subject_id", "event_name", "variable"]


def raw_cell_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """New raw-cell Parquet files under ``source_dir`` as a stream."""
    reader = spark.readStream.schema(RAW_CELL_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def latest_cell_updates(raw: DataFrame) -> DataFrame:
    """Newest non-blank value per cell, as a running (stateful) aggregate.

    Values are trimmed of spaces, tabs, CR and LF; blank values never enter
    the state.  The greatest (source_mdate, value) wins.
    """
    trimmed = (raw.select("subject_id", F.col("redcap_event_name").alias("event_name"), "variable",
                          trim_ws("raw_value").alias("value"), "source_mdate")
               .where(F.col("value") != ""))
    return (trimmed.groupBy(*CELL_KEY)
            .agg(F.max(F.struct("source_mdate", "value")).alias("latest")))


def _upsert_cells(table_path: str):
    def upsert(batch: DataFrame, batch_id: int) -> None:
        (batch.select(*CELL_KEY, F.col("latest.source_mdate").alias("source_mdate"),
                      F.col("latest.value").alias("value"))
         .write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch_id={batch_id}"))
    return upsert


def start_form_import(spark: SparkSession, source_dir: str, table_path: str, checkpoint_path: str,
                      file_glob: str | None = None, max_files_per_trigger: int | None = None,
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the import stream that keeps the cells table current.

    With ``available_now`` the stream processes every file present and
    stops (a scheduled run); otherwise it runs continuously, triggering
    every ``processing_time``.  Restarting with the same checkpoint resumes
    after the last committed batch.
    """
    updates = latest_cell_updates(raw_cell_stream(spark, source_dir, file_glob, max_files_per_trigger))
    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(_upsert_cells(table_path)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_cells_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Newest value per cell across every batch folder of the cells table."""
    log = spark.read.parquet(table_path)
    latest = log.groupBy(*CELL_KEY).agg(F.max(F.struct("source_mdate", "value")).alias("w"))
    return latest.select(*CELL_KEY, F.col("w.value").alias("value"),
                         F.col("w.source_mdate").alias("source_mdate"))


def current_forms(spark: SparkSession, table_path: str, dictionary: DataFrame) -> DataFrame:
    """Forms of the streamed cells: (subject_id, form_name, event_name, variables_with_data)."""
    routed = route_cells(current_cells_table(spark, table_path), dictionary)
    return (routed.groupBy("subject_id", "form_name", "event_name")
            .agg(F.count(F.lit(1)).cast("int").alias("variables_with_data")))


def compact(spark: SparkSession, table_path: str, out_path: str, batch_id: int) -> None:
    """Fold all batch folders into one snapshot folder ``batch_id=<batch_id>``.

    ``batch_id`` is the last committed batch.  Run between stream runs and
    pass ``out_path`` as the cells table of later runs: their batches get
    greater ids and land beside the snapshot.  The snapshot goes to a new
    location, so the log stays readable until it is complete.
    """
    (current_cells_table(spark, table_path)
     .select(*CELL_KEY, "source_mdate", "value")
     .write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch_id={batch_id}"))


def import_forms_stream(spark: SparkSession, root: str, table_path: str, checkpoint_path: str,
                        dictionary: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the import stream over the ``redcap_cells`` files under ``root`` and
    return the resulting forms.

    The stream processes every file present and stops; calling again with
    the same checkpoint picks up only files that arrived since.
    """
    # As a path, the pattern covers both single files and folders of part files.
    query = start_form_import(spark, f"{root.rstrip('/')}/redcap_cells*.parquet", table_path, checkpoint_path,
                              max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return current_forms(spark, table_path, dictionary)
