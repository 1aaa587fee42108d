"""Readers for the raw export files of the two form feeds.

* Form-system exports: one JSON array of flat records per subject file
  (``<subject>.<network>.json``, re-exports with an ``@<date>`` suffix).
  ``read_event_json`` yields the ``redcap_cells`` layout plus a rejects
  frame naming every file that could not be parsed.
* CSV exports: one file per subject and form (``<subject>_<form>.csv`` or
  ``.csv.flat``), each with its own header.  ``read_form_csvs`` yields the
  ``rpms_cells`` layout.

Both read whole files as text, so every file is one row and files spread
over tasks; values are kept exactly as exported (trimming and typing happen
downstream).
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS_SCHEMA = "array<map<string,string>>"
EVENT_KEY = "redcap_event_name"


def _whole_files(spark: SparkSession, path: str, glob: str | None) -> DataFrame:
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.to_timestamp_ntz(F.col("_metadata.file_modification_time")).alias("source_mdate"),
        F.col("value").alias("text"))


def read_event_json(spark: SparkSession, path: str, glob: str | None = "*.json*") -> tuple[DataFrame, DataFrame]:
    """Cells of every JSON export under ``path`` and the files that failed.

    Returns (cells, rejects).  ``cells`` has the ``redcap_cells`` columns:
    subject_id (the file name before its first '.'), source_file,
    source_mdate (the file's modification time), record_pos (0-based),
    redcap_event_name, variable, raw_value; null values are dropped.
    ``rejects`` lists (source_file, reason) for files that are not a JSON
    array of objects.
    """
    files = _whole_files(spark, path, glob).select(
        "file_name", "source_mdate", F.from_json("text", RECORDS_SCHEMA).alias("records"),
        F.ltrim("text").startswith("[").alias("looks_like_array"))
    rejects = (files.where(F.col("records").isNull())
               .select(F.col("file_name").alias("source_file"),
                       F.when(F.col("looks_like_array"), F.lit("unparsable JSON"))
                       .otherwise(F.lit("not a JSON array")).alias("reason")))
    records = files.where(F.col("records").isNotNull()).select(
        F.substring_index("file_name", ".", 1).alias("subject_id"),
        F.col("file_name").alias("source_file"), "source_mdate",
        F.posexplode("records").alias("record_pos", "record"))
    cells = records.select(
        "subject_id", "source_file", "source_mdate", F.col("record_pos").cast("int"),
        F.col("record").getItem(EVENT_KEY).alias(EVENT_KEY),
        F.explode(F.map_filter("record", lambda k, v: (k != EVENT_KEY) & v.isNotNull()))
        .alias("variable", "raw_value"))
    return cells, rejects


CSV_CELL_SCHEMA = ("subjectkey string, form_file string, source_mdate timestamp_ntz, row_pos int, "
                   "column_name string, raw_value string")


def _csv_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Parse whole CSV files into one row per cell (header names the columns)."""
    for batch in batches:
        out = {"subjectkey": [], "form_file": [], "source_mdate": [], "row_pos": [],
               "column_name": [], "raw_value": []}
        for name, mdate, text in zip(batch["file_name"], batch["source_mdate"], batch["text"]):
            rows = csv.reader(io.StringIO(text, newline=""))
            header = next(rows, None)
            if not header:
                continue
            subject = name.split("_", 1)[0]
            for pos, row in enumerate(rows):
                for column, value in zip(header, row):
                    out["subjectkey"].append(subject)
                    out["form_file"].append(name)
                    out["source_mdate"].append(mdate)
                    out["row_pos"].append(pos)
                    out["column_name"].append(column)
                    out["raw_value"].append(value)
        yield pd.DataFrame({
            "subjectkey": pd.Series(out["subjectkey"], dtype=object),
            "form_file": pd.Series(out["form_file"], dtype=object),
            "source_mdate": pd.to_datetime(pd.Series(out["source_mdate"], dtype="datetime64[us]")),
            "row_pos": pd.Series(out["row_pos"], dtype="int32"),
            "column_name": pd.Series(out["column_name"], dtype=object),
            "raw_value": pd.Series(out["raw_value"], dtype=object)})


def read_form_csvs(spark: SparkSession, path: str, glob: str | None = "*.csv*") -> DataFrame:
    """Cells of every per-form CSV file under ``path`` (the ``rpms_cells`` layout).

    Each file is parsed with its own header, quoted fields may span lines,
    and an empty field stays ''.  The subject is the file name before its
    first '_'; ``row_pos`` numbers data rows from 0.  Parsing runs on the
    executors, one Arrow batch of whole files at a time.
    """
    return _whole_files(spark, path, glob).mapInPandas(_csv_cells, CSV_CELL_SCHEMA)


OUTCOME_COLUMNS = ["variable", "redcap_event_name", "value", "data_type"]
OUTCOME_SCHEMA = ("subject_id string, form_name string, variable string, redcap_event_name string, value string, "
                  "data_type string, source_file string, source_mdate timestamp_ntz, reason string")


def _outcome_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each file, or one row with the reason why it can't be read."""
    for batch in batches:
        for path, mdate, content in zip(batch["path"], batch["source_mdate"], batch["content"]):
            subject, form = path.split("/")[-3], path.split("/")[-1].removesuffix(".csv")
            try:
                rows = pd.read_csv(io.BytesIO(content), dtype=str, keep_default_na=False)[OUTCOME_COLUMNS]
                rows = rows.assign(subject_id=subject, form_name=form, reason=None)
            except (ValueError, KeyError) as fault:  # a broken text or table, or missing columns
                rows = pd.DataFrame({**dict.fromkeys(["subject_id", "form_name", *OUTCOME_COLUMNS], [None]),
                                     "reason": [f"{type(fault).__name__}: {fault}"]}, dtype=object)
            rows["source_file"], rows["source_mdate"] = path, pd.Series([mdate] * len(rows), rows.index, "datetime64[us]")
            yield rows[[c.split()[0] for c in OUTCOME_SCHEMA.split(", ")]]


def read_outcome_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Calculated scores of all files '<subject>/surveys/<form>.csv' below ``path``, and the files that failed.

    A damaged file doesn't stop the others: it gives one row (source_file,
    reason) of the second frame.  The first has the columns of the stored
    ``outcomes`` table and the file's modification time.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "true").load(path)
             .select("path", F.to_timestamp_ntz("modificationTime").alias("source_mdate"), "content"))
    read = files.mapInPandas(_outcome_rows, OUTCOME_SCHEMA)
    return read.where("reason is null").drop("reason", "source_file"), read.where("reason is not null").select("source_file", "reason")
