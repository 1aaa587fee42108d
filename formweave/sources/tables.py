"""Readers for the stored study tables.

Every reader names the columns it needs, so the Parquet scan reads only those
columns, and filters written after the read reach the scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

REDCAP_CELL_COLUMNS = ["subject_id", "source_file", "source_mdate", "record_pos",
                       "redcap_event_name", "variable", "raw_value"]
RPMS_CELL_COLUMNS = ["subjectkey", "form_file", "source_mdate", "row_pos", "column_name", "raw_value"]
COGNITIVE_CELL_COLUMNS = ["subject_id", "source_file", "source_mdate", "session_pos", "variable",
                          "raw_value"]
DICTIONARY_COLUMNS = ["field_order", "field_name", "form_name", "field_type", "field_label",
                      "select_choices_or_calculations",
                      "text_validation_type_or_show_slider_number"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None,
               where: Column | str | None = None) -> DataFrame:
    """Read a stored table, keeping only the named columns and rows."""
    df = spark.read.parquet(table_path(root, name))
    if columns:
        df = df.select(*columns)
    if where is not None:
        df = df.where(where)
    return df


def redcap_cells(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "redcap_cells", columns or REDCAP_CELL_COLUMNS)


def status_form_cells(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The form system's conversion and study-status forms, exported apart from the visit forms."""
    return read_table(spark, root, "status_form_cells", columns or REDCAP_CELL_COLUMNS)


def document_dumps(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "document_dumps", ["dump_file", "collection", "dump_mdate", "content"])


def rpms_cells(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "rpms_cells", columns or RPMS_CELL_COLUMNS)


def cognitive_cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cognitive_cells", COGNITIVE_CELL_COLUMNS)


def dictionary(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dictionary", DICTIONARY_COLUMNS)


def sites(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sites", ["id", "name", "country", "country_code", "network"])


def schedule(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "schedule", ["cohort", "visit", "forms"])


def entry_status(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "entry_status",
                      ["subjectkey", "instrument_name", "visit", "completion_status"])


def client_status(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "client_status")


def status_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "status_log",
                      ["subjectkey", "main_status", "sub_status", "status_date"])


def outcomes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "outcomes", ["subject_id", "form_name", "variable",
                                                "redcap_event_name", "value", "data_type"])


def qc_tracker(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "qc_tracker", ["workbook", "subject", "column_name", "cell_value"])


def date_offsets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "date_offsets", ["subject", "days", "stat_hash", "upload"])
