"""Import and publish jobs that store their result and return it as read back.

Every call writes to a new place below the shared folder, so an earlier
version stays readable.  The jobs in the other modules only describe a table;
these also keep it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formweave import sinks
from formweave.operators import exports as export_ops
from formweave.plans import cognition, exports, imports
from formweave.session import checkpoint_dir
from formweave.sources import documents, tables
from formweave.subject_table import SubjectTable


def new_location(spark: SparkSession, name: str) -> str:
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        base = tempfile.mkdtemp(prefix="formweave-")
    return f"{base.rstrip('/')}/formweave-tables/{uuid.uuid4().hex}/{name}"


def store(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    path = new_location(spark, name)
    sinks.write_table(df, path, mode="error", partition_by=partition_by)
    return spark.read.parquet(path)


def redcap_forms(spark: SparkSession, root: str) -> DataFrame:
    """The forms table with its payload maps; returned without the maps."""
    return store(spark, imports.forms_table(spark, root), "forms").drop("form_data")


def rpms_forms(spark: SparkSession, root: str) -> DataFrame:
    return store(spark, imports.import_rpms_forms(spark, root), "rpms_forms")


def cognitive_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The sessions table with its payload maps; returned without the maps."""
    return store(spark, cognition.cognitive_session_table(spark, root), "cognitive_sessions").select(
        "subject_id", "session_pos", "session_date", "battery", "n_fields")


def client_status(spark: SparkSession, root: str) -> DataFrame:
    return store(spark, imports.import_client_status(spark, root), "client_status")


def dictionary(spark: SparkSession, root: str) -> DataFrame:
    return store(spark, imports.import_dictionary(spark, root), "dictionary")


def form_qc(spark: SparkSession, root: str) -> DataFrame:
    return store(spark, imports.import_form_qc(spark, root), "form_qc")


def outcomes(spark: SparkSession, root: str) -> DataFrame:
    return store(spark, imports.import_outcomes(spark, root), "outcomes")


def sites(spark: SparkSession, root: str) -> DataFrame:
    stored = store(spark, imports.load_sites(spark, root), "sites")
    store(spark, stored.select("network").distinct(), "networks")
    return stored


def subjects(spark: SparkSession, root: str) -> DataFrame:
    return store(spark, imports.register_subjects(spark, root), "subjects")


def date_shifted_cells(spark: SparkSession, root: str) -> DataFrame:
    return store(spark, exports.date_shifted_export(spark, root), "date_shifted")


def consolidated_cognition(spark: SparkSession, root: str) -> DataFrame:
    """One folder of rows per network, battery and visit."""
    return store(spark, cognition.consolidated_cognition(spark, root), "cognition", ["network", "battery", "visit"])


def dashboard_files(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Form timelines as dashboard CSVs, one per subject and form; returns the manifest of the files."""
    frame = exports.dashboard_frame(spark, root, keep=["file_name", "visit_ord"])
    return sinks.write_named_csvs(frame, path or new_location(spark, "dashboard"), "file_name", ["visit_ord"],
                                  exports.DASHBOARD_FILE_COLUMNS)


def form_timelines(spark: SparkSession, root: str) -> DataFrame:
    """Study days per subject, form and visit, also written as one CSV per subject and form."""
    timelines = store(spark, exports.ordered_timelines(spark, root), "timelines")
    columns = ["subject_id", "form_name", "visit", "day"]
    sinks.write_named_csvs(timelines, new_location(spark, "timeline_files"), "file_name", ["visit_ord"], columns)
    return timelines.select(*columns, "file_name")


def subject_extracts(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Each subject's status, blood and cognition rows as files; returns their manifest."""
    return sinks.write_named_files(exports.subject_extract_lines(spark, root), path or new_location(spark, "extracts"))


def dashboard_form_files(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every subject's form answers, also written as one CSV per subject and form below ``path``."""
    lines = exports.dashboard_form_answers(spark, root)
    files = export_ops.answer_files(lines).withColumn("file_name", F.concat("file_name", F.lit(".csv")))
    sinks.write_named_files(files, path or new_location(spark, "form_files"))
    return lines.drop("visit_ord")


def document_archive(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Restore the form and cognition documents of an earlier document store as rows.

    The rows of reloaded subjects are replaced in one table per collection
    below ``path``; files that can't be read are listed in a rejects table of
    this run.  Cognition of subjects outside the roster is left out.
    """
    path = path or new_location(spark, "documents")
    dumps = store(spark, documents.check_dumps(tables.document_dumps(spark, root)), "checked_dumps")
    store(spark, dumps.where("cause is not null").select("dump_file", "cause"), "rejected_dumps")
    rows = documents.archived_answers(documents.newest_dumps(dumps.where("cause is null")))
    known = imports.subject_roster(spark, root)
    parts = {"forms": rows.where("collection = 'forms'"),
             "cognition": rows.where("collection = 'cognition'").join(known, "subject_id", "left_semi")}
    restored = []
    for name, part in parts.items():
        table = SubjectTable(spark, f"{path}/{name}")
        table.replace(part, dumps.where((F.col("collection") == name) & F.col("cause").isNull()))
        restored.append(table.read(part.schema))
    return restored[0].unionByName(restored[1])
