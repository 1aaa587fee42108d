"""Restartable daily import of the form system.

Only subjects whose exports changed since the stored run are rebuilt.  Their
new rows replace all of their stored ones, and only the parts of the table that
hold them are written again.  A stopped run leaves the stored version valid:
rerunning produces the same table, and rerunning with no new exports reloads
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formweave import sinks
from formweave.operators import forms as form_ops
from formweave.plans.imports import forms_from_raw
from formweave.plans.stages import tasks_by_size
from formweave.sources import tables
from formweave.subject_table import SubjectTable


def refresh_changed_subjects(spark: SparkSession, root: str, table: SubjectTable,
                             force: bool = False, with_payload: bool = True) -> DataFrame:
    """Bring the stored forms ``table`` up to date with the current exports.

    Returns one row per subject of the exports: its newest ``source_mdate`` and
    whether it was reloaded.  A table without a version gets every subject.

    Only the raw cells of changed subjects reach the form aggregation: the
    subject filter is a semi-join applied before any grouping, so a day with
    few changed subjects costs a scan of the exports, not a full rebuild.
    """
    raw = tables.redcap_cells(spark, root, ["subject_id", "redcap_event_name", "variable",
                                            "raw_value", "source_mdate"])
    stored = table.read("subject_id string, source_mdate timestamp_ntz")
    status = sinks.changed_subjects(form_ops.subject_mdates(raw), stored, force)
    changed = status.where(F.col("reloaded")).select("subject_id")
    with tasks_by_size(spark, root):
        rebuilt = forms_from_raw(raw.join(changed, "subject_id", "left_semi"),
                                 tables.dictionary(spark, root), with_payload)
        table.replace(rebuilt, changed)
    return status
