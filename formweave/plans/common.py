"""Building blocks shared by the job plans: the routed current cells.

Both are stages (see ``formweave.plans.stages``): built once per session
and data folder, then read by every job that needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formweave.operators.cells import current_cells, route_cells, status_answers
from formweave.operators.medication import tells_medication
from formweave.plans.stages import stage
from formweave.sources import tables

CELL_COLUMNS = ["subject_id", "event_name", "variable", "value", "source_mdate"]


def routed_cells(spark: SparkSession, root: str) -> DataFrame:
    """Latest non-blank form-system cells with the form each variable belongs to.

    Columns: subject_id, event_name, variable, value, source_mdate, form_name.
    """
    def build():
        return route_cells(current_cells(_exports(spark, root)), tables.dictionary(spark, root)).select(*CELL_COLUMNS, "form_name")
    return stage(spark, root, "routed_cells", build)


def cells(spark: SparkSession, root: str) -> DataFrame:
    """Latest non-blank form-system cells (subject_id, event_name, variable, value, source_mdate)."""
    return routed_cells(spark, root).select(*CELL_COLUMNS)


def _exports(spark: SparkSession, root: str) -> DataFrame:
    return tables.redcap_cells(spark, root, ["subject_id", "redcap_event_name", "variable", "raw_value", "source_mdate"])


def status_cells(spark: SparkSession, root: str) -> DataFrame:
    """The routed cells that tell how far subjects have come, and a row without a variable for every form answered at an event.

    Other answers, three quarters of the exported rows, aren't moved.
    """
    return stage(spark, root, "status_cells", lambda: status_answers(_exports(spark, root), tables.dictionary(spark, root)))


def medication_cells(spark: SparkSession, root: str) -> DataFrame:
    """Latest non-blank form-system cells of the medication forms, from their own export rows."""
    return stage(spark, root, "medication_cells", lambda: current_cells(_exports(spark, root).where(tells_medication("variable"))))


def answers_to(spark: SparkSession, root: str, *variables: str) -> DataFrame:
    """Latest non-blank form-system cells of some variables, from their own export rows instead of the cells of all variables."""
    return current_cells(_exports(spark, root).where(F.col("variable").isin(*variables)))


def subjects(spark: SparkSession, root: str) -> DataFrame:
    """Distinct subject ids of the form-system exports."""
    return stage(spark, root, "subjects",
                 lambda: tables.redcap_cells(spark, root, ["subject_id"]).distinct())
