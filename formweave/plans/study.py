"""Jobs over all participants of both networks.

They start from the study cells: the latest answers of the form system, its
separately exported status forms, and the CSV files, in one shape.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formweave.functions.columns import tells_status
from formweave.operators import forms as form_ops
from formweave.operators import hazards
from formweave.operators import imports as import_ops
from formweave.operators import medication as med_ops
from formweave.operators import progress
from formweave.operators import status as status_ops
from formweave.operators import subjects as subject_ops
from formweave.operators import visits as visit_ops
from formweave.operators.audit import scores
from formweave.operators.cells import answered_forms, current_cells, route_cells
from formweave.plans.imports import import_outcomes, subject_roster
from formweave.plans.stages import stage
from formweave.plans.status import consent_dates, csv_subjects
from formweave.sources import tables

CELL_COLUMNS = ["subject_id", "redcap_event_name", "variable", "raw_value", "source_mdate"]


def form_exports(spark: SparkSession, root: str) -> DataFrame:
    """All exported rows of the form system, status forms included."""
    return tables.redcap_cells(spark, root, CELL_COLUMNS).unionByName(tables.status_form_cells(spark, root, CELL_COLUMNS))


def study_answers(spark: SparkSession, root: str, wanted: Callable[[str], Column] | None = None) -> DataFrame:
    """subject_id, event_name, variable, value, source_mdate and form_name of the current answers of both networks.

    Jobs that need few variables name them by ``wanted``, which makes a condition from
    the name of the column that holds the variables; the other exported rows aren't moved.
    """
    exports = form_exports(spark, root)
    exports = exports if wanted is None else exports.where(wanted("variable"))
    cells = current_cells(exports).unionByName(form_ops.csv_answers(tables.rpms_cells(spark, root), wanted))
    return route_cells(cells, tables.dictionary(spark, root))


def study_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every current answer of both networks, stored once."""
    return stage(spark, root, "study_cells", lambda: study_answers(spark, root))


def status_cells(spark: SparkSession, root: str) -> DataFrame:
    """The study cells that tell how far subjects have come, and a row without a variable for every form answered at an event."""
    def build():
        forms = answered_forms(form_exports(spark, root), tables.dictionary(spark, root)).unionByName(
            form_ops.csv_answered_forms(tables.rpms_cells(spark, root)))
        return study_answers(spark, root, tells_status).unionByName(forms, allowMissingColumns=True)
    return stage(spark, root, "study_status_cells", build)


def roster(spark: SparkSession, root: str) -> DataFrame:
    return stage(spark, root, "roster", lambda: subject_roster(spark, root))


def _entered(spark, root):
    return progress.entered_forms(tables.entry_status(spark, root))


def due_forms(spark: SparkSession, root: str) -> DataFrame:
    """Completion and missingness of every form due for the subjects of the roster."""
    def build():
        cells = status_cells(spark, root)
        due = subject_ops.expected_forms(subject_ops.schedule_cohorts(cells, roster(spark, root)), tables.schedule(spark, root))
        return progress.due_form_status(due, cells, tables.dictionary(spark, root), _entered(spark, root), csv_subjects(spark, root))
    return stage(spark, root, "study_due_forms", build)


def profiles(spark: SparkSession, root: str) -> DataFrame:
    return stage(spark, root, "study_profiles", lambda: subject_ops.subject_profiles(status_cells(spark, root), roster(spark, root)))


def conversions(spark: SparkSession, root: str) -> DataFrame:
    cells = status_cells(spark, root)
    return stage(spark, root, "study_conversions", lambda: status_ops.conversion_status(
        cells, visit_ops.visit_anchor_dates(cells), roster(spark, root)))


def visit_dates(spark: SparkSession, root: str) -> DataFrame:
    return stage(spark, root, "study_visit_dates", lambda: visit_ops.visit_dates(status_cells(spark, root)))


def study_status(spark: SparkSession, root: str, converted: DataFrame | None = None,
                 recruitment: DataFrame | None = None) -> DataFrame:
    """Cohort, visits reached, conversion and recruitment of every subject; given overrides win over computed values."""
    def build():
        everyone, due = roster(spark, root), due_forms(spark, root)
        return progress.study_status(
            everyone, profiles(spark, root), visit_ops.visit_started(due, everyone),
            visit_ops.furthest_completed_visit(visit_ops.visit_completion(due, everyone)), conversions(spark, root),
            consent_dates(spark, root), due, converted, recruitment)
    return build() if converted is not None or recruitment is not None else stage(spark, root, "study_status", build)


def valid_baseline_forms(spark: SparkSession, root: str) -> DataFrame:
    """The qualifying baseline forms of every subject that are complete and not flagged missing."""
    return progress.valid_baseline_forms(roster(spark, root), status_cells(spark, root), tables.dictionary(spark, root),
                                         _entered(spark, root), csv_subjects(spark, root))


def removals(spark: SparkSession, root: str) -> DataFrame:
    """When, at which visit and why subjects left the study."""
    cells = status_cells(spark, root)
    return stage(spark, root, "study_removals", lambda: progress.removals(
        cells, visit_ops.visit_anchor_dates(cells), visit_dates(spark, root),
        import_ops.load_client_status(tables.client_status(spark, root)), csv_subjects(spark, root)))


def attrition_report(spark: SparkSession, root: str) -> DataFrame:
    """Where subjects leave the study, per site."""
    return progress.attrition(roster(spark, root), removals(spark, root))


def conversion_times(spark: SparkSession, root: str) -> DataFrame:
    return progress.conversion_times(study_status(spark, root), consent_dates(spark, root), conversions(spark, root),
                                     visit_dates(spark, root))


def conversion_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of high-risk subjects not yet converted by day since consent, per gender."""
    times = conversion_times(spark, root).join(profiles(spark, root).select("subject_id", "gender"), "subject_id", "left")
    return progress.survival(times, ["gender"])


def conversion_predictors(spark: SparkSession, root: str) -> DataFrame:
    """Which baseline scores go with an early conversion of high-risk subjects, as hazard ratios."""
    baseline = scores(import_outcomes(spark, root)).where("visit = 'baseline' and cohort = 'CHR'")
    return hazards.hazard_ratios(spark, stage(spark, root, "scored_days", lambda: hazards.scored_days(
        conversion_times(spark, root), baseline)))


def medication_by_visit(spark: SparkSession, root: str) -> DataFrame:
    """Which drug classes consented participants take at each visit."""
    def build():
        consented = consent_dates(spark, root).select("subject_id")
        known = status_cells(spark, root).join(consented, "subject_id", "left_semi")
        taken = study_answers(spark, root, med_ops.tells_medication).join(consented, "subject_id", "left_semi")
        courses = med_ops.reported_courses(taken, med_ops.medication_catalog(tables.dictionary(spark, root)))
        return med_ops.class_use_by_visit(courses, visit_dates(spark, root), subject_ops.subject_cohorts(known))
    return stage(spark, root, "medication_by_visit", build)


def overdue_visits(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Subjects whose next follow-up visit is overdue on ``as_of`` (default: the day of the newest export)."""
    if as_of is None:
        exports = form_exports(spark, root).select("source_mdate").union(tables.rpms_cells(spark, root, ["source_mdate"]))
        newest = exports.agg(F.max("source_mdate")).first()[0]
        as_of = newest.date() if newest else dt.date.min
    return progress.overdue_visits(roster(spark, root), study_status(spark, root), removals(spark, root),
                                   visit_dates(spark, root), tables.schedule(spark, root), F.lit(as_of))
