"""Visit-progress and subject-status jobs.

The jobs share one lazy chain: current cells -> due forms -> completion and
missingness -> visit progress -> funnel.  Each job returns the part it names;
Spark plans only what that part needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formweave.functions.columns import parse_ymd, tells_status, visit_of
from formweave.operators import forms as form_ops
from formweave.operators import imports as import_ops
from formweave.operators import status as status_ops
from formweave.operators import subjects as subject_ops
from formweave.operators import visits as visit_ops
from formweave.operators.cells import current_cells, route_cells, status_answers
from formweave.plans.common import answers_to, status_cells, subjects
from formweave.plans.stages import stage
from formweave.plans.imports import completion_variables, known_forms, register_subjects
from formweave.sources import tables


def _subjects(spark, root):
    return subjects(spark, root)


def expected_forms(spark: SparkSession, root: str) -> DataFrame:
    return subject_ops.expected_forms(subject_ops.schedule_cohorts(status_cells(spark, root), _subjects(spark, root)),
                                      tables.schedule(spark, root))


def consent_dates(spark: SparkSession, root: str) -> DataFrame:
    return subject_ops.consent_dates(answers_to(spark, root, "chric_consent_date"), tables.rpms_cells(spark, root),
                                     tables.client_status(spark, root))


def subject_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return subject_ops.subject_cohorts(status_cells(spark, root), _subjects(spark, root))


def subject_profiles(spark: SparkSession, root: str) -> DataFrame:
    return subject_ops.subject_profiles(status_cells(spark, root), _subjects(spark, root))


def visit_dates(spark: SparkSession, root: str) -> DataFrame:
    return visit_ops.visit_dates(status_cells(spark, root)).drop("visit_ord")


def modal_visit_dates(spark: SparkSession, root: str) -> DataFrame:
    return visit_ops.modal_visit_dates(status_cells(spark, root))


def nearest_visit(spark: SparkSession, root: str) -> DataFrame:
    """Nearest dated visit to every conversion interview date."""
    routed = status_cells(spark, root)
    targets = (routed.where(F.col("variable") == "chrconv_interview_date")
               .select("subject_id", "event_name", parse_ymd("value").alias("target_date"))
               .where(F.col("target_date").isNotNull()))
    return (visit_ops.nearest_visit(targets, anchor_dates(spark, root))
            .select("subject_id", "event_name", "target_date", "nearest_visit"))


def _status_forms(spark, root):
    return form_ops.entry_status_forms(tables.entry_status(spark, root), known_forms(spark, root))


def form_completion(spark: SparkSession, root: str) -> DataFrame:
    c = status_cells(spark, root)
    exp = subject_ops.expected_forms(subject_ops.schedule_cohorts(c, _subjects(spark, root)), tables.schedule(spark, root))
    return (visit_ops.form_completion(exp, c, tables.dictionary(spark, root))
            .select("subject_id", "visit", "form_name", "complete", "has_flag_row"))


def _form_status(spark, root):
    return stage(spark, root, "form_status", lambda: _build_form_status(spark, root))


def _build_form_status(spark, root):
    return _due_form_status(spark, root, status_cells(spark, root), _subjects(spark, root))


def _due_form_status(spark: SparkSession, root: str, routed: DataFrame, subject_ids: DataFrame) -> DataFrame:
    """Completion and missingness of every form due for the subjects."""
    d = tables.dictionary(spark, root)
    exp = subject_ops.expected_forms(subject_ops.schedule_cohorts(routed, subject_ids), tables.schedule(spark, root))
    return visit_ops.form_status(
        visit_ops.form_completion(exp, routed, d),
        visit_ops.form_missingness(exp, routed, d, _status_forms(spark, root), csv_subjects(spark, root)))


def form_missingness(spark: SparkSession, root: str) -> DataFrame:
    c = status_cells(spark, root)
    d = tables.dictionary(spark, root)
    exp = subject_ops.expected_forms(subject_ops.schedule_cohorts(c, _subjects(spark, root)), tables.schedule(spark, root))
    return (visit_ops.form_missingness(exp, c, d, _status_forms(spark, root), csv_subjects(spark, root))
            .select("subject_id", "visit", "form_name", "missing"))


def visit_started(spark: SparkSession, root: str) -> DataFrame:
    return visit_ops.visit_started(_form_status(spark, root), _subjects(spark, root))


def visit_reached_flags(spark: SparkSession, root: str) -> DataFrame:
    return visit_ops.visit_reached_flags(visit_started(spark, root))


def visit_completion(spark: SparkSession, root: str) -> DataFrame:
    return visit_ops.visit_completion(_form_status(spark, root), _subjects(spark, root))


def furthest_completed_visit(spark: SparkSession, root: str) -> DataFrame:
    return visit_ops.furthest_completed_visit(visit_completion(spark, root))


def latest_visit_by_evidence(spark: SparkSession, root: str) -> DataFrame:
    return visit_ops.latest_visit_by_evidence(status_cells(spark, root), _subjects(spark, root))


def anchor_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each subject's dated visits (the anchors of nearest-visit lookups)."""
    return stage(spark, root, "visit_anchor_dates",
                 lambda: visit_ops.visit_anchor_dates(status_cells(spark, root)))


def conversion_status(spark: SparkSession, root: str) -> DataFrame:
    return stage(spark, root, "conversion_status", lambda: status_ops.conversion_status(
        status_cells(spark, root), anchor_dates(spark, root), _subjects(spark, root)))


def recruitment_status(spark: SparkSession, root: str, raw: DataFrame | None = None) -> DataFrame:
    """Funnel flags and status of every form-system subject.

    ``raw`` replaces the stored form-system cells, e.g. with the cells of an
    earlier export date.
    """
    if raw is None:
        return stage(spark, root, "recruitment_status", lambda: _recruitment_status(
            status_cells(spark, root), _subjects(spark, root), _form_status(spark, root), anchor_dates(spark, root)))
    routed = status_answers(raw, tables.dictionary(spark, root))
    subject_ids = raw.select("subject_id").distinct()
    return _recruitment_status(routed, subject_ids, _due_form_status(spark, root, routed, subject_ids),
                               visit_ops.visit_anchor_dates(routed))


def _recruitment_status(routed: DataFrame, subject_ids: DataFrame, status: DataFrame, anchors: DataFrame,
                        consent: DataFrame | None = None) -> DataFrame:
    return status_ops.recruitment_status(
        subject_ids, subject_ops.form_consent_dates(routed) if consent is None else consent,
        subject_ops.subject_profiles(routed), status_ops.conversion_status(routed, anchors, subject_ids),
        status_ops.valid_baseline(status))


def recruitment_status_report(spark: SparkSession, root: str) -> DataFrame:
    return recruitment_status(spark, root).select("subject_id", "consented", "positive_screen",
                                                  "negative_screen", "recruited", "recruitment_status")


def removal_events(spark: SparkSession, root: str) -> DataFrame:
    return stage(spark, root, "removal_events", lambda: _removal_events(spark, root))


def _removal_events(spark: SparkSession, root: str) -> DataFrame:
    routed = status_cells(spark, root)
    client = import_ops.load_client_status(tables.client_status(spark, root))
    return status_ops.removal_events(register_subjects(spark, root),
                                     status_ops.form_removals(routed, anchor_dates(spark, root)),
                                     status_ops.client_status_removals(client), csv_subjects(spark, root))


def csv_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Distinct subject ids of the CSV network."""
    return stage(spark, root, "csv_subjects", lambda: tables.rpms_cells(spark, root, ["subjectkey"]).select(
        F.col("subjectkey").alias("subject_id")).where(F.col("subject_id").isNotNull()).distinct())


def csv_status_cells(spark: SparkSession, root: str) -> DataFrame:
    """The CSV network's status cells in the form system's shape, with completion flags from the entry status.

    As in ``status_cells``, a row without a variable stands for every form answered at an event.
    """
    def build():
        exported = tables.rpms_cells(spark, root)
        columns = ["subject_id", F.col("event_name").alias("redcap_event_name"), "variable", F.col("value").alias("raw_value")]
        answers = form_ops.harmonize_rpms(exported, tells_status).select(*columns, "source_mdate")
        flags = completion_variables(spark, root).select(*columns)
        raw = answers.unionByName(flags, allowMissingColumns=True)
        told = route_cells(current_cells(raw), tables.dictionary(spark, root))
        return told.unionByName(form_ops.harmonized_forms(exported), allowMissingColumns=True)
    return stage(spark, root, "csv_status_cells", build)


def _csv_form_status(spark, root):
    return stage(spark, root, "csv_form_status", lambda: _due_form_status(
        spark, root, csv_status_cells(spark, root), csv_subjects(spark, root)))


def all_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Conversion status of the subjects of both networks."""
    routed = csv_status_cells(spark, root)
    return conversion_status(spark, root).unionByName(stage(
        spark, root, "csv_conversion_status", lambda: status_ops.conversion_status(
            routed, visit_ops.visit_anchor_dates(routed), csv_subjects(spark, root))))


def all_visits_started(spark: SparkSession, root: str) -> DataFrame:
    """Last started visit of the subjects of both networks."""
    return stage(spark, root, "all_visits_started", lambda: visit_started(spark, root).unionByName(
        visit_ops.visit_started(_csv_form_status(spark, root), csv_subjects(spark, root))))


def all_visits_completed(spark: SparkSession, root: str) -> DataFrame:
    """Furthest completed visit of the subjects of both networks."""
    return stage(spark, root, "all_visits_completed", lambda: furthest_completed_visit(spark, root).unionByName(
        visit_ops.furthest_completed_visit(visit_ops.visit_completion(_csv_form_status(spark, root), csv_subjects(spark, root)))))


def all_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of the subjects of both networks, without consent dates (``consent_dates`` has them)."""
    return subject_profiles(spark, root).unionByName(
        subject_ops.subject_profiles(csv_status_cells(spark, root), csv_subjects(spark, root))).drop("consent_date")


def all_recruitment(spark: SparkSession, root: str) -> DataFrame:
    """Funnel flags and status of the subjects of both networks."""
    def build():
        routed = csv_status_cells(spark, root)
        consent = consent_dates(spark, root).where(F.col("consent_date").isNotNull())
        return _recruitment_status(routed, csv_subjects(spark, root), _csv_form_status(spark, root),
                                   visit_ops.visit_anchor_dates(routed), consent)
    return recruitment_status(spark, root).unionByName(stage(spark, root, "csv_recruitment_status", build))


def withdrawal_status(spark: SparkSession, root: str) -> DataFrame:
    return status_ops.withdrawal_status(removal_events(spark, root), all_recruitment(spark, root))


def recruitment_status_v2(spark: SparkSession, root: str) -> DataFrame:
    return status_ops.recruitment_status_v2(all_recruitment(spark, root), withdrawal_status(spark, root),
                                            all_conversions(spark, root))


def site_recruitment_funnel(spark: SparkSession, root: str) -> DataFrame:
    return status_ops.site_recruitment_funnel(recruitment_status(spark, root), tables.sites(spark, root))


def status_count_changes(spark: SparkSession, root: str, days_back: int = 30) -> DataFrame:
    """Change in funnel-status counts since an earlier run.

    The earlier run is recomputed from the exports that existed ``days_back``
    days before the newest export, so the comparison needs no stored state.
    """
    raw = tables.redcap_cells(spark, root)
    newest = raw.agg(F.max("source_mdate")).collect()[0][0]
    cutoff = (newest or dt.datetime(1970, 1, 1)) - dt.timedelta(days=days_back)
    before = recruitment_status(spark, root, raw.where(F.col("source_mdate") <= F.lit(cutoff)))
    after = recruitment_status(spark, root)
    return status_ops.status_count_changes(
        before.select("subject_id", F.col("recruitment_status").alias("status")),
        after.select("subject_id", F.col("recruitment_status").alias("status")))


def upload_eligibility(spark: SparkSession, root: str) -> DataFrame:
    pairs = import_ops.schedule_pairs(tables.schedule(spark, root))
    form_qc = import_ops.classify_form_qc(tables.qc_tracker(spark, root), pairs)
    return status_ops.upload_eligibility(_subjects(spark, root), status_cells(spark, root), form_qc)
