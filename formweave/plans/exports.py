"""Export jobs: dashboard files, reports, the combined visit table and its
de-identified copy, plus the cell-level transforms they are built from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formweave.functions.columns import site_of, trim_ws, visit_of
from formweave.operators import biospecimens as bio_ops
from formweave.operators import cells as cell_ops
from formweave.operators import exports as export_ops
from formweave.operators import forms as form_ops
from formweave.operators import status as status_ops
from formweave.operators import subjects as subject_ops
from formweave.plans import status as status_plans
from formweave.plans import study
from formweave.plans.common import cells, routed_cells, status_cells
from formweave.plans.stages import stage
from formweave.plans.imports import subject_roster
from formweave.sources import tables


def decode_choices(spark: SparkSession, root: str) -> DataFrame:
    return cell_ops.decode_choices(cells(spark, root), tables.dictionary(spark, root))


def format_by_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return cell_ops.format_by_dictionary(cells(spark, root), tables.dictionary(spark, root))


def clean_for_export(spark: SparkSession, root: str) -> DataFrame:
    return cell_ops.clean_for_export(cells(spark, root))


def eligibility_requests(spark: SparkSession) -> DataFrame:
    """The upload-eligibility presence rules as variable requests."""
    rows = [(name, form, visit, fields) for name, form, visit, fields in status_ops.PRESENCE_RULES]
    return spark.createDataFrame(rows, "request_id string, form_name string, visit string, variables array<string>")


def select_variables(spark: SparkSession, root: str, requests: DataFrame | None = None) -> DataFrame:
    """Values of the requested variables (default: the eligibility fields)."""
    requests = requests if requests is not None else eligibility_requests(spark)
    return cell_ops.select_variables(routed_cells(spark, root), requests)


def widen_forms(spark: SparkSession, root: str, form_name: str = "guid_form") -> DataFrame:
    return cell_ops.widen_form(routed_cells(spark, root), form_name)


def add_study_day(spark: SparkSession, root: str) -> DataFrame:
    c = cells(spark, root)
    return export_ops.add_study_day(c, subject_ops.form_consent_dates(c))


def ordered_timelines(spark: SparkSession, root: str) -> DataFrame:
    """Form timelines with the position of each visit in the schedule."""
    return export_ops.form_timelines(status_cells(spark, root), status_plans.consent_dates(spark, root))


def form_timelines(spark: SparkSession, root: str) -> DataFrame:
    return ordered_timelines(spark, root).select("subject_id", "form_name", "visit", "day", "file_name")


DASHBOARD_FILE_COLUMNS = ["reftime", "day", "timeofday", "weekday", "subject_id", "form_name", "visit"]


def dashboard_frame(spark: SparkSession, root: str, keep: list[str] = ()) -> DataFrame:
    framed = export_ops.dashboard_frame(ordered_timelines(spark, root), "file_name", "visit_ord")
    return framed.select(*DASHBOARD_FILE_COLUMNS, *keep)


def dashboard_form_answers(spark: SparkSession, root: str) -> DataFrame:
    """Form answers of both networks per subject, form and visit, with their day and file name."""
    def build():
        cells = study.study_cells(spark, root)
        return export_ops.form_answers(cells, export_ops.form_timelines(cells, status_plans.consent_dates(spark, root)))
    return stage(spark, root, "form_answers", build)


def date_shifted_export(spark: SparkSession, root: str) -> DataFrame:
    return export_ops.shift_dates(cells(spark, root), tables.date_offsets(spark, root),
                                  tables.dictionary(spark, root))


def status_columns(spark: SparkSession, root: str) -> list[DataFrame]:
    """The per-subject status tables attached to every visit export."""
    rec = status_plans.recruitment_status_v2(spark, root)
    return [
        rec.select("subject_id", "recruitment_status", "recruitment_status_v2"),
        status_plans.removal_events(spark, root).select("subject_id", "removed", "removed_date",
                                                        "removed_event", "removed_reason"),
        rec.select("subject_id", "withdrawal_status"),
        status_plans.all_conversions(spark, root).select("subject_id", "converted", "conversion_date",
                                                           "converted_visit"),
        status_plans.all_visits_started(spark, root),
        status_plans.all_visits_completed(spark, root),
    ]


def attach_status(spark: SparkSession, root: str, visit: str = "baseline") -> DataFrame:
    """Status columns of every subject with cells at the visit."""
    answered = status_cells(spark, root).unionByName(status_plans.csv_status_cells(spark, root)).where("variable is null")
    subjects = answered.where(visit_of("event_name") == visit).select("subject_id").distinct()
    return export_ops.attach_status(subjects, status_columns(spark, root), visit)


def export_cells(spark: SparkSession, root: str) -> DataFrame:
    """Current cells of both feeds: form-system cells plus the harmonised CSV cells.

    CSV values are trimmed and blanks dropped, as for form-system cells; a
    cell present more than once keeps its newest export (ties to the
    greatest value).  Columns: subject_id, event_name, variable, value.
    """
    def build():
        redcap = cells(spark, root).select("subject_id", "event_name", "variable", "value", "source_mdate")
        rpms = (form_ops.harmonize_rpms(tables.rpms_cells(spark, root))
                .select("subject_id", "event_name", "variable", trim_ws("value").alias("value"), "source_mdate")
                .where(F.col("value") != ""))
        both = (redcap.unionByName(rpms).repartition("subject_id", "event_name")
                .groupBy("subject_id", "event_name", "variable")
                .agg(F.max(F.struct("source_mdate", "value")).alias("w")))
        return both.select("subject_id", "event_name", "variable", F.col("w.value").alias("value"))
    return stage(spark, root, "export_cells", build)


def visit_cells(spark: SparkSession, root: str) -> DataFrame:
    """The export cells of every network and visit, as exported (``raw``) and rendered for publishing (``value``).

    Built once and divided by network and visit, so that each published table
    reads only its own part.
    """
    def build():
        networks = subject_roster(spark, root).select("subject_id", "network")
        placed = export_cells(spark, root).withColumns({"visit": visit_of("event_name"), "raw": F.col("value")}).join(networks, "subject_id")
        return export_ops.format_and_clean(placed, tables.dictionary(spark, root))
    return stage(spark, root, "visit_cells", build, ("network", "visit"))


def combined_visit_export(spark: SparkSession, root: str, network: str = "Pronet",
                          visit: str = "baseline") -> DataFrame:
    """One wide, formatted and cleaned row per subject of a network's visit.

    Adds fasting time and vial counts at the blood visits, the status columns
    and the legacy columns.  Variables that are empty for every subject get
    no column: the variable list is taken from the long cells (a distinct
    over names, bounded by the dictionary), so no pass over the wide table
    is needed.
    """
    at_visit = visit_cells(spark, root).where((F.col("network") == network) & (F.col("visit") == visit))
    variables = sorted(r[0] for r in at_visit.where(F.col("value").isNotNull()).select("variable").distinct().collect())
    wide = export_ops.wide_visit_table(at_visit, variables)
    extras = []
    if visit in bio_ops.BLOOD_VISITS:
        raw = at_visit.select("subject_id", "event_name", "variable", F.col("raw").alias("value"))
        extras = [bio_ops.fasting_time(raw).groupBy("subject_id")
                  .agg(F.first("fasting_time").alias("fasting_time")),
                  bio_ops.vial_counts(raw).groupBy("subject_id")
                  .agg(F.first("blood_vials").alias("blood_vials"),
                       F.first("saliva_vials").alias("saliva_vials"))]
    out = export_ops.attach_status(wide, extras + status_columns(spark, root), visit)
    if extras:
        out = (out.withColumn("blood_vials", F.coalesce("blood_vials", F.lit(0)))
               .withColumn("saliva_vials", F.coalesce("saliva_vials", F.lit(0))))
    return out


def status_chart_table(spark: SparkSession, root: str) -> DataFrame:
    """Status columns of both networks for the dashboard's charts.

    Only the furthest completed visit tells recruited subjects from others;
    the other columns are charted for everybody.
    """
    rec = status_plans.recruitment_status_v2(spark, root)
    started = status_plans.all_visits_started(spark, root)
    return export_ops.status_chart_table(
        [rec.select("subject_id", "recruitment_status", "recruitment_status_v2", "withdrawal_status"),
         status_plans.all_conversions(spark, root).select("subject_id", "converted"),
         started, status_plans.all_visits_completed(spark, root)],
        exempt=["recruitment_status", "recruitment_status_v2", "withdrawal_status", "converted",
                *started.drop("subject_id").columns])


def visit_status_report(spark: SparkSession, root: str) -> DataFrame:
    return export_ops.visit_status_report(status_plans.all_visits_started(spark, root),
                                          status_plans.all_visits_completed(spark, root),
                                          status_plans.all_conversions(spark, root),
                                          status_plans.removal_events(spark, root))


def filter_report(spark: SparkSession, root: str) -> DataFrame:
    return export_ops.filter_report(status_plans.all_profiles(spark, root),
                                    status_plans.recruitment_status_v2(spark, root))


def subject_extract_lines(spark: SparkSession, root: str) -> DataFrame:
    """The text lines of each subject's own files: status, blood and cognition tables, one CSV per table and subject.

    A file holds all of the subject's rows of its table with all columns, in
    the dashboard's layout; one-row tables are on day 1.
    """
    from formweave.plans import cognition as cognition_plans
    tables_ = {
        "recruitmentStatus": (status_plans.recruitment_status_v2(spark, root).drop("completed_baseline_forms"), []),
        "withdrawalStatus": (status_plans.withdrawal_status(spark, root), []),
        "conversionStatus": (status_plans.all_conversions(spark, root), []),
        "bloodMetrics": (cognition_plans.blood_freeze_metrics(spark, root), ["event_name"]),
        "cognitiveSummary": (cognition_plans.cognitive_summary(spark, root), ["visit"]),
    }
    return reduce(DataFrame.unionByName, (export_ops.subject_extract(table, kind, order) for kind, (table, order) in tables_.items()))


def catalog_files(spark: SparkSession, root: str) -> DataFrame:
    listing = tables.redcap_cells(spark, root, ["source_file"]).select(
        F.col("source_file").alias("file_name")).distinct()
    return export_ops.catalog_files(listing)


# Variables read from each export file's first row by the metric harvest.
HARVEST_VARIABLES = ["chric_consent_date", "chrcrit_part", "chrcrit_included", "chrguid_guid"]


def harvest_metric_files(spark: SparkSession, root: str, variables: list[str] = HARVEST_VARIABLES) -> DataFrame:
    """Chosen variables from the first record of each export file per subject."""
    raw = tables.redcap_cells(spark, root)
    file_cells = raw.select("subject_id", F.col("source_file").alias("path"), F.col("source_mdate").alias("mtime"),
                            F.col("record_pos").alias("row_pos"), "variable",
                            cell_ops.trim_ws("raw_value").alias("value"))
    return export_ops.harvest_metric_files(file_cells, variables)
