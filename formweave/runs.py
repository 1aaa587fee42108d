"""Scheduled runs: import, compute and publish, each writing its tables.

``python -m formweave.runs <stage> --tables <folder> --out <folder>``

* ``import``: the typed tables of every feed (forms with their payload maps,
  CSV forms, subjects, entry status, client status, status log, outcomes,
  form QC, dictionary, sites and networks, cognitive sessions).
* ``compute``: the per-subject status, visit-progress, cognition,
  biospecimen and medication tables.
* ``publish``: the combined visit tables per network and visit, the
  date-shifted cells per network and visit, and the per-subject dashboard
  files.

Every table is written with ``formweave.sinks.write_table`` in replace
mode, so a rerun after a failure overwrites partial output; nothing is
collected to the driver beyond column names.  Under ``spark-submit`` the
cluster's session is used; set ``spark.checkpoint.dir`` to a shared folder
so the shared stages are written there.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formweave import sinks
from formweave.functions.columns import visit_of
from formweave.functions.study import VISITS
from formweave.plans import audit, cognition, exports, imports, medication, refresh, status, stored, study
from formweave.subject_table import SubjectTable

Job = Callable[[SparkSession, str], DataFrame]

IMPORT_TABLES: dict[str, Job] = {
    "rpms_forms": imports.import_rpms_forms,
    "subjects": imports.register_subjects,
    "entry_status": imports.import_entry_status,
    "client_status": imports.import_client_status,
    "status_log": imports.import_status_log,
    "outcomes": imports.import_outcomes,
    "form_qc": imports.import_form_qc,
    "dictionary": imports.import_dictionary,
    "sites": imports.load_sites,
    "networks": lambda spark, root: imports.load_sites(spark, root).select("network").distinct(),
    "cognitive_sessions": cognition.cognitive_session_table,
}

COMPUTE_TABLES: dict[str, Job] = {
    "study_status": study.study_status,
    "attrition": study.attrition_report,
    "conversion_survival": study.conversion_survival,
    "overdue_visits": study.overdue_visits,
    "dictionary_violations": audit.dictionary_violations,
    "outcome_change": audit.outcome_change,
    "recruitment_status": status.recruitment_status_v2,
    "removal_events": status.removal_events,
    "conversion_status": status.conversion_status,
    "subject_profiles": status.subject_profiles,
    "visit_started": status.visit_started,
    "visit_completion": status.visit_completion,
    "furthest_completed_visit": status.furthest_completed_visit,
    "upload_eligibility": status.upload_eligibility,
    "cognitive_summary": cognition.cognitive_summary,
    "blood_freeze_metrics": cognition.blood_freeze_metrics,
    "fasting_time": cognition.fasting_time,
    "vial_counts": cognition.vial_counts,
    "medication_courses": medication.medication_courses,
    "assessment_times": medication.assessment_times,
}

# Published events: every scheduled visit plus the two off-schedule tables.
PUBLISHED_EVENTS = VISITS + ["conversion", "floating_forms"]
NETWORKS = ["Pronet", "Prescient"]


def _write_all(spark: SparkSession, root: str, out: str, jobs: dict[str, Job]) -> None:
    for name, job in jobs.items():
        sinks.write_table(job(spark, root), f"{out.rstrip('/')}/{name}")


def import_all(spark: SparkSession, root: str, out: str) -> None:
    """Write the imported tables under ``out``; of the forms, only those of changed subjects."""
    refresh.refresh_changed_subjects(spark, root, SubjectTable(spark, f"{out.rstrip('/')}/forms"))
    _write_all(spark, root, out, IMPORT_TABLES)


def compute_all(spark: SparkSession, root: str, out: str) -> None:
    _write_all(spark, root, out, COMPUTE_TABLES)


def publish_all(spark: SparkSession, root: str, out: str, networks: list[str] = NETWORKS,
                events: list[str] = PUBLISHED_EVENTS) -> None:
    """Write the published extracts under ``out``.

    ``combined/network=<n>/visit=<v>``: CSV with header, one wide row per
    subject.  ``date_shifted``: the de-identified cells as Parquet,
    partitioned by network and visit.  ``forms``: one CSV per subject and form.
    ``subjects``: each subject's status, blood and cognition rows.
    """
    out = out.rstrip("/")
    for network in networks:
        for event in events:
            table = exports.combined_visit_export(spark, root, network=network, visit=event)
            (table.write.mode("overwrite").option("header", True)
             .csv(f"{out}/combined/network={network}/visit={event}"))
    roster = imports.subject_roster(spark, root).select("subject_id", "network")
    shifted = (exports.date_shifted_export(spark, root)
               .join(roster, "subject_id", "inner")
               .withColumn("visit", visit_of("event_name")))
    sinks.write_table(shifted, f"{out}/date_shifted", partition_by=["network", "visit"])
    stored.dashboard_form_files(spark, root, f"{out}/forms")
    stored.subject_extracts(spark, root, f"{out}/subjects")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m formweave.runs", description=__doc__.split("\n\n")[0])
    parser.add_argument("stage", choices=["import", "compute", "publish"])
    parser.add_argument("--tables", required=True, help="folder holding the stored input tables")
    parser.add_argument("--out", required=True, help="folder the stage writes its tables to")
    args = parser.parse_args(argv)
    from formweave.session import build_session
    spark = build_session(f"formweave-{args.stage}")
    {"import": import_all, "compute": compute_all, "publish": publish_all}[args.stage](spark, args.tables, args.out)


if __name__ == "__main__":
    main()
