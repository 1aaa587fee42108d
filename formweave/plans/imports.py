"""Import jobs: raw feeds to typed tables, plus the completeness report.

Each job takes a session and the folder holding the stored tables and returns
a lazy DataFrame; writing is left to the caller (see ``formweave.sinks``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formweave.functions.columns import site_of, visit_of
from formweave.operators import cells as cell_ops
from formweave.operators import forms as form_ops
from formweave.operators import imports as import_ops
from formweave.operators import subjects as subject_ops
from formweave.operators.cells import UNCATEGORIZED
from formweave.plans.common import cells, routed_cells
from formweave.sources import tables


def forms_from_raw(raw: DataFrame, dictionary: DataFrame, with_payload: bool = True) -> DataFrame:
    """Form rows built from raw form-system cells (the redcap_cells layout).

    Carries the payload map (``form_data``, when asked for), its size, the
    completeness measures and the subject's latest export time.
    """
    forms = form_ops.build_forms(cell_ops.route_cells(cell_ops.current_cells(raw), dictionary),
                                 dictionary, with_payload=with_payload)
    mdates = form_ops.subject_mdates(raw)
    cols = ["subject_id", "form_name", "event_name"]
    if with_payload:
        cols += ["form_data", F.size("form_data").cast("int").alias("n_variables")]
    else:
        cols += [F.col("variables_with_data").alias("n_variables")]
    return (forms.join(mdates, "subject_id", "left")
            .select(*cols, "variables_with_data", "variables_without_data", "total_variables",
                    "percent_complete", "source_mdate"))


def forms_table(spark: SparkSession, root: str, with_payload: bool = True) -> DataFrame:
    """The stored ``forms`` table: one row per subject, form and event.

    ``formweave.plans.refresh`` keeps it current by replacing the rows of
    subjects whose exports changed.
    """
    raw = tables.redcap_cells(spark, root, ["subject_id", "redcap_event_name", "variable",
                                            "raw_value", "source_mdate"])
    return forms_from_raw(raw, tables.dictionary(spark, root), with_payload)


def import_redcap_forms(spark: SparkSession, root: str) -> DataFrame:
    """The forms table without its payload column; ``n_variables`` is the payload's size."""
    return forms_table(spark, root).drop("form_data")


def build_forms(spark: SparkSession, root: str) -> DataFrame:
    """Completeness of every present form row of the form system."""
    forms = form_ops.build_forms(routed_cells(spark, root), tables.dictionary(spark, root))
    return (forms.select("subject_id", "form_name", "event_name", F.size("form_data").alias("variables_with_data"),
                    "variables_without_data", "total_variables", "percent_complete"))


def import_rpms_forms(spark: SparkSession, root: str) -> DataFrame:
    """CSV form files as one row per subject, form and event."""
    return (form_ops.rpms_forms(tables.rpms_cells(spark, root))
            .select("subject_id", "form_name", "event_name", "variables_with_data",
                    "variables_without_data", "total_variables", "percent_complete"))


def rpms_completeness(spark: SparkSession, root: str) -> DataFrame:
    return form_ops.rpms_completeness(tables.rpms_cells(spark, root))


def harmonize_rpms(spark: SparkSession, root: str) -> DataFrame:
    return form_ops.harmonize_rpms(tables.rpms_cells(spark, root))


def known_forms(spark: SparkSession, root: str) -> DataFrame:
    """Form names the protocol knows: dictionary forms and scheduled forms."""
    d = tables.dictionary(spark, root).select("form_name")
    s = tables.schedule(spark, root).select(F.explode("forms").alias("form_name"))
    return d.union(s).distinct()


def import_entry_status(spark: SparkSession, root: str) -> DataFrame:
    """Entry-status rows mapped to forms and events (unknown instruments dropped)."""
    mapped = form_ops.entry_status_forms(tables.entry_status(spark, root), known_forms(spark, root))
    arms = form_ops.rpms_arms(form_ops.rpms_rows(tables.rpms_cells(spark, root)))
    return (mapped.join(arms, "subject_id", "left")
            .select("subject_id", "form_name", "visit",
                    F.concat("visit", F.lit("_arm_"), F.coalesce("arm", F.lit(1)).cast("string"))
                    .alias("event_name"), "visit_code", "completion_status"))


def completion_variables(spark: SparkSession, root: str) -> DataFrame:
    mapped = form_ops.entry_status_forms(tables.entry_status(spark, root), known_forms(spark, root))
    arms = form_ops.rpms_arms(form_ops.rpms_rows(tables.rpms_cells(spark, root)))
    return form_ops.completion_variables(mapped, arms)


def route_variables(spark: SparkSession, root: str) -> DataFrame:
    return cell_ops.route_variables(tables.redcap_cells(spark, root, ["variable"]),
                                    tables.dictionary(spark, root))


def infer_cell_types(spark: SparkSession, root: str) -> DataFrame:
    """Typed, canonical values of every non-blank cell of both feeds."""
    redcap = cell_ops.infer_cell_types(
        tables.redcap_cells(spark, root, ["subject_id", "variable", "raw_value"]), "redcap", "redcap_cells")
    rpms = cell_ops.infer_cell_types(
        tables.rpms_cells(spark, root, ["subjectkey", "column_name", "raw_value"])
        .select(F.col("subjectkey").alias("subject_id"), F.col("column_name").alias("variable"), "raw_value"),
        "rpms", "rpms_cells")
    return redcap.unionByName(rpms)


def import_client_status(spark: SparkSession, root: str) -> DataFrame:
    return import_ops.load_client_status(tables.client_status(spark, root))


def import_status_log(spark: SparkSession, root: str) -> DataFrame:
    return import_ops.load_status_log(tables.status_log(spark, root))


def import_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return import_ops.load_outcomes(tables.outcomes(spark, root))


def import_form_qc(spark: SparkSession, root: str) -> DataFrame:
    pairs = import_ops.schedule_pairs(tables.schedule(spark, root))
    return import_ops.classify_form_qc(tables.qc_tracker(spark, root), pairs)


def import_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return import_ops.strip_html(tables.dictionary(spark, root))


def load_sites(spark: SparkSession, root: str) -> DataFrame:
    return import_ops.load_sites(tables.sites(spark, root))


def register_subjects(spark: SparkSession, root: str) -> DataFrame:
    return subject_ops.register_subjects(tables.redcap_cells(spark, root, ["subject_id"]),
                                         tables.rpms_cells(spark, root, ["subjectkey", "raw_value"]),
                                         tables.sites(spark, root))


def subject_roster(spark: SparkSession, root: str, network: str | None = None,
                   site_id: str | None = None) -> DataFrame:
    return subject_ops.subject_roster(register_subjects(spark, root), tables.sites(spark, root),
                                      network=network, site_id=site_id)


def form_completeness_by_site_visit(spark: SparkSession, root: str) -> DataFrame:
    """Mean form completeness by site and visit across both capture systems.

    Form rows of the JSON form system (without 'uncategorized') and of the
    CSV feed are unioned and aggregated per (site, visit).  Partial
    aggregation runs before the only shuffle on (site, visit).
    """
    redcap = (form_ops.build_forms(routed_cells(spark, root), tables.dictionary(spark, root),
                                   with_payload=False)
              .where(F.col("form_name") != UNCATEGORIZED)
              .select("subject_id", "event_name", "percent_complete"))
    rpms = (form_ops.rpms_forms(tables.rpms_cells(spark, root))
            .select("subject_id", "event_name", "percent_complete"))
    rows = redcap.unionByName(rpms)
    return (rows.select(site_of("subject_id").alias("site_id"), visit_of("event_name").alias("visit"),
                        "subject_id", "percent_complete")
            .groupBy("site_id", "visit")
            .agg(F.count_distinct("subject_id").alias("n_subjects"),
                 F.count(F.lit(1)).alias("n_forms"),
                 F.avg("percent_complete").alias("mean_percent_complete")))
