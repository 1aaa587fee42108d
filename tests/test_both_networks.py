"""Status and export jobs cover the subjects of the form system and of the CSV network."""

import pytest
from pyspark.sql import functions as F

from formweave.operators.forms import entry_status_forms
from formweave.plans import exports, imports, status
from formweave.sources import tables


@pytest.fixture(scope="module")
def everybody(spark, sf_medium):
    form = tables.redcap_cells(spark, sf_medium, ["subject_id"]).distinct()
    csv = tables.rpms_cells(spark, sf_medium, ["subjectkey"]).distinct()
    return {r[0] for r in form.union(csv).collect()}


@pytest.mark.parametrize("job", [status.recruitment_status_v2, exports.status_chart_table, exports.visit_status_report,
                                 exports.filter_report])
def test_one_row_per_subject_of_both_networks(spark, sf_medium, everybody, job):
    ids = [r[0] for r in job(spark, sf_medium).select("subject_id").collect()]
    assert len(ids) == len(set(ids)) and set(ids) == everybody


def test_csv_subjects_have_a_computed_status(spark, sf_medium):
    csv = status.csv_subjects(spark, sf_medium)
    found = status.recruitment_status_v2(spark, sf_medium).join(csv, "subject_id")
    consent = status.consent_dates(spark, sf_medium).where("consent_date is not null").join(csv, "subject_id")
    assert found.where("consented").count() == consent.count() > 0
    assert found.where("consented and recruitment_status is null").count() == 0
    labels = status.withdrawal_status(spark, sf_medium).join(consent, "subject_id")
    assert labels.where(F.col("withdrawal_status").endswith("_None")).count() == 0


def test_csv_visits_follow_the_entry_status(spark, sf_medium):
    """Some form was entered as complete (2) at each started visit; screening also stands for none."""
    mapped = entry_status_forms(tables.entry_status(spark, sf_medium), imports.known_forms(spark, sf_medium))
    done = mapped.where("completion_status = 2").select("subject_id", F.col("visit").alias("started_visit"))
    started = status.all_visits_started(spark, sf_medium).join(status.csv_subjects(spark, sf_medium), "subject_id")
    later = started.where("started_visit <> 'screening'")
    assert later.count() > 0
    assert later.join(done, ["subject_id", "started_visit"], "left_anti").count() == 0


def test_export_of_the_csv_network_has_its_status(spark, sf_medium):
    wide = exports.combined_visit_export(spark, sf_medium, network="Prescient", visit="baseline")
    assert wide.count() > 0
    assert wide.where("recruitment_status_v2 is not null").count() > 0
