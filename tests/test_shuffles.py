"""What the large tables cost: how often their rows move between tasks, and what is held in memory before."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from formweave.operators.audit import change_log
from formweave.operators.cells import current_cells
from formweave.operators.exports import form_answers, wide_visit_table
from formweave.operators.forms import csv_answers, entry_status_forms, harmonize_rpms
from formweave.operators.subjects import expected_forms
from formweave.operators.visits import form_completion, form_missingness, form_status
from formweave.plans import audit, exports, stages, status, study


@pytest.fixture(autouse=True)
def joins_as_for_large_tables(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan(df) -> str:
    return df.select("*")._jdf.queryExecution().executedPlan().toString()


def test_current_cells_are_not_sorted_before_they_are_dealt(spark):
    raw = spark.createDataFrame(
        [("AA1", "baseline_arm_1", "x", "1", dt.datetime(2024, 1, 1)), ("AA1", "baseline_arm_1", "x", " 2 ", dt.datetime(2024, 2, 1)),
         ("AA1", "baseline_arm_1", "x", " ", dt.datetime(2024, 3, 1))],
        "subject_id string, redcap_event_name string, variable string, raw_value string, source_mdate timestamp_ntz")
    cells = current_cells(raw)
    assert [tuple(r) for r in cells.select("variable", "value").collect()] == [("x", "2")]
    above, *below = plan(cells).split("Exchange ")
    assert "Aggregate" in above and len(below) == 1 and "Aggregate" not in below[0]


@pytest.mark.parametrize("job", [harmonize_rpms, csv_answers])
def test_csv_cells_move_once_to_their_data_row(spark, job):
    raw = spark.createDataFrame(
        [("AA1", "AA1_sofas.csv", dt.datetime(2024, 1, 1), 1, c, v) for c, v in (("visit", "2"), ("score", "70"), ("score", "70"))],
        "subjectkey string, form_file string, source_mdate timestamp_ntz, row_pos int, column_name string, raw_value string")
    cells = job(raw)
    assert [tuple(r) for r in cells.select("subject_id", "variable", "value").collect()] == [("AA1", "score", "70")]
    with_values = [line for line in plan(cells).splitlines() if "Exchange hashpartitioning(form_file" in line]
    assert not with_values


def test_answers_move_once_to_their_form(spark):
    routed = spark.createDataFrame([("AA1", "baseline_arm_1", "b", "2", "f"), ("AA1", "baseline_arm_1", "a", "1", "f"),
                                    ("AA1", "month_1_arm_1", "a", "3", "f")],
                                   "subject_id string, event_name string, variable string, value string, form_name string")
    timelines = spark.createDataFrame([("AA1", "f", "baseline", 2, None, "file"), ("AA1", "f", "month_1", 3, 31, "file")],
                                      "subject_id string, form_name string, visit string, visit_ord int, day int, file_name string")
    lines = form_answers(routed, timelines)
    assert sorted((r.visit, r.day, [tuple(a) for a in r.answers]) for r in lines.collect()) == [
        ("baseline", 1, [("a", "1"), ("b", "2")]), ("month_1", 31, [("a", "3")])]
    assert plan(lines).count("Exchange ") == 2  # the answers and the timelines


def test_consent_dates_read_only_their_own_answers(spark, tmp_path):
    root = str(tmp_path)
    when = dt.datetime(2024, 1, 1)
    spark.createDataFrame([("AA1", "file", when, 1, "screening_arm_1", "chric_consent_date", "2024-01-05")],
                          "subject_id string, source_file string, source_mdate timestamp_ntz, record_pos int, redcap_event_name string,"
                          " variable string, raw_value string").write.parquet(f"{root}/redcap_cells.parquet")
    spark.createDataFrame([], "subjectkey string, form_file string, source_mdate timestamp_ntz, row_pos int, column_name string,"
                              " raw_value string").write.parquet(f"{root}/rpms_cells.parquet")
    spark.createDataFrame([], "subjectkey string, consent_received string").write.parquet(f"{root}/client_status.parquet")
    built = set(stages._BUILT)
    assert [(r.subject_id, r.consent_date) for r in status.consent_dates(spark, root).collect()] == [("AA1", dt.date(2024, 1, 5))]
    assert set(stages._BUILT) == built


def test_exports_are_dealt_once_for_the_change_log(spark):
    exports = spark.createDataFrame(
        [("AA1", "baseline_arm_1", "x", v, dt.datetime(2024, m, 1)) for m, v in ((1, "1"), (2, " 2 "), (3, "2"))],
        "subject_id string, redcap_event_name string, variable string, raw_value string, source_mdate timestamp_ntz")
    changes = change_log(exports)
    assert [(r.changed_at.month, r.old_value, r.new_value) for r in changes.collect()] == [(2, "1", "2")]
    above, *below = plan(changes).split("Exchange ")
    assert len(below) == 1 and "Aggregate" not in below[0]


def test_answers_are_dealt_once_for_a_wide_table(spark):
    cells = spark.createDataFrame([("AA1", "baseline_arm_1", "a", "1"), ("AA1", "baseline_arm_1", "b", "2"), ("AA2", "baseline_arm_1", "b", "3")],
                                  "subject_id string, event_name string, variable string, value string")
    wide = wide_visit_table(cells, ["a", "b"])
    assert sorted(map(tuple, wide.collect()), key=str) == [("AA1", "1", "2"), ("AA2", None, "3")]
    assert plan(wide).count("Exchange ") == 1


@pytest.fixture
def copy_of_small_tables(sf_small, tmp_path):
    """A folder that no stage has been built for yet."""
    root = tmp_path / "tables"
    root.symlink_to(sf_small)
    return str(root)


@pytest.fixture(scope="module")
def shared_copy_of_small_tables(data_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("shared") / "tables"
    root.symlink_to(f"{data_dir}/sf0.001")
    return str(root)


def built_for(root: str) -> set[str]:
    return {name for _, tables, name in stages._BUILT if tables.startswith(f"{root}@")}


def test_duplicates_read_only_the_identifiers(spark, copy_of_small_tables):
    audit.duplicate_participants(spark, copy_of_small_tables).collect()
    assert built_for(copy_of_small_tables) == {"roster"}


@pytest.mark.parametrize("job", [study.overdue_visits, study.conversion_predictors, study.medication_by_visit])
def test_study_jobs_leave_other_answers_where_they_are(spark, shared_copy_of_small_tables, job):
    job(spark, shared_copy_of_small_tables)
    assert "study_cells" not in built_for(shared_copy_of_small_tables)


@pytest.mark.parametrize("job", [exports.attach_status, exports.visit_status_report, status.recruitment_status_v2, exports.filter_report, exports.form_timelines])
def test_form_system_jobs_leave_other_answers_where_they_are(spark, shared_copy_of_small_tables, job):
    job(spark, shared_copy_of_small_tables)
    assert not {"routed_cells", "export_cells"} & built_for(shared_copy_of_small_tables)


def test_form_names_of_entries_are_worked_out_few_times(spark):
    entries = spark.createDataFrame([("AA1", " Sofas  Followup", 1, 2), ("AA1", "Sofas Followup", 2, 3), ("AA1", "Other", 1, 2)],
                                    "subjectkey string, instrument_name string, visit int, completion_status int")
    known = spark.createDataFrame([("sofas_screening",), ("sofas_followup",)], "form_name string")
    mapped = entry_status_forms(entries, known)
    assert sorted((r.visit, r.form_name) for r in mapped.collect()) == [("baseline", "sofas_followup"), ("screening", "sofas_screening")]
    assert plan(mapped).count("regexp_replace") <= 6


def test_due_forms_stay_where_their_subject_is(spark, sf_small):
    cohorts = spark.createDataFrame([("AA1", "chr")], "subject_id string, cohort string")
    schedule = spark.createDataFrame([("CHR", "baseline", ["f", "g"])], "cohort string, visit string, forms array<string>")
    dictionary = spark.createDataFrame([("f", "fx_1", 1), ("g", "gx_1", 2)], "form_name string, field_name string, field_order int")
    cells = spark.createDataFrame(
        [("AA1", "baseline_arm_1", "fx_complete", "2", "f"), ("AA1", "baseline_arm_1", "gx_missing", "1", "g")],
        "subject_id string, event_name string, variable string, value string, form_name string")
    entered = spark.createDataFrame([], "subject_id string, visit string, form_name string, completion_status int")
    with stages.tasks_by_size(spark, sf_small):
        due = expected_forms(cohorts, schedule)
        status_ = form_status(form_completion(due, cells, dictionary),
                              form_missingness(due, cells, dictionary, entered, entered.select("subject_id")))
        assert sorted((r.form_name, r.complete, r.missing) for r in status_.collect()) == [("f", True, False), ("g", None, True)]
        dealt = re.findall(r"Exchange hashpartitioning\((subject_id#[^)]*)\)", plan(status_))
    assert sum("visit#" in keys for keys in dealt) == 1  # the forms that were answered; due forms aren't dealt again
