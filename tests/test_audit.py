"""Changes between exports, dictionary checks, scores, documents and times of day, on rows made up for the tests."""

import csv
import datetime as dt
import json
import random

from pyspark.sql import functions as F

from formweave.operators import audit, exports
from formweave.plans import stored
from formweave.plans.audit import dictionary_violations

EXPORT = "subject_id string, redcap_event_name string, variable string, source_mdate timestamp_ntz, raw_value string"
CELLS = "subject_id string, event_name string, variable string, value string"


def test_a_value_that_changes_back_is_logged_twice(spark):
    day = lambda n: dt.datetime(2023, 1, n)
    rows = [("S", "e", "v", day(1), "a"), ("S", "e", "v", day(2), " b\n"), ("S", "e", "v", day(2), "a"), ("S", "e", "v", day(4), "a"),
            ("S", "e", "v", day(5), "a"), ("S", "e", "v", day(6), ""), ("S", "e", "w", day(1), "x"), ("S", "e", "w", day(9), "X"),
            ("S", "f", "v", day(3), "other")] * 2
    random.Random(1).shuffle(rows)
    got = {tuple(r)[2:] for r in audit.change_log(spark.createDataFrame(rows, EXPORT)).collect()}
    assert got == {("v", day(2), "a", "b"), ("v", day(4), "b", "a"), ("v", day(6), "a", ""), ("w", day(9), "x", "X")}


def test_each_dictionary_rule(spark):
    fields = [("choice", "1, Yes | 2, No, never", None), ("day", None, "date_ymd"), ("moment", None, "datetime_ymd"), ("clock", None, "time"),
              ("whole", None, "integer"), ("real", None, "number"), ("free", None, None)]
    dictionary = spark.createDataFrame(
        [(i, name, "f", "text", "", choices, kind) for i, (name, choices, kind) in enumerate(fields)] + [(99, "day", "g", "text", "", None, "integer")],
        "field_order long, field_name string, form_name string, field_type string, field_label string, "
        "select_choices_or_calculations string, text_validation_type_or_show_slider_number string")
    good = {"choice": ["1", "2", "-3"], "day": ["2023-02-28", "1909-09-09"], "moment": ["2023-02-28 23:59"], "clock": ["00:00"],
            "whole": ["-7", "007"], "real": ["1.", ".5", "-2.5", "3"], "free": ["anything"], "x_complete": ["9"], "x_missing": ["9"]}
    bad = {"choice": ["3", "1 "], "day": ["2023-02-30", "28/02/2023"], "moment": ["2023-02-28 24:00", "2023-02-28"], "clock": ["7:30", "23:60"],
           "whole": ["1.0", "--1"], "real": ["1.2.3", ".", "-"], "Day": ["2023-02-28"], "unknown": ["-3"]}
    problem = lambda name: {"choice": "bad_choice", "Day": "unknown_field", "unknown": "unknown_field"}.get(name, "bad_value")
    cells = spark.createDataFrame([("AA1", "e", n, v) for part in (good, bad) for n, vs in part.items() for v in vs], CELLS)
    found = audit.violations(cells.withColumn("source_mdate", F.lit(None).cast("timestamp_ntz")), dictionary)
    assert {(r.variable, r.value, r.problem) for r in found.collect()} == {(n, v, problem(n)) for n, vs in bad.items() for v in vs}


def test_bad_cells_can_be_read_back(spark, sf_small):
    from formweave.plans.audit import quarantined_cells
    kept, counted = quarantined_cells(spark, sf_small), dictionary_violations(spark, sf_small)
    assert kept.count() == counted.agg(F.sum("n_cells")).first()[0] > 0


def test_change_from_the_own_baseline(spark):
    row = lambda s, event, value, kind="Float": (s, "f", "v", event, value, kind)
    rows = [row("A", "baseline_arm_1", "10"), row("A", "month_1_arm_1", "12"), row("B", "baseline_arm_1", "20"), row("B", "month_1_arm_1", "26"),
            row("C", "month_1_arm_1", "1.5"), row("A", "month_2_arm_1", "9"), row("D", "month_1_arm_2", "5", "Integer"),
            row("E", "month_1_arm_1", "x"), row("E", "floating_forms_arm_1", "3"), row("E", "month_1_arm_1", "2023-01-01", "Date")]
    table = spark.createDataFrame(rows, "subject_id string, form_name string, variable string, redcap_event_name string, value string, data_type string")
    got = {(r.cohort, r.visit): (r.n_subjects, round(r.mean_score, 6), r.n_paired, r.mean_change, r.sd_change and round(r.sd_change, 6))
           for r in audit.outcome_change(audit.scores(table)).collect()}
    assert got == {("CHR", "baseline"): (2, 15.0, 2, 0.0, 0.0), ("CHR", "month_1"): (3, 13.166667, 2, 4.0, 2.828427),
                   ("CHR", "month_2"): (1, 9.0, 1, -1.0, None), ("HC", "month_1"): (1, 5.0, 0, None, None)}


def test_form_files_hold_the_answers_and_replace_earlier_ones(spark, sf_small, tmp_path):
    for _ in range(2):
        lines = stored.dashboard_form_files(spark, sf_small, str(tmp_path / "files")).collect()
    expected = {}
    for r in lines:
        expected.setdefault(f"{r.file_name}.csv", []).append((r.day, r.visit, {a.variable: a.value for a in r.answers}))
    files = {p.name: p for p in (tmp_path / "files").glob("*.csv")}
    assert set(files) == set(expected) and len(files) > 10
    for name, path in files.items():
        with open(path, newline="", encoding="utf-8") as f:
            read = [(int(r["day"]), r["visit"], {k: v for k, v in list(r.items())[6:] if v}) for r in csv.DictReader(f)]
        assert sorted(read, key=repr) == sorted(((d, v, {k: x for k, x in a.items() if x}) for d, v, a in expected[name]), key=repr)


def test_inclusion_and_arms_in_form_answers(spark):
    form = exports.INCLUSION_FORM
    cells = [("A", "screening_arm_1", "chrcrit_excluded", "1"), ("A", "baseline_arm_1", "v", "one"), ("A", "baseline_arm_2", "v", "two"),
             ("A", "baseline_arm_2", "V", "3.0"), ("A", "baseline_arm_1", "gone", "nan"), ("B", "screening_arm_1", "v", "x")]
    routed = spark.createDataFrame([(*c, form) for c in cells], CELLS + ", form_name string")
    nobody = spark.createDataFrame([], "subject_id string, consent_date date")
    got = exports.form_answers(routed, exports.form_timelines(routed, nobody)).collect()
    assert {(r.subject_id, r.visit, r.day): dict(r.answers) for r in got} == {
        ("A", "screening", 1): {"chrcrit_excluded": "1", "included_excluded": "0"}, ("A", "baseline", 2): {"V": "3", "included_excluded": "0", "v": "one"}}


def test_people_registered_twice_are_linked_through_others(spark):
    from formweave.operators import identity
    chain = [(f"{'AB'[i % 2]}A{i:03}", "e", "chrguid_guid" if i % 3 else "chrguid_pseudoguid", f"Id{i + j}") for i in range(40) for j in (0, 1)]
    cells = spark.createDataFrame(chain + [("ZZ1", "e", "chrguid_guid", "own"), ("ZZ1", "e", "chrguid_pseudoguid", "own2"), ("ZZ2", "e", "chrguid_guid", "-3"),
                                           ("ZZ3", "e", "chrguid_guid", "-3"), ("YY1", "e", "chrguid_guid", "x"), ("YY2", "f", "chrguid_pseudoguid", "X")], CELLS)
    pairs = identity.identifiers(cells)
    got = identity.duplicate_participants(pairs, identity.linked_groups(pairs, lambda df: df.checkpoint())).collect()
    groups = {r.subject_id: (r.group_id, r.n_subjects, r.n_sites) for r in got}
    assert groups == {c[0]: ("AA000", 40, 2) for c in chain} | {"YY1": ("YY1", 2, 1), "YY2": ("YY1", 2, 1)}
    assert {r.subject_id: r.shared_ids for r in got}["AA002"] == ["ID2", "ID3"]


def test_one_damaged_outcome_file_gives_one_reject(spark, tmp_path):
    from formweave.sources.files import read_outcome_files
    good = "variable,redcap_event_name,value,data_type,more\ntotal,baseline_arm_1,007,Integer,x\nnote,baseline_arm_1,\"a, b\",String,\n"
    for subject, form, content in (("S1", "bprs", good.encode()), ("S2", "bprs", b"variable,value\n\xff\xfe,1\n"), ("S3", "oasis", good.encode())):
        folder = tmp_path / subject / "surveys"
        folder.mkdir(parents=True)
        (folder / f"{form}.csv").write_bytes(content)
    rows, rejects = read_outcome_files(spark, str(tmp_path))
    assert {(r.subject_id, r.form_name, r.variable, r.value) for r in rows.collect()} == {
        (s, f, v, x) for s, f in (("S1", "bprs"), ("S3", "oasis")) for v, x in (("total", "007"), ("note", "a, b"))}
    found = rejects.collect()
    assert len(found) == 1 and found[0].source_file.endswith("S2/surveys/bprs.csv") and found[0].reason
