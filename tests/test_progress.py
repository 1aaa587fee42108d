"""Status, removals, survival and overdue visits on participants made up for the tests, and over the stored tables."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from formweave.operators import progress
from formweave.operators.cells import route_cells
from formweave.plans import study

CELLS = "subject_id string, event_name string, variable string, value string, form_name string"
DATES = "subject_id string, visit string, visit_ord int, visit_date date"
DAY = dt.date(2023, 1, 1)


def test_every_removal_rule(spark):
    month = lambda n: DAY + dt.timedelta(days=30 * n)
    rows = [
        ("date", "floating_forms_arm_1", "statusform_withdrawal", "2023-02-03"),
        ("date", "floating_forms_arm_1", "chr_subject_date_of_withdrawal", "2023-01-01"),
        ("other_date", "floating_forms_arm_1", "statusform_withdrawal", "unknown"),
        ("other_date", "floating_forms_arm_1", "chr_subject_date_of_withdrawal", "2023-01-02"),
        ("undated", "floating_forms_arm_1", "chr_subject_date_of_withdrawal", "1909-09-09"),
        ("elsewhere", "baseline_arm_1", "statusform_withdrawal", "2023-02-03"),
        ("fail", "floating_forms_arm_2", "chr_statusform_screenfail", "1"), ("fail", "baseline_arm_2", "chrmiss_withdrawn", "1"),
        ("flag", "month_1_arm_1", "chrmiss_withdrawn", "1"), ("flag", "baseline_arm_1", "chrmiss_discon", "1"),
        ("code", "month_1_arm_1", "chrmiss_time_spec", "A10"), ("code9", "month_1_arm_1", "chrmiss_time_spec", "A9"),
        ("words", "month_1_arm_1", "chrmiss_discon_spec", "moved"), ("words", "month_1_arm_1", "chrmiss_withdrawn_spec", "tired"),
        ("stays", "month_1_arm_1", "chrmiss_withdrawn", "0"), ("off", "conversion_arm_1", "chrmiss_withdrawn", "1")]
    cells = spark.createDataFrame([(*r, "missing_data") for r in rows], CELLS)
    anchors = spark.createDataFrame([(s, v, o, month(n)) for s in ("date", "other_date") for v, o, n in
                                     (("baseline", 2, 0), ("month_1", 3, 1), ("month_2", 4, 2))], DATES)
    dates = spark.createDataFrame([("flag", "baseline", DAY)], "subject_id string, visit string, earliest_date date")
    got = {r.subject_id: (r.removed_visit, r.reason, r.removed_date) for r in progress.form_removals(cells, anchors, dates).collect()}
    assert got == {
        "date": ("month_1", "withdrawn", dt.date(2023, 2, 3)), "other_date": ("baseline", "withdrawn", dt.date(2023, 1, 2)),
        "undated": ("uncategorized", "withdrawn", dt.date(1909, 9, 9)), "fail": ("screening", "screen_fail", None),
        "flag": ("baseline", "discontinued", DAY), "code": ("month_1", "discontinued", None),
        "code9": ("month_1", "withdrawn", None), "words": ("month_1", "tired", None)}


def test_survival_equals_a_plain_estimate(spark):
    pick = random.Random(4)
    times = [(pick.choice("ab") if pick.random() < .8 else None, pick.randint(0, 12), pick.random() < .5) for _ in range(200)]
    times += [("all", 3, True), ("all", 3, True), ("censored", 5, False)]
    want = set()
    for group in {g for g, *_ in times}:
        share = 1.0
        for day in sorted({t for g, t, converted in times if g == group and converted}):
            at_risk = sum(g == group and t >= day for g, t, _ in times)
            events = sum(g == group and t == day and converted for g, t, converted in times)
            share *= 1 - events / at_risk
            want.add((group, day, at_risk, events, round(share, 9)))
    got = progress.survival(spark.createDataFrame(times, "gender string, time int, converted boolean"), ["gender"]).collect()
    assert {(r.gender, r.day, r.at_risk, r.n_converted, round(r.survival, 9)) for r in got} == want and len(got) == len(want)


def test_overdue_visits_follow_the_schedule(spark):
    roster = spark.createDataFrame([(s, s[:2]) for s in ("AA1", "AA2", "AA3", "AA4", "AA5")], "subject_id string, site_id string")
    status = spark.createDataFrame([("AA1", "CHR", "baseline"), ("AA2", "HC", "baseline"), ("AA3", "CHR", "month_24"),
                                    ("AA4", "CHR", "baseline"), ("AA5", "unknown", "month_1")],
                                   "subject_id string, cohort string, started_visit string")
    removed = spark.createDataFrame([("AA4",)], "subject_id string")
    dates = spark.createDataFrame([(s, "baseline", dt.date(2023, 1, 31)) for s in ("AA1", "AA2", "AA3", "AA4", "AA5")],
                                  "subject_id string, visit string, earliest_date date")
    schedule = spark.createDataFrame([("chr", "month_1", ["f"]), ("chr", "month_2", []), ("chr", "month_3", ["f"]), ("hc", "month_1", []),
                                      ("hc", "month_2", ["f"]), ("chr", "screening", ["f"])], "cohort string, visit string, forms array<string>")
    due = lambda day: {tuple(r)[1:] for r in progress.overdue_visits(roster, status, removed, dates, schedule, F.lit(day)).collect()}
    assert due(dt.date(2023, 2, 28)) == set()
    first = ("AA1", "month_1", dt.date(2023, 2, 28), 32)
    assert due(dt.date(2023, 4, 1)) == {first, ("AA2", "month_2", dt.date(2023, 3, 31), 1)}


def test_qualifying_baseline_forms(spark):
    dictionary = spark.createDataFrame([(1, "chrbprs_a", "bprs"), (2, "chroasis_a", "oasis")], "field_order long, field_name string, form_name string")
    cells = [("S1", "baseline_arm_1", "bprs_complete", "2"), ("S1", "baseline_arm_1", "oasis_complete", "2"),
             ("S1", "baseline_arm_1", "chroasis_missing", "1"), ("S1", "baseline_arm_1", "chroasis_a", "4"),
             ("S1", "baseline_arm_2", "guid_form_complete", "2"), ("S2", "month_1_arm_1", "bprs_complete", "2"),
             ("S3", "baseline_arm_2", "bprs_complete", "1"), ("C1", "baseline_arm_1", "bprs_complete", "2")]
    routed = route_cells(spark.createDataFrame(cells, "subject_id string, event_name string, variable string, value string"), dictionary)
    entry = spark.createDataFrame([("C1", "Oasis", 2, 2), ("C1", "Bprs", 2, 3), ("C1", "Pgis", 3, 2)],
                                  "subjectkey string, instrument_name string, visit int, completion_status int")
    ids = spark.createDataFrame([("C1",)], "subject_id string")
    everyone = spark.createDataFrame([("S1",), ("S2",), ("S3",), ("C1",)], "subject_id string")
    got = progress.valid_baseline_forms(everyone, routed, dictionary, progress.entered_forms(entry), ids).collect()
    assert {r.subject_id: r.valid_forms for r in got} == {"S1": ["bprs"], "S2": None, "S3": [], "C1": ["oasis"]}


def test_overrides_win_over_computed_values(spark, sf_small):
    computed = {r.subject_id: r for r in study.study_status(spark, sf_small).collect()}
    assert set(computed) == {r.subject_id for r in study.roster(spark, sf_small).collect()}
    one = next(s for s, r in sorted(computed.items()) if not r.converted and r.recruitment_status != "recruited" and not r.negative_screen)
    two = next(s for s in sorted(computed) if s != one)
    found = {r.subject_id: r for r in study.study_status(
        spark, sf_small, converted=spark.createDataFrame([(one,), ("nobody",)], "subject_id string"),
        recruitment=spark.createDataFrame([(two, "by hand")], "subject_id string, recruitment_status string")).collect()}
    assert found[one].converted and found[one].recruited and found[one].recruitment_status == "recruited"
    assert found[two].recruitment_status == "by hand"
    assert {s for s in computed if found[s] != computed[s]} == {one, two}


def test_shares_of_each_site_add_up(spark, sf_medium, odd_dir):
    for root in (sf_medium, odd_dir):
        report = study.attrition_report(spark, root)
        sums = report.groupBy("site_id").agg(F.sum("share").alias("share"), F.sum("n_subjects").alias("n")).collect()
        assert all(abs(r.share - 1) < 1e-9 for r in sums) and sum(r.n for r in sums) == study.roster(spark, root).count()
        assert os.path.basename(root) == "odd" or report.where("removed_visit is null").count() > 0
