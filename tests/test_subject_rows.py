"""Every subject of the exports gets a cohort and profile row, even one whose
values are all blank.  Subject ids and values are made up for the tests."""

from formweave.operators.subjects import schedule_cohorts, subject_cohorts, subject_profiles

CELLS = "subject_id string, event_name string, variable string, value string, source_mdate timestamp_ntz"


def test_blank_subject_keeps_a_row(spark):
    cells = spark.createDataFrame([
        ("XX1", "screening_arm_2", "chrcrit_included", "1", None),
        ("XX1", "baseline_arm_2", "chrcrit_part", "1", None),
        ("XX1", "screening_arm_2", "chrcrit_part", "2", None),
        ("XX1", "screening_arm_2", "chrdemo_age_mos_hc", "250", None),
        ("XX1", "screening_arm_2", "chrdemo_sexassigned", "3", None),
        ("XX2", "month_1_arm_1", "chrdemo_age_mos_chr", "-3x", None),
        ("XX2", "month_1_arm_1", "chrdemo_age_mos2", "-30", None),
    ], CELLS)
    subjects = spark.createDataFrame([("XX1",), ("XX2",), ("XX3",)], "subject_id string")
    cohorts = {r["subject_id"]: r["cohort"] for r in subject_cohorts(cells, subjects).collect()}
    assert cohorts == {"XX1": "HC", "XX2": "CHR", "XX3": "unknown"}
    schedule = {r["subject_id"]: r["cohort"] for r in schedule_cohorts(cells, subjects).collect()}
    assert schedule == {"XX1": "hc", "XX2": "chr", "XX3": "chr"}
    profiles = {r["subject_id"]: r.asDict() for r in subject_profiles(cells, subjects).collect()}
    assert profiles["XX1"]["age"] == 20 and profiles["XX1"]["gender"] == "Other" and profiles["XX1"]["included"] is True
    assert profiles["XX2"]["age"] == -2 and profiles["XX2"]["gender"] is None
    assert profiles["XX3"] == {"subject_id": "XX3", "consent_date": None, "gender": None, "age": None,
                               "cohort": "unknown", "included": None}
