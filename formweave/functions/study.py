"""Study vocabulary: visit order, capture-system codes and fixed value lists.

These are the study's own definitions; jobs that need a different protocol
pass their own lists.
"""

from __future__ import annotations

# The 16 scheduled visits in protocol order.
VISITS = [
    "screening", "baseline",
    "month_1", "month_2", "month_3", "month_4", "month_5", "month_6",
    "month_7", "month_8", "month_9", "month_10", "month_11", "month_12",
    "month_18", "month_24",
]

# Event stems that are not scheduled visits.
OFF_SCHEDULE_EVENTS = ["floating_forms", "conversion", "unknown", "other_study"]

# RPMS visit codes: 1 screening, 2 baseline, 3-14 months 1-12, 15 month 18,
# 16 month 24, 98 conversion, 99 floating forms; anything else is unknown.
RPMS_VISIT_CODES = {1: "screening", 2: "baseline", **{2 + m: f"month_{m}" for m in range(1, 13)},
                    15: "month_18", 16: "month_24", 98: "conversion", 99: "floating_forms"}

# Visit codes of entry-status records: also other studies, and both consents at screening.
ENTRY_STATUS_VISIT_CODES = {**RPMS_VISIT_CODES, 17: "other_study", 22: "other_study", 100: "screening", 101: "screening"}

# Administrative columns every RPMS form CSV carries; they are not answers.
RPMS_ADMIN_COLUMNS = ["LastModifiedDate", "subjectkey", "interview_date",
                      "interview_age", "gender", "visit"]

# Networks and the capture system each one uses.
NETWORK_SYSTEMS = {"Pronet": "REDCap", "Prescient": "RPMS"}

# Visits at which the cognitive battery is given.
COGNITIVE_VISITS = ["baseline", "month_2", "month_6", "month_12", "month_24"]

# The eight cognitive tests of the battery.
COGNITIVE_TESTS = ["mpract", "spcptn90", "er40", "sfnb2", "digsym", "volt", "sctap", "pllt"]

# Cognitive battery labels kept as they are; anything else is UNKNOWN.
COGNITIVE_BATTERIES = ["SPLLT", "NOSPLLT", "nda"]

# Milestone visits charted as "reached".
MILESTONES = ["baseline", "month_1", "month_2", "month_6", "month_12", "month_18"]

# Forms never required for a visit to count as completed.
NOT_REQUIRED_FORMS = ["coenrollment_form", "sociodemographics"]

# Baseline forms that count towards a valid baseline.
BASELINE_FORMS = [
    "assist", "blood_sample_preanalytic_quality_assurance", "bprs", "cbc_with_differential", "cdss", "cssrs_baseline",
    "current_health_status", "daily_activity_and_saliva_sample_collection", "eeg_run_sheet", "global_functioning_role_scale",
    "global_functioning_social_scale", "iq_assessment_wasiii_wiscv_waisiv", "item_promis_for_sleep", "mri_run_sheet", "nsipr",
    "oasis", "penncnb", "perceived_discrimination_scale", "perceived_stress_scale", "pgis", "premorbid_iq_reading_accuracy",
    "pubertal_developmental_scale", "scid5_psychosis_mood_substance_abuse", "speech_sampling_run_sheet",
]

# In-band missing codes, by consumer.
MEDICATION_MISSING_VALUES = ["-3", "-9", "99999", "999999"]
CSV_MISSING_VALUES = ["-3", "-9"]
OUTCOME_MISSING_VALUES = ["-300", "-900", "03/03/1903", "09/09/1909"]
ELIGIBILITY_MISSING_VALUES = ["-3", "-9", "1903-03-03", "1909-09-09"]

# Sentinel dates that stand for "missing" and must never be shifted.
SENTINEL_DATES = ["1903-03-03", "1909-09-09"]

# Export null markers blanked before publishing.
EXPORT_NULL_MARKERS = ["nan", "None", "NaT", "NoneRaw"]

# Answers that tell a subject's status, besides dates, form flags and the missing-data form.
AGE_VARIABLES = ["chrdemo_age_mos_chr", "chrdemo_age_mos_hc", "chrdemo_age_mos2"]
STATUS_VARIABLES = ["chrcrit_part", "chrcrit_included", "chrdemo_sexassigned", *AGE_VARIABLES, "chrconv_conv",
                    "statusform_withdrawal", "chr_statusform_screenfail", "chrguid_guid", "chrguid_pseudoguid"]

# Blood and saliva vial volume variables.
BLOOD_VIAL_VARIABLES = (["chrblood_bc1vol"] + [f"chrblood_pl{i}vol" for i in range(1, 7)]
                        + [f"chrblood_se{i}vol" for i in range(1, 4)]
                        + [f"chrblood_wb{i}vol" for i in range(1, 4)])
SALIVA_VIAL_VARIABLES = [f"chrsaliva_vol{i}{s}" for i in range(1, 4) for s in "ab"]

# Blood time-to-freeze variables, by sample type.
FREEZE_VARIABLES = {"buffy": "chrblood_buffy_freeze", "serum": "chrblood_serum_freeze",
                    "plasma": "chrblood_plasma_freeze", "wholeblood": "chrblood_wholeblood_freeze"}

# Leading columns of a dashboard file.
DASHBOARD_COLUMNS = ["reftime", "day", "timeofday", "weekday", "subject_id"]
