"""Subject status: conversion, removal, withdrawal, recruitment funnel and
upload eligibility.

Evidence from several rules is unioned into one long frame and ranked with
``min_by`` per subject, so every rule costs one pass and the ranking is a
single aggregation with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formweave.functions.columns import (dimension, parse_number, parse_ymd, parse_ymd_prefix, site_of, visit_of,
                                         visit_ord)
from formweave.functions.study import VISITS
from formweave.operators.visits import nearest_visit

CONVERSION_FORM = "conversion_form"


def conversion_status(cells: DataFrame, anchor_dates: DataFrame, subjects: DataFrame) -> DataFrame:
    """Converted flag, date, nearest visit and evidence source per subject.

    Converted when 'chrconv_conv' is '1' or 'chrconv_interview_date' holds a
    date in 1950 or later; the earliest such date is the conversion date and
    its nearest dated visit the conversion visit.
    """
    conv_date = F.when((F.col("variable") == "chrconv_interview_date")
                       & (F.year(parse_ymd("value")) >= 1950), parse_ymd("value"))
    agg = (cells.where(F.col("variable").isin("chrconv_conv", "chrconv_interview_date"))
           .groupBy("subject_id")
           .agg(F.max((F.col("variable") == "chrconv_conv") & (F.col("value") == "1")).alias("flag"),
                F.min(conv_date).alias("conversion_date")))
    base = (subjects.select("subject_id").distinct().join(agg, "subject_id", "left")
            .withColumn("converted", F.coalesce(F.col("flag") | F.col("conversion_date").isNotNull(),
                                                F.lit(False))))
    targets = base.where(F.col("conversion_date").isNotNull()).select(
        "subject_id", F.col("conversion_date").alias("target_date"))
    near = nearest_visit(targets, anchor_dates).select("subject_id", F.col("nearest_visit").alias("converted_visit"))
    return (base.join(near, "subject_id", "left")
            .select("subject_id", "converted", "conversion_date", "converted_visit",
                    F.when(F.col("converted"), F.lit(CONVERSION_FORM)).alias("source")))


def apply_conversion_overrides(conversion: DataFrame, overrides: DataFrame | None,
                               force_flag: bool = False) -> DataFrame:
    """Apply manual conversion overrides (subject_id) as a visit label.

    By default only the visit becomes 'overidden' (the study's label); with
    ``force_flag`` the subject is also marked converted.
    """
    if overrides is None:
        return conversion
    o = overrides.select("subject_id").distinct().withColumn("_o", F.lit(True))
    j = conversion.join(o, "subject_id", "left")
    flag = F.col("converted") | F.col("_o").isNotNull() if force_flag else F.col("converted")
    return j.select("subject_id", flag.alias("converted"), "conversion_date",
                    F.when(F.col("_o").isNotNull(), F.lit("overidden")).otherwise(F.col("converted_visit"))
                    .alias("converted_visit"), "source")


MILESTONE_COLUMNS = ["consent_received", "baseline"] + [f"month_{m}" for m in range(1, 13)] + ["month_18", "month_24"]
REMOVAL_COLUMNS = [("withdrawn", "withdrawn"), ("discontinued", "discontinued"),
                   ("lost_to_follow_up", "lost_to_follow_up")]


def client_status_removals(client: DataFrame) -> DataFrame:
    """Removals of CSV subjects from parsed client-status dates.

    The first present of withdrawn, discontinued and lost to follow-up gives
    the reason and date; the event is the last milestone visit with a date,
    else screening.
    """
    reason = F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(r)) for c, r in REMOVAL_COLUMNS])
    date = F.coalesce(*[F.col(c) for c, _ in REMOVAL_COLUMNS])
    visit_cols = [c for c in MILESTONE_COLUMNS if c in client.columns and c != "consent_received"]
    last = F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in reversed(visit_cols)],
                      F.lit("screening"))
    return (client.where(reason.isNotNull())
            .select("subject_id", F.lit(True).alias("removed"),
                    F.to_timestamp_ntz(date).alias("removed_date"), last.alias("removed_event"),
                    reason.alias("removed_reason"), F.lit("client_status").alias("removed_info_source")))


FLOATING_SOURCE = "floating_forms(statusform_withdrawal)"
MISSING_FORM_SOURCE = "missing_data_form"


def form_removals(routed: DataFrame, anchor_dates: DataFrame) -> DataFrame:
    """Removals of form-system subjects from ranked evidence.

    1. A withdrawal date on a floating form ('statusform_withdrawal' of ten
       or more characters, status form first; then
       'chr_subject_date_of_withdrawal'): reason withdrawn, event the nearest
       visit, else 'uncategorized'.
    2. 'chr_statusform_screenfail' = 1: screening, screen_fail, no date.
    3. The earliest visit whose missing-data form says withdrawn or
       discontinued (flags, time codes A9/A10, then free-text reasons); the
       date is that visit's earliest date.
    """
    v, var, form = F.col("value"), F.col("variable"), F.col("form_name")
    w_rank = (F.when((var == "statusform_withdrawal") & (form == "status_form") & (F.length(v) >= 10), 1)
              .when((var == "statusform_withdrawal") & (form == "uncategorized") & (F.length(v) >= 10), 2)
              .when(var == "chr_subject_date_of_withdrawal", 3))
    withdrawals = (routed.withColumn("rule", w_rank).where(F.col("rule").isNotNull())
                   .withColumn("date", parse_ymd_prefix(v))
                   .groupBy("subject_id")
                   .agg(F.min_by(F.col("date"), F.struct("rule", "event_name")).alias("date")))
    near = nearest_visit(withdrawals.select("subject_id", F.col("date").alias("target_date")), anchor_dates)
    floating = (withdrawals.join(near.select("subject_id", "nearest_visit"), "subject_id", "left")
                .select("subject_id", F.lit(1).alias("src"), F.lit(0).alias("vo"), F.lit(1).alias("rule"),
                        F.to_timestamp_ntz("date").alias("removed_date"),
                        F.coalesce("nearest_visit", F.lit("uncategorized")).alias("removed_event"),
                        F.lit("withdrawn").alias("removed_reason"), F.lit(FLOATING_SOURCE).alias("removed_info_source")))
    screenfail = (routed.where((var == "chr_statusform_screenfail") & (v == "1"))
                  .select("subject_id").distinct()
                  .select("subject_id", F.lit(1).alias("src"), F.lit(0).alias("vo"), F.lit(2).alias("rule"),
                          F.lit(None).cast("timestamp_ntz").alias("removed_date"),
                          F.lit("screening").alias("removed_event"), F.lit("screen_fail").alias("removed_reason"),
                          F.lit(FLOATING_SOURCE).alias("removed_info_source")))
    miss_rule = (F.when((var == "chrmiss_withdrawn") & (v == "1"), F.struct(F.lit(1).alias("r"), F.lit("withdrawn").alias("why")))
                 .when((var == "chrmiss_discon") & (v == "1"), F.struct(F.lit(2).alias("r"), F.lit("discontinued").alias("why")))
                 .when((var == "chrmiss_time_spec") & (v == "A9"), F.struct(F.lit(3).alias("r"), F.lit("withdrawn").alias("why")))
                 .when((var == "chrmiss_time_spec") & (v == "A10"), F.struct(F.lit(3).alias("r"), F.lit("discontinued").alias("why")))
                 .when(var == "chrmiss_withdrawn_spec", F.struct(F.lit(4).alias("r"), v.alias("why")))
                 .when(var == "chrmiss_discon_spec", F.struct(F.lit(5).alias("r"), v.alias("why"))))
    best_miss = (routed.where(form == "missing_data").withColumn("m", miss_rule).where(F.col("m").isNotNull())
                 .withColumn("visit", visit_of("event_name"))
                 .withColumn("vo", F.coalesce(visit_ord("visit"), F.lit(99)))
                 .groupBy("subject_id")
                 .agg(F.min_by(F.struct("visit", F.col("m.why").alias("why")),
                               F.struct("vo", F.col("m.r"), "event_name")).alias("b"),
                      F.min(F.struct("vo", F.col("m.r").alias("r"))).alias("k")))
    missing = (best_miss.select("subject_id", F.col("b.visit").alias("visit"), F.col("b.why").alias("why"),
                                F.col("k.vo").alias("vo"), F.col("k.r").alias("rule"))
               .join(anchor_dates.select("subject_id", "visit", "visit_date"), ["subject_id", "visit"], "left")
               .select("subject_id", F.lit(2).alias("src"), "vo", "rule",
                       F.to_timestamp_ntz("visit_date").alias("removed_date"),
                       F.col("visit").alias("removed_event"), F.col("why").alias("removed_reason"),
                       F.lit(MISSING_FORM_SOURCE).alias("removed_info_source")))
    evidence = floating.unionByName(screenfail).unionByName(missing)
    best = (evidence.groupBy("subject_id")
            .agg(F.min_by(F.struct("removed_date", "removed_event", "removed_reason", "removed_info_source"),
                          F.struct("src", "rule", "vo")).alias("b")))
    return best.select("subject_id", F.lit(True).alias("removed"), "b.*")


def removal_events(subjects: DataFrame, form_evidence: DataFrame, csv_evidence: DataFrame,
                   csv_subjects: DataFrame) -> DataFrame:
    """Whether, when, where and why each subject left the study.

    CSV subjects use client status only; form-system subjects use form
    evidence.  Subjects without evidence are not removed.
    """
    is_csv = csv_subjects.select("subject_id").distinct().withColumn("is_csv", F.lit(True))
    s = subjects.select("subject_id").distinct().join(is_csv, "subject_id", "left")
    csv = s.where(F.col("is_csv").isNotNull()).drop("is_csv").join(csv_evidence, "subject_id", "left")
    form = s.where(F.col("is_csv").isNull()).drop("is_csv").join(form_evidence, "subject_id", "left")
    out = csv.unionByName(form)
    return out.select("subject_id", F.coalesce("removed", F.lit(False)).alias("removed"),
                      "removed_date", "removed_event", "removed_reason", "removed_info_source")


def withdrawal_status(removals: DataFrame, recruitment: DataFrame) -> DataFrame:
    """Classify each removal by how far the subject had come.

    No removal: not_withdrawn.  Removed at screening: before the screening
    outcome when only consented, else before baseline with the funnel status
    appended ('None' when null).  Removed later: after baseline.
    """
    j = removals.join(recruitment.select("subject_id", "recruitment_status"), "subject_id", "left")
    status = (F.when(~F.col("removed"), F.lit("not_withdrawn"))
              .when(F.col("removed_event") == "screening",
                    F.when(F.col("recruitment_status") == "consented", F.lit("withdrawn_before_screening_outcome"))
                    .otherwise(F.concat(F.lit("withdrawn_before_baseline_"),
                                        F.coalesce("recruitment_status", F.lit("None")))))
              .otherwise(F.lit("withdrawn_after_baseline")))
    return j.select("subject_id", "removed", "removed_date", "removed_event", "removed_reason",
                    status.alias("withdrawal_status"), "removed_info_source")


def valid_baseline(status: DataFrame) -> DataFrame:
    """Per subject: baseline forms complete and not missing, and whether all are.

    completed_baseline_forms is the sorted list of due baseline forms that are
    complete and not flagged missing, null without a baseline flag row;
    valid_baseline needs every due baseline form so, and at least one.
    """
    b = status.where(F.col("visit") == "baseline")
    ok = F.coalesce(F.col("complete"), F.lit(False)) & F.coalesce(~F.col("missing"), F.lit(True))
    agg = b.groupBy("subject_id").agg(
        F.sort_array(F.collect_list(F.when(ok, F.col("form_name")))).alias("forms"),
        F.min(ok).alias("all_ok"), F.count(F.lit(1)).alias("n"),
        F.max("has_flag_row").alias("flag_row"))
    return agg.select("subject_id",
                      F.when(F.col("flag_row"), F.col("forms")).alias("completed_baseline_forms"),
                      (F.col("all_ok") & (F.col("n") > 0)).alias("valid_baseline"))


def recruitment_status(subjects: DataFrame, consent: DataFrame, profiles: DataFrame,
                       conversion: DataFrame, baseline: DataFrame) -> DataFrame:
    """Four funnel flags and the funnel status per subject.

    positive_screen: consented and included; negative_screen: consented and
    excluded; recruited: converted, or a positive screen with a valid
    baseline.  Status: the first true of negative_screen, recruited,
    positive_screen, consented, else null.
    """
    j = (subjects.select("subject_id").distinct()
         .join(consent.select("subject_id", F.lit(True).alias("c")), "subject_id", "left")
         .join(profiles.select("subject_id", "included"), "subject_id", "left")
         .join(conversion.select("subject_id", "converted"), "subject_id", "left")
         .join(baseline.select("subject_id", "valid_baseline", "completed_baseline_forms"), "subject_id", "left"))
    consented = F.col("c").isNotNull()
    positive = consented & F.coalesce(F.col("included"), F.lit(False))
    negative = consented & F.coalesce(~F.col("included"), F.lit(False))
    recruited = F.coalesce(F.col("converted"), F.lit(False)) | (positive & F.coalesce("valid_baseline", F.lit(False)))
    flags = j.select("subject_id", consented.alias("consented"), positive.alias("positive_screen"),
                     negative.alias("negative_screen"), recruited.alias("recruited"), "completed_baseline_forms")
    status = (F.when(F.col("negative_screen"), F.lit("negative_screen"))
              .when(F.col("recruited"), F.lit("recruited"))
              .when(F.col("positive_screen"), F.lit("positive_screen"))
              .when(F.col("consented"), F.lit("consented")))
    return flags.withColumn("recruitment_status", status)


def recruitment_status_v2(recruitment: DataFrame, withdrawal: DataFrame, conversion: DataFrame,
                          overrides: DataFrame | None = None) -> DataFrame:
    """Funnel status adjusted for withdrawal and conversion.

    Converted: recruited.  No withdrawal row: null.  Withdrawn before the
    screening outcome: that label.  A positive screen that is not withdrawn
    or withdrawn before baseline: withdrawn_before_baseline (the study's rule,
    kept as is).  Otherwise the funnel status.  Overrides (subject_id,
    status) apply last.
    """
    j = (recruitment.join(withdrawal.select("subject_id", "withdrawal_status"), "subject_id", "left")
         .join(conversion.select("subject_id", "converted"), "subject_id", "left"))
    w = F.col("withdrawal_status")
    v2 = (F.when(F.coalesce(F.col("converted"), F.lit(False)), F.lit("recruited"))
          .when(w.isNull(), F.lit(None).cast("string"))
          .when(w == "withdrawn_before_screening_outcome", w)
          .when((F.col("recruitment_status") == "positive_screen")
                & ((w == "not_withdrawn") | w.startswith("withdrawn_before_baseline")),
                F.lit("withdrawn_before_baseline"))
          .otherwise(F.col("recruitment_status")))
    out = j.withColumn("recruitment_status_v2", v2)
    if overrides is not None:
        o = overrides.select("subject_id", F.col("status").alias("_override"))
        out = (out.join(o, "subject_id", "left")
               .withColumn("recruitment_status_v2", F.coalesce("_override", "recruitment_status_v2"))
               .drop("_override"))
    return out.select("subject_id", "consented", "positive_screen", "negative_screen", "recruited",
                      "recruitment_status", "recruitment_status_v2", "withdrawal_status", "completed_baseline_forms")


def site_recruitment_funnel(recruitment: DataFrame, sites: DataFrame) -> DataFrame:
    """Subjects per site and funnel status (null status is its own group)."""
    site_net = sites.select(F.col("id").alias("site_id"), "network")
    counts = (recruitment.select(site_of("subject_id").alias("site_id"), "recruitment_status")
              .groupBy("site_id", "recruitment_status").agg(F.count(F.lit(1)).alias("n_subjects")))
    return (counts.join(dimension(site_net), "site_id", "left")
            .select("site_id", "network", "recruitment_status", "n_subjects"))


def status_count_changes(before: DataFrame, after: DataFrame, column: str = "status") -> DataFrame:
    """Subjects per status value now and before, and the change, zero-filled.

    Null status is its own row; the outer join is null-safe on the status.
    """
    b = before.groupBy(column).agg(F.count_distinct("subject_id").alias("count_before"))
    a = after.groupBy(column).agg(F.count_distinct("subject_id").alias("count_after"))
    j = b.alias("b").join(a.alias("a"), F.col(f"b.{column}").eqNullSafe(F.col(f"a.{column}")), "full")
    cb = F.coalesce(F.col("count_before"), F.lit(0))
    ca = F.coalesce(F.col("count_after"), F.lit(0))
    return j.select(F.coalesce(F.col(f"a.{column}"), F.col(f"b.{column}")).alias("status"),
                    cb.alias("count_before"), ca.alias("count_after"), (ca - cb).alias("change"))


# Upload eligibility rules of the study, as (issue name, form, visit, fields).
PRESENCE_RULES = [
    ("chrcrit_part", "inclusionexclusion_criteria_review", "screening", ["chrcrit_part"]),
    ("guid", "guid_form", "screening", ["chrguid_guid", "chrguid_pseudoguid"]),
    ("chrdemo_age_mos", "sociodemographics", "baseline",
     ["chrdemo_age_mos_chr", "chrdemo_age_mos_hc", "chrdemo_age_mos2"]),
    ("chrdemo_sexassigned", "sociodemographics", "baseline", ["chrdemo_sexassigned"]),
    ("chric_consent_date", "informed_consent_run_sheet", "screening", ["chric_consent_date"]),
    ("chrdemo_interview_date", "sociodemographics", "baseline", ["chrdemo_interview_date"]),
]
# Accepted-value rules, as (issue name, form, visit, field, accepted integer values).
VALUE_RULES = [
    ("no cohort", "inclusionexclusion_criteria_review", "screening", "chrcrit_part", [1, 2]),
    ("not chrcrit_included", "inclusionexclusion_criteria_review", "screening", "chrcrit_included", [1]),
]
# QC rules, as (issue name, form, visit): a QC issue or no QC row fails.
QC_RULES = [
    ("chrcrit QC issue", "inclusionexclusion_criteria_review", "screening"),
    ("psychs_p1p8 QC issue", "psychs_p1p8", "screening"),
    ("psychs_p9ac32 QC issue", "psychs_p9ac32", "screening"),
]


def upload_eligibility(subjects: DataFrame, routed: DataFrame, form_qc: DataFrame,
                       presence_rules=PRESENCE_RULES, value_rules=VALUE_RULES,
                       qc_rules=QC_RULES) -> DataFrame:
    """Presence, accepted-value and QC rules per subject.

    Emits the issue list, one boolean column per issue and an eligible flag.
    All rules are conditional aggregates of one ``groupBy(subject_id)``; a
    missing code still counts as present.
    """
    visit = visit_of("event_name")
    aggs = []
    for name, form, at, fields in presence_rules:
        hit = (F.col("form_name") == form) & (visit == at) & F.col("variable").isin(*fields)
        aggs.append(F.max(hit).alias(f"p::{name}"))
    for name, form, at, field, _ in value_rules:
        hit = (F.col("form_name") == form) & (visit == at) & (F.col("variable") == field)
        aggs.append(F.min_by(F.when(hit, parse_number("value")), F.when(hit, F.col("event_name"))).alias(f"v::{name}"))
    facts = routed.groupBy("subject_id").agg(*aggs)
    qc_aggs = [F.max(F.when((F.col("form_name") == form) & (F.col("visit") == at), F.col("qc_issue"))).alias(f"q::{name}")
               for name, form, at in qc_rules]
    qc_has = [F.max((F.col("form_name") == form) & (F.col("visit") == at)).alias(f"h::{name}")
              for name, form, at in qc_rules]
    qc = form_qc.groupBy("subject_id").agg(*qc_aggs, *qc_has)
    j = subjects.select("subject_id").distinct().join(facts, "subject_id", "left").join(qc, "subject_id", "left")
    issues = []
    for name, *_ in presence_rules:
        issues.append((f"missing {name}", ~F.coalesce(F.col(f"`p::{name}`"), F.lit(False))))
    for name, _f, _v, _fld, accepted in value_rules:
        val = F.col(f"`v::{name}`")
        ok = val.isNotNull() & (val == F.floor(val)) & val.isin(*[float(a) for a in accepted])
        issues.append((name, ~ok))
    for name, *_ in qc_rules:
        issues.append((name, ~F.coalesce(F.col(f"`h::{name}`"), F.lit(False))
                       | F.coalesce(F.col(f"`q::{name}`"), F.lit(True))))
    issue_list = F.filter(F.array(*[F.when(flag, F.lit(n)) for n, flag in issues]), lambda x: x.isNotNull())
    return j.select("subject_id", issue_list.alias("issues"),
                    *[flag.alias(n.replace(" ", "_")) for n, flag in issues],
                    (F.size(issue_list) == 0).alias("eligible"))
