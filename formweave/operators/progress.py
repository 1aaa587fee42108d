"""Status of all participants of both networks: form flags, funnel, attrition and time to conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formweave.functions.columns import dimension, parse_ymd, visit_of, visit_ord
from formweave.functions.study import BASELINE_FORMS, RPMS_VISIT_CODES, VISITS
from formweave.operators import visits as visit_ops
from formweave.operators.forms import instrument_form, rpms_visit_name
from formweave.operators.status import client_status_removals

# Baseline forms that don't show that a participant was recruited.
NO_RECRUITMENT_EVIDENCE = ["sociodemographics", "missing_data"]


def entered_forms(entry_status: DataFrame) -> DataFrame:
    """(subject_id, visit, form_name, complete, missing) of the CSV network's entry status.

    Statuses 2 to 4 stand for an entered form, 3 and 4 for one entered as missing.
    """
    visit = rpms_visit_name(F.col("visit").cast("string"), RPMS_VISIT_CODES)
    status = F.col("completion_status")
    return entry_status.groupBy(F.col("subjectkey").alias("subject_id"), visit.alias("visit"),
                                instrument_form(F.col("instrument_name")).alias("form_name")).agg(
        F.max(status.isin(2, 3, 4)).alias("complete"), F.max(status.isin(3, 4)).alias("missing"))


def due_form_status(due: DataFrame, routed: DataFrame, dictionary: DataFrame, entered: DataFrame,
                    csv_subjects: DataFrame) -> DataFrame:
    """Completion and missingness of due forms (subject_id, visit, form_name, form_ord) in both networks."""
    ids = csv_subjects.select("subject_id").distinct()
    csv = (due.join(ids, "subject_id", "left_semi").join(entered, ["subject_id", "visit", "form_name"], "left")
           .join(entered.select("subject_id", "visit", F.lit(True).alias("has_flag_row")).distinct(), ["subject_id", "visit"], "left")
           .withColumn("has_flag_row", F.coalesce("has_flag_row", F.lit(False))))
    form = due.join(ids, "subject_id", "left_anti")
    nobody = entered.select("subject_id", "visit", "form_name", F.lit(0).alias("completion_status"))
    status = visit_ops.form_status(visit_ops.form_completion(form, routed, dictionary),
                                   visit_ops.form_missingness(form, routed, dictionary, nobody, ids))
    return status.unionByName(csv.select(*status.columns))


def valid_baseline_forms(subjects: DataFrame, routed: DataFrame, dictionary: DataFrame, entered: DataFrame,
                         csv_subjects: DataFrame, forms: list[str] = BASELINE_FORMS) -> DataFrame:
    """The qualifying baseline forms that each subject completed and that aren't flagged missing, sorted.

    A form counts whether or not it is due.  Subjects without any flag at
    baseline have no list; those with flags but no such form an empty one.
    """
    ids = csv_subjects.select("subject_id").distinct()
    cells = routed.where(visit_of("event_name") == "baseline").join(ids, "subject_id", "left_anti")
    flags = cells.where(F.col("variable").endswith("_complete"))
    done = flags.where("value = '2'").select("subject_id", F.regexp_replace("variable", "_complete$", "").alias("form_name"))
    prefixes = dimension(visit_ops.form_prefixes(dictionary).withColumn("variable", F.concat("prefix", F.lit("_missing"))))
    missing = (cells.where(F.col("variable").endswith("_missing") & (F.col("value") == "1")).select("subject_id", "variable")
               .join(prefixes, "variable").join(cells.select("subject_id", "form_name").distinct(), ["subject_id", "form_name"]))
    entered = entered.where("visit = 'baseline'").join(ids, "subject_id", "left_semi")
    valid = done.join(missing, ["subject_id", "form_name"], "left_anti").unionByName(
        entered.where("complete and not missing").select("subject_id", "form_name"))
    valid = valid.where(F.col("form_name").isin(forms)).groupBy("subject_id").agg(F.sort_array(F.collect_set("form_name")).alias("forms"))
    flagged = flags.select("subject_id").union(entered.select("subject_id")).distinct().withColumn("flagged", F.lit(True))
    return subjects.select("subject_id").join(flagged, "subject_id", "left").join(valid, "subject_id", "left").select(
        "subject_id", F.when(F.col("flagged"), F.coalesce("forms", F.array().cast("array<string>"))).alias("valid_forms"))


def study_status(roster: DataFrame, profiles: DataFrame, started: DataFrame, completed: DataFrame, conversion: DataFrame,
                 consent: DataFrame, due: DataFrame, converted: DataFrame | None = None,
                 recruitment: DataFrame | None = None) -> DataFrame:
    """One row per subject of the roster: cohort, visits, conversion and the recruitment funnel.

    ``converted`` (subject_id) lists subjects to count as converted, whatever
    their forms say.  ``recruitment`` (subject_id, recruitment_status) replaces
    computed funnel statuses.
    """
    evidence = due.where((F.col("visit") == "baseline") & ~F.col("form_name").isin(*NO_RECRUITMENT_EVIDENCE)
                         & ~F.col("form_name").startswith("digital_biomarkers")
                         & F.col("complete") & ~F.coalesce("missing", F.lit(False))).select("subject_id", F.lit(True).alias("seen"))
    rows = (roster.select("subject_id", "network").join(profiles.select("subject_id", "cohort", "included"), "subject_id", "left")
            .join(started, "subject_id", "left").join(completed, "subject_id", "left")
            .join(conversion.select("subject_id", "converted"), "subject_id", "left")
            .join(consent.select("subject_id", F.lit(True).alias("consented")), "subject_id", "left")
            .join(evidence.distinct(), "subject_id", "left"))
    is_converted = F.coalesce("converted", F.lit(False))
    if converted is not None:
        rows = rows.join(converted.select("subject_id", F.lit(True).alias("overridden")).distinct(), "subject_id", "left")
        is_converted = is_converted | F.col("overridden").isNotNull()
    given = F.lit(None).cast("string")
    if recruitment is not None:
        given = F.col("given")
        rows = rows.join(recruitment.groupBy("subject_id").agg(F.max("recruitment_status").alias("given")), "subject_id", "left")
    rows = rows.withColumns({"converted": is_converted, "consented": F.coalesce("consented", F.lit(False))})
    rows = rows.withColumns({"positive_screen": F.col("consented") & F.coalesce("included", F.lit(False)),
                             "negative_screen": F.col("consented") & F.coalesce(~F.col("included"), F.lit(False))})
    rows = rows.withColumn("recruited", F.col("converted") | (F.col("positive_screen") & F.col("seen").isNotNull()))
    funnel = F.coalesce(given, *(F.when(F.col(flag), F.lit(flag)) for flag in
                                 ("negative_screen", "recruited", "positive_screen", "consented")))
    return rows.select("subject_id", "network", "cohort", "started_visit", "completed_visit", "converted", "consented",
                       "positive_screen", "negative_screen", "recruited", funnel.alias("recruitment_status"))


WITHDRAWAL_DATES = ["statusform_withdrawal", "chr_subject_date_of_withdrawal"]


def form_removals(cells: DataFrame, anchors: DataFrame, dates: DataFrame) -> DataFrame:
    """How form-system subjects left the study, by the first rule that holds.

    1. A withdrawal date on the floating forms; the visit is the nearest one.
    2. A failed screening there.
    3. The earliest visit whose missing-data form says withdrawn or
       discontinued, by flag, by time code or in words.
    """
    var, value = F.col("variable"), F.col("value")
    floating = cells.where(visit_of("event_name") == "floating_forms")
    rank = F.array_position(F.array(*map(F.lit, WITHDRAWAL_DATES)), var)
    left = (floating.where(var.isin(*WITHDRAWAL_DATES) & parse_ymd("value").isNotNull())
            .groupBy("subject_id").agg(F.min(F.struct(rank.alias("rank"), parse_ymd("value").alias("date"))).alias("first"))
            .select("subject_id", F.col("first.date").alias("target_date")))
    left = visit_ops.nearest_visit(left, anchors).select(
        "subject_id", F.lit(1).alias("rule"), F.coalesce("nearest_visit", F.lit("uncategorized")).alias("removed_visit"),
        F.lit("withdrawn").alias("reason"), F.col("target_date").alias("removed_date"))
    failed = floating.where((var == "chr_statusform_screenfail") & (value == "1")).select("subject_id").distinct().select(
        "subject_id", F.lit(2).alias("rule"), F.lit("screening").alias("removed_visit"), F.lit("screen_fail").alias("reason"),
        F.lit(None).cast("date").alias("removed_date"))
    says = lambda name, answer, order, reason: F.when((var == name) & (value == answer), F.struct(
        F.lit(order).alias("order"), F.lit(reason).alias("reason")))
    in_words = lambda name, order: F.when(var == name, F.struct(F.lit(order).alias("order"), value.alias("reason")))
    sign = F.coalesce(says("chrmiss_withdrawn", "1", 1, "withdrawn"), says("chrmiss_discon", "1", 2, "discontinued"),
                      says("chrmiss_time_spec", "A9", 3, "withdrawn"), says("chrmiss_time_spec", "A10", 4, "discontinued"),
                      in_words("chrmiss_withdrawn_spec", 5), in_words("chrmiss_discon_spec", 6))
    visit = visit_of("event_name")
    missed = (cells.where(var.startswith("chrmiss_")).select("subject_id", visit_ord(visit).alias("at"), visit.alias("removed_visit"),
                                                              sign.alias("sign")).where("at is not null and sign is not null")
              .groupBy("subject_id").agg(F.min(F.struct("at", "sign", "removed_visit")).alias("first"))
              .select("subject_id", F.lit(3).alias("rule"), "first.removed_visit", F.col("first.sign.reason").alias("reason"))
              .join(dates.select("subject_id", F.col("visit").alias("removed_visit"), F.col("earliest_date").alias("removed_date")),
                    ["subject_id", "removed_visit"], "left"))
    first = left.unionByName(failed).unionByName(missed).groupBy("subject_id").agg(
        F.min_by(F.struct("removed_visit", "removed_date", "reason"), "rule").alias("first"))
    return first.select("subject_id", "first.*")


def removals(cells: DataFrame, anchors: DataFrame, dates: DataFrame, client: DataFrame, csv_subjects: DataFrame) -> DataFrame:
    """(subject_id, removed_visit, removed_date, reason) of everyone who left; the CSV network's come from the client status."""
    ids = csv_subjects.select("subject_id").distinct()
    csv = client_status_removals(client).join(ids, "subject_id", "left_semi").select(
        "subject_id", F.col("removed_event").alias("removed_visit"), F.col("removed_date").cast("date").alias("removed_date"),
        F.col("removed_reason").alias("reason"))
    return form_removals(cells, anchors, dates).join(ids, "subject_id", "left_anti").unionByName(csv)


def attrition(roster: DataFrame, removed: DataFrame) -> DataFrame:
    """Per site and visit of removal, the number of subjects and their share of the site's; those remaining have no visit."""
    counts = roster.join(removed.select("subject_id", "removed_visit"), "subject_id", "left").groupBy("site_id", "removed_visit").agg(
        F.count("*").alias("n_subjects"))
    total = F.sum("n_subjects").over(Window.partitionBy("site_id"))
    return counts.withColumn("share", F.col("n_subjects") / total)


def conversion_times(status: DataFrame, consent: DataFrame, conversion: DataFrame, dates: DataFrame) -> DataFrame:
    """(subject_id, time, converted): days from consent to conversion, else to the latest dated visit, of high-risk subjects."""
    latest = dates.groupBy("subject_id").agg(F.max("latest_date").alias("latest"))
    end = F.when(F.col("converted"), F.col("conversion_date")).otherwise(F.col("latest"))
    return (status.where("cohort = 'CHR'").select("subject_id", "converted").join(consent.select("subject_id", "consent_date"), "subject_id")
            .join(conversion.select("subject_id", "conversion_date"), "subject_id", "left").join(latest, "subject_id", "left")
            .select("subject_id", F.datediff(end, "consent_date").alias("time"), "converted").where("time >= 0"))


def survival(times: DataFrame, groups: list[str]) -> DataFrame:
    """Share not yet converted after each day on which someone converted (the Kaplan-Meier estimate), per group.

    Subjects are counted per day first, so the running sums and the running
    product go over days, not over subjects.
    """
    days = times.groupBy(*groups, F.col("time").alias("day")).agg(
        F.count("*").alias("n"), F.sum(F.col("converted").cast("long")).alias("n_converted"))
    later = Window.partitionBy(*groups).orderBy(F.col("day").desc())
    rows = days.withColumn("at_risk", F.sum("n").over(later)).where("n_converted > 0")
    so_far = Window.partitionBy(*groups).orderBy("day")
    # The product as a sum of logarithms; a factor of 0 ends it, and only the last day can have one.
    factor = 1 - F.col("n_converted") / F.col("at_risk")
    product = F.when(factor == 0, F.lit(0.0)).otherwise(F.exp(F.sum(F.when(factor > 0, F.ln(factor)).otherwise(0.0)).over(so_far)))
    return rows.select(*groups, "day", "at_risk", "n_converted", product.alias("survival"))


def overdue_visits(roster: DataFrame, status: DataFrame, removed: DataFrame, dates: DataFrame, schedule: DataFrame, as_of) -> DataFrame:
    """The next follow-up visit of everyone still in the study whose due date, counted from baseline, is before ``as_of``."""
    follow_up = [(v, int(v.split("_")[1])) for v in VISITS if v.startswith("month_")]
    months = F.create_map(*(F.lit(x) for pair in follow_up for x in pair))
    plan = schedule.where(F.size("forms") > 0).select(
        F.lower("cohort").alias("plan"), visit_ord("visit").alias("at"), F.col("visit").alias("next_visit"),
        months[F.col("visit")].alias("months")).where("months is not null").distinct()
    baseline = dates.where("visit = 'baseline'").select("subject_id", "earliest_date")
    waiting = (status.join(removed, "subject_id", "left_anti").join(baseline, "subject_id").join(roster.select("subject_id", "site_id"), "subject_id")
               .withColumn("plan", F.when(F.col("cohort") == "HC", F.lit("hc")).otherwise(F.lit("chr"))))
    due = (waiting.join(dimension(plan), "plan").where(F.col("at") > visit_ord("started_visit"))
           .groupBy("site_id", "subject_id", "earliest_date").agg(F.min(F.struct("at", "next_visit", "months")).alias("next")))
    date = F.add_months("earliest_date", F.col("next.months"))
    days = F.datediff(as_of, date)
    return due.select("site_id", "subject_id", "next.next_visit", date.alias("due_date"), days.alias("days_overdue")).where("days_overdue > 0")
