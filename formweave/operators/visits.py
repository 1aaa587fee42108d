"""Visit-level operators: visit dates, nearest visit, form completion and
missingness, and the visit-progress measures built on them.

Everything is keyed by (subject, visit) or (subject, visit, form); lists are
gathered only within one subject's visit, which the protocol bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formweave.functions.columns import (by_subject, dimension, parse_ymd, parse_ymd_prefix, visit_at,
                                         visit_of, visit_ord)
from formweave.functions.study import MILESTONES, NOT_REQUIRED_FORMS, VISITS

EARLIEST_STUDY_DATE = "2019-01-01"


def _scheduled(df: DataFrame, event_col: str = "event_name") -> DataFrame:
    return (df.withColumn("visit", visit_of(event_col))
            .withColumn("visit_ord", visit_ord(F.col("visit")))
            .where(F.col("visit_ord").isNotNull()))


def _date_cells(routed: DataFrame, strict: bool = False) -> DataFrame:
    """Dated cells that can place a visit in time.

    Variables containing 'date' but not 'entry_date', outside the
    sociodemographics form and the digital-biomarker forms, dated on or after
    the study's first year.
    """
    parse = parse_ymd if strict else parse_ymd_prefix
    return (routed.where(F.col("variable").contains("date") & ~F.col("variable").contains("entry_date")
                         & (F.col("form_name") != "sociodemographics")
                         & ~F.col("form_name").contains("digital_biomarkers"))
            .withColumn("date", parse(F.col("value")))
            .where(F.col("date") >= F.lit(EARLIEST_STUDY_DATE).cast("date")))


def visit_dates(routed: DataFrame, strict: bool = False) -> DataFrame:
    """Earliest and latest date per subject and scheduled visit."""
    return (_scheduled(_date_cells(routed, strict))
            .groupBy("subject_id", "visit")
            .agg(F.min("date").alias("earliest_date"), F.max("date").alias("latest_date"),
                 F.first("visit_ord").alias("visit_ord")))


def nearest_visit(targets: DataFrame, dates: DataFrame) -> DataFrame:
    """Nearest dated visit to each target date, in either direction.

    ``targets`` has subject_id, target_date plus key columns that make each
    target unique; ``dates``
    has subject_id, visit, visit_ord, visit_date.  Ties go to the earlier
    visit in the schedule; a subject without dated visits gets null.  The
    join is per subject and bounded by the 16 scheduled visits.
    """
    keys = [c for c in targets.columns if c not in ("subject_id", "target_date")]
    joined = targets.join(dates, "subject_id", "left")
    dist = F.abs(F.datediff(F.col("target_date"), F.col("visit_date")))
    return (joined.groupBy("subject_id", *keys, "target_date")
            .agg(F.min_by("visit", F.when(F.col("target_date").isNotNull() & F.col("visit_date").isNotNull(),
                                          F.struct(dist, F.col("visit_ord")))).alias("nearest_visit")))


def visit_anchor_dates(routed: DataFrame) -> DataFrame:
    """(subject_id, visit, visit_ord, visit_date): earliest strict date per visit."""
    return (visit_dates(routed, strict=True)
            .select("subject_id", "visit", "visit_ord", F.col("earliest_date").alias("visit_date")))


def modal_visit_dates(routed: DataFrame) -> DataFrame:
    """Most frequent date per subject and visit within the first dated form.

    The first form by name that has a candidate date decides; within it the
    most frequent date wins, ties to the earliest.
    """
    cand = (routed.where(F.col("variable").contains("date")
                         & ~F.col("form_name").contains("digital_biomarkers"))
            .withColumn("date", parse_ymd_prefix(F.col("value")))
            .where(F.col("date") >= F.lit(EARLIEST_STUDY_DATE).cast("date"))
            .withColumn("visit", visit_of("event_name")))
    counted = cand.groupBy("subject_id", "visit", "form_name", "date").agg(F.count(F.lit(1)).alias("n"))
    best = (counted.groupBy("subject_id", "visit")
            .agg(F.min_by(F.struct("form_name", "date"),
                          F.struct("form_name", (-F.col("n")).alias("m"), "date")).alias("b")))
    return best.select("subject_id", "visit", F.col("b.form_name").alias("form_name"),
                       F.col("b.date").alias("modal_date"))


def form_prefixes(dictionary: DataFrame) -> DataFrame:
    """(form_name, prefix): text before the first '_' of the form's first field."""
    return (dictionary.groupBy("form_name")
            .agg(F.min_by(F.substring_index("field_name", "_", 1), "field_order").alias("prefix")))


def form_completion(expected: DataFrame, cells: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Whether each due form is marked complete in its visit's flag row.

    Tries '<prefix>_complete' then '<form>_complete' at the visit; '2' means
    complete, any other value not complete, no flag null.  has_flag_row tells
    whether the subject has any '_complete' cell at that visit.
    """
    flags = by_subject(cells.where(F.col("variable").endswith("_complete"))
                       .select("subject_id", visit_of("event_name").alias("visit"), "variable", "value", "event_name"))
    flag_vals = (flags.groupBy("subject_id", "visit", "variable")
                 .agg(F.min_by("value", "event_name").alias("value")))
    flag_rows = flags.select("subject_id", "visit").distinct().withColumn("has_flag_row", F.lit(True))
    due = expected.join(dimension(form_prefixes(dictionary)), "form_name", "left")
    p = flag_vals.select("subject_id", "visit", F.col("variable").alias("pv"), F.col("value").alias("p_val"))
    f = flag_vals.select("subject_id", "visit", F.col("variable").alias("fv"), F.col("value").alias("f_val"))
    joined = (due.withColumn("pv", F.concat("prefix", F.lit("_complete")))
              .withColumn("fv", F.concat("form_name", F.lit("_complete")))
              .join(p, ["subject_id", "visit", "pv"], "left")
              .join(f, ["subject_id", "visit", "fv"], "left")
              .join(flag_rows, ["subject_id", "visit"], "left"))
    flag = F.coalesce("p_val", "f_val")
    return joined.select("subject_id", "visit", "form_name", "form_ord",
                         F.when(flag.isNotNull(), flag == "2").alias("complete"),
                         F.coalesce("has_flag_row", F.lit(False)).alias("has_flag_row"))


def form_missingness(expected: DataFrame, routed: DataFrame, dictionary: DataFrame,
                     status_forms: DataFrame, csv_subjects: DataFrame) -> DataFrame:
    """Whether each due form is flagged as missing data at its visit.

    Form-system subjects: '<prefix>_missing' equal to '1' is missing; a form
    with cells but another flag value (or none) is not; a form without cells
    at that visit is unknown (null).  CSV subjects: any entry-status row of
    the form at that visit with status 3 or 4 is missing, other rows are not,
    no rows is unknown.  Visits match exactly.
    """
    by_visit = routed.withColumn("visit", visit_of("event_name"))
    present = (by_subject(by_visit.select("subject_id", "visit", "form_name").distinct())
               .withColumn("has_cells", F.lit(True)))
    miss_vals = (by_subject(by_visit.where(F.col("variable").endswith("_missing")))
                 .groupBy("subject_id", "visit", "variable")
                 .agg(F.min_by("value", "event_name").alias("miss_val")))
    csv = (by_subject(status_forms).groupBy("subject_id", "visit", "form_name")
           .agg(F.max(F.col("completion_status").isin(3, 4)).alias("csv_missing")))
    is_csv = csv_subjects.select("subject_id").distinct().withColumn("is_csv", F.lit(True))
    due = (expected.join(dimension(form_prefixes(dictionary)), "form_name", "left")
           .withColumn("variable", F.concat("prefix", F.lit("_missing"))))
    joined = (due.join(present, ["subject_id", "visit", "form_name"], "left")
              .join(miss_vals, ["subject_id", "visit", "variable"], "left")
              .join(csv, ["subject_id", "visit", "form_name"], "left")
              .join(is_csv, "subject_id", "left"))
    redcap_missing = (F.when(F.col("miss_val") == "1", F.lit(True))
                      .when(F.col("has_cells") | F.col("miss_val").isNotNull(), F.lit(False)))
    missing = F.when(F.col("is_csv").isNotNull(), F.col("csv_missing")).otherwise(redcap_missing)
    return joined.select("subject_id", "visit", "form_name", "form_ord", missing.alias("missing"))


def form_status(completion: DataFrame, missingness: DataFrame) -> DataFrame:
    """Completion and missingness of every due form side by side."""
    return completion.join(missingness.drop("form_ord"), ["subject_id", "visit", "form_name"], "left")


def visit_started(status: DataFrame, subjects: DataFrame) -> DataFrame:
    """Last visit with a form complete and not flagged missing; else screening.

    Digital-biomarker and sociodemographics forms do not count.
    """
    ok = (status.where(~F.col("form_name").contains("digital_biomarkers")
                       & ~F.col("form_name").contains("sociodemographics")
                       & F.coalesce(F.col("complete"), F.lit(False))
                       & F.coalesce(~F.col("missing"), F.lit(True))))
    last = (ok.withColumn("visit_ord", visit_ord("visit"))
            .groupBy("subject_id").agg(F.max("visit_ord").alias("o")))
    return (subjects.select("subject_id").distinct().join(last, "subject_id", "left")
            .select("subject_id", F.coalesce(visit_at(F.col("o")), F.lit(VISITS[0])).alias("started_visit")))


def visit_reached_flags(started: DataFrame, milestones: list[str] = MILESTONES) -> DataFrame:
    """One flag per milestone: the started visit is at or past it."""
    o = visit_ord("started_visit")
    return started.select("subject_id", "started_visit",
                          *[(F.coalesce(o, F.lit(0)) >= VISITS.index(m) + 1).alias(f"reached_{m}")
                            for m in milestones])


def visit_completion(status: DataFrame, subjects: DataFrame) -> DataFrame:
    """Per subject and each of the 16 visits: completed flag and form lists.

    Required forms exclude co-enrolment, sociodemographics and
    digital-biomarker forms.  A visit is completed when every required form
    is complete and at least one is not flagged missing.  missing_forms is
    filled only when every required form is complete.  Without required
    forms or without a flag row the visit is not completed and lists are
    empty.  Lists keep schedule order.
    """
    req = status.where(~F.col("form_name").isin(*NOT_REQUIRED_FORMS)
                       & ~F.col("form_name").contains("digital_biomarkers"))
    agg = (req.groupBy("subject_id", "visit")
           .agg(F.sort_array(F.collect_list(F.struct("form_ord", "form_name", "complete", "missing")))
                .alias("forms"),
                F.max("has_flag_row").alias("has_flag_row")))
    forms = F.col("forms")

    def done(f):
        return F.coalesce(f["complete"], F.lit(False))

    def names(pred):
        return F.transform(F.filter(forms, pred), lambda f: f["form_name"])

    all_done = F.forall(forms, done)
    any_not_missing = F.exists(forms, lambda f: F.coalesce(~f["missing"], F.lit(True)))
    usable = F.col("has_flag_row") & (F.size(forms) > 0)
    empty = F.array().cast("array<string>")
    completed_forms = names(done)
    not_completed = names(lambda f: ~done(f))
    missing_forms = F.when(all_done, names(lambda f: F.coalesce(f["missing"], F.lit(False)))).otherwise(empty)
    completed_not_missing = names(lambda f: done(f) & F.coalesce(~f["missing"], F.lit(True)))
    per_visit = agg.select(
        "subject_id", "visit",
        F.when(usable, all_done & any_not_missing).otherwise(F.lit(False)).alias("completed"),
        F.when(usable, completed_forms).otherwise(empty).alias("completed_forms"),
        F.when(usable, not_completed).otherwise(empty).alias("not_completed_forms"),
        F.when(usable, missing_forms).otherwise(empty).alias("missing_forms"),
        F.when(usable, completed_not_missing).otherwise(empty).alias("completed_not_missing"))
    grid = (subjects.select("subject_id").distinct()
            .select("subject_id", F.explode(F.array(*[F.lit(v) for v in VISITS])).alias("visit")))
    out = grid.join(per_visit, ["subject_id", "visit"], "left")
    return out.select("subject_id", "visit",
                      F.coalesce("completed", F.lit(False)).alias("completed"),
                      *[F.coalesce(c, empty).alias(c) for c in
                        ["completed_forms", "not_completed_forms", "missing_forms", "completed_not_missing"]])


def furthest_completed_visit(completion: DataFrame) -> DataFrame:
    """Last completed visit in schedule order (gaps allowed); null when none."""
    o = visit_ord("visit")
    return (completion.groupBy("subject_id")
            .agg(F.max(F.when(F.col("completed"), o)).alias("o"))
            .select("subject_id", visit_at(F.col("o")).alias("completed_visit")))


def latest_visit_by_evidence(routed: DataFrame, subjects: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Latest visit per subject by dated evidence and by completion flags.

    by_dates: last scheduled visit with a visit date.  by_flags: last
    scheduled visit where at least ``threshold`` of its '_complete' cells
    (digital-biomarker flags excluded) equal '2'.
    """
    dated = (visit_dates(routed).groupBy("subject_id").agg(F.max("visit_ord").alias("d")))
    flags = (_scheduled(routed.where(F.col("variable").endswith("_complete")
                                     & ~F.col("variable").contains("digital_biomarkers")))
             .groupBy("subject_id", "visit", "visit_ord")
             .agg(F.avg((F.col("value") == "2").cast("double")).alias("share")))
    flagged = (flags.where(F.col("share") >= threshold)
               .groupBy("subject_id").agg(F.max("visit_ord").alias("f")))
    return (subjects.select("subject_id").distinct()
            .join(dated, "subject_id", "left").join(flagged, "subject_id", "left")
            .select("subject_id", visit_at(F.col("d")).alias("by_dates"),
                    visit_at(F.col("f")).alias("by_flags")))
