"""Subject-level operators: registry, roster, consent, cohort and profile.

Per-subject results are built with ``groupBy(subject_id)`` conditional
aggregates over the current cells.  Those aggregates combine map-side, so a
subject holding a large share of all rows still reaches one reducer as a
handful of partial rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formweave.functions.columns import (arm_of, by_subject, dimension, parse_dmy, parse_number, parse_ymd,
                                         site_of, trim_ws, visit_of, visit_ord)
from formweave.functions.study import AGE_VARIABLES, NETWORK_SYSTEMS


def register_subjects(redcap_raw: DataFrame, rpms_raw: DataFrame, sites: DataFrame) -> DataFrame:
    """Every subject seen in either feed, with site and network.

    A CSV subject counts only when one of its cells is non-blank, so a
    scanned subject whose files yield no rows is dropped.
    """
    redcap = redcap_raw.select("subject_id").distinct()
    rpms = (rpms_raw.where(trim_ws("raw_value") != "")
            .select(F.col("subjectkey").alias("subject_id")).distinct())
    subjects = redcap.union(rpms).distinct()
    site_net = dimension(sites.select(F.col("id").alias("site_id"), "network"))
    return (subjects.withColumn("site_id", site_of("subject_id"))
            .join(site_net, "site_id", "left")
            .select("subject_id", "site_id", "network"))


def subject_roster(subjects: DataFrame, sites: DataFrame, network: str | None = None,
                   site_id: str | None = None) -> DataFrame:
    """Subjects of known sites with network and capture system, by id.

    At most one of ``network`` and ``site_id`` may be given.
    """
    if network is not None and site_id is not None:
        raise ValueError("filter by network or by site, not both")
    site_net = dimension(sites.select(F.col("id").alias("site_id"), F.col("network").alias("site_network")))
    systems = F.create_map(*[x for k, v in NETWORK_SYSTEMS.items() for x in (F.lit(k), F.lit(v))])
    roster = (subjects.select("subject_id", site_of("subject_id").alias("site_id"))
              .join(site_net, "site_id", "inner")
              .select("subject_id", "site_id", F.col("site_network").alias("network"),
                      F.try_element_at(systems, F.col("site_network")).alias("capture_system")))
    if network is not None:
        roster = roster.where(F.col("network") == network)
    if site_id is not None:
        roster = roster.where(F.col("site_id") == site_id)
    return roster.orderBy("subject_id")


def first_by_visit(cond, value):
    """Value of the first event in schedule order where ``cond`` holds.

    Meant inside ``groupBy(subject_id).agg``; events off the schedule come
    after all scheduled visits, then by event name.
    """
    order = F.struct(F.coalesce(visit_ord(visit_of("event_name")), F.lit(99)), F.col("event_name"))
    return F.min_by(F.when(cond, value), F.when(cond, order))


def subject_cohorts(cells: DataFrame, subjects: DataFrame | None = None) -> DataFrame:
    """Cohort from 'chrcrit_part' (1 CHR, 2 HC), else from the event arms.

    When both codes occur the first event in schedule order decides; without
    a code, any arm-1 event gives CHR, else any arm-2 event HC, else unknown.
    With ``subjects``, every listed subject gets a row.
    """
    events = cells.select("subject_id", "event_name").distinct().groupBy("subject_id").agg(
        F.max(F.when(arm_of("event_name") == 1, 1).otherwise(0)).alias("arm1"),
        F.max(F.when(arm_of("event_name") == 2, 1).otherwise(0)).alias("arm2"))
    agg = events.join(_cohort_codes(cells), "subject_id", "left")
    cohort = (F.when(F.col("part") == "1", F.lit("CHR")).when(F.col("part") == "2", F.lit("HC"))
              .when(F.col("arm1") == 1, F.lit("CHR")).when(F.col("arm2") == 1, F.lit("HC"))
              .otherwise(F.lit("unknown")))
    return _every_subject(agg, subjects).select("subject_id", cohort.alias("cohort"))


def _cohort_codes(cells: DataFrame) -> DataFrame:
    """The inclusion form's cohort code per subject; the filter reaches the scan of the cells."""
    coded = cells.where((F.col("variable") == "chrcrit_part") & F.col("value").isin("1", "2"))
    return coded.groupBy("subject_id").agg(first_by_visit(F.lit(True), F.col("value")).alias("part"))


def _every_subject(df: DataFrame, subjects: DataFrame | None) -> DataFrame:
    """Rows of ``df`` for every id of ``subjects`` (left join), or ``df`` as is."""
    if subjects is None:
        return df
    return subjects.select("subject_id").distinct().join(df, "subject_id", "left")


def schedule_cohorts(cells: DataFrame, subjects: DataFrame | None = None) -> DataFrame:
    """Schedule cohort ('chr' or 'hc') of every subject.

    'chrcrit_part' 1 or 2 decides (first event in schedule order); else the
    arm of the subject's first event name; else 'chr'.  With ``subjects``,
    every listed subject gets a row (those without cells get 'chr').
    """
    events = cells.select("subject_id", "event_name").distinct().groupBy("subject_id").agg(
        first_by_visit(F.lit(True), F.col("event_name")).alias("first_event"))
    agg = events.join(_cohort_codes(cells), "subject_id", "left")
    cohort = (F.when(F.col("part") == "1", F.lit("chr")).when(F.col("part") == "2", F.lit("hc"))
              .when(arm_of("first_event") == 2, F.lit("hc"))
              .otherwise(F.lit("chr")))
    return _every_subject(agg, subjects).select("subject_id", cohort.alias("cohort"))


def expected_forms(cohorts: DataFrame, schedule: DataFrame) -> DataFrame:
    """Visits and forms due for every subject, by its schedule cohort.

    The schedule is a protocol table and is broadcast; each subject row fans
    out to its cohort's (visit, form) list, in the task that it is dealt to.
    """
    plan = dimension(schedule.select(F.lower("cohort").alias("cohort"), "visit",
                                     F.posexplode("forms").alias("pos", "form_name"))
                     .groupBy("cohort", "visit", "form_name")
                     .agg((F.min("pos") + 1).cast("int").alias("form_ord")))
    return (by_subject(cohorts).join(plan, "cohort", "inner")
            .select("subject_id", "visit", "form_name", "form_ord"))


def form_consent_dates(cells: DataFrame) -> DataFrame:
    """Consent date of each form-system subject from 'chric_consent_date'."""
    c = cells.where(F.col("variable") == "chric_consent_date")
    return (c.groupBy("subject_id")
            .agg(first_by_visit(parse_ymd("value").isNotNull(), parse_ymd("value")).alias("consent_date"))
            .where(F.col("consent_date").isNotNull()))


def rpms_form_consent_dates(rpms_raw: DataFrame) -> DataFrame:
    """Consent date of each CSV subject: the consent form's first data row."""
    rows = (rpms_raw.where(F.col("column_name") == "chric_consent_date")
            .where(F.col("form_file").rlike(r"_informed_consent_run_sheet\.csv(\.flat)?$"))
            .select(F.col("subjectkey").alias("subject_id"), "row_pos", "form_file",
                    trim_ws("raw_value").alias("v")))
    first = (rows.groupBy("subject_id")
             .agg(F.min_by("v", F.struct("row_pos", "form_file")).alias("v")))
    return first.select("subject_id", parse_dmy(F.col("v")).alias("consent_date")).where(F.col("consent_date").isNotNull())


def consent_dates(cells: DataFrame, rpms_raw: DataFrame, client_status: DataFrame) -> DataFrame:
    """Consent date per subject; for CSV subjects an earlier enrolment wins.

    Without a form date a subject is not consented and gets no row.
    """
    form = (form_consent_dates(cells).withColumn("csv", F.lit(False))
            .unionByName(rpms_form_consent_dates(rpms_raw).withColumn("csv", F.lit(True))))
    form = form.groupBy("subject_id").agg(F.min_by(F.struct("consent_date", "csv"), "csv").alias("f"))
    enrol = client_status.select(F.col("subjectkey").alias("subject_id"),
                                 parse_dmy(trim_ws("consent_received")).alias("enrolled"))
    joined = form.select("subject_id", "f.*").join(enrol, "subject_id", "left")
    use_enrol = F.col("csv") & F.col("enrolled").isNotNull() & (F.col("enrolled") < F.col("consent_date"))
    return joined.select("subject_id",
                         F.when(use_enrol, F.col("enrolled")).otherwise(F.col("consent_date")).alias("consent_date"),
                         F.when(use_enrol, F.lit("client_status")).otherwise(F.lit("form")).alias("source"))


def subject_profiles(cells: DataFrame, subjects: DataFrame | None = None) -> DataFrame:
    """Consent date, sex, age in years, cohort and inclusion per subject.

    A variable found at several events uses the first event in schedule
    order.  Age is the first present of three month counts that parses as a
    number, divided by 12 and truncated.  With ``subjects``, every listed
    subject gets a row.
    """
    v, var = F.col("value"), F.col("variable")
    aggs = [first_by_visit((var == "chric_consent_date") & parse_ymd(v).isNotNull(),
                           parse_ymd(v)).alias("consent_date"),
            first_by_visit(var == "chrdemo_sexassigned", v).alias("sex"),
            first_by_visit(var == "chrcrit_included", v).alias("inc")]
    for i, a in enumerate(AGE_VARIABLES):
        aggs.append(first_by_visit((var == a) & parse_number(v).isNotNull(), parse_number(v)).alias(f"age{i}"))
    answers = cells.where(var.isin("chric_consent_date", "chrdemo_sexassigned", "chrcrit_included", *AGE_VARIABLES))
    prof = _every_subject(answers.groupBy("subject_id").agg(*aggs), cells if subjects is None else subjects)
    age = F.coalesce(*[F.col(f"age{i}") for i in range(len(AGE_VARIABLES))])
    gender = (F.when(F.col("sex") == "1", F.lit("Male")).when(F.col("sex") == "2", F.lit("Female"))
              .when(F.col("sex").isNotNull(), F.lit("Other")))
    included = F.when(F.col("inc") == "1", F.lit(True)).when(F.col("inc") == "0", F.lit(False))
    return (prof.join(subject_cohorts(cells, subjects), "subject_id", "left")
            .select("subject_id", "consent_date", gender.alias("gender"),
                    (age / 12).try_cast("int").alias("age"), "cohort",
                    included.alias("included")))
