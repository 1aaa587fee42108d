"""Import transforms for the side feeds: dictionary, sites, status files,
outcome scores and QC trackers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formweave.functions.columns import parse_dmy, trim_ws, visit_of
from formweave.functions.study import OUTCOME_MISSING_VALUES, VISITS

HTML_TAG = r"<[^>]*>"


def strip_html(dictionary: DataFrame) -> DataFrame:
    """Remove every '<...>' tag from each string column; nothing else changes."""
    cols = [F.regexp_replace(F.col(f.name), HTML_TAG, "").alias(f.name)
            if f.dataType.simpleString() == "string" else F.col(f.name)
            for f in dictionary.schema.fields]
    return dictionary.select(*cols)


def _blank_null(c: str):
    return F.when(trim_ws(c) != "", F.col(c))


def load_sites(sites: DataFrame) -> DataFrame:
    """Sites with blank countries as null and the size of each network."""
    per_network = sites.groupBy("network").agg(F.count(F.lit(1)).cast("int").alias("n_sites_in_network"))
    return (sites.select(F.col("id").alias("site_id"), "name",
                         _blank_null("country").alias("country"),
                         _blank_null("country_code").alias("country_code"), "network")
            .join(per_network, "network", "left")
            .select("site_id", "name", "country", "country_code", "network", "n_sites_in_network"))


def networks(sites: DataFrame) -> DataFrame:
    """The distinct networks of the site list."""
    return sites.select("network").distinct()


def load_client_status(client_status: DataFrame) -> DataFrame:
    """Milestone dates per subject: every column but the key parsed dd/MM/yyyy."""
    dates = [parse_dmy(trim_ws(c)).alias(c) for c in client_status.columns if c != "subjectkey"]
    return client_status.select(F.col("subjectkey").alias("subject_id"), *dates)


def status_event(main_status):
    """Event of a status-log label: screening, baseline, month_N, removed, else other."""
    s = trim_ws(main_status)
    month = F.regexp_extract(s, r"^Month (\d+)$", 1)
    return (F.when(s == "Baseline", F.lit("baseline"))
            .when(month != "", F.concat(F.lit("month_"), month))
            .when(s.isin("Consent Received (Enrolled)", "Screen Fail"), F.lit("screening"))
            .when(s.isin("Withdrawn", "Discontinued"), F.lit("removed"))
            .otherwise(F.lit("other")))


def load_status_log(log: DataFrame) -> DataFrame:
    """Status changes with trimmed sub-status, day-first dates and events."""
    return log.select(F.col("subjectkey").alias("subject_id"), "main_status",
                      trim_ws("sub_status").alias("sub_status"),
                      parse_dmy(trim_ws("status_date")).alias("status_date"),
                      status_event(F.col("main_status")).alias("event"))


def load_outcomes(outcomes: DataFrame, missing_values: list[str] = OUTCOME_MISSING_VALUES) -> DataFrame:
    """Outcome scores without rows holding outcome missing codes."""
    v = trim_ws("value")
    keep = F.coalesce(~v.isin(*missing_values), F.lit(True))
    return (outcomes.where(keep)
            .select("subject_id", "form_name", "variable", "redcap_event_name",
                    v.alias("value"), "data_type"))


def tracker_cells(tracker: DataFrame, visits: list[str] = VISITS) -> DataFrame:
    """Tracker cells split into (subject_id, form_name, visit, cell_value).

    A column '<form>_<visit>' is split at the longest visit suffix; columns
    without one are ignored.  A cell repeated across workbooks keeps the
    value of the first workbook by name.
    """
    pattern = r"^(.+?)_(" + "|".join(sorted(visits, key=len, reverse=True)) + r")$"
    parsed = tracker.select(F.col("subject").alias("subject_id"), "workbook",
                            F.regexp_extract("column_name", pattern, 1).alias("form_name"),
                            F.regexp_extract("column_name", pattern, 2).alias("visit"),
                            "cell_value").where(F.col("visit") != "")
    return (parsed.groupBy("subject_id", "form_name", "visit")
            .agg(F.min_by("cell_value", "workbook").alias("cell_value")))


def classify_form_qc(tracker: DataFrame, schedule_pairs: list[tuple[str, str]]) -> DataFrame:
    """Expected, completed and QC-issue flags per tracker subject, form and visit.

    Every tracker subject gets every (form, visit) pair of the schedule; the
    pairs are a protocol-sized literal array exploded per subject, so the grid
    costs no join.  Blank cell: expected and completed.  Absent or 'NA': not
    expected.  'Not in CSV' / 'Not Marked Complete': expected, not completed.
    Other text: a QC issue with unknown completion, the text as comment.
    """
    cells = tracker_cells(tracker)
    subjects = tracker.select(F.col("subject").alias("subject_id")).distinct()
    grid = F.array(*[F.struct(F.lit(f).alias("form_name"), F.lit(v).alias("visit"))
                     for f, v in schedule_pairs])
    expanded = subjects.select("subject_id", F.inline(grid))
    joined = expanded.join(cells.withColumn("present", F.lit(True)),
                           ["subject_id", "form_name", "visit"], "left")
    text = trim_ws("cell_value")
    present = F.col("present").isNotNull()
    blank = present & (F.col("cell_value").isNull() | (text == ""))
    not_expected = ~present | (text == "NA")
    not_done = text.isin("Not in CSV", "Not Marked Complete")
    expected = F.when(blank, True).when(not_expected, False).otherwise(True)
    completed = (F.when(blank, F.lit(True)).when(not_expected, F.lit(False))
                 .when(not_done, F.lit(False)).otherwise(F.lit(None).cast("boolean")))
    issue = F.when(blank | not_expected | not_done, False).otherwise(True)
    comment = F.when(~(blank | not_expected | not_done), text)
    return joined.select("subject_id", "form_name", "visit", expected.alias("expected"),
                         completed.alias("completed"), issue.alias("qc_issue"),
                         comment.alias("comment"))


def schedule_pairs(schedule: DataFrame) -> list[tuple[str, str]]:
    """Distinct (form, visit) pairs of the protocol schedule, in schedule order.

    The schedule is a protocol table (cohorts x visits x forms), so it is
    collected once as parameters.
    """
    rows = schedule.select("visit", F.posexplode("forms").alias("pos", "form")).collect()
    order = {v: i for i, v in enumerate(VISITS)}
    pairs = sorted({(r["form"], r["visit"]) for r in rows},
                   key=lambda p: (order.get(p[1], len(order)), p[1], p[0]))
    return pairs
