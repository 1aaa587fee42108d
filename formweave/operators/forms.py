"""Form rows: cells nested per (subject, form, event) with completeness.

``build_forms`` serves the JSON form system, ``rpms_forms`` the per-form CSV
files.  Both group at the (subject, form, event) grain, which is bounded by
the width of one form, so no task ever holds more than one form's cells.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formweave.functions.columns import dimension, parse_dmy, trim_ws
from formweave.functions.study import ENTRY_STATUS_VISIT_CODES, CSV_MISSING_VALUES, RPMS_ADMIN_COLUMNS, RPMS_VISIT_CODES
from formweave.operators.cells import UNCATEGORIZED

CONSENT_FORM = "informed_consent_run_sheet"
COENROLLMENT_FORM = "coenrollment_form"
# What identifies a data row of the CSV files; cells dealt by it are compared and joined without moving again.
CSV_ROW = ["subject_id", "form_file", "row_pos"]


def form_totals(dictionary: DataFrame) -> DataFrame:
    """Number of distinct dictionary fields of every form."""
    return (dictionary.groupBy("form_name")
            .agg(F.count_distinct("field_name").cast("int").alias("total_variables")))


def build_forms(routed: DataFrame, dictionary: DataFrame, with_payload: bool = True) -> DataFrame:
    """Nest routed current cells into form rows with completeness measures.

    variables_with_data counts the form's variables present; the total is the
    form's distinct dictionary fields.  The 'uncategorized' form has no total,
    so its unfilled count and percentage are null.  The payload map is built
    only when asked for; unused, Catalyst prunes the aggregate away.
    """
    aggs = [F.count(F.lit(1)).cast("int").alias("variables_with_data"),
            F.max("source_mdate").alias("form_mdate")]
    if with_payload:
        aggs.append(F.map_from_entries(F.sort_array(F.collect_list(F.struct("variable", "value"))))
                    .alias("form_data"))
    forms = routed.groupBy("subject_id", "form_name", "event_name").agg(*aggs)
    forms = forms.join(dimension(form_totals(dictionary)), "form_name", "left")
    uncategorized = F.col("form_name") == UNCATEGORIZED
    total = F.when(~uncategorized, F.col("total_variables"))
    cols = ["subject_id", "form_name", "event_name"]
    if with_payload:
        cols.append("form_data")
    return forms.select(
        *cols, "form_mdate",
        "variables_with_data",
        (total - F.col("variables_with_data")).cast("int").alias("variables_without_data"),
        total.cast("int").alias("total_variables"),
        (F.lit(100.0) * F.col("variables_with_data") / total).alias("percent_complete"))


def subject_mdates(raw: DataFrame) -> DataFrame:
    """Greatest source_mdate of every subject's export rows."""
    return raw.groupBy("subject_id").agg(F.max("source_mdate").alias("source_mdate"))


def _rpms_form_name():
    stem = F.when(F.col("form_file").startswith(F.concat("subjectkey", F.lit("_"))),
                  F.expr("substring(form_file, length(subjectkey) + 2)")).otherwise(F.col("form_file"))
    return F.regexp_replace(stem, r"\.csv(\.flat)?$", "")


def rpms_visit_name(code, codes: dict[int, str] = RPMS_VISIT_CODES):
    """Visit stem of an RPMS visit code; unknown for anything unmapped."""
    mapping = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, code.try_cast("int")), F.lit("unknown"))


def _feeds_variable():
    """Whether a CSV column gives a form-system variable: all answers do, and three administrative columns on some forms."""
    form, column = _rpms_form_name(), F.col("column_name")
    return (~column.isin(*RPMS_ADMIN_COLUMNS) | ((column == "subjectkey") & (form == CONSENT_FORM))
            | ((column == "interview_age") & (form == "sociodemographics"))
            | ((column == "LastModifiedDate") & form.rlike("floating_med_(125|2650)$")))


def rpms_rows(raw: DataFrame) -> DataFrame:
    """One row per CSV data row (form_file, row_pos) with completeness counts.

    Blank, '-3' and '-9' count as unfilled.  The six administrative columns
    count toward the total only.  Repeated copies of a cell count once
    because columns are gathered as sets; a set never exceeds the width of
    one CSV row.
    """
    v = trim_ws("raw_value")
    admin = F.col("column_name").isin(*RPMS_ADMIN_COLUMNS)
    blank = v.isin("", *CSV_MISSING_VALUES)
    rows = raw.groupBy("subjectkey", "form_file", "row_pos").agg(
        F.size(F.collect_set(F.when(~admin & ~blank, F.col("column_name")))).alias("with_"),
        F.size(F.collect_set(F.when(~admin & blank, F.col("column_name")))).alias("without_"),
        F.size(F.collect_set("column_name")).alias("total_"),
        F.max(F.when(F.col("column_name") == "visit", v)).alias("visit_code"),
        F.max(F.when(F.col("column_name") == "group", v)).alias("consent_group"),
        F.max(F.when(F.col("column_name") == "chric_consent_date", v)).alias("consent_text"),
        F.max("source_mdate").alias("source_mdate"),
        F.max(_feeds_variable() & ((v != "") | (F.col("column_name") == "subjectkey"))).alias("answered"))
    return rows.select(
        F.col("subjectkey").alias("subject_id"), "form_file", "row_pos",
        _rpms_form_name().alias("form_name"),
        "visit_code", "consent_group", "consent_text", "source_mdate", "answered",
        F.col("with_").cast("int").alias("variables_with_data"),
        F.col("without_").cast("int").alias("variables_without_data"),
        F.col("total_").cast("int").alias("total_variables"),
        (F.lit(100.0) * F.col("with_") / F.col("total_")).alias("percent_complete"))


def rpms_completeness(raw: DataFrame) -> DataFrame:
    return rpms_rows(raw).select("form_file", "row_pos", "variables_with_data",
                                 "variables_without_data", "total_variables", "percent_complete")


def _consent_sort_key():
    date = F.coalesce(parse_dmy(F.substring("consent_text", 1, 10)),
                      F.try_to_date(F.col("consent_text"), "dd/MM/yyyy h:mm:ss a"))
    return F.struct(date.isNull(), date, "row_pos", "form_file")


def rpms_arms(rows: DataFrame) -> DataFrame:
    """Arm of every CSV subject from the earliest consent row's group.

    UHR is arm 1, HealthyControl arm 2; anything else is arm 1.
    """
    consent = rows.where(F.col("form_name") == CONSENT_FORM)
    first = (consent.groupBy("subject_id")
             .agg(F.min_by("consent_group", _consent_sort_key()).alias("consent_group")))
    return first.select("subject_id",
                        F.when(F.col("consent_group") == "HealthyControl", F.lit(2))
                        .otherwise(F.lit(1)).alias("arm"))


def rpms_forms(raw: DataFrame) -> DataFrame:
    """Form rows of the CSV feed: one per (subject, form, event).

    The event is the row's visit code plus the subject's arm; when a form has
    several data rows at one event, the row with the smallest position counts.
    """
    rows = rpms_rows(raw)
    arms = rpms_arms(rows)
    events = (rows.join(arms, "subject_id", "left")
              .withColumn("event_name",
                          F.concat(rpms_visit_name(F.col("visit_code")), F.lit("_arm_"),
                                   F.coalesce(F.col("arm"), F.lit(1)).cast("string"))))
    best = (events.groupBy("subject_id", "form_name", "event_name")
            .agg(F.min_by(F.struct("variables_with_data", "variables_without_data",
                                   "total_variables", "percent_complete", "source_mdate"),
                          F.struct("row_pos", "form_file")).alias("b")))
    return best.select("subject_id", "form_name", "event_name", "b.*")


def _harmonized_rows(raw: DataFrame) -> DataFrame:
    """Data rows of the CSV files with arm and event: of the consent rows only the earliest, of the co-enrolment rows the first."""
    rows = rpms_rows(raw)
    arms = rpms_arms(rows)
    consent_first = (rows.where(F.col("form_name") == CONSENT_FORM)
                     .groupBy("subject_id")
                     .agg(F.min_by(F.struct("form_file", "row_pos"), _consent_sort_key()).alias("k"))
                     .select("subject_id", F.col("k.form_file").alias("form_file"),
                             F.col("k.row_pos").alias("row_pos"), F.lit(True).alias("keep_consent")))
    coenrol_first = (rows.where(F.col("form_name") == COENROLLMENT_FORM)
                     .groupBy("subject_id")
                     .agg(F.min(F.struct("row_pos", "form_file")).alias("k"))
                     .select("subject_id", F.col("k.form_file").alias("form_file"),
                             F.col("k.row_pos").alias("row_pos"), F.lit(True).alias("keep_coenrol")))
    return (rows.join(consent_first, ["subject_id", "form_file", "row_pos"], "left")
            .join(coenrol_first, ["subject_id", "form_file", "row_pos"], "left")
            .where(((F.col("form_name") != CONSENT_FORM) | F.col("keep_consent").isNotNull())
                   & ((F.col("form_name") != COENROLLMENT_FORM) | F.col("keep_coenrol").isNotNull()))
            .join(arms, "subject_id", "left")
            .select("subject_id", "form_file", "row_pos", "form_name", "answered",
                    F.concat(rpms_visit_name(F.col("visit_code")), F.lit("_arm_"),
                             F.coalesce(F.col("arm"), F.lit(1)).cast("string")).alias("event_name"),
                    F.coalesce(F.col("arm"), F.lit(1)).alias("arm")))


def harmonized_forms(raw: DataFrame) -> DataFrame:
    """(subject_id, event_name, form_name) of the forms that ``harmonize_rpms`` has cells of."""
    return _harmonized_rows(raw).where("answered").select("subject_id", "event_name", "form_name").distinct()


def harmonize_rpms(raw: DataFrame, wanted: Callable[[str], Column] | None = None) -> DataFrame:
    """CSV cells as form-system cells: arm, event and five derived variables.

    Keeps only the earliest consent row and the first co-enrolment row;
    derives chric_record_id, chrdemo_age_mos_chr/_hc (from interview_age, by
    cohort) and chrpharm_date_mod/_mod_2 (from LastModifiedDate on the two
    current-medication forms); drops the six administrative columns.
    ``wanted`` makes a condition from the name of the column that holds the
    variables; only the cells that meet it are moved.

    Output: subject_id, form_name, event_name, variable, value, source_mdate.
    """
    kept_rows = _harmonized_rows(raw).drop("answered")
    if wanted is not None:
        raw = raw.where(_feeds_variable() & (wanted("column_name") | F.col("column_name").isin(*RPMS_ADMIN_COLUMNS)))
    cells = (raw.select(F.col("subjectkey").alias("subject_id"), "form_file", "row_pos",
                        "column_name", trim_ws("raw_value").alias("value"), "source_mdate")
             .repartition(*CSV_ROW)
             .dropDuplicates([*CSV_ROW, "column_name"])
             .join(kept_rows, CSV_ROW, "inner"))
    admin = F.col("column_name").isin(*RPMS_ADMIN_COLUMNS)
    cohort_age = F.when(F.col("arm") == 2, F.lit("chrdemo_age_mos_hc")).otherwise(F.lit("chrdemo_age_mos_chr"))
    derived = F.array(
        F.when((F.col("form_name") == CONSENT_FORM) & (F.col("column_name") == "subjectkey"),
               F.struct(F.lit("chric_record_id").alias("variable"), F.col("subject_id").alias("value"))),
        F.when((F.col("form_name") == "sociodemographics") & (F.col("column_name") == "interview_age"),
               F.struct(cohort_age.alias("variable"), F.col("value").alias("value"))),
        F.when(F.col("form_name").endswith("floating_med_125") & (F.col("column_name") == "LastModifiedDate"),
               F.struct(F.lit("chrpharm_date_mod").alias("variable"), F.col("value").alias("value"))),
        F.when(F.col("form_name").endswith("floating_med_2650") & (F.col("column_name") == "LastModifiedDate"),
               F.struct(F.lit("chrpharm_date_mod_2").alias("variable"), F.col("value").alias("value"))),
        F.when(~admin, F.struct(F.col("column_name").alias("variable"), F.col("value").alias("value"))),
    )
    out = cells.select("subject_id", "form_name", "event_name", "source_mdate",
                       F.explode(F.filter(derived, lambda s: s.isNotNull())).alias("c"))
    out = out.select("subject_id", "form_name", "event_name", "c.variable", "c.value", "source_mdate").where(F.col("value") != "")
    return out if wanted is None else out.where(wanted("variable"))


def _first_csv_rows(raw: DataFrame) -> DataFrame:
    """The data row with the smallest position per subject, form and event, and whether it holds an answer.

    Only the columns that place a row are read to choose the rows.
    """
    v = trim_ws("raw_value")
    of = lambda column: F.max(F.when(F.col("column_name") == column, v))
    rows = raw.groupBy("subjectkey", "form_file", "row_pos").agg(
        of("visit").alias("visit_code"), of("group").alias("consent_group"), of("chric_consent_date").alias("consent_text"),
        F.max(~F.col("column_name").isin(*RPMS_ADMIN_COLUMNS) & (v != "")).alias("answered"))
    rows = rows.select("*", F.col("subjectkey").alias("subject_id"), _rpms_form_name().alias("form_name")).drop("subjectkey")
    event = F.concat(rpms_visit_name(F.col("visit_code")), F.lit("_arm_"), F.coalesce("arm", F.lit(1)).cast("string"))
    place = F.struct("row_pos", "form_file", "answered")
    return (rows.join(rpms_arms(rows), "subject_id", "left").groupBy("subject_id", "form_name", event.alias("event_name"))
            .agg(F.min(place).alias("place")).select("subject_id", "form_name", "event_name", "place.*"))


def csv_answered_forms(raw: DataFrame) -> DataFrame:
    """(subject_id, event_name, form_name) of the data rows that ``csv_answers`` takes answers from."""
    return _first_csv_rows(raw).where("answered").select("subject_id", "event_name", "form_name")


def csv_answers(raw: DataFrame, wanted: Callable[[str], Column] | None = None) -> DataFrame:
    """Answers of the CSV files as cells: one data row per subject, form and event, the one with the smallest position.

    Administrative columns and blanks are left out, values are trimmed and
    day-first dates become yyyy-MM-dd.  ``wanted`` makes a condition from the name of the
    column that holds the variables; only the answers that meet it are moved.

    Output: subject_id, event_name, variable, value, source_mdate.
    """
    v = trim_ws("raw_value")
    kept = _first_csv_rows(raw).select("event_name", *CSV_ROW)
    answers = raw if wanted is None else raw.where(wanted("column_name"))
    answers = (answers.where(~F.col("column_name").isin(*RPMS_ADMIN_COLUMNS) & (v != ""))
               .select(F.col("subjectkey").alias("subject_id"), "form_file", "row_pos", F.col("column_name").alias("variable"),
                       v.alias("value"), "source_mdate").repartition(*CSV_ROW).dropDuplicates([*CSV_ROW, "variable"]))
    date = parse_dmy("value")
    value = F.when(date.isNotNull(), F.date_format(date, "yyyy-MM-dd")).otherwise(F.col("value"))
    return answers.join(kept, CSV_ROW).select(
        "subject_id", "event_name", "variable", value.alias("value"), "source_mdate")


def instrument_form(name):
    """Form name of an entry-status instrument display name ('Psychs P1p8 Fu')."""
    return F.regexp_replace(F.lower(trim_ws(name)), r"\s+", "_")


# Follow-up instruments that stand for a screening or baseline form at that visit.
FORM_VISIT_ALIASES = [
    ("sofas_followup", "screening", "sofas_screening"),
    ("psychs_p1p8_fu", "screening", "psychs_p1p8"),
    ("psychs_p9ac32_fu", "screening", "psychs_p9ac32"),
    ("cssrs_followup", "baseline", "cssrs_baseline"),
]


def entry_status_forms(entry_status: DataFrame, known_forms: DataFrame) -> DataFrame:
    """Entry-status rows mapped to (subject_id, form_name, visit, status).

    Instrument display names become form names; names not among
    ``known_forms`` (a one-column protocol table) are unmapped and dropped.
    Four follow-up instruments take their screening or baseline names.
    """
    visit = rpms_visit_name(F.col("visit").cast("string"), ENTRY_STATUS_VISIT_CODES)
    form = instrument_form(F.col("instrument_name"))
    # Looked up, as a condition for each alias would work out the names anew every time.
    aliases = F.create_map(*[F.lit(x) for src, at, dst in FORM_VISIT_ALIASES for x in (f"{src}@{at}", dst)])
    form = F.coalesce(F.try_element_at(aliases, F.concat(form, F.lit("@"), visit)), form)
    mapped = entry_status.select(F.col("subjectkey").alias("subject_id"),
                                 form.alias("form_name"), visit.alias("visit"),
                                 F.col("visit").alias("visit_code"),
                                 F.col("completion_status").cast("int").alias("completion_status"))
    return mapped.join(dimension(known_forms.select("form_name").distinct()), "form_name", "left_semi")


def completion_variables(status_forms: DataFrame, arms: DataFrame) -> DataFrame:
    """Entry-status codes as cells of the 'uncategorized' form.

    '<form>_complete' maps status 1 to 0 and 2-4 to 2 (other codes are
    skipped); '<form>_complete_rpms' keeps the raw code.  The event carries
    the subject's arm (1 when unknown).  When a form has several status rows
    at a visit, the highest status is kept.
    """
    s = F.col("completion_status")
    flag = F.when(s == 1, F.lit("0")).when((s >= 2) & (s <= 4), F.lit("2"))
    rows = (status_forms.where(flag.isNotNull())
            .groupBy("subject_id", "form_name", "visit").agg(F.max("completion_status").alias("s")))
    s = F.col("s")
    flag = F.when(s == 1, F.lit("0")).otherwise(F.lit("2"))
    with_arm = rows.join(arms, "subject_id", "left")
    event = F.concat("visit", F.lit("_arm_"), F.coalesce(F.col("arm"), F.lit(1)).cast("string"))
    pairs = F.array(
        F.struct(F.concat("form_name", F.lit("_complete")).alias("variable"), flag.alias("value")),
        F.struct(F.concat("form_name", F.lit("_complete_rpms")).alias("variable"),
                 s.cast("string").alias("value")))
    return (with_arm.select("subject_id", F.lit(UNCATEGORIZED).alias("form_name"),
                            event.alias("event_name"), F.inline(pairs)))
