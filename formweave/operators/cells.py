"""Cell-level operators: the long ``cells`` table and per-value transforms.

A *cell* is one variable of one event of one subject.  Raw exports repeat a
cell in every re-exported file; ``current_cells`` keeps the latest non-blank
value.  All other operators here are row-wise column expressions or joins to
the (broadcast) data dictionary, so they add no shuffle of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formweave.functions.columns import (dimension, parse_ymd_or_hm, tells_status, trim_ws, visit_of)
from formweave.functions.study import EXPORT_NULL_MARKERS, MEDICATION_MISSING_VALUES

UNCATEGORIZED = "uncategorized"


def current_cells(raw: DataFrame) -> DataFrame:
    """Latest non-blank value of every (subject, event, variable).

    Values are trimmed of spaces, tabs, CR and LF; blank results are dropped
    before choosing, so a later blank export never erases a value.  The row of
    greatest ``source_mdate`` wins, ties going to the greatest value.

    Rows are dealt by subject and event before the choice.  Combining them ahead of the
    shuffle would sort every scanned split in memory and remove few rows, and
    a subject re-exported hundreds of times is spread over its events.

    Output: subject_id, event_name, variable, value, source_mdate.
    """
    trimmed = (raw.select("subject_id",
                          F.col("redcap_event_name").alias("event_name"),
                          "variable",
                          trim_ws("raw_value").alias("value"),
                          "source_mdate")
               .where(F.col("value") != ""))
    latest = (trimmed.repartition("subject_id", "event_name")
              .groupBy("subject_id", "event_name", "variable")
              .agg(F.max(F.struct("source_mdate", "value")).alias("w")))
    return latest.select("subject_id", "event_name", "variable",
                         F.col("w.value").alias("value"),
                         F.col("w.source_mdate").alias("source_mdate"))


def first_entries(dictionary: DataFrame) -> DataFrame:
    """The first dictionary entry (smallest field_order) of every field."""
    return (dictionary.groupBy("field_name")
            .agg(F.min_by(F.struct(*[c for c in dictionary.columns if c != "field_name"]),
                          F.col("field_order")).alias("e"))
            .select("field_name", "e.*"))


def variable_forms(dictionary: DataFrame) -> DataFrame:
    """(variable, form_name) from each field's first dictionary entry."""
    return (dictionary.groupBy("field_name")
            .agg(F.min_by("form_name", "field_order").alias("form_name"))
            .withColumnRenamed("field_name", "variable"))


def route_cells(cells: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``form_name``: the variable's dictionary form, else 'uncategorized'.

    Matching is exact (case and white space matter).  The dictionary is a
    protocol table, so it is broadcast and routing adds no shuffle.
    """
    routes = dimension(variable_forms(dictionary))
    return (cells.join(routes, "variable", "left")
            .withColumn("form_name", F.coalesce("form_name", F.lit(UNCATEGORIZED))))


def answered_forms(raw: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(subject_id, event_name, form_name) of every form with an answer that isn't blank."""
    answered = raw.where(trim_ws("raw_value") != "").select("subject_id", F.col("redcap_event_name").alias("event_name"), "variable")
    return route_cells(answered, dictionary).select("subject_id", "event_name", "form_name").distinct()


def status_answers(raw: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Current routed cells of the variables that tell a subject's status, and a row without a variable for every answered form."""
    told = route_cells(current_cells(raw.where(tells_status("variable"))), dictionary)
    return told.unionByName(answered_forms(raw, dictionary), allowMissingColumns=True)


def route_variables(raw: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Form of every exported variable, with how many raw rows carry it."""
    counts = raw.groupBy("variable").agg(F.count(F.lit(1)).alias("n_rows"))
    routes = dimension(variable_forms(dictionary))
    return (counts.join(routes, "variable", "left")
            .select("variable", F.coalesce("form_name", F.lit(UNCATEGORIZED)).alias("form_name"),
                    "n_rows"))


def _canonical_int(v):
    neg = v.startswith("-")
    digits = F.regexp_replace(F.regexp_replace(v, "^-", ""), "^0+(?=\\d)", "")
    return F.when(neg & (digits != "0"), F.concat(F.lit("-"), digits)).otherwise(digits)


def _canonical_float(v):
    neg = v.startswith("-")
    body = F.regexp_replace(v, "^-", "")
    whole = F.regexp_replace(F.substring_index(body, ".", 1), "^0+(?=\\d)", "")
    whole = F.when(whole == "", F.lit("0")).otherwise(whole)
    frac = F.regexp_replace(F.substring_index(body, ".", -1), "0+$", "")
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    text = F.concat(whole, F.lit("."), frac)
    return F.when(neg & (text != "0.0"), F.concat(F.lit("-"), text)).otherwise(text)


def _iso(ts):
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")


def typed_value(value, dialect: str = "redcap"):
    """(canonical value, value_type) of a trimmed cell under a dialect.

    ``redcap`` (the JSON form system and the cognitive exports) and ``rpms``
    (CSV files) share the number rules; dates differ.  The first match wins:
    integer, float, then the dialect's date formats, else string.
    """
    v = value
    is_int = v.rlike(r"^-?\d+$")
    is_float = v.rlike(r"^-?(\d+\.\d*|\.\d+)$")
    if dialect == "rpms":
        mdy = F.when((F.length(v) == 10) & v.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"),
                     F.coalesce(F.try_to_timestamp(v, F.lit("M/d/yyyy")),
                                F.try_to_timestamp(v, F.lit("d/M/yyyy"))))
        long_dt = F.when((F.length(v) > 10)
                         & v.rlike(r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2} [AP]M$"),
                         F.try_to_timestamp(v, F.lit("d/M/yyyy h:m:s a")))
        ts = F.coalesce(mdy, long_dt)
    else:
        ymd = F.when(v.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_timestamp(v, F.lit("yyyy-MM-dd")))
        hm = F.when(v.rlike(r"^\d{1,2}:\d{1,2}$"),
                    F.try_to_timestamp(F.concat(F.lit("1900-01-01 "), v), F.lit("yyyy-MM-dd H:m")))
        ymd_hm = F.when(v.rlike(r"^\d{4}-\d{2}-\d{2} \d{1,2}:\d{1,2}$"),
                        F.try_to_timestamp(v, F.lit("yyyy-MM-dd H:m")))
        ts = F.coalesce(ymd, hm, ymd_hm)
    canon = (F.when(is_int, _canonical_int(v))
             .when(is_float, _canonical_float(v))
             .when(ts.isNotNull(), _iso(ts))
             .otherwise(v))
    vtype = (F.when(is_int, F.lit("int"))
             .when(is_float, F.lit("float"))
             .when(ts.isNotNull(), F.lit("datetime"))
             .otherwise(F.lit("string")))
    return canon, vtype


def infer_cell_types(cells: DataFrame, dialect: str, source: str | None = None) -> DataFrame:
    """Type and canonicalise every non-blank cell (subject_id, variable, raw_value)."""
    v = trim_ws("raw_value")
    base = cells.select("subject_id", "variable", v.alias("v")).where(F.col("v") != "")
    canon, vtype = typed_value(F.col("v"), dialect)
    return base.select("subject_id", F.lit(source or dialect).alias("source"), "variable",
                       canon.alias("value"), vtype.alias("value_type"))


def mask_missing_codes(cells: DataFrame, prefix: str = "chrpharm_",
                       missing_values: list[str] = MEDICATION_MISSING_VALUES,
                       null_year: int = 1909,
                       midnight_times: tuple[str, ...] = ("09:09", "03:03", "03:33")) -> DataFrame:
    """Null in-band missing codes of one consumer profile (default: medication).

    Exact missing values become null; dates in the null year become null and
    sentinel times become midnight.  Other values pass unchanged.
    """
    v = F.col("value")
    is_date = v.rlike(r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2})?$")
    year = F.substring(v, 1, 4).cast("int")
    time_part = F.substring(v, 12, 5)
    masked = (F.when(v.isin(*missing_values), F.lit(None).cast("string"))
              .when(is_date & (year == null_year), F.lit(None).cast("string"))
              .when(is_date & (F.length(v) == 16) & time_part.isin(*midnight_times),
                    F.concat(F.substring(v, 1, 11), F.lit("00:00")))
              .otherwise(v))
    return (cells.where(F.col("variable").startswith(prefix))
            .select("subject_id", "event_name", "variable", "value", masked.alias("masked_value")))


def choice_codes(dictionary: DataFrame) -> DataFrame:
    """(field_name, code, label) from each field's first entry's choice list.

    Lists look like 'code, label | code, label'; each part splits at its
    first comma.  Codes repeated within a list keep their first label.
    """
    first = first_entries(dictionary).where(F.col("select_choices_or_calculations").isNotNull())
    parts = first.select("field_name",
                         F.posexplode(F.split("select_choices_or_calculations", r"\|")).alias("pos", "part"))
    coded = parts.select(
        "field_name", "pos",
        trim_ws(F.substring_index("part", ",", 1)).alias("code"),
        F.when(F.col("part").contains(","),
               trim_ws(F.expr("substring(part, instr(part, ',') + 1)"))).alias("label"))
    return (coded.groupBy("field_name", "code")
            .agg(F.min_by("label", "pos").alias("label")))


def decode_choices(cells: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Label every cell of a coded field; an unknown code gets a null label."""
    codes = choice_codes(dictionary)
    fields = dimension(codes.select(F.col("field_name").alias("variable")).distinct())
    labels = dimension(codes.select(F.col("field_name").alias("variable"),
                                    F.col("code").alias("value"), "label"))
    return (cells.join(fields, "variable", "inner")
            .join(labels, ["variable", "value"], "left")
            .select("subject_id", "event_name", "variable", "value", "label"))


EXPORT_FORMATS = {"date_ymd": "yyyy-MM-dd", "datetime_ymd": "yyyy-MM-dd HH:mm", "time": "HH:mm"}


def parse_form_datetime(v):
    """Parse 'yyyy-MM-dd', 'yyyy-MM-dd H:m' or 'H:m' (on 1900-01-01)."""
    hm = F.when(v.rlike(r"^\d{1,2}:\d{1,2}$"),
                F.to_timestamp_ntz(F.try_to_timestamp(F.concat(F.lit("1900-01-01 "), v),
                                                      F.lit("yyyy-MM-dd H:m"))))
    return F.coalesce(parse_ymd_or_hm(v), hm)


def validation_types(dictionary: DataFrame) -> DataFrame:
    """(variable, validation) of each field's first dictionary entry."""
    return (first_entries(dictionary)
            .select(F.col("field_name").alias("variable"),
                    F.col("text_validation_type_or_show_slider_number").alias("validation")))


def format_by_dictionary(cells: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Render date, datetime and time fields in their export formats.

    Unparsable or impossible values become null.  The dictionary is joined
    as a broadcast, before any widening, so the formatting is one projection.
    """
    types = dimension(validation_types(dictionary)
                      .where(F.col("validation").isin(*EXPORT_FORMATS)))
    ts = parse_form_datetime(F.col("value"))
    fmt = F.col("validation")
    formatted = (F.when(fmt == "date_ymd", F.date_format(ts, EXPORT_FORMATS["date_ymd"]))
                 .when(fmt == "datetime_ymd", F.date_format(ts, EXPORT_FORMATS["datetime_ymd"]))
                 .when(fmt == "time", F.date_format(ts, EXPORT_FORMATS["time"])))
    return (cells.join(types, "variable", "inner")
            .select("subject_id", "event_name", "variable", "value", formatted.alias("formatted")))


def clean_text(v, strip_breaks: bool = True):
    """Export cleaning of one text column.

    Null markers become null, 'digits.zeros' loses the fraction, and (in the
    per-form profile) CR, LF and tab characters are removed.
    """
    cleaned = F.when(v.isin(*EXPORT_NULL_MARKERS), F.lit(None).cast("string")).otherwise(
        F.regexp_replace(v, r"^(\d+)\.0+$", "$1"))
    if strip_breaks:
        cleaned = F.regexp_replace(cleaned, "[\r\n\t]", "")
    return cleaned


def clean_for_export(cells: DataFrame, strip_breaks: bool = True) -> DataFrame:
    return cells.select("subject_id", "event_name", "variable",
                        clean_text(F.col("value"), strip_breaks).alias("cleaned"))


def select_variables(routed: DataFrame, requests: DataFrame) -> DataFrame:
    """Pick one value per (subject, request) trying fallback variables in order.

    ``requests`` holds (request_id, form_name, visit, variables); visits match
    exactly on the parsed visit, so month_1 never matches month_10.
    """
    wanted = dimension(requests.select("request_id", "form_name", "visit",
                                       F.posexplode("variables").alias("prio", "variable")))
    hits = (routed.withColumn("visit", visit_of("event_name"))
            .join(wanted, ["form_name", "visit", "variable"], "inner"))
    best = (hits.groupBy("subject_id", "request_id")
            .agg(F.min_by(F.struct("variable", "value"),
                          F.struct("prio", "event_name")).alias("b")))
    return best.select("subject_id", "request_id", "b.variable", "b.value")


def widen_form(routed: DataFrame, form_name: str, variables: list[str] | None = None) -> DataFrame:
    """One row per (subject, event) of a form, one column per variable.

    Only the form's variable names travel to the driver (to name the output
    columns); the values are pivoted on the executors with explicit pivot
    values, so no extra discovery pass runs over the data.
    """
    rows = routed.where(F.col("form_name") == form_name)
    if variables is None:
        variables = sorted(r[0] for r in rows.select("variable").distinct().collect())
    wide = (rows.groupBy("subject_id", "event_name")
            .pivot("variable", variables)
            .agg(F.first("value")))
    return wide.select("subject_id", "event_name", *[F.col(f"`{v}`") for v in sorted(variables)])
