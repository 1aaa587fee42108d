"""Published tables: dashboard files, per-subject extracts, the combined
visit table and its date-shifted copy.

Files are rendered as (file_name, line_no, line) rows so that writing is a
plain partitioned text write; ordering inside a file comes from a window over
that one file, which a single subject's form or extract bounds.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from formweave.functions.columns import (absolute_day, day_label, dimension, mirrored_day, parse_ymd,
                                         signed_day, site_of, visit_of, visit_ord, weekday_sat1)
from formweave.functions.study import DASHBOARD_COLUMNS, SENTINEL_DATES
from formweave.operators.cells import EXPORT_FORMATS, clean_text, first_entries, parse_form_datetime

MAX_DASHBOARD_DAY = 2000
INCLUSION_FORM = "inclusionexclusion_criteria_review"


def add_study_day(cells: DataFrame, consent: DataFrame) -> DataFrame:
    """Day since consent (three conventions), weekday and label of dated cells.

    Rows are cells whose variable names an interview date and parse as
    yyyy-MM-dd; subjects without a consent date get no rows.
    """
    dated = (cells.where(F.col("variable").contains("interview_date"))
             .withColumn("date", parse_ymd("value")).where(F.col("date").isNotNull())
             .join(consent.select("subject_id", "consent_date"), "subject_id", "inner"))
    d, c = F.to_timestamp_ntz("date"), F.to_timestamp_ntz("consent_date")
    return dated.select("subject_id", "event_name", "variable",
                        signed_day(d, c).alias("signed_day"), absolute_day(d, c).alias("absolute_day"),
                        mirrored_day(d, c).alias("mirrored_day"), weekday_sat1(F.col("date")).alias("weekday"),
                        day_label(absolute_day(d, c)).alias("day_label"))


def form_timelines(routed: DataFrame, consent: DataFrame) -> DataFrame:
    """Per subject, form and scheduled visit: study day and the file name.

    The row date is the latest interview date of the form at that event,
    else its latest date of any kind; a date up to 1950 counts as none.  The file name carries the
    form's day range, or 'day1to0001' without days or beyond day 2000.
    """
    sched = (routed.withColumn("visit", visit_of("event_name"))
             .withColumn("visit_ord", visit_ord("visit")).where(F.col("visit_ord").isNotNull()))
    d = parse_ymd("value")
    rows = sched.groupBy("subject_id", "form_name", "visit").agg(
        F.max(F.when(F.col("variable").contains("interview_date"), d)).alias("iv"),
        F.max(F.when(F.col("variable").contains("date"), d)).alias("any_date"),
        F.first("visit_ord").alias("visit_ord"))
    latest = F.coalesce("iv", "any_date")
    rows = (rows.withColumn("date", F.when(F.year(latest) > 1950, latest))
            .join(consent.select("subject_id", "consent_date"), "subject_id", "left"))
    day = absolute_day(F.to_timestamp_ntz("date"), F.to_timestamp_ntz("consent_date"))
    rows = rows.withColumn("day", day)
    rng = (rows.groupBy("subject_id", "form_name")
           .agg(F.min("day").alias("dmin"), F.max("day").alias("dmax")))
    label = (F.when(F.col("dmax").isNull() | (F.col("dmax") > MAX_DASHBOARD_DAY), F.lit("day1to0001"))
             .otherwise(F.concat(F.lit("day"), F.format_string("%04d", "dmin"), F.lit("to"),
                                 F.format_string("%04d", "dmax"))))
    name = F.concat_ws("-", site_of("subject_id"), F.col("subject_id"),
                       F.concat(F.lit("form_"), F.col("form_name")), label)
    return (rows.join(rng, ["subject_id", "form_name"], "left")
            .select("subject_id", "form_name", "visit", "visit_ord", "day", name.alias("file_name")))


def dashboard_frame(df: DataFrame, file_col: str = "file_name", order_col: str = "visit_ord") -> DataFrame:
    """Dashboard layout: the five leading columns first, blanks as null.

    A null day becomes the row's 1-based position in its file by
    ``order_col``; the window is one file, which one subject bounds.
    """
    rest = [c for c in df.columns if c not in DASHBOARD_COLUMNS]
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    pos = F.row_number().over(Window.partitionBy(file_col).orderBy(order_col))
    lead = []
    for c in DASHBOARD_COLUMNS:
        if c == "day":
            base = F.col("day").cast("int") if "day" in df.columns else F.lit(None).cast("int")
            lead.append(F.coalesce(base, pos).alias("day"))
        elif c in df.columns:
            lead.append(F.col(c))
        else:
            kind = "int" if c == "weekday" else "string"
            lead.append(F.lit(None).cast(kind).alias(c))
    out = df.select(*lead, *rest)
    return out.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if c in string_cols else F.col(c)
                        for c in out.columns])


def csv_field(c):
    """One CSV field: null is empty; quotes are doubled and the field quoted
    when it holds a comma, quote or line break."""
    s = F.coalesce(c.cast("string"), F.lit(""))
    return F.when(s.rlike('[",\r\n]'), F.concat(F.lit('"'), F.regexp_replace(s, '"', '""'), F.lit('"'))).otherwise(s)


def render_named_csvs(df: DataFrame, name_col: str, order_cols: list[str],
                      columns: list[str] | None = None) -> DataFrame:
    """Render one CSV per name as (file_name, line_no, line) rows.

    Line 0 is the header; data rows follow in ``order_cols`` order.
    """
    columns = columns or [c for c in df.columns if c != name_col]
    header = ",".join(columns)
    pos = F.row_number().over(Window.partitionBy(name_col).orderBy(*order_cols))
    body = df.select(F.col(name_col).alias("file_name"), pos.alias("line_no"),
                     F.concat_ws(",", *[csv_field(F.col(c)) for c in columns]).alias("line"))
    heads = df.select(F.col(name_col).alias("file_name")).distinct().select(
        "file_name", F.lit(0).alias("line_no"), F.lit(header).alias("line"))
    return heads.unionByName(body)


def form_answers(routed: DataFrame, timelines: DataFrame) -> DataFrame:
    """Every subject's answers per form and scheduled visit, with the visit's day and the name of its file.

    A variable answered in both arms of a visit keeps arm 1's value.  Answers
    are cleaned for export and sorted by name; nulls are left out.  A line
    without a day gets its place in the file.  The inclusion form also tells on
    every line whether the subject was included, by its first line; without
    that answer it has no lines.

    The answers are dealt by subject and form once; every later step works
    within a subject's form, and the timelines come as one row for each.
    """
    form, keys = ["subject_id", "form_name"], ["subject_id", "form_name", "visit"]
    answer = F.struct("variable", clean_text(F.col("value")).alias("value"))
    place = F.struct("visit_ord", "day", "file_name")
    places = timelines.groupBy(*form).agg(F.map_from_entries(F.collect_list(F.struct("visit", place))).alias("places"))
    lines = (routed.withColumn("visit", visit_of("event_name")).where(visit_ord("visit").isNotNull())
             .select(*keys, "event_name", "variable", "value").repartition(*form)
             .groupBy(*keys, "variable").agg(F.min_by("value", F.struct("event_name", "value")).alias("value"))
             .groupBy(*keys).agg(F.sort_array(F.collect_list(answer)).alias("answers"))
             .withColumn("answers", F.filter("answers", lambda a: a["value"].isNotNull()))
             .join(places, form).withColumn("place", F.try_element_at("places", F.col("visit")))
             .where(F.col("place").isNotNull()).select(*keys, "answers", "place.*"))
    file = Window.partitionBy(*form).orderBy("visit_ord")
    of_first = lambda name: F.element_at(F.map_from_entries(F.first("answers").over(file)), F.lit(name))
    excluded = of_first("chrcrit_excluded")
    included = F.coalesce(of_first("chrcrit_included"), F.when(excluded == "0", F.lit("1")).when(excluded == "1", F.lit("0")))
    lines = lines.withColumns({"day": F.coalesce("day", F.row_number().over(file)).cast("int"),
                               "included": F.when(F.col("form_name") == INCLUSION_FORM, included)})
    flag = F.array(F.struct(F.lit("included_excluded").alias("variable"), F.col("included").alias("value")))
    answers = F.when(F.col("included").isNull(), F.col("answers")).otherwise(F.sort_array(F.concat("answers", flag)))
    return lines.where((F.col("form_name") != INCLUSION_FORM) | F.col("included").isNotNull()).select(
        *keys, "visit_ord", "file_name", "day", answers.alias("answers"))


def answer_files(lines: DataFrame) -> DataFrame:
    """The text lines of one CSV per file name, with a column for every variable answered in it."""
    names = F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.transform("answers", lambda a: a["variable"])))))
    files = lines.groupBy("file_name").agg(names.alias("names"), F.sort_array(F.collect_list(F.struct(
        "visit_ord", "day", "subject_id", "visit", "answers"))).alias("rows"))
    joined = lambda lead, rest: F.concat_ws(",", *lead, F.when(F.size("names") > 0, F.array_join(rest, ",")))
    header = joined([F.lit(c) for c in [*DASHBOARD_COLUMNS, "visit"]], F.transform("names", csv_field))

    def line(r):
        values = F.map_from_entries(r["answers"])
        lead = [F.lit(""), r["day"].cast("string"), F.lit(""), F.lit(""), csv_field(r["subject_id"]), csv_field(r["visit"])]
        return joined(lead, F.transform("names", lambda n: csv_field(F.try_element_at(values, n))))

    return files.select("file_name", F.posexplode(F.concat(F.array(header), F.transform("rows", line))).alias("line_no", "line"))


def shift_dates(cells: DataFrame, offsets: DataFrame, dictionary: DataFrame) -> DataFrame:
    """De-identify cells by shifting every dictionary date field.

    Subjects without an offset are dropped; with several, the row with the
    smallest stat_hash wins.  Date fields (validation type containing 'date')
    move by the subject's days, keeping a time part; sentinel dates stay; a
    value that does not parse becomes null.  Other cells pass unchanged.
    """
    off = (offsets.groupBy("subject")
           .agg(F.min_by("days", "stat_hash").alias("days"))
           .withColumnRenamed("subject", "subject_id"))
    date_fields = dimension(first_entries(dictionary)
                            .where(F.col("text_validation_type_or_show_slider_number").contains("date"))
                            .select(F.col("field_name").alias("variable"), F.lit(True).alias("is_date")))
    j = cells.join(off, "subject_id", "inner").join(date_fields, "variable", "left")
    v = F.col("value")
    day = F.when(v.rlike(r"^\d{4}-\d{2}-\d{2}"), F.try_to_date(F.substring(v, 1, 10), "yyyy-MM-dd"))
    rest = F.expr("substr(value, 11)")
    time_ok = (rest == "") | rest.rlike(r"^ \d{1,2}:\d{1,2}(:\d{1,2})?$")
    shifted = F.concat(F.date_format(F.date_add(day, F.col("days")), "yyyy-MM-dd"), rest)
    value = (F.when(F.col("is_date").isNull(), v)
             .when(v.isin(*SENTINEL_DATES) | F.substring(v, 1, 10).isin(*SENTINEL_DATES), v)
             .when(day.isNotNull() & time_ok, shifted)
             .otherwise(F.lit(None).cast("string")))
    return j.select("subject_id", "event_name", "variable", value.alias("value"))


def format_and_clean(cells: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Cells rendered for the combined export: dictionary date formats, then
    the combined cleaning profile (null markers blanked, '.0' stripped,
    True/False as 1/0)."""
    types = dimension(first_entries(dictionary).select(
        F.col("field_name").alias("variable"),
        F.col("text_validation_type_or_show_slider_number").alias("validation")))
    ts = parse_form_datetime(F.col("value"))
    fmt = F.col("validation")
    formatted = F.coalesce(*[F.when(fmt == k, F.date_format(ts, p)) for k, p in EXPORT_FORMATS.items()])
    value = F.when(fmt.isin(*EXPORT_FORMATS), formatted).otherwise(F.col("value"))
    cleaned = clean_text(value, strip_breaks=False)
    cleaned = F.when(cleaned == "True", F.lit("1")).when(cleaned == "False", F.lit("0")).otherwise(cleaned)
    return cells.join(types, "variable", "left").withColumn("value", cleaned).drop("validation")


LEGACY_VISIT_NAMES = {"screening": "screen", "baseline": "baseln",
                      **{f"month_{m}": f"month{m}" for m in list(range(1, 13)) + [18, 24]}}


def attach_status(visit_table: DataFrame, status_tables: list[DataFrame], visit: str) -> DataFrame:
    """Left-join per-subject status tables and add the legacy columns.

    ``subjectid`` repeats the id; ``visit_status_string`` is 'converted',
    else 'removed', else the short name of the subject's started visit.
    """
    out = visit_table
    for t in status_tables:
        out = out.join(t, "subject_id", "left")
    short = F.create_map(*[x for k, v in LEGACY_VISIT_NAMES.items() for x in (F.lit(k), F.lit(v))])
    cols = out.columns
    converted = F.col("converted") if "converted" in cols else F.lit(False)
    removed = F.col("removed") if "removed" in cols else F.lit(False)
    started = F.col("started_visit") if "started_visit" in cols else F.lit(visit)
    status = (F.when(F.coalesce(converted, F.lit(False)), F.lit("converted"))
              .when(F.coalesce(removed, F.lit(False)), F.lit("removed"))
              .otherwise(F.try_element_at(short, started)))
    return out.withColumn("subjectid", F.col("subject_id")).withColumn("visit_status_string", status)


def wide_visit_table(cells: DataFrame, variables: list[str]) -> DataFrame:
    """One row per subject, one string column per variable.

    Each variable takes its first non-null value across the visit's events.
    The table stays long until the last step: one value per (subject,
    variable), then one JSON object per subject, parsed with an explicit
    schema of the caller's variables.  That costs time linear in the width
    of a row, where a string pivot would evaluate every row against every
    column.  Variables missing from ``variables`` are dropped.  Of names that
    differ only in case, the later ones get their number as a suffix ('Var',
    'var__2'), since columns are found by name in any case.
    """
    firsts = (cells.where(F.col("value").isNotNull()).select("subject_id", "event_name", "variable", "value").repartition("subject_id")
              .groupBy("subject_id", "variable")
              .agg(F.min_by("value", "event_name").alias("value")))
    rows = (firsts.groupBy("subject_id")
            .agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("variable", "value")))).alias("j")))
    schema = StructType([StructField(v, StringType()) for v in variables])
    parsed = rows.select("subject_id", F.from_json("j", schema).alias("w"))
    return parsed.select("subject_id", F.inline(F.array("w")).alias(*column_names(variables))) if variables else parsed.select("subject_id")


def column_names(variables: list[str]) -> list[str]:
    """The variables' names, numbered from the second on where they differ only in case."""
    seen, names = Counter(), []
    for variable in variables:
        seen[variable.lower()] += 1
        count = seen[variable.lower()]
        names.append(variable if count == 1 else f"{variable}__{count}")
    return names


def status_chart_table(tables: list[DataFrame], exempt: list[str], recruited_col: str = "recruitment_status_v2",
                       recruited_value: str = "recruited") -> DataFrame:
    """Full outer join of status columns with day 1 for the dashboard.

    Unless the subject is recruited, every non-exempt status value gets the
    suffix '_n_r', with null written as 'nan'.
    """
    out = tables[0]
    for t in tables[1:]:
        out = out.join(t, "subject_id", "full")
    recruited = F.coalesce(F.col(recruited_col) == recruited_value, F.lit(False))
    cols = [c for c in out.columns if c != "subject_id"]
    suffixed = [F.when(recruited, F.col(c).cast("string"))
                .otherwise(F.concat(F.coalesce(F.col(c).cast("string"), F.lit("nan")), F.lit("_n_r"))).alias(c)
                if c not in exempt else F.col(c) for c in cols]
    return out.select("subject_id", F.lit(1).alias("day"), *suffixed)


def visit_status_report(started: DataFrame, completed: DataFrame, conversion: DataFrame,
                        removals: DataFrame) -> DataFrame:
    """Started and completed visit plus converted / withdrawn / started status."""
    j = (started.join(completed, "subject_id", "left")
         .join(conversion.select("subject_id", "converted"), "subject_id", "left")
         .join(removals.select("subject_id", "removed"), "subject_id", "left"))
    ext = (F.when(F.coalesce("converted", F.lit(False)), F.lit("converted"))
           .when(F.coalesce("removed", F.lit(False)), F.lit("withdrawn"))
           .otherwise(F.col("started_visit")))
    return j.select("subject_id", "started_visit", "completed_visit", ext.alias("visit_status"))


def filter_report(profiles: DataFrame, recruitment: DataFrame) -> DataFrame:
    """Gender, cohort, inclusion and recruited / not recruited per subject."""
    j = profiles.join(recruitment.select("subject_id", "recruitment_status_v2"), "subject_id", "left")
    rec = F.when(F.col("recruitment_status_v2") == "recruited", F.lit("recruited")).otherwise(F.lit("not recruited"))
    return j.select("subject_id", "gender", "cohort", F.col("included").alias("chrcrit_included"),
                    rec.alias("recruitment_status"))


def subject_extract(df: DataFrame, kind: str, order_cols: list[str]) -> DataFrame:
    """The lines of one CSV per subject with all of its rows, named '<site>-<subject>-form_<kind>-day1to0001.csv'.

    Yes-or-no columns become 1 and 0.
    """
    flags = {f.name for f in df.schema.fields if f.dataType.simpleString() == "boolean"}
    name = F.concat(F.concat_ws("-", site_of("subject_id"), F.col("subject_id"), F.lit(f"form_{kind}"), F.lit("day1to0001")), F.lit(".csv"))
    rows = df.select(name.alias("file_name"), *(F.col(c).cast("int").alias(c) if c in flags else F.col(c) for c in df.columns))
    order = visit_ord(visit_of(order_cols[0])) if order_cols else F.lit(1)
    framed = dashboard_frame(rows.withColumn("place", order), "file_name", "place")
    return render_named_csvs(framed, "file_name", ["place", *order_cols], [c for c in framed.columns if c not in ("file_name", "place")])


def catalog_files(listing: DataFrame, name_col: str = "file_name") -> DataFrame:
    """Parse file names 'study-subject-type[_category[_tag...]]-range.ext'.

    The name is cut at its first dot and must have four dash-separated
    parts; otherwise it is invalid and the parsed columns are null.
    """
    stem = F.substring_index(F.col(name_col), ".", 1)
    parts = F.split(stem, "-")
    valid = F.size(parts) == 4
    type_parts = F.split(parts.getItem(2), "_")
    tags = F.when(F.size(type_parts) > 2, F.array_join(F.slice(type_parts, 3, F.size(type_parts)), "_"))

    def part(expr):
        return F.when(valid, expr)

    return listing.select(F.col(name_col).alias("file_name"), valid.alias("valid"),
                          part(parts.getItem(0)).alias("study"), part(parts.getItem(1)).alias("subject"),
                          part(type_parts.getItem(0)).alias("data_type"),
                          part(F.get(type_parts, 1)).alias("category"), part(tags).alias("tags"),
                          part(parts.getItem(3)).alias("time_range"))



def harvest_metric_files(file_cells: DataFrame, variables: list[str]) -> DataFrame:
    """Chosen variables from the first row of each file, one row per subject.

    ``file_cells`` holds (subject_id, path, mtime, row_pos, variable, value).
    Within a file only the first row counts, blank values included; across files the later file (by
    modification time, then path) wins for each variable.
    """
    cand = file_cells.where(F.col("variable").isin(*variables) & (F.col("value") != ""))
    first_rows = (file_cells.groupBy("subject_id", "path", "mtime")
                  .agg(F.min("row_pos").alias("row_pos")))
    firsts = cand.join(first_rows, ["subject_id", "path", "mtime", "row_pos"], "left_semi")
    return (firsts.groupBy("subject_id").pivot("variable", variables)
            .agg(F.max_by("value", F.struct("mtime", "path"))))
