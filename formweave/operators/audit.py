"""Checks on the exports themselves: answers that changed, answers the dictionary doesn't allow, scores over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formweave.functions.columns import arm_of, dimension, minute_of_day, parse_ymd, site_of, trim_ws, visit_of, visit_ord
from formweave.functions.study import ELIGIBILITY_MISSING_VALUES
from formweave.operators.cells import choice_codes, validation_types


def change_log(exports: DataFrame) -> DataFrame:
    """Every change of an answer from one export to the next one that holds it.

    The rows of one export time count as one version, with the greatest
    trimmed value.  A blank counts as an empty text; an answer that an export
    lacks has not changed.  A value that changes back is a change again.
    """
    key = ["subject_id", "event_name", "variable"]
    rows = exports.select("subject_id", F.col("redcap_event_name").alias("event_name"), "variable",
                          F.col("source_mdate").alias("changed_at"), trim_ws("raw_value").alias("value"))
    # Dealt once, by subject and event: versions and their order need no further shuffle.
    versions = rows.repartition("subject_id", "event_name").groupBy(*key, "changed_at").agg(F.max("value").alias("new_value"))
    before = F.lag("new_value").over(Window.partitionBy(*key).orderBy("changed_at"))
    return versions.withColumn("old_value", before).where("old_value <> new_value").select(*key, "changed_at", "old_value", "new_value")


def _fits(value, validation):
    """Whether a value has the form that a validation type asks for; types without a rule accept all."""
    day_and_time = value.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$")
    checks = {
        "date_ymd": parse_ymd(value).isNotNull(),
        "datetime_ymd": day_and_time & parse_ymd(F.left(value, F.lit(10))).isNotNull() & minute_of_day(F.substr(value, F.lit(12))).isNotNull(),
        "time": value.rlike(r"^\d{2}:\d{2}$") & minute_of_day(value).isNotNull(),
        "integer": value.rlike(r"^-?\d+$"),
        "number": value.rlike(r"^-?(\d+\.?\d*|\.\d+)$"),
    }
    rule = F.lit(True)
    for name, check in checks.items():
        rule = F.when(validation == name, F.coalesce(check, F.lit(False))).otherwise(rule)
    return rule


def violations(cells: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The cells that the data dictionary doesn't allow, each with its first problem.

    unknown_field: the dictionary has no such field.  bad_choice: the value is
    none of the field's codes.  bad_value: the value doesn't fit the field's
    validation type.  Completion and missing-data flags aren't checked, and the
    study's missing codes are allowed in every known field.
    """
    codes = choice_codes(dictionary).groupBy(F.col("field_name").alias("variable")).agg(F.collect_set("code").alias("codes"))
    rules = dimension(validation_types(dictionary).join(codes, "variable", "left").withColumn("known", F.lit(True)))
    value = F.col("value")
    problem = (F.when(F.col("known").isNull(), F.lit("unknown_field"))
               .when(value.isin(*ELIGIBILITY_MISSING_VALUES), F.lit(None))
               .when(~F.array_contains("codes", value), F.lit("bad_choice"))
               .when(~_fits(value, F.col("validation")), F.lit("bad_value")))
    return (cells.where(~F.col("variable").rlike("_(complete|missing)$")).join(rules, "variable", "left")
            .withColumn("problem", problem).where("problem is not null")
            .select("subject_id", "event_name", "variable", "value", "source_mdate", "problem"))


def violation_counts(found: DataFrame) -> DataFrame:
    return found.groupBy(site_of("subject_id").alias("site_id"), "variable", "problem").agg(
        F.count("*").alias("n_cells"), F.count_distinct("subject_id").alias("n_subjects"))


def scores(outcomes: DataFrame) -> DataFrame:
    """Numeric scores at scheduled visits with their cohort, by the arm of the event."""
    value = trim_ws("value")
    number = F.when(F.col("data_type").isin("Integer", "Float") & value.rlike(r"^-?(\d+\.?\d*|\.\d+)$"), value.try_cast("double"))
    cohort = F.when(arm_of("redcap_event_name") == 1, F.lit("CHR")).when(arm_of("redcap_event_name") == 2, F.lit("HC"))
    return outcomes.select("subject_id", "form_name", "variable", cohort.alias("cohort"), visit_of("redcap_event_name").alias("visit"),
                           number.alias("score")).where((visit_ord("visit") > 0) & F.col("cohort").isNotNull() & F.col("score").isNotNull())


def outcome_change(scored: DataFrame) -> DataFrame:
    """Mean score per form, variable, cohort and visit, and the mean change from the subjects' own baseline."""
    own = ["subject_id", "form_name", "variable", "cohort"]
    baseline = scored.where("visit = 'baseline'").groupBy(*own).agg(F.avg("score").alias("baseline"))
    change = F.col("score") - F.col("baseline")
    return scored.join(baseline, own, "left").groupBy("form_name", "variable", "cohort", "visit").agg(
        F.count_distinct("subject_id").alias("n_subjects"), F.avg("score").alias("mean_score"),
        F.count_distinct(F.when(F.col("baseline").isNotNull(), F.col("subject_id"))).alias("n_paired"),
        F.avg(change).alias("mean_change"), F.stddev_samp(change).alias("sd_change"))
