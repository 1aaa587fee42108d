"""Jobs that check the exports: changes between them, answers the dictionary doesn't allow, and scores over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formweave.operators import audit, identity
from formweave.plans import study
from formweave.plans.imports import import_outcomes
from formweave.plans.stages import stage, tasks_by_size
from formweave.plans.stored import store
from formweave.sources import tables


def export_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every answer of the form system that changed between two exports."""
    return stage(spark, root, "change_log", lambda: audit.change_log(study.form_exports(spark, root)))


def quarantined_cells(spark: SparkSession, root: str) -> DataFrame:
    """The cells of both networks that the dictionary doesn't allow, written to a table of their own."""
    return store(spark, audit.violations(study.study_cells(spark, root), tables.dictionary(spark, root)), "quarantine", ["problem"])


def dictionary_violations(spark: SparkSession, root: str) -> DataFrame:
    """Answers that the dictionary doesn't allow, counted per site, variable and problem."""
    return audit.violation_counts(quarantined_cells(spark, root))


def outcome_change(spark: SparkSession, root: str) -> DataFrame:
    """How calculated scores develop from baseline."""
    return audit.outcome_change(audit.scores(import_outcomes(spark, root)))


def duplicate_participants(spark: SparkSession, root: str) -> DataFrame:
    """People registered more than once, at one site or several."""
    keep = lambda df: store(spark, df, "identifiers")
    with tasks_by_size(spark, root):
        answers = study.study_answers(spark, root, lambda name: F.col(name).isin(*identity.IDENTIFIER_VARIABLES))
        pairs = keep(identity.identifiers(answers.join(study.roster(spark, root), "subject_id", "left_semi")))
    return identity.duplicate_participants(pairs, identity.linked_groups(pairs, keep))
