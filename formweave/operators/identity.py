"""People who were registered more than once, found by the identifiers that their records share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formweave.functions.columns import site_of

IDENTIFIER_VARIABLES = ["chrguid_guid", "chrguid_pseudoguid"]
NO_IDENTIFIER = ["-3", "-9"]


def identifiers(cells: DataFrame) -> DataFrame:
    """(subject_id, identifier) of every global identifier in the cells, in upper case."""
    return (cells.where(F.col("variable").isin(*IDENTIFIER_VARIABLES) & ~F.col("value").isin(*NO_IDENTIFIER))
            .select("subject_id", F.upper("value").alias("identifier")).distinct())


def linked_groups(pairs: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(subject_id, group_id): subjects linked by shared identifiers, however long the chain; the smallest names the group.

    Every round gives each subject the smallest group of anyone who shares an
    identifier, and then that group's own group, so that long chains shrink
    quickly.  ``keep`` stores a round's result.
    """
    groups = keep(pairs.select("subject_id", F.col("subject_id").alias("group_id")).distinct())
    while True:
        shared = pairs.join(groups, "subject_id").groupBy("identifier").agg(F.min("group_id").alias("group_id"))
        lowest = pairs.join(shared, "identifier").groupBy("subject_id").agg(F.min("group_id").alias("lower"))
        onward = lowest.select(F.col("subject_id").alias("lower"), F.col("lower").alias("lowest"))
        after = keep(lowest.join(onward, "lower").select("subject_id", F.col("lowest").alias("group_id")))
        if after.join(groups, ["subject_id", "group_id"], "left_anti").isEmpty():
            return after
        groups = after


def duplicate_participants(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The subjects of groups of two or more, with the identifiers that others have too."""
    common = pairs.groupBy("identifier").agg(F.count("*").alias("n")).where("n > 1").select("identifier")
    shared = pairs.join(common, "identifier").groupBy("subject_id").agg(F.sort_array(F.collect_set("identifier")).alias("shared_ids"))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("n_subjects"), F.count_distinct(site_of("subject_id")).alias("n_sites"))
    return groups.join(sizes.where("n_subjects > 1"), "group_id").join(shared, "subject_id").select(
        "subject_id", "group_id", "n_subjects", "n_sites", "shared_ids")
