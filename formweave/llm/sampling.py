"""Choosing training rows: hold-out folds and bounded, repeatable samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 3
HELD_OUT_FOLD = 1


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept back from training: decided by the CRC-32 of its id as text."""
    code = F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary"))
    return code % FOLDS == HELD_OUT_FOLD


def bounded_sample(rows: DataFrame, id_column: str, size: int) -> DataFrame:
    """At most ``size`` rows, those with the smallest hash of their id."""
    return rows.orderBy(F.xxhash64(id_column), id_column).limit(size)
