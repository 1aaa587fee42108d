"""Turns raw documents into training text: filter, deduplicate, decontaminate, clean and encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formweave.llm.byte_bpe import BytePairCodec
from formweave.llm.decontamination import without_benchmark
from formweave.llm.near_duplicates import without_near_duplicates
from formweave.llm.quality import quality_score, train_quality_model
from formweave.llm.queries import tokenizer_file
from formweave.llm.secret_scan import remove_secrets
from formweave.llm.storage import Tables
from formweave.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model doesn't reject."""
    model = train_quality_model(spark, docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(spark, model, F.col("text")) >= 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(spark, docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return without_benchmark(spark, docs, read_table(spark, sf_dir, "benchmark"))


def replace_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with placeholders for the credentials in their text."""
    return remove_secrets(docs)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids."""
    codec = BytePairCodec(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    return docs.withColumn("token_ids", codec.encode(F.col("text")))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", keep_uncontaminated),
    ("secrets", replace_secrets),
    ("tokens", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again by the next."""
    docs, before = read_table(spark, sf_dir, "documents"), None
    tables = Tables(spark, "pipeline")
    for _, stage in STAGES:
        docs = tables.keep(stage(spark, docs, sf_dir))
        if before is not None:
            tables.drop(before)
        before = docs
    return docs
