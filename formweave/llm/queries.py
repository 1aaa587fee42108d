"""The corpus jobs over a folder of tables, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formweave.llm import byte_bpe, decontamination, language_id, quality, secret_scan, token_files, url_rules, warc_archive
from formweave.llm.centroid_clusters import centroid_clusters
from formweave.llm.conversation_trie import conversation_paths, prefix_tree, with_openings
from formweave.llm.near_duplicates import near_duplicates
from formweave.llm.repeated_passages import without_repeats
from formweave.llm.sampling import held_out
from formweave.llm.storage import shared_path
from formweave.llm.vector_duplicates import near_duplicate_vectors
from formweave.sources.tables import read_table

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with nearly the same text."""
    return near_duplicates(spark, read_table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in documents: counts per known kind, and all spans."""
    found = secret_scan.find_secrets(spark, read_table(spark, root, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secret_scan.KNOWN), F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of each document."""
    docs = read_table(spark, root, "documents")
    model = language_id.train_language_model(docs)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       language_id.predict_language(spark, model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC records, and describe the records read back."""
    path = shared_path(spark, "warc")
    warc_archive.write_archive(read_table(spark, root, "pages"), path)
    return warc_archive.read_archive(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with its place and number of edits."""
    return decontamination.benchmark_hits(spark, read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is of good quality."""
    docs = read_table(spark, root, "documents")
    model = quality.train_quality_model(spark, docs, read_table(spark, root, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality.quality_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the url rules allow each page."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(spark, read_table(spark, root, "pages"), rules)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of each document by byte-level BPE, and the text decoded from them, as digests."""
    codec = byte_bpe.BytePairCodec(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    coded = read_table(spark, root, "documents").select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors that point nearly the same way."""
    return near_duplicate_vectors(spark, read_table(spark, root, "embeddings"))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, and describe the documents read back."""
    manifest = token_files.write_token_files(spark, read_table(spark, root, "documents"), shared_path(spark, "tokens"),
                                             tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, manifest).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of vectors around 40 centroids."""
    return centroid_clusters(spark, read_table(spark, root, "embeddings"))


def conversation_openings(spark: SparkSession, root: str) -> DataFrame:
    """The prefix tree of conversations whose first turns are shared within blocks of 20 ids."""
    return prefix_tree(spark, with_openings(conversation_paths(read_table(spark, root, "conversations"))))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones, as digests."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return without_repeats(spark, read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
