"""A WARC archive that stores every payload once.

The archive has two tables.  ``payloads`` holds each distinct payload under
its SHA-256 digest.  ``headers`` holds the exact header of every record.  A
join of both gives back the original records, and reading checks every
payload against its digest.  Pages whose payload of 100 bytes or more was
seen before become revisit records that refer to the first page with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SMALLEST_REVISIT = 100
CAPTURED = "1970-01-01T00:00:00Z"


def _header(page: Column, kind: Column, url: Column, digest: Column, size: Column, refers_to: Column, date: str) -> Column:
    """The header block of a record, up to and with the empty line."""
    uri = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20\x7F]", "%20")
    name = lambda of: F.concat(F.lit("<urn:page:"), F.coalesce(of.cast("string"), F.lit("none")), F.lit(">"))
    fields = [("WARC-Type", kind), ("WARC-Record-ID", name(page)), ("WARC-Date", F.lit(date)), ("WARC-Target-URI", uri),
              ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)), ("Content-Type", F.lit("text/html; charset=utf-8"))]
    revisit = F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
                             "WARC-Refers-To: "), name(refers_to), F.lit("\r\n"))
    return F.concat(F.lit("WARC/1.1\r\n"), *[F.concat(F.lit(f"{key}: "), value, F.lit("\r\n")) for key, value in fields],
                    F.when(kind == "revisit", revisit).otherwise(""), F.lit("Content-Length: "),
                    F.when(kind == "revisit", F.lit(0)).otherwise(size).cast("string"), F.lit("\r\n\r\n"))


def write_archive(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                  html_column: str = "html", captured: str = CAPTURED) -> None:
    """Write one record per page to a new archive at ``path``.

    Null html is an empty payload.  Of pages with the same payload the
    smallest id holds the response; rows that repeat this id are responses
    too.  Pages without an id are revisits if any page with one has the same
    payload.  Other columns are ignored.
    """
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).cast("long").alias("page"), F.col(url_column).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    rows.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")
    records = rows.select("page", "url", "digest", F.octet_length("payload").cast("long").alias("size"))
    first = records.where(F.col("size") >= SMALLEST_REVISIT).groupBy("digest").agg(F.min("page").alias("first"))
    known = records.join(first, "digest", "left")
    again = F.col("first").isNotNull() & ~F.col("page").eqNullSafe(F.col("first"))
    kind = F.when(again, F.lit("revisit")).otherwise(F.lit("response"))
    known.select("digest", _header(F.col("page"), kind, F.col("url"), F.col("digest"), F.col("size"), F.col("first"),
                                   captured).alias("header")).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's records: page_id, url, record_type, refers_to, digest, header and the full payload.

    A payload that doesn't match its digest stops the read with an error.
    """
    headers = spark.read.schema("digest string, header string").parquet(f"{path}/headers")
    payloads = spark.read.schema("digest string, payload binary").parquet(f"{path}/payloads")
    checked = payloads.withColumn("payload", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")))
    field = lambda name, value: F.regexp_extract("header", rf"\r\n{name}: {value}\r\n", 1)
    page = lambda name: field(name, "<urn:page:(.*?)>").try_cast("long")
    return headers.join(checked, "digest").select(
        page("WARC-Record-ID").alias("page_id"), field("WARC-Target-URI", "(.*?)").alias("url"),
        field("WARC-Type", "(.*?)").alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
        field("WARC-Payload-Digest", "sha256:(.*?)").alias("digest"), "header", "payload")


def record_bytes(header: Column, record_type: Column, payload: Column) -> Column:
    """A record as it stands in a WARC file; a revisit has no body."""
    body = F.when(record_type == "revisit", F.lit("").cast("binary")).otherwise(payload)
    return F.concat(header.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))
