"""Allow and block rules for urls, matched by a range join.

A host is written with its labels reversed ("org.example.www."), so all
hosts under a rule's host form one interval of the sorted keys.  Urls and
rules are dealt out by ranges of the key; a rule goes to every range that
its interval meets.  Each range is swept once in key order.  Intervals are
nested or apart, so the rules that hold at a place form a stack.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_VERDICT = "allow"
# Keys sampled for each range that urls are dealt into.
KEYS_PER_RANGE = 32


def url_host(url: Column) -> Column:
    """From the first "://" to the next "/", "?", "#" or the end, with A-Z in lower case; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """From the end of the host to the next "?", "#" or the end; empty without "://"."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _borders(urls: DataFrame, ranges: int) -> list[str]:
    """Keys that divide the urls into ranges of similar size, from a sample that grows with the ranges, not with the urls."""
    rows = urls.count()
    if not rows:
        return []
    # Python orders texts by code points, which is the order of their UTF-8 bytes in Spark.
    sampled = sorted(r.key for r in urls.select("key").sample(min(1.0, ranges * KEYS_PER_RANGE / rows), seed=1).collect())
    return [sampled[len(sampled) * i // ranges] for i in range(1, ranges)] if sampled else []


def _places(borders: list[str]):
    """A column function: how many borders are below a key, and how many are not above it."""
    @F.pandas_udf("below int, upto int")
    def places(keys: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"below": [bisect_left(borders, k) for k in keys], "upto": [bisect_right(borders, k) for k in keys]},
                            dtype="int32")
    return places


class _Sweep:
    """The rules that hold at the current place of a sorted range."""

    def __init__(self):
        self.stack: list[tuple[str, str, dict[str, str], list[int]]] = []
        self.range = None

    def move(self, own_range: int, key: str) -> None:
        if own_range != self.range:
            self.range, self.stack = own_range, []
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def open(self, key: str, host: str, path: str, verdict: str) -> None:
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, host, {}, []))
        _, _, paths, lengths = self.stack[-1]
        # Of a rule given twice with different verdicts, block holds.
        paths[path] = "block" if paths.get(path) == "block" else verdict
        at = bisect_left(lengths, len(path))
        if at == len(lengths) or lengths[at] != len(path):
            lengths.insert(at, len(path))

    def judge(self, path: str) -> tuple[str | None, str]:
        best, size = (None, DEFAULT_VERDICT), -1
        for _, host, paths, lengths in reversed(self.stack):
            for length in reversed(lengths):
                if length <= len(path) and path[:length] in paths:
                    if len(host) + length > size:
                        best, size = (host + path[:length], paths[path[:length]]), len(host) + length
                    break
        return best


def _judge_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sweep = _Sweep()
    for batch in batches:
        rows = []
        for row in batch.itertuples(index=False):
            sweep.move(row.part, row.key)
            if row.rule_verdict is not None:
                sweep.open(row.key, row.host, row.path, row.rule_verdict)
            else:
                rows.append((row.id, row.host, row.path, *sweep.judge(row.path)))
        frame = pd.DataFrame(rows, columns=["id", "host", "path", "rule", "verdict"])
        yield frame.astype({"id": "Int64"})


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame, id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """Per page: id, host, path, the longest fitting rule (null if none) and its verdict.

    ``rules`` has host, path and verdict ("allow" or "block").  A rule fits
    urls on its host or below whose path starts with its path; urls that no
    rule fits are allowed.  Null urls, and urls without "://", have an empty
    host and path.  Rules without a host are ignored.  Repeated pages each
    give a row; other columns are ignored.
    """
    url = F.col(url_column)
    urls = pages.select(F.col(id_column).cast("long").alias("id"), url_host(url).alias("host"), url_path(url).alias("path"),
                        F.xxhash64(id_column, url_column).alias("salt"))
    urls = urls.withColumn("key", host_key(F.col("host")))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    places = _places(_borders(urls, ranges))

    # A key that is a border several times over is spread over all ranges between them.
    urls = urls.withColumn("at", places("key"))
    spread = F.col("at.below") + F.pmod(F.col("salt"), F.col("at.upto") - F.col("at.below") + 1)
    points = urls.select(spread.cast("int").alias("part"), "key", "id", "host", "path", F.lit(None).cast("string").alias("rule_verdict"))
    named = rules.where("host <> ''").select(
        F.lower("host").alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict").withColumn("key", host_key(F.col("host")))
    # The interval ends before the key whose last "." is the next character, "/".
    end = F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit("/"))
    named = named.withColumn("first", places("key")).withColumn("last", places(end))
    opens = named.select(F.explode(F.sequence("first.below", "last.below")).alias("part"), "key",
                         F.lit(None).cast("long").alias("id"), "host", "path", F.col("verdict").alias("rule_verdict"))
    events = points.union(opens).repartitionById(ranges, F.col("part")).sortWithinPartitions(
        "part", "key", F.col("rule_verdict").isNull())
    judged = events.mapInPandas(_judge_ranges, "id long, host string, path string, rule string, verdict string")
    return judged.withColumnRenamed("id", id_column)
