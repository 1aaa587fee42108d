"""Jobs on web pages and vectors, against plain Python on small rows made up for the tests."""

import hashlib
import re

import numpy as np

from formweave.llm.storage import shared_path
from formweave.llm.url_rules import judge_urls
from formweave.llm.vector_duplicates import near_duplicate_vectors
from formweave.llm.warc_archive import read_archive, record_bytes, write_archive
from pyspark.sql import functions as F

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow")]


def test_archive_gives_back_every_page(spark):
    long = "<p>é</p>" * 20
    html = {1: long, 2: "short", 3: "short", 4: long, 5: None, 6: "", 7: long + "x"}
    pages = spark.createDataFrame([(i, "http://a/b c", h, "x") for i, h in html.items()], "page_id long, url string, html string, digest string")
    path = shared_path(spark, "test")
    write_archive(pages, path)
    rows = read_archive(spark, path).withColumn("bytes", record_bytes(F.col("header"), F.col("record_type"), F.col("payload"))).collect()
    assert len(rows) == 7 and spark.read.parquet(f"{path}/payloads").count() == 4
    for r in rows:
        data = (html[r.page_id] or "").encode()
        assert bytes(r.payload) == data and r.digest == hashlib.sha256(data).hexdigest()
        assert (r.record_type, r.refers_to) == (("revisit", 1) if r.page_id == 4 else ("response", None))
        head, _, body = bytes(r.bytes).partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert head.startswith(b"WARC/1.1\r\n") and body == (data if r.record_type == "response" else b"") + b"\r\n\r\n"
        assert size == len(body) - 4


def test_url_rules_take_the_longest_fit(spark):
    urls = ["http://Example.ORG/es/1", "https://www.example.org/en/12?x", "http://example.org/en/2", "http://notexample.org/es/", None, "no url",
            "http://a.com/fr/x", "http://a.com/de/", "http://org", "http://example.org#/es/", "ftp://x.y://z/"] + ["http://hot.org/a"] * 30
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, key string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = judge_urls(spark, pages, rules).collect()
    assert len(got) == len(urls)
    for r in got:
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *(max(fits)[1:] if fits else (None, "allow")))
    assert judge_urls(spark, pages.where("false"), rules).count() == 0


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    rows = [(i, (base[i % 60] + rng.normal(size=16) * (0.05 if i < 200 else 0.1)).tolist()) for i in range(300)]
    rows += [(1000, rows[0][1]), (1001, None), (1002, []), (1003, [0.0] * 16), (1004, [None] + [1.0] * 15), (1005, [float("nan")] * 16), (1006, [1.0, 2.0])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, node int")
    valid = [(i, np.array(v, "f4").astype("f8")) for i, v in rows if i < 1001]
    unit = np.stack([v / np.linalg.norm(v) for _, v in valid])
    near = unit @ unit.T >= 0.95
    own = np.array([i for i, _ in valid])
    while True:
        lower = np.array([own[row].min() for row in near])
        if (lower == own).all():
            break
        own = lower
    want = {i: (int(n) - 1, int(c)) for (i, _), n, c in zip(valid, near.sum(axis=1), own)} | {i: (0, i) for i in range(1001, 1007)}
    got = near_duplicate_vectors(spark, frame).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert near_duplicate_vectors(spark, frame.where("false")).count() == 0
