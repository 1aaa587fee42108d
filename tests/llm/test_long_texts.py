"""Very long and repetitive texts, made up for the tests: results stay whole and time grows with the length."""

import os
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F

from formweave.llm import byte_bpe, decontamination, quality, secret_scan


def test_many_secrets_in_one_text(spark):
    """The keys are made up."""
    text = "".join(f"é line {i}: password = abcdefgh{i}\n" for i in range(20_000))
    found = secret_scan.find_secrets(spark, spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    want = [m.span() for m in re.finditer(r"password = abcdefgh\d+", text)]
    assert [(s["start"], s["end"]) for s in found["known"]] == want


def test_one_long_word_is_encoded_exactly():
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoder, plain = byte_bpe.Encoder(ranks), tiktoken.Encoding("plain", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    word = "abcdefghijklmnopqrstuvwxyzthequickbrown" * 50
    assert encoder.encode_piece(word.encode()) == plain.encode(word)
    timed = []
    for size in (200, 4000):
        start = time.perf_counter()
        assert byte_bpe.Encoder(ranks).decode(np.array(encoder.encode_piece((word * (size // 50)).encode())))[0].size == len(word) * (size // 50)
        encoder.encode_piece((word * (size // 50)).encode())
        timed.append(time.perf_counter() - start)
    assert timed[1] < 100 * timed[0]


def test_one_repeated_character_beside_an_item_of_it():
    index = decontamination.ItemIndex.build([(1, "-" * 80), (2, "the only other item of this benchmark, in full")])
    text = "-" * 1_000_000 + " The only other item of this benchmark, in full"
    hits = decontamination._hits(pa.array([text]), index).to_pylist()[0]
    assert [(h["start"], h["end"], h["edits"]) for h in hits if h["item_id"] == 2] == [(1_000_001, len(text), 0)]
    assert sum(h["item_id"] == 1 for h in hits) > 10_000


def test_letters_of_equal_last_bytes_are_different():
    """Each changed letter ends in the same byte of UTF-8 as the one it replaces."""
    item = "съешь ещё этих мягких французских булок"
    changed = "".join(chr(ord(c) + 64) if i % 4 == 0 and ord(c) > 127 else c for i, c in enumerate(item))
    index = decontamination.ItemIndex.build([(1, item)])
    assert [len(h) for h in decontamination._hits(pa.array([item, changed]), index).to_pylist()] == [1, 0]


def test_a_document_of_many_lines_can_be_learned_from(spark):
    rows = [(i, "\n".join(("Good prose, as written." if i % 2 else "$$ 0 $$ 0 ##") for _ in range(100_000 if i == 0 else 5))) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    start = time.perf_counter()
    model = quality.train_quality_model(spark, docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", quality.quality_score(spark, model, F.col("text"))).collect()}
    assert time.perf_counter() - start < 120 and all((s >= .5) == (i % 2 == 1) for i, s in scores.items())


def test_quality_scores_of_many_short_lines_need_little_memory():
    model = quality.LineModel(np.linspace(-1, 1, quality.FEATURES), np.zeros((2, 2)), -1.0, 0.5)
    texts = pa.array(["a few words\n" * 250] * 3000)
    tracemalloc.start()
    try:
        scores = model.score(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(scores) == 3000 and np.ptp(scores) < 1e-12
    assert peak < 100 << 20
