"""Removing repeated passages against a set of all 50-byte strings; all texts are made up for the tests."""

import random

import pytest

from formweave.llm.repeated_passages import without_repeats

SCHEMA = "doc_id long, text string, row string, kept long"


def expected(rows):
    first = {}
    last = 2**63 - 1
    for doc, text, *_ in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            piece = data[i:i + 50]
            first[piece] = min(first.get(piece, last), last if doc is None else doc)
    out = []
    for doc, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < (last if doc is None else doc):
                gone[i:i + 50] = b"\x01" * 50
        spans = "".join(map(chr, gone)).split("\x00")
        out.append((doc, len(data), sum(gone), sum(map(bool, spans)), bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=repr)


def found(spark, rows, **settings):
    got = without_repeats(spark, spark.createDataFrame(rows, SCHEMA), **settings).collect()
    return sorted(((r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept)) for r in got), key=repr)


def made_up(seed, documents):
    pick = random.Random(seed)
    words = ["über", "the", "passage", "of", "words", "日本", "a", "repeats", "here"]
    prose = lambda n: " ".join(pick.choice(words) + str(pick.randint(0, 30)) for _ in range(n))
    shared = [prose(n) for n in (5, 12, 40, 150)]
    rows = []
    for i in range(documents):
        parts = [prose(pick.randint(0, 60))]
        while pick.random() < .6:
            passage = pick.choice(shared)
            parts += [passage[pick.randint(0, 20):len(passage) - pick.randint(0, 20)], prose(pick.randint(0, 10))]
        rows.append((i, " ".join(parts), "x", 1))
    return rows


@pytest.fixture(scope="module")
def odd_rows():
    line = "-" * 300
    return made_up(3, 40) + [
        (100, None, "x", 1), (101, "", "x", 1), (102, "x" * 49, "x", 1), (103, "x" * 50, "x", 1), (104, "x" * 51, "x", 1),
        (105, line, "x", 1), (106, "a" + line * 3 + "b", "x", 1), (107, "=-" * 200, "x", 1), (108, "=-" * 150 + line, "x", 1),
        (109, "first text of an id that occurs twice, long enough to count as one", "x", 1),
        (109, "another text of an id that occurs twice, long enough to count as one", "x", 1),
        (109, "another text of an id that occurs twice, long enough to count as one", "x", 1),
        (None, "another text of an id that occurs twice, long enough to count as one", "x", 1),
        (None, "a text without an id that occurs twice and is long enough to be one", "x", 1),
        (None, "a text without an id that occurs twice and is long enough to be one", "x", 1)]


def test_removes_what_earlier_documents_hold(spark, odd_rows):
    assert found(spark, odd_rows) == expected(odd_rows)


def test_common_anchors_are_compared_window_by_window(spark, odd_rows):
    assert found(spark, odd_rows, most_pieces=2) == expected(odd_rows)


def test_long_texts(spark):
    """Texts longer than one slice, with a passage across the border of two slices and a long run of one character."""
    text = " ".join(p for _, p, *_ in made_up(8, 1500))
    rows = [(1, text[130_000:133_000], "", 1), (2, text, "", 1), (3, "~" * 400_000, "", 1), (4, "." + "~" * 300_000, "", 1)]
    assert len(text) > 400_000 and found(spark, rows) == expected(rows)


def test_no_documents(spark):
    assert found(spark, []) == []
