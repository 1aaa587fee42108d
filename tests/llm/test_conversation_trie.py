"""The prefix tree of conversations against one built turn by turn from the texts; all turns are made up for the tests."""

import hashlib
import random
import re
import zlib

import pytest

from formweave.llm.conversation_trie import conversation_paths, prefix_tree, with_openings

SCHEMA = "conv_id long, turn int, role string, text string, n_convs string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(rows):
    turns = {}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    members = {}
    for c, own in turns.items():
        h = zlib.crc32(str(c).encode()) % 4
        whole = turns.get(c - c % 20, [])[:h] + own[h:]
        for d in range(len(whole) + 1):
            members.setdefault(tuple(whole[:d]), []).append((c, len(whole)))
    children = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)

    def below(path):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves, saved = 0 if path in children else 1, (len(members[path]) - 1) * words
        for child in children.get(path, []):
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    out = set()
    for path, ids in members.items():
        ends = ",".join(str(c) for c, size in sorted(ids) if size == len(path))
        out.add((min(ids)[0], len(path), min(members[path[:-1]])[0] if path else None, len(ids), len(children.get(path, [])),
                 *below(path), hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up(seed, conversations, turns=6, kinds=3, copies=0):
    pick = random.Random(seed)
    rows = []
    for c in range(conversations):
        if c % 20 < copies:
            rows += [(c, t, "user", "the same words again", "x") for t in range(3)]
            continue
        for t in range(pick.randint(1, turns)):
            rows.append((c, t, pick.choice(["user", "assistant"]) if pick.random() < .2 else "user",
                         "word " * pick.randint(0, kinds), "x"))
    return rows


@pytest.mark.parametrize("rows", [
    made_up(1, 150), made_up(2, 150, turns=12, kinds=1), made_up(3, 200, copies=15), made_up(4, 1),
    [(5, None, "user", "b", ""), (5, None, None, "a", ""), (5, 1, "user", None, ""), (5, 1, "user", None, ""), (None, 1, "user", "x", "")],
    [(c, 0, "user", "one turn\x1f of words", "") for c in range(300)],
    [(c, 0, str(c), "apart", "") for c in range(40)]])
def test_tree_equals_one_built_from_texts(spark, rows):
    got = [tuple(r) for r in prefix_tree(spark, with_openings(conversation_paths(spark.createDataFrame(rows, SCHEMA)))).select(COLUMNS).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows)


def test_no_conversations_make_no_node(spark):
    assert prefix_tree(spark, conversation_paths(spark.createDataFrame([], SCHEMA))).count() == 0


def test_conversations_without_turns_end_at_the_root(spark):
    turns = "array<struct<digest:string,words:int>>"
    root = prefix_tree(spark, spark.createDataFrame([(7, []), (3, [])], f"conv_id long, turns {turns}")).collect()
    assert len(root) == 1 and (root[0].conv_id, root[0].n_convs, root[0].n_leaves, root[0].n_children) == (3, 2, 1, 0)
    assert root[0].ends_sha256 == hashlib.sha256(b"3,7").hexdigest()
