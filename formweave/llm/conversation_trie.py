"""The prefix tree of conversations: which openings they share, and how much text that saves.

Conversations are sorted by their turns, so those that share an opening are
neighbours.  The number of turns that two neighbours share is a link between
them.  Taking the links from the longest to the shortest and joining what they
connect builds the tree from its leaves up: every join makes a branching node,
and the turns between two joins are nodes with a single child.

Each task builds the forest of its range.  A node that includes the first or
last row of a range may continue in the next one; only these are left open and
merged afterwards.  All that is known about a node is a sum over its rows, or a
minimum, so merging needs no order and no task ever holds a whole group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formweave.llm.storage import Tables

WORD = r"[^\x20\x09-\x0D]+"
DIGEST_BYTES = 16
# Turns with the same number are ordered by role and the beginning of the text; beyond it, by digest.
ORDERED_CHARACTERS = 200
IDS_PER_PIECE = 500
BATCH_ROWS = 10_000

PATHS = "conv_id long, path binary, words array<int>"
NODES = pa.schema([
    ("part", pa.int32()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()),
    ("key", pa.binary()), ("parent_key", pa.binary()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("shared", pa.int64()), ("before", pa.int64()), ("words", pa.int64()),
    ("is_first", pa.bool_()), ("is_last", pa.bool_()), ("grows", pa.bool_()), ("last_depth", pa.int64()),
    ("piece", pa.int64()), ("ids", pa.string()), ("ends_sha256", pa.string())])
NODES_SQL = ("part int, depth long, conv_id long, parent_conv_id long, key binary, parent_key binary, n_convs long, "
             "n_children long, n_leaves long, shared long, before long, words long, is_first boolean, is_last boolean, "
             "grows boolean, last_depth long, piece long, ids string, ends_sha256 string")
NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns) with the turns in order, each as its digest and number of words.

    Turns are ordered by number, those without one first.  A null role or text
    counts as empty; rows without a conversation id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * DIGEST_BYTES)
    turn = F.struct("turn", role.alias("role"), F.left(text, F.lit(ORDERED_CHARACTERS)).alias("start"), digest.alias("digest"),
                    F.regexp_count(text, F.lit(WORD)).alias("words"))
    return conversations.where("conv_id is not null").select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(
        F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.struct(t["digest"].alias("digest"), t["words"].alias("words")))
        .alias("turns"))


def with_openings(paths: DataFrame, every: int = 20, most: int = 4) -> DataFrame:
    """Replace the first turns of each conversation by those of the first one in its block of ``every`` ids.

    The number of turns replaced is the CRC-32 of the id as text, modulo ``most``.
    """
    count = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % most).cast("int")
    openings = paths.where(F.col("conv_id") % every == 0).select(
        F.col("conv_id").alias("block"), F.slice("turns", 1, most - 1).alias("opening"))
    joined = paths.withColumn("block", F.col("conv_id") - F.col("conv_id") % every).join(openings, "block", "left")
    own = F.slice("turns", count + 1, F.greatest(F.size("turns") - count, F.lit(0)))
    opening = F.coalesce(F.slice("opening", F.lit(1), count), F.slice("turns", F.lit(1), F.lit(0)))
    return joined.select("conv_id", F.concat(opening, own).alias("turns"))


def prefix_tree(spark: SparkSession, paths: DataFrame) -> DataFrame:
    """One row per node of the prefix tree of ``paths`` (conv_id, turns), the empty opening included.

    conv_id is the smallest member, n_convs the number of members, n_children
    and n_leaves count nodes below, saved_tokens the words that need not be
    stored twice within the node's subtree, and ends_sha256 the digest of the
    comma-joined ids of the conversations that end at the node.  Without
    conversations there is no node.

    A conversation's turns are held in one row, as 16 bytes and a number each.
    """
    tables = Tables(spark, "tree")
    path = F.unhex(F.array_join(F.transform("turns", lambda t: t["digest"]), ""))
    rows = paths.select("conv_id", path.alias("path"), F.transform("turns", lambda t: t["words"].cast("int")).alias("words"))
    nodes = tables.keep(rows.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                        .mapInArrow(_forest, NODES_SQL))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    merged = tables.keep(_merge_open(nodes))
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found"))
    closed = nodes.where("key is null").withColumn("saved_tokens", F.col("shared") - (F.col("n_convs") - 1) * F.col("before"))
    inner = closed.where("parent_key is null").select(columns)
    below = closed.where("parent_key is not null").select(*columns, "parent_key").unionByName(merged.select(*columns, "parent_key"))
    return inner.unionByName(below.join(parents, "parent_key", "left").withColumn("parent_conv_id", F.col("found")).select(columns))


def _merge_open(nodes: DataFrame) -> DataFrame:
    """Nodes that reach a border of their range, each merged from all ranges it spans."""
    open_ = nodes.where("key is not null and ids is null")
    # One row per range: its predecessor, and how many turns the rows at their border share.
    order = open_.where("depth = 0").select("part", F.lag("part").over(Window.orderBy("part")).alias("previous"))
    left = open_.where("is_first").select("part", "key", "depth", "words").join(order, "part")
    right = open_.where("is_last").select(F.col("part").alias("previous"), "key")
    border = left.join(right, ["previous", "key"]).groupBy("part", "previous").agg(F.max(F.struct("depth", "words")).alias("common"))
    before = border.select("part", F.col("common.depth").alias("common"), F.col("common.words").alias("common_words"))
    after = border.select(F.col("previous").alias("part"), F.col("common.depth").alias("common_after"))
    continued = F.coalesce(F.col("is_first") & (F.col("depth") <= F.col("common")), F.lit(False))
    counted_twice = continued & F.col("grows") & (F.col("common") > F.col("depth"))
    no_leaf = F.coalesce(F.col("is_last") & (F.col("common_after") >= F.col("last_depth")), F.lit(False))
    merged = open_.join(before, "part", "left").join(after, "part", "left").groupBy("key", "parent_key", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.sum(F.col("n_children") - counted_twice.cast("int")).alias("n_children"),
        F.sum(F.col("n_leaves") - no_leaf.cast("int")).alias("n_leaves"),
        F.sum(F.col("shared") + F.when(continued, F.col("common_words")).otherwise(0)).alias("shared"),
        F.min("before").alias("before"))
    ends = (nodes.where("ids is not null").select("key", "part", "piece", "ids").repartition("key")
            .sortWithinPartitions("key", "part", "piece").mapInArrow(_digests, "key binary, ends_sha256 string"))
    return merged.join(ends, "key", "left").select(
        "key", "parent_key", "conv_id", "depth", F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        (F.col("shared") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each key's pieces joined by commas, reading them in order."""
    key, state = None, None
    for batch in batches:
        done = []
        for k, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if k == key:
                state.update(b",")
            else:
                if key is not None:
                    done.append((key, state.hexdigest()))
                key, state = k, hashlib.sha256()
            state.update(ids.encode())
        yield _pairs(done)
    if key is not None:
        yield _pairs([(key, state.hexdigest())])


def _pairs(rows: list) -> pa.RecordBatch:
    return pa.record_batch({"key": pa.array([k for k, _ in rows], pa.binary()), "ends_sha256": pa.array([d for _, d in rows], pa.string())})


class _Runs:
    """The different paths of a sorted range: members, cumulative words, and turns shared with the one before."""

    def __init__(self):
        self.paths, self.totals, self.members, self.common = [], [], [], []

    def add(self, path: bytes, words: list, conv_id: int) -> None:
        if self.paths and self.paths[-1] == path:
            self.members[-1].append(conv_id)
            return
        self.common.append(_common_turns(self.paths[-1], path) if self.paths else -1)
        self.paths.append(path)
        self.totals.append(np.cumsum([0, *words]).tolist())
        self.members.append([conv_id])


def _common_turns(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    differ = np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)
    return (int(differ.argmax()) if differ.any() else size) // DIGEST_BYTES


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of a sorted range; those that include its first or last row get a key and are merged later."""
    runs = _Runs()
    for batch in batches:
        for row in zip(*(batch.column(name).to_pylist() for name in ("path", "words", "conv_id"))):
            runs.add(*row)
    if runs.paths:
        rows = []
        for row in join_neighbours(runs, TaskContext.get().partitionId()):
            rows.append(row)
            if len(rows) == BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, NODES)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, NODES)


def join_neighbours(runs: _Runs, part: int) -> Iterator[dict]:
    """Union-find over the links between neighbouring paths, from the most shared turns to the fewest."""
    size = len(runs.paths)
    depths = [len(t) - 1 for t in runs.totals]
    last_of = list(range(size))
    root = list(range(size))                 # the leftmost path of a component stands for it
    top = depths[:]                          # depth of the component's topmost node so far
    children = [0] * size
    members = [len(m) for m in runs.members]
    lowest = [min(m) for m in runs.members]
    shared = [(len(m) - 1) * t[-1] for m, t in zip(runs.members, runs.totals)]
    leaves = [int(i + 1 == size or runs.common[i + 1] < depths[i]) for i in range(size)]

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def close(i, above):
        """The nodes of component ``i`` below depth ``above``, topmost last."""
        is_first, is_last = i == 0, last_of[i] == size - 1
        words = runs.totals[i]
        for depth in range(top[i], above, -1):
            row = {"part": part, "depth": depth, "conv_id": lowest[i], "n_convs": members[i], "n_leaves": leaves[i],
                   "n_children": children[i] if depth == top[i] else 1, "shared": shared[i], "before": words[max(depth - 1, 0)]}
            ends = runs.members[i] if depth == depths[i] else []
            if is_first or is_last:
                key = _key(runs.paths[i], depth)
                row |= {"key": key, "parent_key": _key(runs.paths[i], depth - 1) if depth else None, "words": words[depth],
                        "is_first": is_first, "is_last": is_last, "grows": depths[i] > depth, "last_depth": depths[-1]}
                for piece in range(0, len(ends), IDS_PER_PIECE):
                    yield {"part": part, "key": key, "piece": piece, "ids": ",".join(map(str, ends[piece:piece + IDS_PER_PIECE]))}
            else:
                row |= {"parent_conv_id": lowest[i], "ends_sha256": hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()}
            yield row

    links = sorted(range(1, size), key=lambda i: (-runs.common[i], i))
    start = 0
    while start < len(links):
        depth = runs.common[links[start]]
        closed = []
        end = start
        while end < len(links) and runs.common[links[end]] == depth:
            i = links[end]
            left, right = find(i - 1), find(i)
            for side in (left, right):
                if top[side] > depth:
                    nodes = list(close(side, depth))
                    yield from nodes[:-1]
                    closed.append((nodes[-1], side))
                    top[side], children[side] = depth, 1
            root[right] = left
            last_of[left] = last_of[right]
            members[left] += members[right]
            lowest[left] = min(lowest[left], lowest[right])
            shared[left] += shared[right] + runs.totals[i][depth]
            leaves[left] += leaves[right]
            children[left] += children[right]
            end += 1
        for node, i in closed:
            parent = find(i)
            if "key" not in node:
                if parent == 0 or last_of[parent] == size - 1:
                    node |= {"parent_conv_id": None, "parent_key": _key(runs.paths[i], depth)}
                else:
                    node["parent_conv_id"] = lowest[parent]
            yield node
        start = end
    yield from close(0, -1)


def _key(path: bytes, depth: int) -> bytes:
    return hashlib.sha256(path[:depth * DIGEST_BYTES]).digest()
