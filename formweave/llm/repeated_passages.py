"""Removes passages that an earlier document already holds.

Any 50 bytes that also occur in a document with a smaller id are removed, and
overlapping matches are removed as a whole.

To find them, every text is cut into short pieces around anchors: the anchor of
a 50-byte window is the 16-byte string in it with the smallest hash.  Equal
windows have equal anchors, so equal windows always meet in the same group, and
pieces whose anchor occurs in one document only can be left out.  A piece covers
all neighbouring windows with one anchor, at most 84 bytes.

Within a group of pieces, the sorted order of all suffixes is built column by
column, from the last to the first.  Each round puts one symbol in front of
every piece's suffix.  The symbols, read in the sorted order of the suffixes
that follow them, are the round's segment of the Burrows-Wheeler transform; a
stable sort by symbol gives the next order, and the common prefixes of
neighbours follow from the smallest ones between them.  Pieces are aligned at
their anchor, so equal windows begin in the same column, and only the segment of
the round before is needed.  Neighbours that share 50 bytes or more are the
repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formweave.llm.storage import Tables
from formweave.llm.text_bytes import mix, text_blocks

MATCH_BYTES = 50
ANCHOR_BYTES = 16
# Texts are searched in blocks of this size, which fit a processor's cache; longer texts in overlapping slices.
SLICE_BYTES = 1 << 17
POSITION_BITS = np.uint64(20)
SORTED_AT_ONCE = 50_000
# An anchor with more different pieces than this is compared window by window instead.
MOST_PIECES = 200_000
PASSES = 3
# Neighbouring pieces overlap by 49 bytes, which the stronger codec finds.
COMPRESSION = "zstd"
LAST_ID = 2**63 - 1

_BYTE_CODES = np.random.default_rng(20240611).integers(1, 2**63, 256, dtype=np.uint64)
_FACTOR = 0x9E3779B97F4A7C15


def without_repeats(spark: SparkSession, docs: DataFrame, most_pieces: int = MOST_PIECES) -> DataFrame:
    """Each document (columns doc_id, text) without the passages that earlier ones hold.

    Returns doc_id, n_bytes, removed (spans of bytes, end exclusive) and kept
    (the remaining bytes, which may begin or end within a character).  A null
    text counts as empty.  Documents without an id come after all others, and
    documents with equal ids never remove anything from each other.
    """
    tables = Tables(spark, "repeats")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        F.xxhash64("doc_id", "text").alias("row"), F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc"), "doc_id", "text")
    anchors = tables.keep(texts.select("row", "text").mapInArrow(_anchors, "row long, anchor long, place long"), COMPRESSION)
    places = [_repeated_places(tables, anchors, number) for number in range(PASSES)]
    tables.drop(anchors)
    pieces = tables.keep(_cut(reduce(DataFrame.unionByName, places), texts), COMPRESSION)
    tables.drop(*places)
    tables.release_shuffles()
    found = [_repeats(tables, pieces, number, most_pieces) for number in range(PASSES)]
    spans = reduce(DataFrame.unionByName, found)
    windows = spans.where("window is not null")
    firsts = windows.groupBy("window").agg(F.min("first").alias("first"))
    spans = spans.where("window is null").drop("window").unionByName(
        windows.drop("first").join(firsts, "window").drop("window"))
    covered = pieces.select("row", "doc", "begin", *_keys()).join(spans, ["left_key", "right_key"]).where("first < doc").select(
        "row", F.struct((F.col("begin") + F.col("start")).alias("start"), (F.col("begin") + F.col("end")).alias("end")).alias("span"))
    removed = tables.keep(covered.groupBy("row").agg(F.collect_list("span").alias("removed")))
    tables.drop(pieces, *found)
    tables.release_shuffles()
    return texts.select("row", "doc_id", "text").join(removed, "row", "left").select("doc_id", "text", "removed").mapInArrow(
        _without, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def _share(anchor: Column, number: int) -> Column:
    """One of PASSES shares of the anchors: what a step shuffles takes more space than the texts, so it takes a share at a time."""
    return F.pmod(anchor, F.lit(PASSES)) == number


def _repeated_places(tables: Tables, anchors: DataFrame, number: int) -> DataFrame:
    """The places of a share of the anchors, of those that occur in several documents."""
    own = anchors.where(_share(F.col("anchor"), number))
    repeated = tables.keep(own.groupBy("anchor").agg(F.min("row").alias("low"), F.max("row").alias("high"))
                           .where("low < high").select("anchor"))
    tables.release_shuffles()
    places = tables.keep(own.join(repeated, "anchor", "left_semi").select("row", "place"), COMPRESSION)
    tables.drop(repeated)
    tables.release_shuffles()
    return places


def _cut(places: DataFrame, texts: DataFrame) -> DataFrame:
    """The bytes of each piece; ``place`` holds its start, the anchor's offset in it and its number of windows."""
    begin, offset, windows = F.shiftright("place", 12), F.shiftright("place", 6).bitwiseAND(63), F.col("place").bitwiseAND(63)
    piece = F.substring("data", begin.cast("int") + 1, windows.cast("int") + MATCH_BYTES - 1)
    return places.join(texts.select("row", "doc", F.col("text").cast("binary").alias("data")), "row").select(
        "row", "doc", begin.alias("begin"), offset.cast("int").alias("offset"), piece.alias("piece"))


def _keys() -> list[Column]:
    """128 bits that stand for a piece."""
    return [F.xxhash64("piece").alias("left_key"), F.xxhash64(F.lit(1), "piece").alias("right_key")]


def _repeats(tables: Tables, pieces: DataFrame, number: int, most_pieces: int) -> DataFrame:
    """The repeated windows of one share of the anchors."""
    anchor = F.xxhash64(F.substring("piece", F.col("offset") + 1, F.lit(ANCHOR_BYTES)))
    different = pieces.where(_share(anchor, number)).groupBy("piece", "offset").agg(
        F.min("doc").alias("low"), F.max("doc").alias("high"))
    found = tables.keep(
        different.select("*", anchor.alias("anchor"), *_keys()).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
            lambda batches: _shared(batches, most_pieces),
            "left_key long, right_key long, start int, end int, first long, window binary"))
    tables.release_shuffles()
    return found


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column("row").to_numpy()
        for first, _, data, offsets in text_blocks(batch.column("text"), SLICE_BYTES):
            for part, begin in _slices(data, offsets):
                text, start, anchor, offset, windows = find_anchors(data[begin:part[-1]], part - begin)
                text = first + np.searchsorted(offsets, begin + start, side="right") - 1
                place = (begin + start - offsets[text - first]) << 12 | offset << 6 | windows
                yield pa.record_batch({"row": rows[text], "anchor": anchor.view(np.int64), "place": place})


def _slices(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """The block itself, or overlapping slices of a text that fills more than one."""
    if len(data) <= 2 * SLICE_BYTES:
        yield offsets, 0
        return
    for begin in range(0, len(data), SLICE_BYTES):
        yield np.array([begin, min(begin + SLICE_BYTES + MATCH_BYTES - 1, len(data))]), begin


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text number, start, hash of the anchor, its offset in the run, number of windows."""
    none = np.zeros(0, np.int64)
    if len(data) < MATCH_BYTES:
        return none, none, none.view(np.uint64), none, none
    codes, width, factor = _BYTE_CODES[data], 1, _FACTOR
    while width < ANCHOR_BYTES:
        codes = codes[:-width] * np.uint64(factor) + codes[width:]
        width, factor = 2 * width, factor * factor % 2**64
    codes = mix(codes)
    # The position in the low bits makes every value different; among equal anchors the leftmost is smallest.
    lowest = (codes >> POSITION_BITS << POSITION_BITS) | np.arange(len(codes), dtype=np.uint64)
    width, wanted = 1, MATCH_BYTES - ANCHOR_BYTES + 1
    while width < wanted:
        step = min(width, wanted - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    whole = np.ones(len(lowest), bool)
    ends = offsets[1:-1]
    across = (ends[:, None] - np.arange(1, MATCH_BYTES)).ravel()
    whole[across[(across >= 0) & (across < len(whole))]] = False
    start = np.flatnonzero(whole)
    lowest = lowest[start]
    if not len(start):
        return none, none, none.view(np.uint64), none, none
    new = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
    windows = np.diff(np.append(new, len(start)))
    position = (lowest[new] & np.uint64((1 << int(POSITION_BITS)) - 1)).astype(np.int64)
    start = start[new]
    return np.searchsorted(offsets, start, side="right") - 1, start, codes[position], position - start, windows


def _shared(batches: Iterator[pa.RecordBatch], most_pieces: int) -> Iterator[pa.RecordBatch]:
    """For every piece, the runs of windows that an earlier document than its last one holds, and the first such document.

    Rows arrive sorted by anchor.  Pieces of a very common anchor come back as
    single windows, to be grouped over all tasks.
    """
    waiting, size, common = [], 0, None
    for batch in batches:
        if common is not None:
            same = int((batch.column("anchor").to_numpy() == common).sum())
            yield from _single_windows(batch.slice(0, same))
            batch = batch.slice(same)
        if not batch.num_rows:
            continue
        waiting, size, common = [*waiting, batch], size + batch.num_rows, None
        if size < min(SORTED_AT_ONCE, most_pieces):
            continue
        rows = pa.concat_batches(waiting)
        anchor = rows.column("anchor").to_numpy()
        complete = int(np.searchsorted(anchor, anchor[-1]))
        if complete:
            yield _runs(rows.slice(0, complete))
        waiting, size = [rows.slice(complete)], size - complete
        if size > most_pieces:
            common = anchor[-1]
            yield from _single_windows(waiting.pop())
            size = 0
    if waiting:
        yield _runs(pa.concat_batches(waiting))


def _result(rows: pa.RecordBatch, start, end, first, window=None) -> pa.RecordBatch:
    window = pa.nulls(len(start), pa.binary()) if window is None else pa.array(window, pa.binary())
    return pa.record_batch({"left_key": rows.column("left_key"), "right_key": rows.column("right_key"), "start": pa.array(start, pa.int32()),
                            "end": pa.array(end, pa.int32()), "first": first, "window": window})


def _single_windows(rows: pa.RecordBatch, limit: int = 5_000) -> Iterator[pa.RecordBatch]:
    for begin in range(0, rows.num_rows, limit):
        part = rows.slice(begin, limit)
        pieces = part.column("piece").to_pylist()
        number = np.repeat(np.arange(len(pieces)), [len(p) - MATCH_BYTES + 1 for p in pieces])
        start = np.concatenate([np.arange(len(p) - MATCH_BYTES + 1) for p in pieces])
        of_piece = part.take(pa.array(number))
        yield _result(of_piece, start, start + MATCH_BYTES, of_piece.column("low"),
                      [pieces[n][s:s + MATCH_BYTES] for n, s in zip(number, start)])


def _runs(rows: pa.RecordBatch) -> pa.RecordBatch:
    pieces, high = rows.column("piece").to_pylist(), rows.column("high").to_numpy()
    piece, window, first = first_holders(pieces, rows.column("offset").to_numpy(), rows.column("low").to_numpy())
    open_ = first < high[piece]
    piece, window, first = piece[open_], window[open_], first[open_]
    same = (piece[1:] == piece[:-1]) & (window[1:] == window[:-1] + 1) & (first[1:] == first[:-1])
    begin = np.flatnonzero(np.append(True, ~same)) if len(piece) else np.zeros(0, int)
    end = np.append(begin[1:], len(piece))[:len(begin)] - 1
    return _result(rows.take(pa.array(piece[begin])), window[begin], window[end] + MATCH_BYTES, first[begin])


def first_holders(pieces: list[bytes], offset: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(piece, window, smallest ``low`` of the pieces that hold the same window) for all windows of all pieces.

    ``offset`` is the place of the anchor in each piece: byte b of a piece is in column b - offset.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    length = np.array([len(p) for p in pieces])
    origin = np.cumsum(length) - length + offset        # where column 0 of each piece lies in ``data``
    begin, end = -offset.astype(np.int64), length - offset
    windows = length - MATCH_BYTES + 1
    result_at = np.cumsum(windows) - windows + offset
    result = np.zeros(int(windows.sum()), np.int64)
    by_end = np.argsort(-end, kind="stable")
    ends = -end[by_end]
    entering = 0
    order, common = np.zeros(0, np.int64), np.zeros(0, np.uint8)
    for column in range(int(end.max()) - 1, int(begin.min()) - 1, -1):
        last, entering = entering, int(np.searchsorted(ends, -(column + 1), side="right"))
        # Pieces whose last byte is in this column begin as empty suffixes, which sort first.
        order = np.concatenate([by_end[last:entering], order])
        common = np.concatenate([np.zeros(entering - last, np.uint8), common])
        place = np.flatnonzero(begin[order] <= column)
        transform = data[origin[order[place]] + column]
        sorted_ = np.argsort(transform, kind="stable")
        place, transform = place[sorted_], transform[sorted_]
        after = np.zeros(len(place), np.uint8)
        equal = np.flatnonzero(transform[1:] == transform[:-1]) + 1
        after[equal] = 1 + _smallest(common, place[equal - 1] + 1, place[equal] + 1)
        order, common = order[place], after
        if len(order):
            groups = np.flatnonzero(common < MATCH_BYTES)
            first = np.repeat(np.minimum.reduceat(low[order], groups), np.diff(np.append(groups, len(order))))
            long = end[order] - column >= MATCH_BYTES
            result[result_at[order[long]] + column] = first[long]
    number = np.repeat(np.arange(len(pieces)), windows)
    return number, np.arange(len(number)) - np.repeat(np.cumsum(windows) - windows, windows), result


def _smallest(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The smallest of ``values[begin:end]`` for each pair; no range is empty."""
    out = np.zeros(len(begin), values.dtype)
    level = np.frexp(end - begin)[1] - 1
    width = 1
    for k in range(int(level.max(initial=-1)) + 1):
        rows = np.flatnonzero(level == k)
        out[rows] = np.minimum(values[begin[rows]], values[end[rows] - width])
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return out


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        removed, kept, size = [], [], []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist()):
            data, merged = text.encode(), []
            for start, end in sorted((s["start"], s["end"]) for s in found or ()):
                if merged and start <= merged[-1]["end"]:
                    merged[-1]["end"] = max(end, merged[-1]["end"])
                else:
                    merged.append({"start": start, "end": end})
            edges = [0, *(e for m in merged for e in (m["start"], m["end"])), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append(merged)
            size.append(len(data))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": pa.array(size, pa.int64()),
                               "removed": pa.array(removed, spans), "kept": pa.array(kept, pa.binary())})
