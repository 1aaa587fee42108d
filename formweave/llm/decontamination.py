"""Find benchmark items inside documents, allowing for small edits.

Texts are compared as characters with A-Z in lower case and every run of
white space as one space.  An item of m characters may differ from its copy
by up to a tenth of m edits (k).  Such a copy shares at least
m - 7 - 8 k character 8-grams with the item (the q-gram lemma), and their
offsets between text and item differ by at most k.  So shared 8-grams are
counted in overlapping bands of 2 (k + 1) neighbouring offsets; bands with
enough of them are aligned with the item, and only matches within the edit
budget count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formweave.llm.text_bytes import IS_SPACE, LOWER, text_blocks

GRAM = 8
EDIT_SHARE = 0.1
PAIRS_AT_ONCE = 1 << 20
# Benchmarks larger than this are searched in several passes, each with a part of the items.
PASS_BYTES = 16 << 20

_HIT = "array<struct<item_id: long, start: long, end: long, edits: int>>"
_HIT_ARROW = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()),
                                 ("edits", pa.int32())]))
_FOLD = LOWER.copy()
_FOLD[IS_SPACE] = 0x20
_SCALE = np.uint64(0x9E3779B97F4A7C15)


def _characters(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One byte per character (the last of its UTF-8 form), without repeated white space.

    Also returns which bytes of ``data`` were kept and which end a character.
    """
    ends = np.ones(len(data), dtype=bool)
    ends[:-1] = (data[1:] & 0xC0) != 0x80
    folded = _FOLD[data]
    space = folded == 0x20
    repeated = np.zeros(len(data), dtype=bool)
    repeated[1:] = space[1:] & space[:-1]
    repeated[starts[starts < len(data)]] = False
    kept = np.flatnonzero(ends & ~repeated)
    return folded[kept], kept, ends


def _letters(text: bytes) -> np.ndarray:
    """The code points of a text, folded as in ``_characters`` and with one entry for each of its characters."""
    codes = np.frombuffer(text.decode().encode("utf-32-le"), np.uint32).copy()
    plain = codes < 128
    codes[plain] = _FOLD[codes[plain]]
    kept = np.ones(len(codes), bool)
    kept[1:] = (codes[1:] != 0x20) | (codes[:-1] != 0x20)
    return codes[kept]


def _grams(chars: np.ndarray) -> np.ndarray:
    """The 64-bit code of the eight characters that start at each place."""
    if len(chars) < GRAM:
        return np.zeros(0, np.uint64)
    return np.ndarray((len(chars) - GRAM + 1,), np.uint64, np.ascontiguousarray(chars), strides=(1,)).copy()


@dataclass
class ItemIndex:
    """8-grams of benchmark items, with the items and places where each occurs."""

    ids: np.ndarray
    items: list[np.ndarray]
    budgets: np.ndarray
    codes: np.ndarray
    first: np.ndarray
    item_of: np.ndarray
    place_of: np.ndarray
    present: np.ndarray
    shift: np.uint64

    @classmethod
    def build(cls, rows: list[tuple[int, str]]) -> ItemIndex | None:
        """Index (id, text) rows; items of fewer than eight characters are left out."""
        items = []
        for item_id, text in rows:
            data = (text or "").strip().encode()
            chars = _characters(np.frombuffer(data, np.uint8), np.zeros(1, int))[0]
            if len(chars) >= GRAM:
                items.append((item_id, chars, _letters(data)))
        if not items:
            return None
        grams = [_grams(chars) for _, chars, _ in items]
        codes = np.concatenate(grams)
        order = np.argsort(codes, kind="stable")
        unique, first = np.unique(codes[order], return_index=True)
        bits = max(16, int(len(codes) * 64).bit_length())
        shift = np.uint64(64 - min(bits, 28))
        present = np.zeros(1 << min(bits, 28), dtype=bool)
        present[(unique * _SCALE) >> shift] = True
        sizes = np.array([len(chars) for _, chars, _ in items])
        # The budget leaves at least one shared 8-gram to find.
        budgets = np.minimum((sizes * EDIT_SHARE).astype(int), (sizes - GRAM) // GRAM)
        return cls(np.array([i for i, *_ in items]), [letters for *_, letters in items], budgets, unique,
                   np.append(first, len(codes)), np.repeat(np.arange(len(items)), list(map(len, grams)))[order],
                   np.concatenate([np.arange(len(g)) for g in grams])[order], present, shift)

    def _band_keys(self, places: np.ndarray, slot: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Item and half band of every pair of a place in the text and one in an item with the same 8-gram."""
        ends = np.cumsum(counts)
        at = np.arange(counts.sum()) + np.repeat(self.first[slot] - (ends - counts), counts)
        item = self.item_of[at]
        offset = np.repeat(places, counts) - self.place_of[at] + (1 << 20)
        return (item << 40) | (offset // (self.budgets[item] + 1))

    def bands(self, chars: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, first offset) of the bands that share enough 8-grams with an item."""
        codes = _grams(chars)
        places = np.flatnonzero(self.present[(codes * _SCALE) >> self.shift])
        slot = np.minimum(np.searchsorted(self.codes, codes[places]), len(self.codes) - 1)
        real = self.codes[slot] == codes[places]
        places, slot = places[real], slot[real]
        counts = self.first[slot + 1] - self.first[slot]
        if not len(counts):
            return
        # A repeated character meets all its places in the items, so pairs of places are counted in parts.
        parts = np.searchsorted(np.cumsum(counts), np.arange(PAIRS_AT_ONCE, counts.sum(), PAIRS_AT_ONCE))
        key, count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for part in np.split(np.arange(len(counts)), np.unique(parts)):
            more = self._band_keys(places[part], slot[part], counts[part])
            more, number = np.unique(more, return_counts=True)
            key, inverse = np.unique(np.concatenate([key, more]), return_inverse=True)
            count = np.bincount(inverse, np.concatenate([count, number]), len(key)).astype(np.int64)
        sizes = np.array(list(map(len, self.items)))
        needed = (sizes - GRAM + 1 - self.budgets * GRAM)[key >> 40]
        following = np.zeros_like(count)
        following[:-1] = np.where(key[1:] == key[:-1] + 1, count[1:], 0)
        before = np.zeros_like(count)
        before[1:] = np.where(key[1:] == key[:-1] + 1, count[:-1], 0)
        # A band is a bin and the next one; a bin whose predecessor exists is also the second half of that band.
        for k in key[(count + following >= needed) & ((count >= needed) | (following > 0) | (before == 0))]:
            found = int(k >> 40)
            yield found, int(k & ((1 << 40) - 1)) * int(self.budgets[found] + 1) - (1 << 20)


def _find(text: np.ndarray, item: np.ndarray) -> int:
    """The first place of ``item`` in ``text``, or -1."""
    data, wanted, size = text.tobytes(), item.tobytes(), text.itemsize
    at = data.find(wanted)
    while at % size and at >= 0:
        at = data.find(wanted, at + 1)
    return at // size


def align(item: np.ndarray, text: np.ndarray, offset: int, budget: int) -> tuple[int, int, int] | None:
    """The best match of ``item`` in ``text`` near an offset: (start, end, edits), or None beyond the budget.

    Only offsets of the band and ``budget`` to either side are computed.  Each
    cell holds the edits so far and, in its low bits, where the match began.
    """
    low, width = offset - budget, 4 * budget + 3
    edit = 1 << 32
    padded = np.zeros(len(item) + width, item.dtype)
    begin, end = max(low, 0), min(low + len(padded), len(text))
    if begin >= end:
        return None
    padded[begin - low:end - low] = text[begin:end]
    same = _find(text[begin:end], item)
    if same >= 0:
        return begin + same, begin + same + len(item), 0
    # Chance repeats can fill a band; the lemma also holds for the places of the item that occur at all.
    if np.isin(_grams(item.astype(np.uint8)), _grams(text[begin:end].astype(np.uint8))).sum() < len(item) - GRAM + 1 - GRAM * budget:
        return None
    steps = np.arange(width, dtype=np.int64) * edit
    cells = np.arange(width, dtype=np.int64)
    for row, char in enumerate(item):
        step = cells + (padded[row:row + width] != char) * edit
        step[:-1] = np.minimum(step[:-1], cells[1:] + edit)
        cells = np.minimum.accumulate(step - steps) + steps
    best = int(cells.argmin())
    edits, start = divmod(int(cells[best]), edit)
    if edits > budget:
        return None
    return max(low + start, 0), min(low + best + len(item), len(text)), edits


def _hits(column: pa.Array, index: ItemIndex) -> pa.Array:
    found: list[list[tuple]] = [[] for _ in range(len(column))]
    for first, _, data, offsets in text_blocks(column):
        chars, kept, ends = _characters(data, offsets[:-1])
        borders = np.searchsorted(kept, offsets)
        seen: dict[tuple[int, int], list[tuple]] = {}
        letters: dict[int, np.ndarray] = {}
        for item, offset in index.bands(chars):
            middle = min(max(offset + len(index.items[item]) // 2, 0), len(chars) - 1)
            row = int(np.searchsorted(borders, middle, side="right")) - 1
            if row not in letters:
                letters = {row: _letters(data[offsets[row]:offsets[row + 1]].tobytes())}
            match = align(index.items[item], letters[row], offset - int(borders[row]), int(index.budgets[item]))
            if match:
                seen.setdefault((row, item), []).append(match)
        for (row, item), matches in seen.items():
            last = -1
            for start, end, edits in sorted(matches, key=lambda m: (m[0], m[2])):
                if start >= last:
                    place = [int(np.count_nonzero(ends[offsets[row]:kept[borders[row] + p]])) for p in (start, end - 1)]
                    found[first + row].append({"item_id": int(index.ids[item]), "start": place[0],
                                               "end": place[1] + 1, "edits": edits})
                    last = end
    return pa.array(found, _HIT_ARROW)


def _search(index: Broadcast):
    @F.arrow_udf(_HIT)
    def search(texts: pa.Array) -> pa.Array:
        return _hits(texts, index.value)

    return search


def _searches(spark: SparkSession, items: DataFrame, id_column: str, text_column: str):
    """One search function per part of the benchmark; each part's size is bounded."""
    rows = items.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where(
        "text is not null")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-total // PASS_BYTES)
    for part in range(passes):
        chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == part)
        index = ItemIndex.build([(r.id if r.id is not None else -1, r.text) for r in chosen.collect()])
        if index is not None:
            yield _search(spark.sparkContext.broadcast(index))


def benchmark_hits(spark: SparkSession, docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
                   text_column: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Every place where a document holds a benchmark item: doc_id, item_id, start, end, edits.

    Places are code points of the text, end exclusive.  Documents without
    items, null and empty texts give no row; repeated documents each give
    theirs.  Null items, and items of fewer than eight characters, are not
    searched; an item without an id is reported as -1.  An empty benchmark
    gives an empty result.
    """
    texts = docs.select(F.col(id_column).alias(id_column), F.col(text_column).alias("text"))
    found = None
    for search in _searches(spark, items, item_id, item_text):
        part = texts.select(id_column, F.inline(search("text")))
        found = part if found is None else found.union(part)
    if found is None:
        empty = F.from_json(F.lit("[]"), _HIT)
        return texts.where("false").select(id_column, F.inline(empty))
    return found


def without_benchmark(spark: SparkSession, docs: DataFrame, items: DataFrame, text_column: str = "text",
                      item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with all their columns."""
    for search in _searches(spark, items, item_id, item_text):
        docs = docs.where(F.size(search(F.col(text_column))) == 0)
    return docs
