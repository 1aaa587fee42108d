"""Byte-level BPE: encode texts to token ids and decode them back.

Merging pair by pair takes more than linear time, so the encoder works from
the vocabulary instead.  An Aho-Corasick automaton over the tokens (bytes
as Latin-1 characters) gives the longest token at a place.  A token may
follow another only if merging the bytes of both gives just these two; the
encoder remembers the answer for each pair.  Where a token doesn't fit, it
tries the next shorter one, and steps back when none is left.  A place that
was given up is never entered again, so the time is linear, and the tokens
are those of the merge rules.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# How a text is split before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same split for texts of Latin letters and common signs only, which the standard library finds faster.
_LATIN = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u02c1"
LATIN_PATTERN = rf""" ?[{_LATIN}]+| ?[0-9]+|'(?:s|t|re|ve|m|ll|d)| ?[^\s{_LATIN}0-9]+|\s+(?!\S)|\s+"""
NOT_LATIN = "[^\t-\r -\x7e\xa0-\xb1\xb4-\xb8\xba\xbb\xbf-\u02c1\u2010-\u2027]"

# Pieces and pairs remembered by a worker before the older half is forgotten.
MEMORY_ENTRIES = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Tokens of ``data`` by merging, again and again, the neighbours that form the lowest-ranked token."""
    parts = [data[i:i + 1] for i in range(len(data))]
    while len(parts) > 1:
        joined = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        lowest = min(joined)
        if lowest == len(ranks):
            break
        at = joined.index(lowest)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[p] for p in parts]


class Memory(dict):
    """Remembers the results of a function; entries not used for long are forgotten."""

    def __init__(self, function):
        super().__init__()
        self.function, self.older = function, {}

    def __missing__(self, key):
        if len(self) >= MEMORY_ENTRIES:
            self.older = dict(self)
            self.clear()
        value = self[key] = self.older[key] if key in self.older else self.function(key)
        return value


_split_any = regex.compile(SPLIT_PATTERN).findall
_split_latin = re.compile(LATIN_PATTERN).findall
_not_latin = re.compile(NOT_LATIN).search


def split_pieces(text: str) -> list[str]:
    """The pieces of a text that are merged separately."""
    return _split_any(text) if _not_latin(text) else _split_latin(text)


class Encoder:
    """Encodes and decodes with one vocabulary; keeps what it has learnt about pieces and pairs."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.shorter = Memory(self._shorter)
        self.fits = Memory(self._fits)
        self.pieces = Memory(lambda piece: np.array(self.encode_piece(piece.encode()), "<i4").tobytes())
        size = max(self.tokens) + 1
        self.lengths = np.array([len(self.tokens.get(i, b"")) for i in range(size)])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.reach = int(self.lengths.max())
        self.letters = np.frombuffer(b"".join(self.tokens.get(i, b"") for i in range(size)), np.uint8)

    def _shorter(self, token: int) -> int | None:
        """The longest other token that ``token`` starts with."""
        data = self.tokens[token]
        return next((self.ranks[data[:n]] for n in range(len(data) - 1, 0, -1) if data[:n] in self.ranks), None)

    def _fits(self, pair: tuple[int, int]) -> bool:
        return merge(self.tokens[pair[0]] + self.tokens[pair[1]], self.ranks) == [*pair]

    def encode_piece(self, data: bytes) -> list[int]:
        """The tokens of one piece of a split text."""
        if data in self.ranks:
            return [self.ranks[data]]
        text, size = data.decode("latin-1"), len(data)
        dead, found, place = set(), [], 0
        longest = self.automaton.iter_long
        # No match is longer than the longest token; handing over the whole rest would cost its length each time.
        reach = self.reach
        token = next(longest(text[:reach]))[1]
        while True:
            end = place + len(self.tokens[token])
            if end not in dead and (not found or self.fits[found[-1], token]):
                found.append(token)
                place = end
                if place == size:
                    return found
                token = next(longest(text[place:place + reach]))[1]
                continue
            token = self.shorter[token]
            while token is None:
                dead.add(place)
                token = found.pop()
                place -= len(self.tokens[token])
                token = self.shorter[token]

    def encode(self, text: str) -> bytes:
        """The tokens of a text as little-endian 32-bit integers."""
        return b"".join(map(self.pieces.__getitem__, split_pieces(text)))

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids, and how many bytes each id gives."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.letters[np.repeat(self.starts[ids] - (ends - lengths), lengths) + np.arange(total)], lengths


@lru_cache(maxsize=2)
def _encoder(key: str, shared) -> Encoder:
    return Encoder(shared.value)


class BytePairCodec:
    """Column functions for one vocabulary, given as the path of a rank file on the driver."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        shared = spark.sparkContext.broadcast(read_ranks(ranks_path))

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            encoder = _encoder(ranks_path, shared)
            coded = [encoder.encode(text) if text else b"" for text in texts.to_pylist()]
            ends = np.cumsum([0, *map(len, coded)]) // 4
            return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                            pa.array(np.frombuffer(b"".join(coded), "<i4")))

        @F.arrow_udf("binary")
        def decode(ids: pa.Array) -> pa.Array:
            encoder = _encoder(ranks_path, shared)
            texts = []
            for row in range(len(ids)):
                values = ids[row].values
                data = encoder.decode(values.to_numpy())[0] if values is not None else np.zeros(0, np.uint8)
                texts.append(data.tobytes())
            return pa.array(texts, pa.binary())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        """Token ids (array<int>) of a whole text; none for a null or empty text.

        Strings of special tokens are ordinary text.
        """
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The UTF-8 bytes that the ids stand for; empty for null."""
        return self._decode(ids)
