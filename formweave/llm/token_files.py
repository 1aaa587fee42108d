"""Token ids in compressed files from which single documents can be read.

A file holds one zstandard frame per document: its ids as little-endian
32-bit integers, with a checksum.  Two skippable frames follow.  The first
lists the documents' ids and token counts; the second is the seek table of
the public zstandard seekable format (frame sizes and checksums).  A reader
fetches both from the end of the file and decompresses only the frames it
needs.  Any zstandard tool can still decompress a whole file.

Tasks write the files themselves, under names of their own, and report them
in the manifest.  Files of failed or repeated attempts are not listed there
and so are never read.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from formweave.llm.byte_bpe import Memory, split_pieces

END_ID = 2
LEVEL = 3
# Magic numbers of skippable frames and of the seek table's footer.
INDEX_MAGIC, SEEK_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
FOOTER = struct.Struct("<IBI")
_MANIFEST = "file string, part int, documents long, tokens long"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


class PieceTokenizer:
    """Encodes with the tokenizers library, each distinct piece of text once.

    The vocabulary must be byte-level: it splits texts into pieces first and
    encodes each by itself, so a text's ids are those of its pieces.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.pieces = Memory(lambda piece: np.array(
            self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes())

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, split_pieces(text)))


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> PieceTokenizer:
    return PieceTokenizer(definition)


class TokenFileWriter:
    """Writes documents to one file, frame by frame."""

    def __init__(self, stream):
        self.stream, self.compressor = stream, zstandard.ZstdCompressor(level=LEVEL, write_checksum=True)
        self.index, self.table = [], []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.compressor.compress(ids)
        self.stream.write(frame)
        self.index.append((doc_id is not None, doc_id or 0, len(ids) // 4))
        self.table.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))

    def close(self) -> None:
        index = b"".join(struct.pack("<?qQ", *entry) for entry in self.index)
        self.stream.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
        table = b"".join(struct.pack("<III", *entry) for entry in self.table)
        # The descriptor's highest bit says that the entries have checksums.
        footer = FOOTER.pack(len(self.table), 0x80, FOOTER_MAGIC)
        self.stream.write(struct.pack("<II", SEEK_MAGIC, len(table) + len(footer)) + table + footer)


def read_documents(stream, size: int, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """(doc_id, tokens before it in the file, ids) of all or of the wanted documents, in file order."""
    stream.seek(size - FOOTER.size)
    count, _, magic = FOOTER.unpack(stream.read(FOOTER.size))
    if magic != FOOTER_MAGIC:
        raise ValueError("no seek table at the end of the file")
    tail = count * (12 + 17) + FOOTER.size + 16
    stream.seek(size - tail)
    data = stream.read(tail)
    index = struct.iter_unpack("<?qQ", data[8:8 + 17 * count])
    table = struct.iter_unpack("<III", data[16 + 17 * count:16 + 29 * count])
    place = start = 0
    decompressor = zstandard.ZstdDecompressor()
    at = None
    for (known, doc_id, tokens), (packed, length, checksum) in zip(index, table):
        if wanted is None or (known and doc_id in wanted):
            if at != place:
                stream.seek(place)
            ids = decompressor.decompress(stream.read(packed), max_output_size=length) if length else b""
            if len(ids) != length or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != checksum:
                raise ValueError(f"damaged frame of document {doc_id}")
            at = place + packed
            yield (doc_id if known else None), start, ids
        place += packed
        start += tokens


def write_token_files(spark: SparkSession, docs: DataFrame, path: str, tokenizer_path: str, id_column: str = "doc_id",
                      text_column: str = "text", end_id: int = END_ID) -> DataFrame:
    """Encode whole texts and write them below ``path`` in ascending order of their id; returns the manifest.

    Every document ends with ``end_id``; null and empty texts are only that.
    Documents without an id come first; rows that repeat an id are ordered by
    their text.  The manifest (file, part, documents, tokens) is written to
    ``path``/manifest and has one row per file, in file order by ``part``.
    """
    with open(tokenizer_path, encoding="utf-8") as lines:
        definition = spark.sparkContext.broadcast(lines.read())
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, writer = TaskContext.get().partitionId(), None
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if writer is None:
                    name = f"{path}/part-{part:05d}-{uuid.uuid4().hex}.zst"
                    system, place = _open(name)
                    system.create_dir(place.rpartition("/")[0])
                    writer = TokenFileWriter(system.open_output_stream(place, compression=None))
                writer.add(doc_id, (tokenizer.encode(text) if text else b"") + end)
        if writer is not None:
            writer.close()
            writer.stream.close()
            yield pa.RecordBatch.from_pydict({
                "file": pa.array([name]), "part": pa.array([part], pa.int32()), "documents": pa.array([len(writer.index)]),
                "tokens": pa.array([sum(n for _, _, n in writer.index)])})

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(write, _MANIFEST).write.parquet(f"{path}/manifest")
    return spark.read.schema(_MANIFEST).parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, manifest: DataFrame, wanted: list[int] | None = None) -> DataFrame:
    """doc_id, start (tokens of all documents before it) and ids (little-endian 32-bit integers) per document.

    ``wanted`` limits the result to some documents; only their frames are
    decompressed.  The manifest has a row per file, so its running total is
    made on the driver.
    """
    files, total = [], 0
    for row in manifest.orderBy("part").collect():
        files.append((row.file, total))
        total += row.tokens
    chosen = set(wanted) if wanted is not None else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows):
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                 pa.array([r[2] for r in rows], pa.binary())], names=["doc_id", "start", "ids"])

        for batch in batches:
            for file, before in zip(*(column.to_pylist() for column in batch.columns)):
                system, place = _open(file)
                rows, held = [], 0
                with system.open_input_file(place) as stream:
                    for doc_id, start, ids in read_documents(stream, stream.size(), chosen):
                        rows.append((doc_id, before + start, ids))
                        held += len(ids)
                        if held > 4 << 20:
                            yield batch_of(rows)
                            rows, held = [], 0
                yield batch_of(rows)

    listed = spark.createDataFrame(files, "file string, start long").repartition(max(1, len(files)))
    return listed.mapInArrow(read, "doc_id long, start long, ids binary")
