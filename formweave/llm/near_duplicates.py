"""Near-duplicate documents by MinHash signatures kept in an LSH forest.

Every document's set of five-word shingles gets a signature of 128 minimum
hashes.  Equal sets are collapsed first.  The forest holds 32 orders of the
signatures: each starts at another hash and is sorted, so documents with the
longest common prefixes stand side by side.  A run of documents with a common
prefix of at least four hashes is a region.

First every document meets its neighbours in the orders.  How deep their
common prefix reaches depends on the region: where many documents are alike,
neighbours share long prefixes, and elsewhere four hashes do.  That joins most
members of a large group.  A region that still spans several components is
then compared at its full width: by pairs where these are few, else tile by
tile on the full shingle sets, with only those links returned that join
components.  Every link is confirmed on the full sets.

Two sets with similarity s share a region of one order with probability
s**4, so all 32 orders miss a pair at s = 0.75 about once in 200,000 times.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formweave.llm.components import connected_components
from formweave.llm.storage import Tables
from formweave.llm.text_bytes import mix, text_blocks, word_hashes

SHINGLE_WORDS = 5
SIGNATURE = 128
ORDERS = 32
# Signatures are kept as 64-bit numbers of two hashes each. Documents of a region share REGION of them, and orders are sorted by SORTED.
REGION = 2
SORTED = 4
# A region is compared by pairs while it has at most this many open ones per member, and by tiles beyond.
OPEN_PAIRS = 8
# Shingles on each side of a tile.
TILE = 1 << 18
# Of the sketch's 128 bits, one per minimum, sets with similarity 0.75 differ in 16 on average; 37 is 5.6 standard deviations up.
SKETCH_BITS = 37

_RANDOM = np.random.default_rng(20240229)
_PLACES = _RANDOM.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_FACTORS = (_RANDOM.integers(1, 2**32, (SIGNATURE, 1), dtype=np.uint64) | np.uint64(1)).astype(np.uint32)
_SHIFTS = _RANDOM.integers(0, 2**32, (SIGNATURE, 1), dtype=np.uint64).astype(np.uint32)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of each text of a block."""
    words, begins = word_hashes(data, offsets[:-1])
    counts = np.searchsorted(begins, offsets)
    if len(words) >= SHINGLE_WORDS:
        last = len(words) - SHINGLE_WORDS + 1
        runs = mix(sum(words[i:last + i] * _PLACES[i] for i in range(SHINGLE_WORDS)))
    for start, end in zip(counts[:-1], counts[1:]):
        if end - start >= SHINGLE_WORDS:
            yield np.unique(runs[start:end - SHINGLE_WORDS + 1])
        elif end > start:
            whole = (words[start:end] * _PLACES[:end - start]).sum(dtype=np.uint64)
            yield mix(np.array([whole + np.uint64(end - start)], np.uint64))
        else:
            yield words[:0]


def _signature(shingles: np.ndarray) -> np.ndarray:
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(SIGNATURE, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 4096):
        np.minimum(low, (short[i:i + 4096] * _FACTORS + _SHIFTS).min(axis=1), out=low)
    return low


def _sketches(signatures: np.ndarray) -> np.ndarray:
    """One bit per minimum hash, as two 64-bit numbers a row.

    The bit is taken after mixing: all factors are odd, so the low bits of
    one shingle's hashes are the same up to a constant.
    """
    return np.packbits((mix(signatures.astype(np.uint64)) & np.uint64(1)).astype(bool), axis=1).view(np.int64)


def _set_key(shingles: np.ndarray) -> int:
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, type=kind))


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, data, offsets in text_blocks(batch.column(2)):
            keys, sizes, signatures = [], [], []
            for shingles in shingle_sets(data, offsets):
                keys.append(_set_key(shingles))
                sizes.append(len(shingles))
                signatures.append(_signature(shingles) if len(shingles) else np.zeros(SIGNATURE, np.uint32))
            table = np.stack(signatures)
            sketch = _sketches(table)
            yield pa.RecordBatch.from_arrays([
                *(column.slice(start, end - start) for column in batch.columns[:2]),
                pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()),
                pa.array(sketch[:, 0].copy()), pa.array(sketch[:, 1].copy()),
                _lists(list(table.view(np.int64)), pa.int64())],
                names=["id", "row", "key", "n", "sketch_a", "sketch_b", "signature"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, data, offsets in text_blocks(batch.column(1)):
            wanted = batch.column(0).slice(start, end - start).to_pylist()
            found = [(k, s) for k, s in zip(wanted, shingle_sets(data, offsets)) if k == _set_key(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in found], pa.int64()), _lists([s.view(np.int64) for _, s in found], pa.int64())],
                names=["key", "shingles"])


def _sorted_orders(sets: DataFrame) -> DataFrame:
    """Every set's key in each order of the forest, sorted by range, so that a crowded region may lie in several partitions."""
    twice = F.concat("signature", "signature")
    paths = sets.select("key", twice.alias("twice"), F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("ord")).select(
        "ord", *[F.get("twice", F.col("ord") * REGION + i).alias(f"path_{i}") for i in range(SORTED)], "key")
    return paths.repartitionByRange(*paths.columns).sortWithinPartitions(*paths.columns)


def _regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of regions of two and more, each with the document before it.

    The first and last row of a partition are always returned, with their
    place among the ends of all partitions, as their region may go on in the
    next one.
    """
    place, started = 2 * TaskContext.get().partitionId(), False
    # The last two rows so far; the very last one waits for the row after it.
    tail = np.zeros((0, SORTED + 2), np.int64)
    for batch in batches:
        rows = np.concatenate([tail, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns], axis=1)])
        if len(rows) > 1 and batch.num_rows:
            yield _members(rows, max(len(tail) - 1, 0), len(rows) - 1, None if started else place, None)
            started = True
        tail = rows[-2:]
    if len(tail):
        yield _members(tail, len(tail) - 1, len(tail), None if started else place, place + 1)


def _members(rows: np.ndarray, start: int, end: int, first: int | None, last: int | None) -> pa.RecordBatch:
    """Of the sorted rows from ``start`` to ``end``, those that share a region with a row beside them, and the ends."""
    same = (rows[1:, :REGION + 1] == rows[:-1, :REGION + 1]).all(axis=1)
    before, after = np.append(False, same), np.append(same, False)
    places = np.full(len(rows), -1)
    if first is not None:
        places[start] = first
    if last is not None:
        places[end - 1] = last
    taken = start + np.flatnonzero((before | after | (places >= 0))[start:end])
    region = np.zeros(len(taken), np.uint64)
    for column in range(REGION + 1):
        region = mix(region ^ rows[taken, column].view(np.uint64)) + np.uint64(column + 1)
    return pa.RecordBatch.from_arrays(
        [pa.array(region.view(np.int64)), pa.array(rows[taken, -1]), pa.array(rows[taken - 1, -1], mask=~before[taken]),
         pa.array(places[taken], mask=places[taken] < 0)], names=["region", "key", "before", "place"])


def _row_key(id_column: str, text_column: str) -> Column:
    """A hash that tells rows apart where ids are null or repeated; equal only for the same id and text."""
    return F.xxhash64(F.col(id_column).cast("long"), F.col(text_column))


def near_duplicates(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    percent: int = 75) -> DataFrame:
    """Group documents whose five-word shingle sets have a similarity of ``percent`` (75 or more).

    Returns one row per input row: doc_id, n_shingles, component_id (smallest
    id reachable through links, its own included) and kept (whether that is
    its own id).  A text of fewer than five words is one shingle; null and
    empty texts have none and are linked with nothing.  Rows that repeat an
    id are judged by their own text.  A null id is never a component's id
    unless the whole component has none.  Other columns are ignored.
    """
    named = _grouped(spark, docs, id_column, text_column, percent)
    return named.select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("first.id")).otherwise(F.col("id")).alias("component_id")).withColumn(
        "kept", F.col(id_column).eqNullSafe(F.col("component_id")))


def _grouped(spark: SparkSession, docs: DataFrame, id_column: str, text_column: str, percent: int) -> DataFrame:
    """Per input row: id, row key, n (shingles) and the ``first`` row (id, row) of its component, null without shingles."""
    if percent < 75:
        raise ValueError("the forest is laid out for similarities of 75 percent or more")
    tables = Tables(spark, "near-duplicates")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), _row_key(id_column, text_column).alias("row"),
                        F.col(text_column).alias("text"))
    profiles = tables.keep(texts.mapInArrow(
        _profiles, "id long, row long, key long, n long, sketch_a long, sketch_b long, signature array<long>"))
    sets = tables.keep(profiles.where("n > 0").drop("id").dropDuplicates(["key"]))
    sketches = sets.select("key", "n", "sketch_a", "sketch_b")
    members = tables.keep(_sorted_orders(sets).mapInArrow(_regions, "region long, key long, before long, place long"))

    met = tables.keep(_similar(_neighbours(members), sketches, percent))
    found = connected_components(spark, _confirmed(tables, texts, sets, met, percent))

    few, many = _open_regions(tables, members, sketches, found)
    pairs = tables.keep(_similar(_open_pairs(few, percent), sketches, percent, met))
    more = tables.keep(_confirmed(tables, texts, sets, pairs, percent).union(_tile_links(tables, texts, sets, many, percent)))
    if not more.isEmpty():
        found = connected_components(spark, more.union(found.toDF("a", "b")))
    tables.drop_except(profiles)

    rows = profiles.select("id", "row", "key", "n")
    named = rows.join(found.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "component", F.when(F.col("n") > 0, F.coalesce("component", "key")))
    # Rows with an id come before those without.
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    first = named.where("n > 0").groupBy("component").agg(F.min(order).alias("first"))
    return named.join(first, "component", "left").select("id", "row", "n", "first")


def _similar(pairs: DataFrame, sketches: DataFrame, percent: int, tested: DataFrame | None = None) -> DataFrame:
    """The pairs (key, other) as distinct (a, b), without those whose set sizes or sketches rule a link out.

    Pairs that were ``tested`` before are left out too.
    """
    ordered = pairs.select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).distinct()
    if tested is not None:
        ordered = ordered.join(tested, ["a", "b"], "left_anti")
    left = sketches.select(F.col("key").alias("a"), F.struct("n", "sketch_a", "sketch_b").alias("l"))
    right = sketches.select(F.col("key").alias("b"), F.struct("n", "sketch_a", "sketch_b").alias("r"))
    return ordered.join(left, "a").join(right, "b").where(_may_link("l", "r", percent)).select("a", "b")


def _may_link(left: str, right: str, percent: int) -> Column:
    """Whether set sizes and sketches leave a link possible."""
    part = lambda name: (F.col(f"{left}.{name}"), F.col(f"{right}.{name}"))
    apart = sum(F.bit_count(x.bitwiseXOR(y)) for x, y in (part("sketch_a"), part("sketch_b")))
    return (F.least(*part("n")) * 100 >= F.greatest(*part("n")) * percent) & (apart <= SKETCH_BITS)


def _full_sets(tables: Tables, texts: DataFrame, sets: DataFrame, keys: DataFrame) -> DataFrame:
    """The full shingle set of each of the distinct ``keys``, from one text that has it."""
    source = sets.join(keys, "key", "left_semi").select("key", "row")
    return tables.keep(texts.join(source, "row").select("key", "text")
                       .mapInArrow(_sets, "key long, shingles array<long>").dropDuplicates(["key"]))


def _confirmed(tables: Tables, texts: DataFrame, sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    if pairs.isEmpty():
        return pairs
    full = _full_sets(tables, texts, sets, pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct())
    both = (pairs.join(full.toDF("a", "set_a"), "a").join(full.toDF("b", "set_b"), "b")
            .withColumn("shared", F.size(F.array_intersect("set_a", "set_b"))))
    return both.where(F.col("shared") * 100 >= (F.size("set_a") + F.size("set_b") - F.col("shared")) * percent).select(
        "a", "b")


def _neighbours(members: DataFrame) -> DataFrame:
    """Pairs (key, other) that stand side by side in an order and share a region, also across partitions."""
    # At most two rows of each partition are ends.
    across = F.lag("key").over(Window.partitionBy("region").orderBy("place"))
    return members.where("before is not null").select("key", F.col("before").alias("other")).union(
        members.where("place is not null").select("key", across.alias("other")).where("other is not null"))


def _open_regions(tables: Tables, members: DataFrame, sketches: DataFrame,
                  components: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members of the regions that span several components: of those with few open pairs, and of the others."""
    rows = members.select("region", "key").join(components.withColumnRenamed("node", "key"), "key", "left").join(
        sketches, "key").withColumn("component", F.coalesce("component", "key"))
    regions = (rows.groupBy("region", "component").agg(F.count("*").alias("rows"), F.sum("n").alias("shingles"))
               .groupBy("region").agg(
                   F.sum("rows").alias("rows"), F.sum(F.col("rows") * F.col("rows")).alias("closed"),
                   F.sum("shingles").alias("shingles"), F.max(F.struct("rows", "component", "shingles")).alias("main"))
               .withColumn("open", (F.col("rows") * F.col("rows") - F.col("closed")) / 2).where("open > 0"))
    rows = tables.keep(rows.join(regions.select(
        "region", (F.col("open") > F.col("rows") * OPEN_PAIRS).alias("many"), F.col("main.component").alias("main"),
        F.ceil(F.col("shingles") / TILE).alias("parts"),
        F.ceil((F.col("shingles") - F.col("main.shingles")) / TILE).alias("minor_parts")), "region"))
    return rows.where("not many"), rows.where("many")


def _open_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs (key, other) of documents in one region and different components that may be linked."""
    left, right = rows.alias("l"), rows.alias("r")
    return left.join(right, (F.col("l.region") == F.col("r.region")) & (F.col("l.key") < F.col("r.key"))
                     & (F.col("l.component") != F.col("r.component")) & _may_link("l", "r", percent)).select(
        F.col("l.key").alias("key"), F.col("r.key").alias("other"))


def _tile_links(tables: Tables, texts: DataFrame, distinct: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Links that join different components within a region, from comparing the full sets in tiles of bounded size.

    Members outside the region's main component are compared with all members.
    """
    sets = _full_sets(tables, texts, distinct, rows.select("key").distinct())
    part = lambda count: F.pmod(F.xxhash64("key"), F.col(count))
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    minor = rows.where("component <> main").select(
        "region", part("minor_parts").alias("i"), each("parts").alias("j"), "key", "component", F.lit(True).alias("minor"))
    every = rows.select(
        "region", each("minor_parts").alias("i"), part("parts").alias("j"), "key", "component", F.lit(False).alias("minor"))
    return minor.union(every).join(sets, "key").groupBy("region", "i", "j").applyInArrow(
        lambda tile: _joining_links(tile, percent), "a long, b long").distinct()


def _joining_links(tile: pa.Table, percent: int) -> pa.Table:
    """Links between the minor and the other rows of a tile, without those that join nothing new."""
    minor = tile["minor"].to_numpy()
    keys, components = tile["key"].to_numpy(), tile["component"].to_numpy()
    groups = np.unique(components, return_inverse=True)[1]
    lists = tile["shingles"].combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    values, ends = lists.flatten().to_numpy(), np.cumsum(sizes)
    others = np.flatnonzero(~minor)
    inside = np.repeat(~minor, sizes)
    order = np.argsort(values[inside], kind="stable")
    postings, owners = values[inside][order], np.repeat(np.arange(len(others)), sizes[others])[order]

    label, links = np.arange(groups.max() + 1), []
    for row in np.flatnonzero(minor):
        mine = values[ends[row] - sizes[row]:ends[row]]
        first = np.searchsorted(postings, mine)
        runs = np.searchsorted(postings, mine, side="right") - first
        places = np.repeat(first - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
        shared = np.bincount(owners[places], minlength=len(others))
        linked = others[shared * 100 >= (sizes[row] + sizes[others] - shared) * percent]
        joined, at = np.unique(label[groups[linked]], return_index=True)
        new = joined != label[groups[row]]
        links += [(min(keys[row], other), max(keys[row], other)) for other in keys[linked[at[new]]]]
        if new.any():
            label[np.isin(label, joined[new])] = label[groups[row]]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def without_near_duplicates(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            percent: int = 75) -> DataFrame:
    """The rows of ``docs``, with all columns, without near-duplicates: one document of each group stays.

    That is one with the smallest id; one without an id stays only where no
    member has any.  Each row is judged by its own text, so different texts
    that share an id, or have none, don't affect each other.  Documents
    without words are all kept; of those that repeat an id and text, one stays.
    """
    groups = Tables(spark, "near-duplicates").keep(_grouped(spark, docs, id_column, text_column, percent))
    own = _row_key(id_column, text_column)
    # Longer than any name in use, so it can't clash with one.
    name = "row".ljust(max(map(len, docs.columns)) + 1, "_")
    dropped = groups.where("row <> first.row").select(F.col("row").alias(name)).distinct()
    kept = docs.join(dropped, own == F.col(name), "left_anti")
    repeated = groups.where("row = first.row or n = 0 and id is not null").groupBy(
        F.col("row").alias(name)).count().where("count > 1").select(name)
    if repeated.isEmpty():
        return kept
    again = own == F.col(name)
    return kept.join(repeated, again, "left_anti").union(
        kept.join(repeated, again, "left_semi").dropDuplicates([id_column, text_column]))
