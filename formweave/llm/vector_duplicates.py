"""Near-duplicate vectors by navigable small-world graphs.

The distinct vectors are dealt out to shards of bounded size.  Each shard
gets a hierarchical graph: every node is linked to close nodes in different
directions, and upper levels hold ever fewer nodes with longer links.  Every
vector is searched in every shard.  A search descends to the
nearest region with a beam of candidates, then follows the links among all
nodes that are similar enough.  A part of each block is also compared with
the whole shard; while links are missing there, the block is searched again
with a beam twice as wide, and in the end compared with all nodes.  Cosines are confirmed
in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formweave.llm.components import connected_components
from formweave.llm.storage import Tables

SHARD_VECTORS = 8192
LINKS = 12
BEAM = 32
WIDEST_BEAM = 256
EXPANDED = 4
AUDITED = 128
RECALL = 0.999
BLOCK = 1024
_PAIRS = 1 << 16


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def _neighbours(vectors: np.ndarray) -> np.ndarray:
    """Up to LINKS neighbours of each vector: near ones that aren't nearer to each other, then the nearest left."""
    count = len(vectors)
    near_count = min(3 * LINKS, count - 1)
    if near_count < 1:
        return np.full((count, LINKS), -1, np.int32)
    found = np.full((count, LINKS), -1, np.int32)
    for start in range(0, count, 512):
        cosines = vectors[start:start + 512] @ vectors.T
        rows = np.arange(len(cosines))
        cosines[rows, start + rows] = -np.inf
        near = np.argpartition(-cosines, near_count - 1, axis=1)[:, :near_count]
        close = np.take_along_axis(cosines, near, 1)
        order = np.argsort(-close, axis=1)
        near, close = np.take_along_axis(near, order, 1), np.take_along_axis(close, order, 1)
        among = vectors[near] @ vectors[near].transpose(0, 2, 1)
        kept = np.zeros(near.shape, bool)
        for at in range(near_count):
            rival = np.where(kept, among[:, at], -np.inf).max(axis=1)
            kept[:, at] = (rival < close[:, at]) & (kept.sum(axis=1) < LINKS)
        best = np.argsort(~kept, axis=1, kind="stable")[:, :LINKS]
        found[start:start + 512, :best.shape[1]] = np.take_along_axis(near, best, 1)
    return found


@dataclass
class SmallWorld:
    """A shard's graph: per level its nodes and their neighbours, the whole shard at level 0."""

    vectors: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, vectors: np.ndarray) -> SmallWorld:
        unit = _unit(vectors).astype(np.float32)
        height = np.random.default_rng(len(unit)).geometric(1 - 1 / LINKS, len(unit))
        levels = []
        for level in range(1, int(height.max()) + 1):
            nodes = np.flatnonzero(height >= level)
            near = _neighbours(unit[nodes])
            source, target = np.repeat(np.arange(len(nodes)), near.shape[1]), near.ravel()
            source, target = source[target >= 0], target[target >= 0]
            order = np.argsort(target, kind="stable")
            source, target = source[order], target[order]
            rank = np.arange(len(target)) - np.searchsorted(target, target)
            back = np.full((len(nodes), LINKS), -1, np.int32)
            back[target[rank < LINKS], rank[rank < LINKS]] = source[rank < LINKS]
            both = np.hstack([near, back])
            levels.append((nodes, np.where(both >= 0, nodes[both], -1).astype(np.int32)))
        return cls(unit, levels)

    def _entries(self, queries: np.ndarray) -> np.ndarray:
        """The nearest node that a walk down the upper levels reaches from the top."""
        top = self.levels[-1][0]
        at = top[(queries @ self.vectors[top[:256]].T).argmax(axis=1)]
        for nodes, near in reversed(self.levels[1:]):
            moving = np.arange(len(queries))
            while len(moving):
                around = near[np.searchsorted(nodes, at[moving])]
                cosines = np.einsum("qld,qd->ql", self.vectors[around], queries[moving])
                cosines[around < 0] = -np.inf
                best = cosines.argmax(axis=1)
                better = cosines[np.arange(len(moving)), best] > np.einsum(
                    "qd,qd->q", self.vectors[at[moving]], queries[moving]) + 1e-7
                at[moving[better]] = around[np.arange(len(moving)), best][better]
                moving = moving[better]
        return at

    def search(self, queries: np.ndarray, beam: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, node) with a cosine of at least ``least``."""
        count, near = len(queries), self.levels[0][1]
        seen = np.zeros((count, len(self.vectors) + 1), bool)
        seen[:, -1] = True
        entry = self._entries(queries)
        rows = np.arange(count)
        seen[rows, entry] = True
        nodes = np.full((count, beam), -1, np.int32)
        cosines = np.full((count, beam), -np.inf, np.float32)
        done = np.ones((count, beam), bool)
        nodes[:, 0], done[:, 0] = entry, False
        cosines[:, 0] = np.einsum("qd,qd->q", self.vectors[entry], queries)
        active = rows
        while len(active):
            pick = np.argsort(done[active], axis=1, kind="stable")[:, :EXPANDED]
            fresh = ~np.take_along_axis(done[active], pick, 1)
            chosen = np.where(fresh, np.take_along_axis(nodes[active], pick, 1), -1)
            done[active[:, None], pick] = True
            around = np.where(chosen[:, :, None] >= 0, near[chosen], -1).reshape(len(active), -1)
            around = np.sort(around, axis=1)
            around[:, 1:][around[:, 1:] == around[:, :-1]] = -1
            around[seen[active[:, None], around]] = -1
            seen[active[:, None], around] = True
            found = np.einsum("qld,qd->ql", self.vectors[around], queries[active])
            found[around < 0] = -np.inf
            all_nodes, all_cosines = np.hstack([nodes[active], around]), np.hstack([cosines[active], found])
            all_done = np.hstack([done[active], around < 0])
            order = np.argsort(-all_cosines, axis=1, kind="stable")[:, :beam]
            nodes[active] = np.take_along_axis(all_nodes, order, 1)
            cosines[active] = np.take_along_axis(all_cosines, order, 1)
            done[active] = np.take_along_axis(all_done, order, 1)
            active = active[~done[active].all(axis=1)]
        query, place = np.nonzero(cosines >= least)
        return self._spread(queries, query, nodes[query, place], least)

    def _spread(self, queries: np.ndarray, query: np.ndarray, node: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Follow links from the pairs found to all further similar nodes."""
        near, size = self.levels[0][1], len(self.vectors)
        seen = np.zeros(len(queries) * size, bool)
        seen[query * size + node] = True
        found, edge = [query * size + node], query * size + node
        while len(edge):
            following = []
            for start in range(0, len(edge), _PAIRS // (2 * LINKS)):
                part = edge[start:start + _PAIRS // (2 * LINKS)]
                around = near[part % size]
                pairs = ((part // size * size)[:, None] + around)[around >= 0]
                pairs = np.unique(pairs[~seen[pairs]])
                seen[pairs] = True
                following.append(pairs[np.einsum("pd,pd->p", self.vectors[pairs % size], queries[pairs // size]) >= least])
            edge = np.concatenate(following)
            found.append(edge)
        found = np.concatenate(found)
        return found // size, found % size

    def links(self, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Search with ever wider beams until an audited part of the queries has its links.

        A block that even the widest beam fails is compared with the whole shard.
        """
        audited = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))
        true = queries[audited] @ self.vectors.T >= least
        widest = min(WIDEST_BEAM, len(self.vectors))
        beam = min(BEAM, widest)
        while True:
            query, node = self.search(queries, beam, least)
            hit = np.zeros(true.shape, bool)
            place = np.searchsorted(audited, query)
            known = (place < len(audited)) & (audited[np.minimum(place, len(audited) - 1)] == query)
            hit[place[known], node[known]] = True
            if (hit & true).sum() >= RECALL * true.sum():
                return query, node
            if beam == widest:
                return np.nonzero(queries @ self.vectors.T >= least)
            beam = min(2 * beam, widest)


def _join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Give linked places one label, the smallest; ``labels`` point to smaller places."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _array(data: bytes, kind: str, width: int | None = None) -> np.ndarray:
    values = np.frombuffer(data, kind)
    return values if width is None else values.reshape(-1, width)


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.float32)
    graph = SmallWorld.build(vectors)
    return pd.DataFrame({
        "width": [int(rows["width"].iloc[0])], "shard": [int(rows["shard"].iloc[0])],
        "nodes": [rows["node"].to_numpy(np.int64).tobytes()], "sizes": [rows["size"].to_numpy(np.int64).tobytes()],
        "vectors": [vectors.tobytes()],
        "levels": [[n.astype(np.int32).tobytes() for n, _ in graph.levels]],
        "links": [[near.tobytes() for _, near in graph.levels]]})


def near_duplicate_vectors(spark: SparkSession, vectors: DataFrame, id_column: str = "vec_id",
                           vector_column: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    Returns one row per input row: the id, n_links (other rows linked
    directly), component_id (smallest id reachable, its own included) and
    kept (whether that is its own id).  Vectors that are null, empty or zero,
    or hold null or non-finite numbers, are linked with nothing.  Vectors are
    only compared with others of their length.  Equal vectors are searched
    once and counted in full.  Other columns are ignored.
    """
    tables = Tables(spark, "vectors")
    vector = F.col(vector_column).cast("array<float>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
    usable = F.coalesce(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.select("id", F.when(usable, F.transform("vector", lambda x: x + F.lit(0).cast("float"))).alias("vector"))
    rows = rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    distinct = tables.keep(rows.where("node is not null").groupBy("node", "vector").agg(F.count("*").alias("size"))
                           .withColumn("width", F.size("vector")))
    counts = {r.width: -(-r.n // SHARD_VECTORS) for r in distinct.groupBy("width").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return _answer(rows, id_column, None, None)
    shards = F.create_map(*[F.lit(x).cast("int") for pair in counts.items() for x in pair])[F.col("width")]
    index = tables.keep(distinct.withColumn("shard", F.pmod("node", shards).cast("int")).groupBy("width", "shard").applyInPandas(
        _build_shard, "width int, shard int, nodes binary, sizes binary, vectors binary, levels array<binary>, links array<binary>"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                yield _meet(row, cosine)

    columns = ["nodes", "sizes", "vectors", "levels", "links"]
    others = index.select("width", F.col("shard").alias("other"), *[F.col(c).alias(f"other_{c}") for c in columns])
    meetings = index.withColumn("other", F.explode(F.sequence(F.col("shard"), shards - 1))).join(others, ["width", "other"])
    found = tables.keep(meetings.repartition(sum(n * n for n in counts.values()), "shard", "other").mapInPandas(
        search, "a long, b long, n long"))
    return _answer(rows, id_column, found.where("n > 0").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n")),
                   connected_components(spark, found.where("b is not null").select("a", "b")))


def _shard(row, prefix: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray, SmallWorld]:
    """A stored shard: nodes, how many rows each stands for, unit vectors and graph."""
    part = lambda name: getattr(row, prefix + name)
    exact = _unit(_array(part("vectors"), "f4", row.width))
    levels = [(_array(n, "i4"), _array(near, "i4", 2 * LINKS)) for n, near in zip(part("levels"), part("links"))]
    return _array(part("nodes"), "i8"), _array(part("sizes"), "i8"), exact, SmallWorld(exact.astype(np.float32), levels)


def _meet(row, cosine: float) -> pd.DataFrame:
    """Links between two shards (or within one), searched from both sides.

    Gives how many rows each vector meets, and links that connect the same
    vectors as all links do.
    """
    nodes, sizes, exact, graph = _shard(row)
    others, other_sizes, other_exact, other_graph = _shard(row, "other_")
    linked = np.zeros((len(nodes), len(others)), bool)
    for start in range(0, len(nodes), BLOCK):
        query, node = other_graph.links(graph.vectors[start:start + BLOCK], cosine - 1e-5)
        linked[start + query, node] = True
    same = row.shard == row.other
    if same:
        linked |= linked.T
        np.fill_diagonal(linked, False)
    else:
        for start in range(0, len(others), BLOCK):
            query, node = graph.links(other_graph.vectors[start:start + BLOCK], cosine - 1e-5)
            linked[node, start + query] = True
    labels = np.arange(len(nodes) + len(others))
    counts, other_counts = np.zeros(len(nodes), np.int64), np.zeros(len(others), np.int64)
    for start in range(0, len(nodes), 64):
        left, right = np.nonzero(linked[start:start + 64])
        left += start
        sure = np.einsum("pd,pd->p", exact[left], other_exact[right]) >= cosine
        left, right = left[sure], right[sure]
        counts += np.bincount(left, other_sizes[right], len(nodes)).astype(np.int64)
        other_counts += np.bincount(right, sizes[left], len(others)).astype(np.int64)
        labels = _join_labels(labels, left, len(nodes) + right)
    names = np.concatenate([nodes, others])
    moved = np.flatnonzero(names != names[labels])
    links = pd.DataFrame({"a": names[moved], "b": pd.array(names[labels[moved]], "Int64"), "n": 0})
    met = [(nodes, counts)] if same else [(nodes, counts), (others, other_counts)]
    return pd.concat([links, *(pd.DataFrame({"a": n[c > 0], "b": pd.array([pd.NA] * int((c > 0).sum()), "Int64"), "n": c[c > 0]})
                               for n, c in met)])


def _answer(rows: DataFrame, id_column: str, counts: DataFrame | None, components: DataFrame | None) -> DataFrame:
    rows = rows.select("id", "node")
    own = F.col("id").eqNullSafe(F.col("component_id"))
    if counts is None:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    copies = rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"))
    classes = copies.join(counts, "node", "left").join(components, "node", "left").select(
        "node", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component"))
    named = rows.join(classes, "node", "left")
    smallest = named.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return named.join(smallest, "component", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")).select(
        F.col("id").alias(id_column), "n_links", "component_id", own.alias("kept"))
