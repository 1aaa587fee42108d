"""Clusters of vectors around centroids, exact in whole numbers.

Distances to all centroids are bounded from below in a few dimensions: the
vectors are turned to their principal axes once, and each one is stored with
its leading coordinates and the length of what they leave out.  The squared
distance of two such rows, plus the squared difference of the two lengths,
never exceeds the true squared distance.  Only centroids whose bound reaches
the best distance found so far are compared in full, in integers, so the
result is the same as comparing all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formweave.llm.storage import Tables

SCALE = 256
LEADING = 16
# Whole components are held within this size, so that squared distances fit 64 bits.
LARGEST = 2**27 - 1
# The stored coordinates have single precision; bounds are lowered by this share of the squared lengths.
SLACK = 1e-5
RESULT = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
          "centroid_sha256 string, n_vectors long")


def centroid_clusters(spark: SparkSession, vectors: DataFrame, clusters: int = 40, rounds: int = 5,
                      dimensions: int = 64, seed: int = 2) -> DataFrame:
    """The cluster of each vector (columns vec_id, embedding) after ``rounds`` of moving the centroids.

    Only vectors of ``dimensions`` finite components take part.  A component x
    becomes floor(256 x), held within 2^27.  The first centroids are the
    vectors whose ids have the smallest SHA-256 of "seed:id" (fewer than
    ``clusters`` if there are fewer vectors).  A vector belongs to the nearest
    centroid, on ties to that with the smaller number; a centroid then moves to
    the rounded-down mean of its vectors, or stays if it has none.  Repeated
    rows count and return as often as they occur; a vector without an id counts
    as one with an empty id.

    Only centroids and sums over them reach the driver, never vectors beyond the first centroids.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        (F.size("embedding") == dimensions) & finite)
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = usable.select(rank.alias("rank"), "embedding").orderBy("rank", "embedding").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    centroids = _whole(np.array([r.embedding for r in first]))
    axes = _principal_axes(usable, dimensions)
    tables = Tables(spark, "clusters")
    stored = tables.keep(usable.mapInArrow(lambda batches: _rotated(batches, axes),
                                           "vec_id long, whole binary, leading binary"))
    for _ in range(rounds):
        centroids = _moved(stored, centroids, axes)
    found = tables.keep(stored.mapInArrow(lambda batches: _assigned(batches, centroids, axes),
                                          "vec_id long, cluster int, distance long"))
    tables.drop(stored)
    total = F.least(F.sum(F.col("distance").cast("decimal(20,0)")), F.lit(2**63 - 1)).cast("long")
    sums = found.groupBy("cluster").agg(total.alias("inertia"), F.count("*").alias("n")).collect()
    everything = min(sum(r.inertia for r in sums), 2**63 - 1)
    about = spark.createDataFrame(
        [(r.cluster, r.inertia, everything, _digest(centroids[r.cluster]), r.n) for r in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string, n_vectors long")
    # One row per cluster: at most ``clusters`` rows.
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])


def _digest(centroid: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def _whole(values: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _totals(rows: DataFrame, partial, shape: tuple[int, int], kind: str) -> np.ndarray:
    """Sum over all tasks of the matrix that ``partial`` returns in each; ``kind`` is long or double."""
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = partial(batches)
        place = np.flatnonzero(total)
        yield pa.record_batch({"place": place, "value": total.ravel()[place]})

    summed = rows.mapInArrow(cells, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    out = np.zeros(shape, float if kind == "double" else np.int64)
    for place, value in summed.collect():
        out.flat[place] = value
    return out


def _principal_axes(usable: DataFrame, dimensions: int) -> np.ndarray:
    """The directions along which the vectors vary most, as columns."""
    def moments(batches):
        total = np.zeros((dimensions + 1, dimensions + 1))
        for batch in batches:
            rows = _whole(_matrix(batch.column("embedding"))).astype(float)
            rows = np.hstack([rows, np.ones((len(rows), 1))])
            total += rows.T @ rows
        return total

    total = _totals(usable, moments, (dimensions + 1, dimensions + 1), "double")
    mean = total[-1, :-1] / total[-1, -1]
    _, axes = np.linalg.eigh(total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean))
    return axes[:, ::-1][:, :LEADING]


def _turn(whole: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Leading coordinates, followed by the length of the rest."""
    leading = whole @ axes
    rest = np.sqrt(np.maximum((whole.astype(float)**2).sum(1) - (leading**2).sum(1), 0))
    return np.column_stack([leading, rest])


def _rotated(batches: Iterator[pa.RecordBatch], axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        whole = _whole(_matrix(batch.column("embedding")))
        packed = lambda rows: pa.array([r.tobytes() for r in rows], pa.binary())
        yield pa.record_batch({"vec_id": batch.column("vec_id"), "whole": packed(whole.astype(np.int32)),
                               "leading": packed(_turn(whole, axes).astype(np.float32))})


def nearest(whole: np.ndarray, leading: np.ndarray, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid and its squared distance, for each row of ``whole``."""
    turned = _turn(centroids, axes)
    leading = leading.astype(float)
    lengths = (leading**2).sum(1)[:, None] + (turned**2).sum(1)
    low = lengths - 2 * leading @ turned.T - SLACK * lengths
    guess = centroids[low.argmin(1)]
    open_ = low <= ((whole - guess)**2).sum(1)[:, None]
    best = np.full(len(whole), np.iinfo(np.int64).max)
    cluster = np.zeros(len(whole), np.int32)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(open_[:, number])
        distance = ((whole[rows] - centroid)**2).sum(1)
        nearer = distance < best[rows]
        best[rows[nearer]], cluster[rows[nearer]] = distance[nearer], number
    return cluster, best


def _compared(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, axes: np.ndarray):
    for batch in batches:
        if batch.num_rows:
            unpacked = lambda name, kind: np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(batch.num_rows, -1)
            whole = unpacked("whole", np.int32).astype(np.int64)
            yield batch, whole, *nearest(whole, unpacked("leading", np.float32), centroids, axes)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch, _, cluster, distance in _compared(batches, centroids, axes):
        yield pa.record_batch({"vec_id": batch.column("vec_id"), "cluster": cluster, "distance": distance})


def _moved(stored: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The centroids at the rounded-down means of their vectors."""
    count, dimensions = centroids.shape

    def sums(batches):
        total = np.zeros((count, dimensions + 1), np.int64)
        for _, whole, cluster, _ in _compared(batches, centroids, axes):
            np.add.at(total, cluster, np.column_stack([whole, np.ones(len(whole), np.int64)]))
        return total

    total = _totals(stored, sums, (count, dimensions + 1), "long")
    filled = total[:, -1] > 0
    moved = centroids.copy()
    moved[filled] = total[filled, :-1] // total[filled, -1:]
    return moved
