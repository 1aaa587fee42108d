"""Centroid clusters against comparing every vector with every centroid."""

import hashlib

import numpy as np

from formweave.llm.centroid_clusters import centroid_clusters, nearest

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def expected(vectors, clusters, rounds):
    ids = list(vectors)
    whole = np.floor(np.array([vectors[i] for i in ids]) * 256).astype(np.int64)
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())[:clusters]
    centroids = whole[first]
    for step in range(rounds + 1):
        distance = ((whole[:, None] - centroids)**2).sum(2)
        cluster = distance.argmin(1)
        if step < rounds:
            for j in set(cluster.tolist()):
                centroids[j] = whole[cluster == j].sum(0) // (cluster == j).sum()
    digest = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    best = distance.min(1)
    return {(i, int(c), int(d), int(best[cluster == c].sum()), int(best.sum()), digest[c]) for i, c, d in zip(ids, cluster, best)}


def run(spark, rows, **settings):
    found = centroid_clusters(spark, spark.createDataFrame(rows, SCHEMA), **settings)
    return [tuple(r)[:6] for r in found.collect()]


def test_clusters_equal_a_full_comparison(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(9, 64))
    vectors = {i: (centres[i % 9] + random.normal(size=64) * .3).tolist() for i in range(400)}
    vectors |= {i: vectors[i % 5] for i in range(400, 450)} | {450: [0.0] * 64, 451: [1e5] * 64}
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0] * 63, "x"), (903, [None] + [1.0] * 63, "x"),
           (904, [float("nan")] * 64, "x"), (905, [float("inf")] * 64, "x")]
    got = run(spark, [(i, v, "x") for i, v in vectors.items()] + odd, clusters=12, rounds=3)
    assert len(got) == len(vectors) and set(got) == expected(vectors, 12, 3)


def test_few_no_and_huge_vectors(spark):
    assert run(spark, []) == []
    same = {i: [0.5] * 64 for i in range(3)}
    assert set(run(spark, [(i, v, "x") for i, v in same.items()])) == expected(same, 40, 5)
    assert len(run(spark, [(1, [1e300] * 64, "x"), (None, [-1e300] * 64, "x"), (1, [1e300] * 64, "x")])) == 3


def test_bounds_skip_no_nearer_centroid():
    """Vectors without a direction that stands out leave the most centroids open."""
    random = np.random.default_rng(6)
    whole = random.integers(-300, 300, (2000, 64))
    centroids = random.integers(-300, 300, (30, 64))
    centroids[7] = centroids[3]
    axes = np.linalg.qr(random.normal(size=(64, 64)))[0][:, :16]
    leading = whole @ axes
    stored = np.column_stack([leading, np.sqrt((whole**2).sum(1) - (leading**2).sum(1))]).astype(np.float32)
    cluster, distance = nearest(whole, stored, centroids, axes)
    full = ((whole[:, None] - centroids)**2).sum(2)
    assert (cluster == full.argmin(1)).all() and (distance == full.min(1)).all()
