"""Clusters of vectors, compared with plain k-means on the same whole numbers."""

import hashlib
import math
import random

from tickerlens.llm.vector_clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, row int"


def plain_clusters(vectors, k, rounds):
    """``vectors`` maps ids to lists of whole numbers."""
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:k]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for v in vectors.values():
            members.setdefault(nearest(v)[1], []).append(v)
        for n, group in members.items():
            centroids[n] = [math.floor(sum(x) / len(group)) for x in zip(*group)]
    found = {i: nearest(v) for i, v in vectors.items()}
    inertia = {n: sum(d for d, m in found.values() if m == n) for _, n in found.values()}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (n, d, inertia[n], sum(inertia.values()), digest[n]) for i, (d, n) in found.items()}


def test_equals_plain_clusters(spark):
    rng = random.Random(5)
    middles = [[rng.gauss(0, 0.3) for _ in range(8)] for _ in range(6)]
    given = {i: [rng.gauss(x, 0.1) for x in middles[i % 6]] for i in range(500)}
    given |= {600 + i: [0.25] * 8 for i in range(20)}  # equal vectors: ties between equal centroids
    given[700] = [900.0] + [0.0] * 7
    rows = [(i, v, "x", 1) for i, v in given.items()]
    odd = [None, [], [0.1] * 7, [0.1] * 7 + [None], [0.1] * 7 + [math.nan], [0.1] * 7 + [math.inf]]
    rows += [(1000 + i, v, None, None) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)

    whole = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in frame.collect() if r.vec_id < 1000}
    found = cluster_vectors(frame, clusters=12, rounds=4, dimensions=8).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == plain_clusters(whole, 12, 4) and len(found) == len(given)


def test_few_vectors_and_none(spark):
    frame = spark.createDataFrame([(1, [0.5, 0.5], "x", 1), (1, [0.5, 0.5], "x", 1), (None, [-0.5, 0.1], "x", 1)], SCHEMA)
    found = cluster_vectors(frame, dimensions=2).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in found) == [(0, 0), (1, 0), (1, 0)]
    nothing = cluster_vectors(frame.where("vec_id > 5"), dimensions=2)
    assert nothing.columns == found[0].__fields__ and nothing.count() == 0
