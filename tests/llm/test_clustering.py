"""Clustering against brute force on made-up vectors."""

import hashlib

import numpy as np
import pytest

from settlekit.llm.clustering import SortedCentroids, cluster_vectors


def plainly(rows, clusters, rounds, size):
    """(vec_id, cluster, distance, cluster_inertia, inertia, digest) by comparing with all centroids."""
    kept = [(i, [int(np.floor(64 * float(x))) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]
    drawn = lambda i: hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    centroids = [v for *_, v in sorted((drawn(i), v) for i, v in kept)[:clusters]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [min((distance(v, c), k) for k, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, found) if c == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    inertia = lambda k: sum(d for d, c in found if c == k)
    digest = lambda k: hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()
    return [(i, k, d, inertia(k), sum(d for d, _ in found), digest(k)) for (i, _), (d, k) in zip(kept, found)]


def test_nearest_centroids_equal_brute_force():
    draw = np.random.default_rng(4)
    for n, size, spread in ((1, 3, 5), (7, 2, 3), (16, 64, 40), (40, 5, 1000), (16, 1, 2)):
        centroids, vectors = draw.integers(-spread, spread, (n, size)), draw.integers(-spread, spread, (5000, size))
        want = ((vectors[:, None, :] - centroids[None]) ** 2).sum(axis=2)
        cluster, distance = SortedCentroids(centroids).nearest(vectors)
        assert (cluster == want.argmin(axis=1)).all() and (distance == want.min(axis=1)).all()


@pytest.mark.parametrize("clusters", [3, 16])
def test_clusters_equal_brute_force(spark, clusters):
    draw = np.random.default_rng(clusters)
    rows = [(i, [float(x) for x in np.float32(draw.normal(i % 5, 0.4, 8))]) for i in range(300)]
    # Equal vectors, repeated and missing ids, and vectors that take no part.
    rows += [(i, rows[0][1]) for i in range(300, 330)] + [rows[5], (None, rows[7][1]), (400, None), (401, [1.0]), (402, [None] * 8), (403, [float("nan")] * 8), (404, [float("inf")] + [0.0] * 7), (405, [])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, cluster string")
    got = [tuple(r) for r in cluster_vectors(table, clusters, size=8).collect()]
    assert sorted(got, key=repr) == sorted(plainly(rows, clusters, 3, 8), key=repr)


def test_few_or_huge_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    huge = spark.createDataFrame([(1, [1e300, -1e300]), (2, [-1e300, 1e300]), (3, [1e300, -1e300])], schema)
    got = {r["vec_id"]: r for r in cluster_vectors(huge, size=2).collect()}
    assert got[1]["distance"] == got[2]["distance"] == 0 and got[1]["cluster"] == got[3]["cluster"] != got[2]["cluster"]
