"""Clustering vectors around centroids, with exact integer distances.

The nearest centroid is found by the threshold algorithm: per dimension, the centroids lie in
a sorted list, which is walked outward from the vector's own value. Each step meets the next
nearest centroid of every dimension and computes the distance of those not met before. What
was not met is at least as far, in each dimension, as the walk has come; once the sum of
these squares exceeds the best distance, no other centroid can be as near.

Spark deals the vectors out; a task sums up its own vectors per cluster, so a round sends a
few rows per task whatever the size of a cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path

#: Vectors that are walked together.
BLOCK = 4096


class SortedCentroids:
    """Centroids in one sorted list per dimension, with an end on both sides."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        n, size = centroids.shape
        order = np.argsort(centroids, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(centroids.T, order, axis=1)
        self.numbers = np.pad(order, ((0, 0), (1, 1)))
        self.dimensions = np.arange(size)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each vector, the smaller on ties, and its distance."""
        cluster, best = np.zeros(len(vectors), dtype="int64"), np.zeros(len(vectors), dtype="int64")
        for at in range(0, len(vectors), BLOCK):
            own = slice(at, at + BLOCK)
            cluster[own], best[own] = self._walk(vectors[own])
        return cluster, best

    def _walk(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, far = len(self.centroids), np.iinfo("int64").max
        distances = np.full((len(vectors), n), far)
        rows = np.arange(len(vectors))  # vectors whose walk goes on
        right = np.stack([np.searchsorted(s, v) for s, v in zip(self.sorted, vectors.T)], axis=1) + 1
        left = right - 1
        ends = np.pad(self.sorted, ((0, 0), (1, 1)))
        for _ in range(n):
            own, dims = vectors[rows], self.dimensions
            down = np.where(left > 0, own - ends[dims, left], far)
            up = np.where(right <= n, ends[dims, right] - own, far)
            lower = down <= up
            met = self.numbers[dims, np.where(lower, left, right)]
            left, right = left - lower, right + ~lower
            new = np.zeros((len(rows), n), dtype=bool)
            np.put_along_axis(new, met, True, axis=1)
            at, number = np.nonzero(new & (distances[rows] == far))
            distances[rows[at], number] = ((own[at] - self.centroids[number]) ** 2).sum(axis=1)
            frontier = (np.minimum(down, up) ** 2).sum(axis=1)
            on = frontier <= distances[rows].min(axis=1)
            rows, left, right = rows[on], left[on], right[on]
            if not len(rows):
                break
        cluster = distances.argmin(axis=1)
        return cluster, distances[np.arange(len(vectors)), cluster]


def whole_vectors(vectors: DataFrame, size: int, scale: int, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id`` and ``vector``: components as ``floor(scale * x)``, of usable rows only."""
    # Beyond this, squared distances would not fit into 64 bits.
    most = int((2**62 / size) ** 0.5) // 2
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = lambda x: F.greatest(F.lit(-most), F.least(F.lit(most), F.floor(x.cast("double") * scale))).cast("int")
    return vectors.where((F.size(embedding) == size) & F.coalesce(usable, F.lit(False))).select(
        F.col(vec_id).alias("vec_id"), F.transform(embedding, whole).alias("vector")
    )


def first_centroids(whole: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = whole.select(drawn.alias("drawn"), "vector").orderBy("drawn", "vector").limit(clusters).collect()
    return np.array([r["vector"] for r in rows], dtype="int64")


def moved(whole: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of its vectors' mean; those without vectors stay."""
    n, size = centroids.shape

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lists, sums, counts = SortedCentroids(centroids), np.zeros((n, size), dtype="int64"), np.zeros(n, dtype="int64")
        for batch in batches:
            if len(batch):
                vectors = np.stack(batch["vector"]).astype("int64")
                cluster, _ = lists.nearest(vectors)
                np.add.at(sums, cluster, vectors)
                counts += np.bincount(cluster, minlength=n)
        if used := np.flatnonzero(counts).tolist():
            yield pd.DataFrame({"cluster": used, "n": counts[used], "sums": list(sums[used])})

    parts = whole.select("vector").mapInPandas(total, "cluster long, n long, sums array<long>")
    exact = [F.sum(F.get("sums", F.lit(k)).cast("decimal(38,0)")).alias(f"s{k}") for k in range(size)]
    after = centroids.copy()
    for r in parts.groupBy("cluster").agg(F.sum("n").alias("n"), *exact).collect():
        after[r["cluster"]] = [int(r[f"s{k}"]) // r["n"] for k in range(size)]
    return after


def per_cluster(values: dict[int, object], kind: str) -> Column:
    """The value of a row's cluster, from a table with one entry per cluster."""
    table = F.create_map(*[F.lit(x) for pair in values.items() for x in pair]) if values else F.create_map()
    return F.element_at(table.cast(f"map<long,{kind}>"), F.col("cluster"))


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1,
    vec_id: str = "vec_id", embedding: str = "embedding",
) -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids after ``rounds`` of moving them.

    Columns: vec_id, cluster, distance (squared), cluster_inertia and inertia (distances summed
    over the cluster and over all; NULL beyond 64 bits) and centroid_sha256 (digest of the
    centroid's components). Components become ``floor(scale * x)`` and everything after is
    exact. Centroids start as the vectors whose ids have the smallest hashes. Vectors of
    another length than ``size``, NULL ones and those with a NULL or non-finite component are
    left out; repeated rows count each, NULL ids stay, and other columns are ignored. With
    fewer vectors than clusters there are fewer centroids, and without any no rows.
    """
    spark = vectors.sparkSession
    stored = scratch_path(spark, "whole-vectors")
    whole_vectors(vectors, size, scale, vec_id, embedding).write.parquet(stored)
    whole = spark.read.parquet(stored)
    centroids = first_centroids(whole, clusters, seed).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(whole, centroids)

    @F.pandas_udf("cluster long, distance long")
    def assign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lists = SortedCentroids(centroids)
        for batch in batches:
            own = np.stack(batch).astype("int64") if len(batch) else np.zeros((0, size), dtype="int64")
            yield pd.DataFrame(dict(zip(("cluster", "distance"), lists.nearest(own))))

    assigned = scratch_path(spark, "assigned-vectors")
    whole.select("vec_id", assign("vector").alias("a")).select("vec_id", "a.*").write.parquet(assigned)
    found = spark.read.parquet(assigned)
    # One row per cluster.
    sums = {r["cluster"]: int(r["s"]) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("s")).collect()}
    fits = lambda x: x if x < 2**63 else None
    digests = {k: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for k, c in enumerate(centroids)}
    return found.select(
        "vec_id",
        "cluster",
        "distance",
        per_cluster({k: fits(s) for k, s in sums.items()}, "long").alias("cluster_inertia"),
        F.lit(fits(sum(sums.values()))).cast("long").alias("inertia"),
        per_cluster(digests, "string").alias("centroid_sha256"),
    )
