"""Exact top-k search by inner product over all vectors.

Similar vectors share a region, whose ball (centre and radius) bounds the inner products that
it can hold. Each region is dealt to shards of bounded size. A shard builds a ball tree and
answers a block of queries by branch and bound: nodes are visited in the order of the largest
inner product they could hold, until none can beat the current k-th score. A first pass over
each query's own shard finds a k-th score to start from. All other shards share it, and only
regions that can reach it see the query at all.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.panel import materialize

FOUND = "query_id long, vec_id long, score long"
#: Below every score: the k-th score of a query that has not yet found k vectors.
NO_SCORE = -(2**63)


def fit_centres(sample: list[list[int]], regions: int) -> dict[int, np.ndarray]:
    """Centres of at most about ``regions`` regions by vector length, from a sample of vectors."""
    centres = {}
    for size in {len(v) for v in sample}:
        own = np.array([v for v in sample if len(v) == size], dtype="float64").reshape(-1, size)
        found = np.unique(own[: -(-regions * len(own) // len(sample))], axis=0)
        for _ in range(5):
            near = nearest(own, found)
            found = np.stack([own[near == i].mean(axis=0) for i in np.unique(near)])
        centres[size] = found
    return centres


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def assign_regions(vectors: DataFrame, centres: dict[int, np.ndarray]) -> DataFrame:
    """Each vector's region and its distance to the centre.

    Vectors of a length that the sample did not hold form a region without a bound.
    """
    first, total = {}, 0
    for size, own in centres.items():
        first[size], total = total, total + len(own)

    def assign(batches):
        for batch in batches:
            for size, part in batch.groupby("size"):
                region, distance = np.full(len(part), -1 - size), np.full(len(part), np.inf)
                if size in centres:
                    own = np.stack(part["vector"]).astype("float64")
                    near = nearest(own, centres[size])
                    region = first[size] + near
                    distance = np.sqrt(((own - centres[size][near]) ** 2).sum(axis=1))
                yield part.assign(region=region, distance=distance)

    return vectors.mapInPandas(assign, "id long, vector array<long>, size int, region long, distance double")


def reachable_regions(queries: DataFrame, centres: dict[int, np.ndarray], radii: dict[int, float]) -> DataFrame:
    """Adds ``reached``: the regions that can hold a score of at least the query's ``least``."""
    balls, total = {}, 0
    for size, own in centres.items():
        numbers = [i for i in range(total, total + len(own)) if i in radii]
        balls[size] = numbers, own[[i - total for i in numbers]], np.array([radii[i] for i in numbers])
        total += len(own)

    def reach(batches):
        for batch in batches:
            for size, part in batch.groupby("size"):
                if size not in balls:
                    yield part.assign(reached=[[-1 - size]] * len(part))
                    continue
                numbers, own, radius = balls[size]
                asked = np.stack(part["vector"]).astype("float64")
                length = np.sqrt((asked**2).sum(axis=1))[:, None]
                # Rounding must never make a region look worse than it is.
                slack = 1e-9 * length * (np.sqrt((own**2).sum(axis=1)) + radius) + 1e-6
                can = asked @ own.T + length * radius + slack >= part["least"].to_numpy("float64")[:, None]
                yield part.assign(reached=[np.array(numbers)[row].tolist() for row in can])

    schema = "id long, vector array<long>, size int, home long, least long, reached array<long>"
    return queries.select("id", "vector", "size", "home", "least").mapInPandas(reach, schema)


class BallTree:
    """Nested balls around integer vectors, at most ``leaf`` vectors in the innermost."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = 64):
        order = np.arange(len(ids))
        centres, radii, children, ranges = [], [], [], []
        todo = [(0, len(ids), None)]
        while todo:
            low, high, parent = todo.pop()
            at = len(centres)
            if parent is not None:
                children[parent].append(at)
            own = vectors[order[low:high]]
            centre = own.mean(axis=0)
            distance = np.sqrt(((own - centre) ** 2).sum(axis=1))
            centres.append(centre)
            radii.append(distance.max())
            children.append([])
            ranges.append((low, high))
            if high - low > leaf and radii[-1] > 0:
                # Split along the line between two far-apart vectors.
                one = own[distance.argmax()]
                other = own[((own - one) ** 2).sum(axis=1).argmax()]
                middle = (high - low) // 2
                order[low:high] = order[low:high][np.argpartition(own @ (other - one), middle)]
                todo += [(low, low + middle, at), (low + middle, high, at)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.centres, self.radii = np.array(centres), np.array(radii)
        self.children, self.ranges = children, ranges
        self.largest = np.abs(vectors).max(initial=0)

    def scores(self, low: int, high: int, query: np.ndarray) -> list[int]:
        own = self.vectors[low:high]
        if self.largest * np.abs(query).max(initial=0) * max(len(query), 1) < 2**53:
            return (own @ query).astype("int64").tolist()
        limit = 2**63 - 1  # beyond what doubles hold exactly, and at most what a long holds
        whole = [int(x) for x in query]
        return [max(-limit, min(limit, sum(int(a) * b for a, b in zip(v, whole)))) for v in own]

    def search(self, query_id: int, query: np.ndarray, k: int, least: int) -> list[tuple[int, int]]:
        """The best (score, -id) pairs that can still be among the query's top k."""
        # Rounding must never make a ball look worse than it is.
        bounds = self.centres @ query + self.radii * np.sqrt(query @ query)
        bounds = bounds + 1e-9 * np.abs(bounds) + 1e-6 * (1 + self.largest)
        best: list[tuple[int, int]] = []
        queue = [(-bounds[0], 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            kth = best[0][0] if len(best) == k else least
            if -bound < kth:
                break
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (-min(bounds[child], -bound), child))
                continue
            low, high = self.ranges[node]
            for i, score in zip(self.ids[low:high].tolist(), self.scores(low, high, query)):
                if i == query_id or score < least:
                    continue
                if len(best) < k:
                    heapq.heappush(best, (score, -i))
                elif (score, -i) > best[0]:
                    heapq.heapreplace(best, (score, -i))
        return best


def search_shards(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Each query's best candidates in the shards that it is dealt to."""

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(stored):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        tree = BallTree(stored["id"].to_numpy(), np.stack(stored["vector"]).astype("float64"))
        rows = [
            (q, -i, score)
            for q, v, least in zip(asked["id"], asked["vector"], asked["least"])
            for score, i in tree.search(q, np.asarray(v, dtype="float64"), k, least)
        ]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"], dtype="int64")

    keys = ("shard", "block")
    # Both sides stem from the same table; new column identities keep them apart.
    queries = queries.select(*[F.col(c).alias(c) for c in queries.columns])
    return queries.groupBy(*keys).cogroup(vectors.groupBy(*keys)).applyInPandas(search, FOUND)


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id", embedding: str = "embedding",
    scale: int = 1024, shard_rows: int = 20_000, block_rows: int = 20_000, region_rows: int = 5_000, max_regions: int = 1024,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k best.

    Components become ``floor(scale * x)``; the score is the integer inner product, and
    ties go to the smaller id. ``is_query`` is a condition on the column ``id``. A row with
    a NULL id or vector, or with a NULL or non-finite component, takes no part. Vectors
    only meet vectors of the same length. An id that occurs more than once stands for its
    smallest vector. A query gets fewer than ``k`` rows only if there are no more others.

    There is a region for every ``region_rows`` vectors, but at most ``max_regions``; their
    centres are fitted on 16 vectors a region. The sample decides only how many shards a query
    has to visit, never the result.
    """
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    taking_part = vectors.where(F.col(vec_id).isNotNull() & F.coalesce(usable, F.lit(False))).select(
        F.col(vec_id).cast("long").alias("id"),
        F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
    )
    regions = min(max_regions, vectors.count() // region_rows + 1)
    sample = taking_part.orderBy(F.xxhash64("id", F.lit(2)), "id").limit(16 * regions).collect()
    centres = fit_centres([r["vector"] for r in sample], regions)
    whole = taking_part.groupBy("id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector"))
    whole = materialize(assign_regions(whole, centres))

    # One row for each region: its ball's radius and its range of shards.
    balls = whole.groupBy("region").agg(F.max("distance").alias("radius"), F.count("*").alias("n")).collect()
    ranges, total = {}, 0
    for ball in balls:
        ranges[ball["region"]] = total, -(-ball["n"] // shard_rows)
        total += ranges[ball["region"]][1]
    spark = vectors.sparkSession
    shards = spark.createDataFrame([(r, *x) for r, x in ranges.items()], "region long, first long, shards long")
    whole = whole.join(F.broadcast(shards), "region").withColumn(
        "shard", F.col("first") + F.pmod(F.xxhash64("id"), F.col("shards"))
    )

    asked = whole.where(is_query).withColumn("least", F.lit(NO_SCORE)).withColumn("home", F.col("shard"))
    first = materialize(search_shards(asked.withColumn("block", F.lit(0)), whole.withColumn("block", F.lit(0)), k))
    found = first
    if total > 1:
        kth = first.groupBy("query_id").agg(F.min("score").alias("kth"), F.count("*").alias("n"))
        informed = asked.join(kth, F.col("id") == F.col("query_id"), "left").withColumn(
            "least", F.when(F.col("n") >= k, F.col("kth")).otherwise(F.lit(NO_SCORE))
        )
        informed = materialize(reachable_regions(informed, centres, {b["region"]: b["radius"] for b in balls}))
        visits = informed.withColumn("region", F.explode("reached")).drop("reached")
        # All shards of a region get the same queries, in as many blocks as these need.
        blocks = [(r["region"], -(-r["count"] // block_rows)) for r in visits.groupBy("region").count().collect()]
        blocks = F.broadcast(spark.createDataFrame(blocks, "region long, blocks long"))
        others = (
            visits.join(blocks, "region")
            .join(F.broadcast(shards), "region")
            .withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.col("blocks")))
            .withColumn("shard", F.explode(F.expr("sequence(first, first + shards - 1)")))
            .where("shard != home")
        )
        stored = whole.join(blocks, "region").withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)")))
        found = first.unionByName(search_shards(others, stored, k))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
