"""N-gram Jaccard join: which texts share nearly all of their word n-grams.

A document is the set of its n-gram hashes. Texts with equal sets are joined first and go on
as one. In one global order, rarest n-grams first, two similar sets must share one of their
first few n-grams. Most texts begin with n-grams that no other text has, so they leave here,
whatever passages they share. The others are stored in tries; each set walks down the trie,
all sets below a node sharing the overlap counted so far, and a subtree is left as soon as
the n-grams that remain can't make up for the missing ones. Links become components at the
end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..operators.panel import materialize
from ..session import scratch_path
from .memo import forget_built

#: Most n-grams of a path that are compared before the bounds are checked again.
STRIDE = 24
#: N-grams that one task counts, and that one row carries to the counting tasks.
COUNTED, CARRIED = 1_500_000, 500_000
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype="uint64")


def ngram_set(text: str | None, size: int = 3) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words than
    ``size`` has its whole word sequence as its only element; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, dtype="uint64")
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], dtype="uint64")
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype="uint64", count=len(words))
    grams = np.zeros(len(words) - size + 1, dtype="uint64")
    for k in range(size):
        grams = (grams ^ (grams >> np.uint64(29))) * _MIX[0] + hashes[k : k + len(grams)]
    grams = (grams ^ (grams >> np.uint64(32))) * _MIX[1]
    return np.unique(grams ^ (grams >> np.uint64(29)))


class Threshold:
    """A Jaccard similarity of at least ``share`` percent, in whole numbers."""

    def __init__(self, share: int):
        self.share = share
        self._classes = np.array([1, 2])

    def reached(self, overlap, total):
        """Whether sets that share ``overlap`` elements and have ``total`` together are similar."""
        return (100 + self.share) * overlap >= self.share * total

    def first(self, sizes: np.ndarray) -> np.ndarray:
        """How many of its first elements a set must look at, so that similar sets share one."""
        return sizes * (100 - self.share) // 100 + 1

    def size_class(self, sizes: np.ndarray) -> np.ndarray:
        """Sizes of similar sets differ by at most one class."""
        while self._classes[-1] <= sizes.max(initial=0):
            self._classes = np.append(self._classes, self._classes[-1] * 100 // self.share + 1)
        return np.searchsorted(self._classes, sizes, side="right") - 1


def first_elements(owner: np.ndarray, rarity: np.ndarray, elements: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Positions of the first ``most[o]`` elements of each owner ``o``, rarest first."""
    order = np.lexsort((elements, rarity, owner))
    counts = np.bincount(owner, minlength=len(most))
    rank = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
    return order[rank < np.repeat(most, counts)]


class SetTrie:
    """Sets in global order, as paths from the root; nodes lie in arrays, level by level."""

    def __init__(self, sets: list[np.ndarray]):
        # Numbering the elements in order keeps the order and makes lookups direct.
        everything = np.concatenate(sets)
        self.elements, numbers, self.holders = np.unique(everything, return_inverse=True, return_counts=True)
        cuts = np.cumsum([len(s) for s in sets])[:-1]
        numbered = np.split(numbers, cuts)
        #: Position in the trie -> position in ``sets``.
        self.order = sorted(range(len(sets)), key=lambda i: numbered[i].astype(">u4").tobytes())
        self.sets = [numbered[i] for i in self.order]
        self.sizes = np.array([len(s) for s in self.sets])
        self.tokens = np.concatenate(self.sets)
        starts = np.concatenate([[0], np.cumsum(self.sizes)])
        nodes: list[tuple[int, int, int, int]] = []  # first and last set below, depth, end of the edge
        spans: list[tuple[int, int]] = []
        todo = [(0, len(sets), 0)]
        at = 0
        while at < len(todo):
            low, high, depth = todo[at]
            first, last = self.sets[low], self.sets[high - 1]
            stop = min(len(first), len(last), depth + STRIDE)
            differ = np.flatnonzero(first[depth:stop] != last[depth:stop])
            end = depth + int(differ[0]) if len(differ) else stop
            nodes.append((low, high, depth, end))
            before = len(todo)
            while low < high and len(self.sets[low]) == end:
                low += 1  # ends here
            while low < high:
                token = self.sets[low][end]
                most = low + 1
                if self.sets[high - 1][end] == token:
                    most = high
                else:
                    while self.sets[most][end] == token:
                        most += 1
                todo.append((low, most, end))
                low = most
            spans.append((before, len(todo)))
            at += 1
        self.low, self.high, self.depth, self.end = np.array(nodes).T
        self.children = np.array(spans)
        self.edge = starts[self.low] + self.depth
        self.least = np.array([self.sizes[a:b].min() for a, b in zip(self.low, self.high)])
        self.most = np.array([self.sizes[a:b].max() for a, b in zip(self.low, self.high)])

    def similar(self, at: int, threshold: Threshold, mask: np.ndarray, near: np.ndarray) -> list[int]:
        """Which of the positions ``near`` hold a set that is similar to the one at ``at``."""
        own = self.sets[at]
        mask[own] = True
        nodes, overlap, found = np.zeros(1, dtype="int64"), np.zeros(1, dtype="int64"), []
        while len(nodes):
            # Leave subtrees without any set in question.
            open_ = np.searchsorted(near, self.high[nodes]) > np.searchsorted(near, self.low[nodes])
            nodes, overlap = nodes[open_], overlap[open_]
            if not len(nodes):
                break
            # Count the edges' elements in the set, for all nodes of the level at once.
            lengths = self.end[nodes] - self.depth[nodes]
            ends = np.cumsum(lengths)
            where = np.arange(ends[-1]) + np.repeat(self.edge[nodes] - ends + lengths, lengths)
            hits = np.concatenate([[0], np.cumsum(mask[self.tokens[where]])])
            overlap = overlap + hits[ends] - hits[ends - lengths]
            # What can still be shared: the rest of this set, or of the sets below.
            last = self.tokens[self.edge[nodes] + np.maximum(lengths, 1) - 1]
            # Nothing lies behind an empty edge, which the root has if first elements differ.
            rest = len(own) - np.where(lengths > 0, np.searchsorted(own, last, side="right"), 0)
            size = np.clip(self.end[nodes] + rest, self.least[nodes], self.most[nodes])
            possible = overlap + np.minimum(rest, size - self.end[nodes])
            alive = threshold.reached(possible, len(own) + size)
            nodes, overlap = nodes[alive], overlap[alive]
            for node, shared in zip(nodes.tolist(), overlap.tolist()):
                i = int(self.low[node])
                if self.sizes[i] == self.end[node] and i > at and threshold.reached(shared, len(own) + len(self.sets[i])):
                    found.append(i)
            first, stop = self.children[nodes].T
            counts = stop - first
            ends = np.cumsum(counts)
            total = int(ends[-1]) if len(ends) else 0
            nodes, overlap = np.arange(total) + np.repeat(first - ends + counts, counts), np.repeat(overlap, counts)
        mask[own] = False
        return found


class Partners:
    """For each set of a trie, the later ones that share one of its first elements."""

    def __init__(self, trie: SetTrie, threshold: Threshold):
        owner = np.repeat(np.arange(len(trie.sets)), trie.sizes)
        holders = trie.holders[trie.tokens]
        chosen = first_elements(owner, holders, trie.tokens, threshold.first(trie.sizes))
        chosen = chosen[holders[chosen] > 1]
        self.ends = np.cumsum(np.bincount(owner[chosen], minlength=len(trie.sets)))
        _, self.element, self.size = np.unique(trie.tokens[chosen], return_inverse=True, return_counts=True)
        self.members = owner[chosen][np.argsort(self.element, kind="stable")]
        self.first = np.cumsum(self.size) - self.size

    def of(self, at: int) -> np.ndarray:
        own = self.element[self.ends[at - 1] if at else 0 : self.ends[at]]
        own = own[self.size[own] > 1]
        sizes = self.size[own]
        everyone = len(self.ends)
        if sizes.sum() > 8 * everyone:
            # Part of a large group of copies: looking at all is cheaper than picking.
            return np.arange(at + 1, everyone)
        where = np.arange(sizes.sum()) + np.repeat(self.first[own] - np.cumsum(sizes) + sizes, sizes)
        found = np.unique(self.members[where])
        return found[found > at]


def trie_links(nodes: list[int], sets: list[np.ndarray], threshold: Threshold) -> list[tuple[int, int]]:
    """Links that connect whatever similar sets connect, fewer than there are sets."""
    trie = SetTrie(sets)
    partners = Partners(trie, threshold)
    mask = np.zeros(len(trie.elements), dtype=bool)
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    links = []
    for at in range(len(sets)):
        for other in trie.similar(at, threshold, mask, partners.of(at)):
            a, b = root(at), root(other)
            if a != b:
                parent[a] = b
                links.append((nodes[trie.order[at]], nodes[trie.order[other]]))
    return links


@lru_cache
def _threshold(share: int) -> Threshold:
    return Threshold(share)


def set_columns(size: int):
    """Column functions: text -> (n, digest, id), and (text, digest) -> n-grams.

    The second gives NULL where the text has another digest. It takes both, so that it runs
    after the join that brings them together, on the rows that are left.
    """

    @F.pandas_udf("struct<n:long,digest:binary,id:long>")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        forget_built()
        for texts in batches:
            sets = (ngram_set(text, size) for text in texts)
            rows = [(len(s), xxhash.xxh3_128_digest(s.tobytes()), set_id(s)) for s in sets]
            yield pd.DataFrame(rows, columns=["n", "digest", "id"])

    @F.pandas_udf("binary")
    def pack(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, digests in batches:
            packed = [ngram_set(t, size).tobytes() for t in texts]
            yield pd.Series([g if xxhash.xxh3_128_digest(g) == d else None for g, d in zip(packed, digests)], dtype=object)

    return describe, pack


def set_id(grams: np.ndarray) -> int:
    """A signed 64-bit number for a set."""
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63)


#: N-grams of several sets: ids, sizes and how many follow of each set, then the n-grams.
PARCEL = "ids binary, sizes binary, counts binary, grams binary"


def parcel(ids: np.ndarray, sizes: np.ndarray, owner: np.ndarray, grams: np.ndarray) -> tuple[bytes, ...]:
    """``owner``, in order, tells which of the sets each of ``grams`` belongs to."""
    counts = np.bincount(owner, minlength=len(ids)).astype("uint32")
    some = counts > 0
    return ids[some].tobytes(), sizes[some].tobytes(), counts[some].tobytes(), grams.tobytes()


def unpack(batch: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """What the parcels of ``batch`` hold: ids, sizes, counts, n-grams."""
    kinds = {"ids": "int64", "sizes": "uint32", "counts": "uint32", "grams": "uint32"}
    return tuple(np.frombuffer(b"".join(batch[name]), dtype=kind) for name, kind in kinds.items())


def parts_of(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each key with its positions in order."""
    order = np.argsort(keys, kind="stable")
    values, starts = np.unique(keys[order], return_index=True)
    return zip(values.tolist(), np.split(order, starts[1:]))


def first_shared(texts: DataFrame, size: int, share: int, parts: int) -> DataFrame:
    """``id`` of a set and ``key`` for those of its first n-grams that other sets have too.

    N-grams travel packed, many to a row, to one of ``parts`` tasks that count the sets
    holding each, and those found more than once travel on to be ordered within their set.
    The last eight bits of a key are a size class; a set has keys for its own and the one below.
    """

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows(sets: list[np.ndarray]) -> pd.DataFrame:
            ids = np.array([set_id(s) for s in sets])
            sizes = np.array([len(s) for s in sets], dtype="uint32")
            owner, grams = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
            short = (grams // np.uint64(parts)).astype("uint32")
            sent = [(part, *parcel(ids, sizes, owner[at], short[at])) for part, at in parts_of(grams % np.uint64(parts))]
            return pd.DataFrame(sent, columns=["part", "ids", "sizes", "counts", "grams"])

        forget_built()
        waiting, total = [], 0
        for batch in batches:
            for text in batch["text"]:
                grams = ngram_set(text, size)
                if len(grams):
                    waiting.append(grams)
                    total += len(grams)
                if total >= CARRIED:
                    yield rows(waiting)
                    waiting, total = [], 0
        if waiting:
            yield rows(waiting)

    def count(key: tuple, batch: pd.DataFrame) -> pd.DataFrame:
        ids, sizes, counts, grams = unpack(batch)
        # Copies of a text count once.
        once = np.zeros(len(ids), dtype=bool)
        once[np.unique(ids, return_index=True)[1]] = True
        grams = grams[np.repeat(once, counts)]
        ids, sizes, counts = ids[once], sizes[once], counts[once]
        _, which, holders = np.unique(grams, return_inverse=True, return_counts=True)
        rarity = np.minimum(8 * np.log2(holders), 255).astype("uint8")[which]
        shared = np.flatnonzero(holders[which] > 1)
        owner = np.repeat(np.arange(len(ids)), counts)[shared]
        sent = [
            (home, key[0], *parcel(ids, sizes, owner[at], grams[shared[at]]), rarity[shared[at]].tobytes())
            for home, at in parts_of(ids[owner] % parts)
        ]
        return pd.DataFrame(sent, columns=["home", "part", "ids", "sizes", "counts", "grams", "rarity"])

    def choose(batch: pd.DataFrame) -> pd.DataFrame:
        ids, sizes, counts, grams = unpack(batch)
        per_row = [len(g) // 4 for g in batch["grams"]]
        grams = grams * np.uint64(parts) + np.repeat(batch["part"].to_numpy("uint64"), per_row)
        rarity = np.frombuffer(b"".join(batch["rarity"]), dtype="uint8")
        ids, at, entry = np.unique(ids, return_index=True, return_inverse=True)
        sizes, owner = sizes[at].astype("int64"), np.repeat(entry, counts)
        # N-grams that no other set has come first; where they are enough, nothing is left.
        alone = sizes - np.bincount(owner, minlength=len(ids))
        most = np.maximum(_threshold(share).first(sizes) - alone, 0)
        chosen = first_elements(owner, rarity, grams, most)
        own = _threshold(share).size_class(sizes)[owner[chosen]]
        mixed = (grams[chosen] ^ (grams[chosen] >> np.uint64(31))) * _MIX[2]
        keys = [
            (mixed ^ (c.astype("uint64") * _MIX[0])) & ~np.uint64(255) | (c & 255).astype("uint64") for c in (own, own - 1)
        ]
        return pd.DataFrame({"id": np.tile(ids[owner[chosen]], 2), "key": np.concatenate(keys).view("int64")})

    counted = texts.mapInPandas(send, f"part long, {PARCEL}").groupBy("part").applyInPandas(
        count, f"home long, part long, {PARCEL}, rarity binary"
    )
    return counted.groupBy("home").applyInPandas(choose, "id long, key long")


def join_groups(members: DataFrame, share: int, most_grams: int = 4_000_000) -> DataFrame:
    """Links (a, b) within each group of ``members`` (group, node, grams).

    A group of more than ``most_grams`` n-grams is cut into blocks of about half that, and
    every pair of its blocks is joined on its own, so no task holds more than a bounded
    part of a group while every pair of sets still meets.
    """
    sizes = members.groupBy("group").agg(F.sum(F.octet_length("grams") / 8).alias("total"))
    blocks = F.when(F.col("total") <= most_grams, F.lit(1)).otherwise(F.ceil(F.col("total") * 2 / most_grams)).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (
        members.join(sizes.select("group", blocks.alias("blocks")), "group")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        # A block alone is covered by its pairs, except if it is the only one.
        .where("blocks = 1 OR own != other")
        .select("group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "grams")
    )

    def links(batch: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(g, dtype="uint64") for g in batch["grams"]]
        found = trie_links(batch["node"].tolist(), sets, _threshold(share))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return dealt.groupBy("group", "low", "high").applyInPandas(links, "a long, b long")


def similar_documents(
    docs: DataFrame, size: int = 3, share: int = 90, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles (its number of n-grams) and component_id.

    Two documents link if their sets of word ``size``-grams have a Jaccard similarity of at
    least ``share`` percent. ``component_id`` is the smallest id that can be reached by
    links, the document's own included. NULL and empty texts have no n-grams and link with
    nothing. Repeated rows give repeated results; rows with equal ids and different texts
    are compared each on its own. A component in which no row has an id has a NULL one.
    """
    spark: SparkSession = docs.sparkSession
    describe, pack = set_columns(size)
    path = scratch_path(spark, "ngram-sets")
    docs.select(F.col(doc_id).cast("long").alias("doc_id"), describe(F.col(text)).alias("s")).select("doc_id", "s.*").write.parquet(path)
    described = spark.read.parquet(path)

    # Equal sets become one node; it keeps the smallest id of its documents.
    first = described.where("n > 0").groupBy("digest", "id").agg(F.min("doc_id").alias("first_id"))
    first = materialize(first.withColumn("node", F.monotonically_increasing_id()))
    total = described.agg(F.sum("n")).first()[0] or 0
    keys = first_shared(docs.select(F.col(text).alias("text")), size, share, ceil(total / COUNTED) or 1)
    keys = keys.join(first.select("id", "node"), "id")

    # Neighbours in a key's list of nodes: as many pairs as nodes, however long it is.
    # A node stands once for each size class that it is compared in, so that texts of all
    # lengths don't end up in one group because of a passage that they share.
    placed = keys.select((F.col("node") * 256 + F.col("key").bitwiseAND(F.lit(255).cast("long"))).alias("node"), "key")
    before = F.lag("node").over(Window.partitionBy("key").orderBy("node"))
    near = placed.select("node", before.alias("other")).where("other != node").distinct()
    groups = connected_components(near, "node", "other").withColumn("node", F.shiftright("node", 8))

    # Only documents that can have a partner get their sets built again and compared.
    wanted = groups.join(first, "node").select("node", F.col("component").alias("group"), "digest", "first_id")
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    members = (
        texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["first_id"]))
        .select("group", "node", pack("text", "digest").alias("grams"))
        .where("grams IS NOT NULL")
        .dropDuplicates(["group", "node"])
    )
    linked = connected_components(join_groups(materialize(members), share), "a", "b")

    joined = first.join(linked, "node", "left").select("digest", "first_id", F.coalesce("component", "node").alias("component"))
    least = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = joined.join(least, "component").select("digest", "component_id")
    return described.join(labels, "digest", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def keep_one_of_each(docs: DataFrame, size: int = 5, share: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Rows with equal ids count as one document, of which one row stays. Documents without
    words have no duplicates, and rows without an id all stay.
    """
    groups = similar_documents(docs, size, share, doc_id, text)
    # Under the id's own name, the join can't confuse it with another column of the documents.
    firsts = groups.where("doc_id = component_id").select(F.col("doc_id").alias(doc_id)).distinct()
    kept = docs.join(firsts, doc_id, "left_semi").dropDuplicates([doc_id])
    return kept.unionByName(docs.where(F.col(doc_id).isNull()))
