"""Connected components over edge lists of any shape.

The smallest node of a component becomes its label. Two steps alternate until nothing
changes: every node points its larger neighbours, and then its smaller ones, to the
smallest node it knows. Distances shrink by a constant factor each time, so a chain of
thousands of nodes needs a handful of rounds, and the edge list never grows. A node with
very many neighbours is summed up before the shuffle and joined as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .panel import materialize


def _state(edges: DataFrame) -> tuple:
    """What tells whether two edge lists are the same, whatever their order."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with an edge to another.

    Both columns must have the same orderable type. Repeated edges, loops and edges with a
    NULL end add nothing.
    """
    larger, smaller = F.greatest(left, right), F.least(left, right)
    pairs = edges.where(F.col(left) != F.col(right)).select(larger.alias("a"), smaller.alias("b")).distinct()
    pairs = materialize(pairs)
    state = _state(pairs)
    while True:
        # Larger neighbours of a node point to the smallest node it knows, or to itself.
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        pairs = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # A node and its smaller neighbours point to the smallest of them.
        least = pairs.groupBy("a").agg(F.min("b").alias("m"))
        joined = pairs.join(least, "a")
        pairs = (
            joined.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b")))
            .distinct()
        )
        pairs = materialize(pairs)
        before, state = state, _state(pairs)
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )


def bipartite_components(edges: DataFrame, left: str = "machine_code", right: str = "location") -> DataFrame:
    """Per pair of ``left`` and ``right``: the smallest ``left`` value of its component.

    ``left`` values are linked through the first one seen with each ``right`` value, which
    keeps the number of links below the number of pairs.
    """
    pairs = materialize(edges.select(left, right).distinct())
    first = pairs.groupBy(right).agg(F.min(left).alias("first"))
    linked = pairs.join(first, right)
    labels = connected_components(linked, left, "first")
    return linked.join(labels, F.col(left) == F.col("node"), "left").select(
        left, right, F.coalesce("component", left).alias("group_id")
    )


def component_summary(labelled: DataFrame, left: str = "machine_code") -> DataFrame:
    """Adds the number of edges and of distinct left nodes of each component."""
    sizes = labelled.groupBy("group_id").agg(
        F.count("*").alias("group_pairs"), F.count_distinct(left).alias("group_codes")
    )
    return labelled.join(sizes, "group_id")
