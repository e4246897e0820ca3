"""Which registry record an unregistered location means.

Kiosks at a location that the registry lacks are paid as if active, so a misspelt name costs
money. Names are compared by how many characters must change, at most two, after folding
letters that are often confused. Comparing all names with each other would not scale: two
names that near have a common rest when up to two characters are removed from each, so they
meet by the hash of such a rest. Very long names have too many of these; they meet by one of
their three parts instead, which two changes can't all touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.panel import materialize
from ..policy import DEFAULT_POLICY, Policy
from ..sources.registry import load_registry
from ..sources.tables import Tables
from . import settlement as S

MOST = 2
#: Longest name, in characters, that is compared by what remains of it.
SHORT = 40


def folded(name: Column) -> Column:
    """The name in lower case, with look-alike Arabic letters and runs of spaces made equal."""
    letters = F.translate(F.lower(name), "أإآىة", "اااي" + "ه")
    return F.trim(F.regexp_replace(letters, " +", " "))


def _shortened(name: Column) -> Column:
    """All texts that removing one character of ``name`` gives."""
    size = F.char_length(name)
    cut = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(F.substring(name, 1, i - 1), name.substr(i + 1, size)))
    return F.when(size > 0, F.array_distinct(cut)).otherwise(F.array().cast("array<string>"))


def rests(name: Column) -> Column:
    """Hashes of ``name`` without up to two of its characters."""
    one = _shortened(name)
    return F.array_distinct(F.transform(F.concat(F.array(name), one, F.flatten(F.transform(one, _shortened))), lambda x: F.xxhash64(x)))


def _part_at(size: Column, k: int) -> tuple[Column, Column]:
    """Start (from 0) and end of the k-th of three parts of a name of that size."""
    return F.floor(size * k / 3), F.floor(size * (k + 1) / 3)


def parts(name: Column) -> Column:
    """Hashes of the three parts of ``name``, with its length and the part's number."""
    size = F.char_length(name)
    return F.array(*[F.xxhash64(size.cast("int"), F.lit(k), name.substr((a + 1).cast("int"), (b - a).cast("int"))) for k in range(3) for a, b in [_part_at(size, k)]])


def possible_parts(name: Column) -> Column:
    """Hashes that ``parts`` of a name up to two changes away shares at least one of."""
    size = F.char_length(name)

    def moved(other: Column, k: int) -> Column:
        a, b = _part_at(other, k)
        return F.transform(
            F.sequence(F.lit(-MOST), F.lit(MOST)),
            lambda by: F.when(a + by >= 0, F.xxhash64(other.cast("int"), F.lit(k), name.substr((a + by + 1).cast("int"), (b - a).cast("int")))),
        )

    near = F.transform(F.sequence(size - MOST, size + MOST), lambda other: F.concat(*[moved(other, k) for k in range(3)]))
    return F.array_distinct(F.array_compact(F.flatten(near)))


def near_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs (a, b, distance) of a name of ``left`` and one of ``right`` at most two changes apart."""
    size = lambda: F.char_length("name")
    index = lambda names, keys: names.select("name", F.explode(keys).alias("key")).distinct()
    pairs = [
        index(a, how_a).withColumnRenamed("name", "a").join(index(b, how_b).withColumnRenamed("name", "b"), "key").select("a", "b")
        for a, how_a, b, how_b in (
            (left.where(size() <= SHORT), rests(F.col("name")), right.where(size() <= SHORT + MOST), rests(F.col("name"))),
            (left.where(size() > SHORT), possible_parts(F.col("name")), right.where(size() > SHORT - MOST), parts(F.col("name"))),
        )
    ]
    return pairs[0].unionByName(pairs[1]).distinct().withColumn("distance", F.levenshtein("a", "b")).where(F.col("distance") <= MOST)


def location_suggestions(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per unregistered location and registry record spelt at most two characters apart.

    Columns: location, registry_location (both as written), distance, registry_code, same_code
    (the location's documents name the record's kiosk), in_use (documents name the record's
    location as it is) and documents (at the unregistered location).
    """
    seen = materialize(
        S.documents(tables, policy).groupBy("location").agg(F.collect_set("machine_code").alias("codes"), F.count("*").alias("documents"))
    )
    registry = load_registry(tables.registry_docs, policy.family).select(
        F.col("location").alias("registry_location"), F.col("machine_code").alias("registry_code")
    )
    registry = materialize(registry.withColumn("b", folded(F.col("registry_location"))))
    missing = seen.join(registry, F.col("location") == F.col("registry_location"), "left_anti").withColumn("a", folded(F.col("location")))
    used = seen.select(F.col("location").alias("registry_location"), F.lit(True).alias("used"))
    names = lambda df, c: df.select(F.col(c).alias("name")).distinct()
    return (
        near_names(names(missing, "a"), names(registry, "b")).join(missing, "a").join(registry, "b").join(used, "registry_location", "left")
        .select(
            "location", "registry_location", F.col("distance").cast("int").alias("distance"), "registry_code",
            F.coalesce(F.array_contains("codes", F.col("registry_code")), F.lit(False)).alias("same_code"),
            F.coalesce("used", F.lit(False)).alias("in_use"), "documents",
        )
    )
