"""Exact stratified sampling without replacement, safe for heavily skewed strata.

Each stratum with r rows gets exactly k = ceil(fraction * r) rows, chosen uniformly:
every row draws u ~ U(0, 1) and the k smallest u win. Ranking a whole stratum would
put the heaviest kiosk (a tenth of all rows or more) into one task, so the k-th
smallest u is located instead from the distribution of u:

1. Count r per stratum (map-side combined aggregate) and set a band
   [lo, hi) = (k -/+ 6 sqrt(k) + 10) / r around the expected threshold.
2. One filtering pass keeps the candidates u < hi (about the sample size) and
   checkpoints them, fixing their u values.
3. Rows with u < lo are taken outright; inside the band, which holds only about
   12 sqrt(k) rows, a window ranks rows and takes the remaining k - count(u < lo).

Strata where the band misses the k-th value (a 6-sigma event), including those without
any candidate, are ranked in full, so the result is exact in every case.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .panel import materialize

SIGMAS = 6.0


def uniform_draw(seed: int, *identity: Column) -> Column:
    """A U[0, 1) draw from a row's identity: the same rows give the same draws on any
    cluster, however the input is split into tasks."""
    h = F.xxhash64(F.lit(seed), *identity)
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)


def stratified_sample(
    rows: DataFrame, strata: list[str], fraction: float, seed: int = 17, draw: Column | None = None
) -> DataFrame:
    """Exactly ceil(fraction * r) rows of each stratum of r rows.

    ``draw`` is each row's U[0, 1) key; by default a seeded ``rand``, which repeats for
    the same input split. Pass ``uniform_draw`` over a row identity for draws that do
    not depend on the split.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    drawn = rows.withColumn("_u", F.rand(seed) if draw is None else draw)

    k = F.ceil(F.lit(fraction) * F.col("_r")).cast("bigint")
    slack = F.lit(SIGMAS) * F.sqrt(k.cast("double")) + F.lit(10.0)
    stats = rows.groupBy(*strata).agg(F.count("*").alias("_r")).select(
        *strata,
        "_r",
        k.alias("_k"),
        F.greatest(F.lit(0.0), (k - slack) / F.col("_r")).alias("_lo"),
        F.least(F.lit(1.0), (k + slack) / F.col("_r")).alias("_hi"),
    )
    stats = materialize(stats)

    candidates = materialize(
        drawn.join(stats, strata).filter((F.col("_u") < F.col("_hi")) | (F.col("_hi") >= 1.0))
    )
    below = F.col("_u") < F.col("_lo")
    per_stratum = candidates.groupBy(*strata).agg(
        F.count_if(below).alias("_below"), F.count_if(~below).alias("_band")
    )
    # From all strata: one without a candidate has no row in per_stratum.
    found = F.coalesce("_below", F.lit(0)), F.coalesce("_band", F.lit(0))
    checked = materialize(
        stats.select(*strata, "_k").join(per_stratum, strata, "left").select(
            *strata, "_k", (F.col("_k") - found[0]).alias("_need"), found[1].alias("_band")
        )
    )
    hit = (F.col("_need") >= 0) & (F.col("_need") <= F.col("_band"))
    ok = checked.filter(hit)

    band = candidates.filter(~below).join(ok.select(*strata, "_need"), strata)
    ranked = band.withColumn(
        "_pos", F.row_number().over(Window.partitionBy(*strata).orderBy("_u"))
    ).filter(F.col("_pos") <= F.col("_need"))
    taken = candidates.filter(below).join(ok.select(*strata), strata, "left_semi")

    cols = rows.columns
    sample = taken.select(*cols).unionByName(ranked.select(*cols))
    failed = checked.filter(~hit)
    if failed.isEmpty():
        return sample
    # Rows are drawn again with the same seeded expression over the same scan, so
    # each row gets the u it had in the candidate pass.
    full = drawn.join(failed.select(*strata, "_k"), strata).withColumn(
        "_pos", F.row_number().over(Window.partitionBy(*strata).orderBy("_u"))
    ).filter(F.col("_pos") <= F.col("_k"))

    return sample.unionByName(full.select(*cols))


def sample_size(r: int, fraction: float) -> int:
    return math.ceil(fraction * r)

