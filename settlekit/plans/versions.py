"""Stored versions of the ledger and what changed between two of them.

A version is written once and never changed. Its kiosk-days lie in parts, one for each month
and group of kiosks, and a small table beside them holds a digest of each part. Two versions
are compared by their digests first; only parts that differ are read. The digests are written
last, so a version whose write was cut short can't be compared by mistake.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..schemas import LEDGER_COLUMNS
from ..sinks.writers import LEDGER_SCHEMA, MACHINE

KEY = [*MACHINE, "day"]
#: Kiosk-day values that count as a change.
COMPARED = ["earned", "payable", "machine_status", "day_status"]
#: Kiosks are dealt to this many groups; versions can only be compared if they agree on it.
GROUPS = 16

PARTS = "month date, kiosk_group int, n bigint, digest_1 decimal(38,0), digest_2 decimal(38,0)"


def store_version(ledger: DataFrame, path: str) -> None:
    """Write a ledger as a new version at ``path``, which must not hold one yet."""
    spark = ledger.sparkSession
    (
        ledger.select(*LEDGER_COLUMNS)
        .withColumn("month", month_start("day"))
        .withColumn("kiosk_group", F.pmod(F.xxhash64(*MACHINE), F.lit(GROUPS)).cast("int"))
        .repartition("month", "kiosk_group")
        .write.partitionBy("month", "kiosk_group")
        .parquet(f"{path}/ledger")
    )
    part_digests(_stored(spark, path)).coalesce(1).write.parquet(f"{path}/digests")


def part_digests(stored: DataFrame) -> DataFrame:
    """Number of rows and two sums of row hashes for each part, whatever the order of its rows."""
    cells = [cell for c in KEY + COMPARED for cell in (F.col(c).isNull(), F.col(c))]
    return stored.groupBy("month", "kiosk_group").agg(
        F.count("*").alias("n"),
        F.sum(F.xxhash64(*cells).cast("decimal(20,0)")).cast("decimal(38,0)").alias("digest_1"),
        F.sum(F.xxhash64(F.lit(1), *cells).cast("decimal(20,0)")).cast("decimal(38,0)").alias("digest_2"),
    )


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{LEDGER_SCHEMA}, kiosk_group int").parquet(f"{path}/ledger")


def changed_parts(spark: SparkSession, before: str, after: str) -> DataFrame:
    """``month`` and ``kiosk_group`` of the parts that differ or that one version lacks."""
    old, new = (spark.read.schema(PARTS).parquet(f"{path}/digests") for path in (before, after))
    values = ["n", "digest_1", "digest_2"]
    both = old.withColumn("old", F.struct(*values)).drop(*values).join(
        new.withColumn("new", F.struct(*values)).drop(*values), ["month", "kiosk_group"], "full"
    )
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("month", "kiosk_group")


def ledger_changes(spark: SparkSession, before: str, after: str) -> DataFrame:
    """Kiosk-days that differ between the versions at ``before`` and ``after``.

    ``change`` is ``added``, ``removed`` or ``changed``; amounts and statuses follow from both
    versions, NULL where a version lacks the day, and ``payable_difference`` takes those as 0.
    """
    # At most one row for each month and group: the ledger's calendar bounds the list.
    groups: dict = {}
    for part in changed_parts(spark, before, after).collect():
        groups.setdefault(part["month"], []).append(part["kiosk_group"])
    differs = reduce(
        lambda a, b: a | b,
        [(F.col("month") == F.lit(month)) & F.col("kiosk_group").isin(sorted(own)) for month, own in sorted(groups.items())],
        F.lit(False),
    )

    def side(path: str, suffix: str) -> DataFrame:
        values = [F.col(c).alias(f"{c}_{suffix}") for c in COMPARED]
        return _stored(spark, path).where(differs).select(*KEY, *values, F.lit(True).alias(suffix))

    both = side(before, "before").join(side(after, "after"), KEY, "full")
    same = reduce(lambda a, b: a & b, [F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after")) for c in COMPARED])
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    amount = lambda c: F.coalesce(F.col(c), F.lit(0).cast("decimal(18,2)"))
    return both.where(F.col("before").isNull() | F.col("after").isNull() | ~same).select(
        *KEY,
        change.alias("change"),
        *[f"{c}_{suffix}" for c in COMPARED for suffix in ("before", "after")],
        (amount("payable_after") - amount("payable_before")).cast("decimal(18,2)").alias("payable_difference"),
    )
