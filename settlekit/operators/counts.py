"""Counting and pricing documents per kiosk and day.

Everything here is one hash aggregate over the document rows: Spark combines
map-side before the shuffle, so a kiosk carrying a third of all rows still ships
only one partial row per (kiosk, day, type) and task. The rate card is a fixed-size
dimension joined without a hint: the planner broadcasts it because its size estimate
is under ``spark.sql.autoBroadcastJoinThreshold`` (and would fall back to a shuffle
join above it), which keeps the lookup inside the scan's code-generated stage
without an extra job to check its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import MONEY

MACHINE = ["machine_code", "location"]
MACHINE_DAY = ["machine_code", "location", "day"]


def rates(rate_card: DataFrame) -> DataFrame:
    return rate_card.select("doc_type", "rate")


def daily_counts(clean: DataFrame) -> DataFrame:
    """Documents per (day, location, kiosk, type); values grouped exactly as written."""
    return clean.groupBy("day", "location", "machine_code", "doc_type").agg(
        F.count("*").alias("n")
    )


def price_by_rate(counts: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Rate of each counted type (NULL when unpriced) and its commission, 0 when unpriced."""
    priced = counts.join(rates(rate_card), "doc_type", "left")
    return priced.select(
        "day",
        "location",
        "machine_code",
        "doc_type",
        "n",
        "rate",
        F.coalesce(F.col("n") * F.col("rate"), F.lit(0)).cast(MONEY).alias("comm"),
    )


def daily_commission(clean: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Documents and earned commission per observed kiosk-day.

    The rate is looked up per row before aggregating, so counting and pricing are
    a single aggregate; unpriced types count as documents and earn 0.
    """
    priced = clean.join(rates(rate_card), "doc_type", "left")
    return priced.groupBy(*MACHINE_DAY).agg(
        F.count("*").alias("documents"),
        F.coalesce(F.sum("rate"), F.lit(0)).cast(MONEY).alias("earned"),
    )


def pivot_counts(clean: DataFrame, types) -> DataFrame:
    """One row per observed kiosk-day, one count column per listed type (0 when none).

    Conditional counts in one aggregate: no pivot-value discovery job and no second
    aggregation pass.
    """
    return clean.groupBy("day", "location", "machine_code").agg(
        *[
            F.count_if(F.col("doc_type") == F.lit(t)).alias(f"n_{t}")
            for t in types
        ]
    )


def daily_type_activity(clean: DataFrame, rate_card: DataFrame, types) -> DataFrame:
    """Per kiosk-day: count per listed type, all documents and earned, in one aggregate."""
    priced = clean.join(rates(rate_card), "doc_type", "left")
    return priced.groupBy(*MACHINE_DAY).agg(
        *[F.count_if(F.col("doc_type") == F.lit(t)).alias(f"n_{t}") for t in types],
        F.count("*").alias("documents"),
        F.coalesce(F.sum("rate"), F.lit(0)).cast(MONEY).alias("earned"),
    )


def distinct_machines(clean: DataFrame) -> DataFrame:
    """Kiosks to settle: distinct (code, location) pairs with their activity range."""
    return clean.groupBy(*MACHINE).agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").alias("documents"),
    )
