"""Date spans and dense kiosk-by-day panels.

Densifying is the step that multiplies rows (kiosks x days), so it is planned to
move as little as possible: the sparse daily aggregate is grouped once per kiosk
into a day -> measures map (at most one entry per day of the span), and each
kiosk's row then explodes the span in place. The dense panel is produced already
partitioned by kiosk, with no shuffle of panel rows and no join against a grid;
per-kiosk totals downstream reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import arabic_day_name, day_name, day_sequence, day_status
from ..policy import DEFAULT_POLICY, Policy
from ..session import ensure_checkpoint_dir

MACHINE = ["machine_code", "location"]


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by checkpointing into the shared checkpoint folder.

    Used on the daily aggregate, which several branches of a plan read (span
    bounds, panel, reports). Reading it back is far cheaper than rescanning the raw
    prints for each branch, and the checkpoint survives lost executors.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def span_bounds(daily: DataFrame, day: str = "day") -> tuple[Column, Column]:
    """First and last day as scalar-subquery columns (no driver round trip)."""
    return (
        daily.agg(F.min(day)).scalar(),
        daily.agg(F.max(day)).scalar(),
    )


def date_bounds(clean: DataFrame) -> DataFrame:
    """Exactly one row: first day, last day and the span length (NULL, NULL, 0 when empty)."""
    return clean.agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    ).select(
        "first_day",
        "last_day",
        F.coalesce(
            (F.date_diff("last_day", "first_day") + 1).cast("bigint"), F.lit(0).cast("bigint")
        ).alias("days"),
    )


def date_spine(
    spark: SparkSession, lo: Column, hi: Column
) -> DataFrame:
    """Every day from lo to hi inclusive; no rows when lo is after hi."""
    return spark.range(1).select(F.explode(day_sequence(lo, hi)).alias("day"))


def with_day_status(df: DataFrame, holidays: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Adds is_holiday and day_status.

    Membership is an IN-subquery (an existence join): repeated holiday rows cannot
    duplicate panel rows, and the planner broadcasts the holiday list while its size
    estimate is under the broadcast threshold.
    """
    flagged = df.withColumn("is_holiday", F.col("day").isin(holidays.select("day")))
    return flagged.withColumn(
        "day_status", day_status("day", F.col("is_holiday"), policy.weekly_off)
    )


def day_calendar(
    spark: SparkSession, lo: Column, hi: Column, holidays: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Business calendar over the span: weekday names and day status."""
    spine = date_spine(spark, lo, hi)
    cal = with_day_status(spine, holidays, policy)
    return cal.select(
        "day",
        day_name("day").alias("day_name"),
        arabic_day_name("day").alias("day_name_ar"),
        "day_status",
        "is_holiday",
    )


def _zero(dtype: T.DataType) -> Column:
    return F.lit(0).cast(dtype)


def densify(
    daily: DataFrame,
    measures: list[str],
    lo: Column,
    hi: Column,
    keys: list[str] = MACHINE,
    carry: DataFrame | None = None,
    carry_on: str | None = None,
    all_keys: DataFrame | None = None,
) -> DataFrame:
    """Dense panel: every key paired with every day from lo to hi.

    Observed days carry their measures, gap days zeros, and ``is_gap`` tells which.
    ``carry`` optionally attaches per-key attributes (such as a registry record)
    before the explode, joined once per key instead of once per key-day.
    ``all_keys`` lists the keys when ``daily`` covers only part of the span (a key
    without rows in it still gets its zero days).
    """
    types = {f.name: f.dataType for f in daily.schema.fields}
    per_key = daily.groupBy(*keys).agg(
        F.map_from_entries(
            F.collect_list(F.struct("day", F.struct(*measures)))
        ).alias("activity")
    )
    if all_keys is not None:
        per_key = all_keys.select(*keys).join(per_key, keys, "left")
    extra: list[str] = []
    if carry is not None:
        per_key = per_key.join(carry, carry_on, "left")
        extra = [c for c in carry.columns if c not in keys and c != carry_on]
    grid = per_key.select(
        *keys, *extra, "activity", F.explode(day_sequence(lo, hi)).alias("day")
    )
    found = F.col("activity")[F.col("day")]
    return grid.select(
        *keys,
        "day",
        *extra,
        *[F.coalesce(found[m], _zero(types[m])).alias(m) for m in measures],
        found.isNull().alias("is_gap"),
    )


def machine_day_grid(daily: DataFrame, lo: Column, hi: Column) -> DataFrame:
    """Every observed kiosk with every day of the span."""
    machines = daily.select(*MACHINE).distinct()
    return machines.select(*MACHINE, F.explode(day_sequence(lo, hi)).alias("day"))
