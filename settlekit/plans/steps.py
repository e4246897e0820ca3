"""Intermediate steps of a settlement exposed as their own results.

Finance and operations read these to check a run step by step: the cleaned
documents, counts, prices, the span, the calendar, the grid and the statuses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.dates import month_label
from ..functions.keys import machine_key, split_machine_key
from ..operators import cleaning, counts
from ..operators.panel import (
    date_bounds,
    date_spine,
    day_calendar,
    densify,
    machine_day_grid,
    materialize,
    span_bounds,
    with_day_status,
)
from ..policy import DEFAULT_POLICY, Policy
from ..sources.tables import Tables
from . import settlement as S

MACHINE = ["machine_code", "location"]


def observed_days(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Kiosk-day commission aggregate, checkpointed for reuse by the span and the panel."""
    docs = S.documents(tables, policy)
    return materialize(counts.daily_commission(docs, tables.rate_card))


def clean_prints(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return cleaning.clean_prints(tables.prints, policy)


def daily_counts(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return counts.daily_counts(S.documents(tables, policy))


def pivot_counts(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return counts.pivot_counts(S.documents(tables, policy), policy.priced_types)


def price_by_rate(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return counts.price_by_rate(counts.daily_counts(S.documents(tables, policy)), tables.rate_card)


def daily_commission(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return counts.daily_commission(S.documents(tables, policy), tables.rate_card)


def distinct_machines(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return counts.distinct_machines(S.documents(tables, policy))


def date_bounds_of(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return date_bounds(S.documents(tables, policy))


def date_spine_of(
    spark: SparkSession, tables: Tables, start=None, end=None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Every day between the given bounds, each defaulting to the observed first/last day."""
    docs = S.documents(tables, policy)
    lo = F.lit(start).cast("date") if start is not None else docs.agg(F.min("day")).scalar()
    hi = F.lit(end).cast("date") if end is not None else docs.agg(F.max("day")).scalar()
    return date_spine(spark, lo, hi)


def day_calendar_of(spark: SparkSession, tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    docs = S.documents(tables, policy)
    bounds = docs.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    return day_calendar(spark, lo, hi, tables.holidays, policy)


def machine_day_grid_of(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    daily = observed_days(tables, policy)
    lo, hi = span_bounds(daily)
    return machine_day_grid(daily, lo, hi)


def densify_daily(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Dense kiosk-day series of documents and earned, zeros on gap days."""
    daily = observed_days(tables, policy)
    lo, hi = span_bounds(daily)
    return densify(daily, ["documents", "earned"], lo, hi).select(
        *MACHINE, "day", "documents", "earned", "is_gap"
    )


def machine_status_of(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    daily = observed_days(tables, policy)
    p = S.panel(daily, S.registry_lookup(tables, policy), tables.holidays, policy)
    return p.select(
        *MACHINE, "day", "registered", "deploy_date", "remove_date", "machine_status"
    )


def minimum_guarantee_of(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Earned raised to the minimum on non-off days, kiosk status ignored."""
    dense = densify_daily(tables, policy)
    dense = with_day_status(dense, tables.holidays, policy)
    return dense.select(
        *MACHINE,
        "day",
        "day_status",
        "earned",
        rules.minimum_guarantee(F.col("earned"), F.col("day_status"), policy.minimum).alias(
            "guaranteed"
        ),
    )


def machine_keys(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Single-string kiosk keys ``<code>_<location>`` and their split at the first '_'."""
    m = counts.distinct_machines(S.documents(tables, policy)).withColumn("machine_key", machine_key())
    split = split_machine_key("machine_key")
    return m.select(
        *MACHINE,
        "machine_key",
        split["code"].alias("split_code"),
        split["location"].alias("split_location"),
    )


def strip_personal_data(tables: Tables) -> DataFrame:
    return cleaning.strip_personal_data(tables.prints)


def derive_registry(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Registry skeleton from activity: latest code seen at each location, dates blank."""
    docs = S.documents(tables, policy)
    return docs.groupBy("location").agg(
        F.max_by("machine_code", F.struct("issued_at", "export_file", "row_no")).alias(
            "machine_code"
        ),
        F.count_distinct("machine_code").alias("codes_seen"),
    ).select(
        "location",
        "machine_code",
        "codes_seen",
        F.lit(None).cast("date").alias("deploy_date"),
        F.lit(None).cast("date").alias("remove_date"),
    )


def period_check(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Whether the settlement span is one calendar month, with its label."""
    docs = S.documents(tables, policy)
    b = docs.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    n = F.when(
        F.col("first_day").isNull(), F.lit(0)
    ).otherwise(
        (F.year("last_day") * 12 + F.month("last_day"))
        - (F.year("first_day") * 12 + F.month("first_day"))
        + 1
    ).cast("bigint")
    return b.select(
        n.alias("n_months"),
        "first_day",
        "last_day",
        F.when(n == 1, month_label("first_day")).alias("label"),
        (n == 1).alias("single_month"),
    )
