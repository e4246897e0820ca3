"""How late export files restate a month after it was first settled.

A month M closes at 00:00 on the 6th of the next month. The at-close settlement of
M uses only rows exported before that instant, with its own span and kiosk set.

Raw rows are aggregated once by (kiosk, day, arrival month), where the arrival month
is the first month whose close falls after the row's export; a row belongs to the
at-close view of every month from its arrival on. Nothing is replicated per cutoff:

- the span of cutoff M is the running min/max day over arrival months <= M (a table
  with one row per month);
- the kiosks of cutoff M are those whose first arrival is <= M (kiosks x months);
- the month-M days of cutoff M carry only rows issued in M that arrived by its close.

Each (kiosk, month) then explodes its days exactly as the final ledger does, so the
work is about the size of the ledger itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.dates import day_sequence, month_start
from ..operators import cleaning, counts
from ..operators.panel import materialize, with_day_status
from ..policy import DEFAULT_POLICY, Policy
from ..schemas import MONEY
from ..sources.tables import Tables
from . import settlement as S

MACHINE = ["machine_code", "location"]


def arrival_month(exported_at) -> F.Column:
    """First month M whose close (00:00 on the 6th of M+1) is after the export time."""
    return F.trunc(F.to_date(exported_at - F.expr("INTERVAL 5 DAYS")), "month")


def _months_from(start, last) -> F.Column:
    return F.sequence(start, F.greatest(start, last), F.expr("INTERVAL 1 MONTH"))


def late_file_restatement(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    docs = tables.prints.filter(cleaning.settlement_filter(policy)).select(
        *MACHINE,
        "doc_type",
        F.to_date("issued_at").alias("day"),
        arrival_month(F.col("exported_at")).alias("arrival"),
    )
    priced = docs.join(counts.rates(tables.rate_card), "doc_type", "left")
    by_arrival = materialize(
        priced.groupBy(*MACHINE, "day", "arrival").agg(
            F.count("*").alias("documents"),
            F.coalesce(F.sum("rate"), F.lit(0)).cast(MONEY).alias("earned"),
        )
    )
    last_month = by_arrival.agg(F.trunc(F.max("day"), "month")).scalar()
    registry = S.registry_lookup(tables, policy)

    # Span of each cutoff: one row per arrival month, spread to the months it reaches;
    # the result has one row per month of the span, so it is broadcast.
    buckets = by_arrival.groupBy("arrival").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    spans = F.broadcast(
        buckets.select("lo", "hi", F.explode(_months_from(F.col("arrival"), last_month)).alias("month"))
        .filter(F.col("month") <= last_month)
        .groupBy("month")
        .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    )

    # Kiosks of each cutoff: from their first arrival on.
    kiosk_months = by_arrival.groupBy(*MACHINE).agg(F.min("arrival").alias("first")).select(
        *MACHINE, F.explode(_months_from(F.col("first"), last_month)).alias("month")
    ).filter(F.col("month") <= last_month)

    # Month-M activity known at M's close.
    on_time = by_arrival.filter(F.col("arrival") <= month_start("day"))
    per_day = on_time.groupBy(*MACHINE, "day").agg(F.sum("earned").cast(MONEY).alias("earned"))
    activity = per_day.groupBy(*MACHINE, month_start("day").alias("month")).agg(
        F.map_from_entries(F.collect_list(F.struct("day", "earned"))).alias("activity")
    )

    grid = (
        kiosk_months.join(spans, "month")
        .join(activity, [*MACHINE, "month"], "left")
        .join(registry, "location", "left")
    )
    lo = F.greatest(F.col("lo"), F.col("month"))
    hi = F.least(F.col("hi"), F.last_day("month"))
    days = grid.select(
        "month", *MACHINE, "activity", "registered", "deploy_date", "remove_date",
        F.explode(day_sequence(lo, hi)).alias("day"),
    )
    days = with_day_status(days, tables.holidays, policy)
    earned = F.coalesce(F.col("activity")[F.col("day")], F.lit(0).cast(MONEY))
    status = rules.machine_status(
        F.coalesce(F.col("registered"), F.lit(False)), F.col("deploy_date"), F.col("remove_date"), F.col("day")
    )
    at_close = days.select(
        "month", *MACHINE, rules.payable(earned, status, F.col("day_status"), policy.minimum).alias("payable")
    ).groupBy(*MACHINE, "month").agg(F.sum("payable").cast(MONEY).alias("payable_at_close"))

    # The final ledger from the same aggregate, summed over arrivals: one raw scan.
    daily_final = by_arrival.groupBy(*MACHINE, "day").agg(
        F.sum("documents").cast("bigint").alias("documents"),
        F.sum("earned").cast(MONEY).alias("earned"),
    )
    final_ledger = S.ledger_columns(S.panel(daily_final, registry, tables.holidays, policy))
    final = S.monthly_settlement(final_ledger).select(
        *MACHINE, "month", F.col("payable").alias("payable_final")
    )
    late = by_arrival.filter(month_start("day") < F.col("arrival")).groupBy(
        *MACHINE, month_start("day").alias("month")
    ).agg(F.sum("documents").alias("late_rows"))

    zero = F.lit(0).cast(MONEY)
    out = at_close.join(final, [*MACHINE, "month"], "full").join(late, [*MACHINE, "month"], "left")
    out = out.select(
        *MACHINE,
        "month",
        F.coalesce("payable_at_close", zero).alias("payable_at_close"),
        F.coalesce("payable_final", zero).alias("payable_final"),
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
    ).withColumn("delta", (F.col("payable_final") - F.col("payable_at_close")).cast(MONEY))
    return out.filter((F.col("delta") != 0) | (F.col("late_rows") != 0)).select(
        *MACHINE, "month", "payable_at_close", "payable_final", "delta", "late_rows"
    )
