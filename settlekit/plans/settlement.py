"""End-to-end settlement: documents to daily ledger, wide report, statements and totals.

Plan shape (one shuffle over raw rows):

    prints --filter/prune--> documents --broadcast rate lookup--> hash aggregate per
    kiosk-day (map-side combined)  ==checkpoint==>  daily
    daily --group per kiosk, registry lookup, explode span--> panel (partitioned by kiosk)
    panel --broadcast holiday lookup, column rules--> ledger / report

Per-kiosk outputs (totals, statements, monthly figures) aggregate the panel on a
prefix of its partitioning, so they add no exchange of panel rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.dates import arabic_day_name, day_name, month_label, month_start
from ..operators import cleaning, counts
from ..operators.panel import densify, materialize, span_bounds, with_day_status
from ..operators.reshape import commission_by_type, row_total, with_subtotals
from ..policy import DEFAULT_POLICY, Policy
from ..schemas import LEDGER_COLUMNS, MONEY
from ..sources.registry import forms_registry
from ..sources.tables import Tables

MACHINE = ["machine_code", "location"]


def documents(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return cleaning.clean_prints(tables.prints, policy)


def kiosk_days(
    docs: DataFrame, rate_card: DataFrame, policy: Policy = DEFAULT_POLICY, checkpoint: bool = True
) -> DataFrame:
    """Daily activity per observed kiosk: a count per priced type, all documents, earned.

    This aggregate feeds the span bounds, the panel and every report, so it is
    checkpointed once instead of being recomputed from raw rows per branch.
    """
    daily = counts.daily_type_activity(docs, rate_card, policy.priced_types)
    return materialize(daily) if checkpoint else daily


def registry_lookup(tables: Tables, policy: Policy = DEFAULT_POLICY, trim: bool = False) -> DataFrame:
    """Per location: registered flag and deployment window from the current registry."""
    reg = forms_registry(tables.registry_docs, policy.family, trim)
    return reg.select(
        "location",
        F.lit(True).alias("registered"),
        "deploy_date",
        "remove_date",
    )


def panel(
    daily: DataFrame,
    registry: DataFrame,
    holidays: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    lo: Column | None = None,
    hi: Column | None = None,
    machines: DataFrame | None = None,
) -> DataFrame:
    """Dense kiosk-day panel with every figure the ledger and the report need.

    Bounds default to the first and last observed day; every kiosk shares the span.
    ``machines`` lists the kiosks when ``daily`` holds only the days being rebuilt.
    """
    if lo is None or hi is None:
        d_lo, d_hi = span_bounds(daily)
        lo = d_lo if lo is None else lo
        hi = d_hi if hi is None else hi
    measures = [c for c in daily.columns if c not in ("machine_code", "location", "day")]
    dense = densify(daily, measures, lo, hi, carry=registry, carry_on="location", all_keys=machines)
    dense = with_day_status(dense, holidays, policy)
    registered = F.coalesce(F.col("registered"), F.lit(False))
    status = rules.machine_status(
        registered, F.col("deploy_date"), F.col("remove_date"), F.col("day")
    )
    return dense.select(
        *MACHINE,
        "day",
        *measures,
        "is_gap",
        registered.alias("registered"),
        "deploy_date",
        "remove_date",
        status.alias("machine_status"),
        "is_holiday",
        "day_status",
        day_name("day").alias("day_name"),
        arabic_day_name("day").alias("day_name_ar"),
        rules.payable(F.col("earned"), status, F.col("day_status"), policy.minimum).alias(
            "payable"
        ),
    )


def settlement_panel(
    tables: Tables,
    policy: Policy = DEFAULT_POLICY,
    docs: DataFrame | None = None,
    trim: bool = False,
) -> DataFrame:
    docs = documents(tables, policy) if docs is None else docs
    daily = kiosk_days(docs, tables.rate_card, policy)
    return panel(daily, registry_lookup(tables, policy, trim), tables.holidays, policy)


def ledger_columns(p: DataFrame) -> DataFrame:
    return p.select(*LEDGER_COLUMNS)


def settlement_ledger(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Earned and payable for every kiosk and every day of the span."""
    return ledger_columns(settlement_panel(tables, policy))


def dedup_settlement_ledger(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Ledger in which a document carried by several export files counts once.

    Cleaning is a row filter, so it runs before the de-duplicating shuffle to make
    that shuffle smaller; the result is the same as de-duplicating first.
    """
    raw = tables.prints.filter(cleaning.settlement_filter(policy))
    docs = cleaning.clean_prints(cleaning.dedupe_documents(raw), policy)
    return ledger_columns(settlement_panel(tables, policy, docs=docs))


def trimmed_settlement_ledger(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Ledger with locations trimmed of surrounding spaces on both sides of the match."""
    docs = cleaning.clean_prints(cleaning.trim_locations(tables.prints), policy)
    return ledger_columns(settlement_panel(tables, policy, docs=docs, trim=True))


def month_settlement_backfill(
    tables: Tables, month: str = "2024-02", policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """One calendar month settled with the month as explicit bounds.

    Kiosks are those with documents issued in the month; every day of the month is
    settled whatever the data's span. The month filter reaches the Parquet scan.
    """
    first = date.fromisoformat(f"{month}-01")
    lo = F.lit(first)
    hi = F.last_day(lo)
    docs = documents(tables, policy).filter((F.col("day") >= lo) & (F.col("day") <= hi))
    daily = kiosk_days(docs, tables.rate_card, policy)
    p = panel(daily, registry_lookup(tables, policy), tables.holidays, policy, lo=lo, hi=hi)
    return ledger_columns(p)


def settlement_report(tables: Tables, policy: Policy = DEFAULT_POLICY, settled: DataFrame | None = None) -> DataFrame:
    """Wide daily report: counts and commission per priced form, totals, statuses, payable.

    Columns follow the printed report's order; day_name is the Arabic weekday. ``settled`` may
    give a settlement panel that is already there.
    """
    p = settlement_panel(tables, policy) if settled is None else settled
    types = sorted(policy.priced_types, key=lambda t: str(t))
    wide = commission_by_type(p, tables.rate_card, types)
    earned = row_total([f"comm_{t}" for t in types]).cast(MONEY)
    return wide.select(
        "day",
        F.col("day_name_ar").alias("day_name"),
        "day_status",
        "location",
        "machine_code",
        *[F.col(f"n_{t}").cast("bigint").alias(f"n_{t}") for t in types],
        row_total([f"n_{t}" for t in types]).cast("bigint").alias("n_total"),
        "machine_status",
        *[F.col(f"comm_{t}") for t in types],
        earned.alias("earned"),
        rules.payable(earned, F.col("machine_status"), F.col("day_status"), policy.minimum).alias(
            "payable"
        ),
    )


def machine_totals(ledger: DataFrame) -> DataFrame:
    """Days, earned and payable per kiosk over the whole ledger."""
    return ledger.groupBy(*MACHINE).agg(
        F.count("*").alias("days"),
        F.sum("earned").cast(MONEY).alias("earned"),
        F.sum("payable").cast(MONEY).alias("payable"),
    )


def grand_total(ledger: DataFrame) -> DataFrame:
    """Exactly one row: kiosks, ledger rows, earned and payable (zeros when empty)."""
    per_machine = machine_totals(ledger)
    return per_machine.agg(
        F.count("*").alias("machines"),
        F.coalesce(F.sum("days"), F.lit(0)).cast("bigint").alias("ledger_rows"),
        F.coalesce(F.sum("earned"), F.lit(0)).cast(MONEY).alias("earned"),
        F.coalesce(F.sum("payable"), F.lit(0)).cast(MONEY).alias("payable"),
    )


def machine_statements(ledger: DataFrame) -> DataFrame:
    """Per-kiosk statement rows: each ledger day, then one total row per kiosk.

    The total row carries only the kiosk and the summed payable. Written with
    ``write_statements`` it becomes one output per (code, location), days in order
    and the total last.
    """
    days = ledger.select(
        *MACHINE, "machine_status", "day", "day_name", "day_status", "earned", "payable"
    )
    return with_subtotals(days, MACHINE, "payable")


def monthly_settlement(ledger: DataFrame) -> DataFrame:
    """Per kiosk and calendar month: days, working days, earned, payable and minimum top-up."""
    return ledger.groupBy(*MACHINE, month_start("day").alias("month")).agg(
        F.count("*").alias("days"),
        F.count_if(F.col("day_status") == F.lit("working")).alias("working_days"),
        F.sum("earned").cast(MONEY).alias("earned"),
        F.sum("payable").cast(MONEY).alias("payable"),
        F.coalesce(
            F.sum(F.when(F.col("payable") > F.col("earned"), F.col("payable") - F.col("earned"))),
            F.lit(0),
        )
        .cast(MONEY)
        .alias("topup"),
    )


def network_monthly_totals(ledger: DataFrame) -> DataFrame:
    """Month close summary for the whole network: label, kiosks, days, earned, payable
    and the minimum top-up paid on top of earnings."""
    return ledger.groupBy(month_start("day").alias("month")).agg(
        F.count_distinct("machine_code", "location").alias("kiosks"),
        F.count("*").alias("kiosk_days"),
        F.sum("earned").cast(MONEY).alias("earned"),
        F.sum("payable").cast(MONEY).alias("payable"),
        F.coalesce(
            F.sum(F.when(F.col("payable") > F.col("earned"), F.col("payable") - F.col("earned"))),
            F.lit(0),
        ).cast(MONEY).alias("topup"),
    ).withColumn("label", month_label("month")).select(
        "month", "label", "kiosks", "kiosk_days", "earned", "payable", "topup"
    )


def status_day_counts(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy(*MACHINE, "machine_status", "day_status").agg(
        F.count("*").alias("days"), F.sum("payable").cast(MONEY).alias("payable")
    )


def minimum_sensitivity(
    tables: Tables, minimums=(0, 200, 300, 400, 500), policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Total payable and raised days under alternative daily minimums.

    The panel is built once; each alternative is a column expression over it, and
    one aggregate evaluates all of them.
    """
    p = settlement_panel(tables, policy)
    aggs = []
    for i, m in enumerate(minimums):
        pay = rules.payable(F.col("earned"), F.col("machine_status"), F.col("day_status"), m)
        aggs += [
            F.coalesce(F.sum(pay), F.lit(0)).cast(MONEY).alias(f"payable_{i}"),
            F.count_if(pay > F.col("earned")).alias(f"raised_{i}"),
        ]
    wide = p.agg(*aggs)
    rows = [
        F.struct(
            rules.money(m).alias("minimum"),
            F.col(f"payable_{i}").alias("payable"),
            F.col(f"raised_{i}").alias("raised_days"),
        )
        for i, m in enumerate(minimums)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")

