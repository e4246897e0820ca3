"""Monthly closes that never reopen paid months.

A month closes at 00:00 on the 6th of the next month. Each close pays its own month as known
then, plus what late export files and later registry snapshots change in earlier months.

What a kiosk-day pays changes at few closes: when it first counts, when documents for it
arrive, and when the registry record of its location changes. ``payment_changes`` works out
just these moments, from one pass over the raw rows, instead of settling all days again for
every close; its size is that of one ledger plus the corrections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.dates import day_sequence, month_start
from ..operators import cleaning, counts
from ..operators.panel import materialize, with_day_status
from ..policy import DEFAULT_POLICY, INACTIVE, Policy
from ..schemas import MONEY
from ..sources.registry import flatten_registry
from ..sources.stored import stored_table
from ..sources.tables import Tables
from .restatement import arrival_month

MACHINE = ["machine_code", "location"]

CHANGES_SCHEMA = (
    "machine_code bigint, location string, day date, earned decimal(18,2), machine_status string, "
    "payable decimal(18,2), payable_before decimal(18,2), cause string, month date"
)


def record_versions(registry_docs: DataFrame, family: str) -> DataFrame:
    """Per location: its deployment windows in order, each with the first close that knows it."""
    entries = flatten_registry(registry_docs).where(F.col("family") == family)
    latest = entries.groupBy("location", arrival_month(F.col("fetched_at")).alias("close")).agg(
        F.max_by(F.struct("deploy_date", "remove_date"), F.struct("fetched_at", "doc_id")).alias("r")
    )
    return latest.groupBy("location").agg(F.array_sort(F.collect_list(F.struct("close", "r.deploy_date", "r.remove_date"))).alias("versions"))


def _known(items: Column, close: Column) -> Column:
    """The items that are known at a close."""
    return F.filter(items, lambda x: x["close"] <= close)


def payment_changes(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every change in what a kiosk-day pays, by the month (its first day) whose close makes it.

    Columns: machine_code, location, day, earned, machine_status and payable as known at that
    close, payable_before (at the close before; 0 if the ledger had no such row), cause and
    month. A day's first row at its own month's close has no cause: it is paid with the month.
    Later ones are corrections, caused by ``span`` (no kiosk had that day before), ``machine``
    (the kiosk was unknown), ``documents``, ``registry``, or ``both`` of these.
    """
    docs = tables.prints.where(cleaning.settlement_filter(policy)).select(
        *MACHINE, "doc_type", F.to_date("issued_at").alias("day"), arrival_month(F.col("exported_at")).alias("close")
    )
    arrived = materialize(
        docs.join(counts.rates(tables.rate_card), "doc_type", "left")
        .groupBy(*MACHINE, "day", "close")
        .agg(F.coalesce(F.sum("rate"), F.lit(0)).cast(MONEY).alias("earned"))
    )
    last = tables.prints.agg(F.trunc(F.to_date(F.max("exported_at")), "month")).scalar()

    # One row per day: the first close whose span has it. Spans only grow, so each arrival
    # month covers the days between its own documents and all earlier ones.
    ends = arrived.groupBy("close").agg(F.min("day").alias("lo"), F.max("day").alias("hi")).agg(
        F.array_sort(F.collect_list(F.struct("close", "lo", "hi"))).alias("months")
    )
    grown = F.transform("months", lambda m: F.struct(
        m["close"].alias("close"),
        F.array_min(F.transform(_known(F.col("months"), m["close"]), lambda x: x["lo"])).alias("lo"),
        F.array_max(F.transform(_known(F.col("months"), m["close"]), lambda x: x["hi"])).alias("hi"),
    ))
    covered = ends.select(F.inline(grown)).select("close", F.explode(day_sequence(F.col("lo"), F.col("hi"))).alias("day"))
    calendar = with_day_status(covered.groupBy("day").agg(F.min("close").alias("covered")), tables.holidays, policy)

    # Per kiosk a map from day to arrivals, as long as the span; every kiosk then gets all days.
    per_day = arrived.groupBy(*MACHINE, "day").agg(F.collect_list(F.struct("close", "earned")).alias("arrivals"))
    kiosks = per_day.groupBy(*MACHINE).agg(
        F.map_from_entries(F.collect_list(F.struct("day", "arrivals"))).alias("activity"),
        F.min(F.array_min("arrivals.close")).alias("first"),
    ).join(record_versions(tables.registry_docs, policy.family), "location", "left")
    lo, hi = (arrived.agg(f("day")).scalar() for f in (F.min, F.max))
    no_arrivals, no_versions = F.array().cast("array<struct<close:date,earned:decimal(18,2)>>"), F.array().cast(
        "array<struct<close:date,deploy_date:date,remove_date:date>>"
    )
    days = (
        kiosks.select(*MACHINE, "first", "versions", "activity", F.explode(day_sequence(lo, hi)).alias("day"))
        .join(calendar, "day")
        .select(
            *MACHINE, "day", "day_status", "first", "covered",
            F.greatest("first", "covered", month_start("day")).alias("start"),
            F.coalesce(F.col("activity")[F.col("day")], no_arrivals).alias("arrivals"),
            F.coalesce("versions", no_versions).alias("versions"),
        )
    )

    def state(close: Column) -> Column:
        record = F.try_element_at(_known(F.col("versions"), close), F.lit(-1))
        earned = F.aggregate(
            _known(F.col("arrivals"), close), F.lit(0).cast(MONEY), lambda total, x: (total + x["earned"]).cast(MONEY)
        )
        status = rules.machine_status(record.isNotNull(), record["deploy_date"], record["remove_date"], F.col("day"))
        return F.struct(close.alias("month"), earned.alias("earned"), status.alias("machine_status"))

    later = F.filter(F.concat("arrivals.close", "versions.close"), lambda c: c > F.col("start"))
    closes = F.array_sort(F.array_distinct(F.concat(F.array("start"), later)))
    states = days.withColumn("states", F.transform(closes, state))
    rows = states.select(
        *MACHINE, "day", "day_status", "covered", "states", F.posexplode("states").alias("at", "now")
    ).withColumn("old", F.when(F.col("at") > 0, F.get("states", F.col("at") - 1))).where(F.col("now.month") <= last)
    rows = rows.where("at = 0 OR NOT (now.earned = old.earned AND now.machine_status <=> old.machine_status)")
    pay = lambda s: rules.payable(F.col(f"{s}.earned"), F.col(f"{s}.machine_status"), F.col("day_status"), policy.minimum)
    inactive = lambda s: F.col(f"{s}.machine_status").eqNullSafe(INACTIVE)
    documents = F.col("now.earned") != F.col("old.earned")
    cause = (
        F.when((F.col("at") == 0) & (F.col("now.month") == month_start("day")), None)
        .when((F.col("at") == 0) & (F.col("now.month") == F.col("covered")), "span")
        .when(F.col("at") == 0, "machine")
        .when(documents & (inactive("now") != inactive("old")), "both")
        .when(documents, "documents")
        .otherwise("registry")
    )
    return rows.select(
        *MACHINE, "day", "now.earned", "now.machine_status", pay("now").alias("payable"),
        F.when(F.col("at") > 0, pay("old")).otherwise(rules.money(0)).alias("payable_before"),
        cause.alias("cause"), "now.month",
    )


def monthly_close_adjustments(changes: DataFrame) -> DataFrame:
    """Per kiosk and month: its own payable, corrections of earlier months, and what is due."""
    change = F.col("payable") - F.col("payable_before")
    total = lambda x: F.coalesce(F.sum(x), F.lit(0)).cast(MONEY)
    sums = changes.groupBy(*MACHINE, "month").agg(
        total(F.when(F.col("cause").isNull(), change)).alias("current"),
        total(F.when(F.col("cause").isNotNull(), change)).alias("adjustment"),
    )
    return sums.where("current != 0 OR adjustment != 0").select(
        *MACHINE, "month", "current", "adjustment", (F.col("current") + F.col("adjustment")).cast(MONEY).alias("due")
    )


def adjustment_details(changes: DataFrame) -> DataFrame:
    """Every kiosk-day of an earlier month whose payable a close changed, by how much and why."""
    return changes.where("cause IS NOT NULL AND payable != payable_before").select(
        "month", *MACHINE, "day", "payable_before", F.col("payable").alias("payable_after"),
        (F.col("payable") - F.col("payable_before")).cast(MONEY).alias("change"), "cause",
    )


def closed_through(spark: SparkSession, folder: str):
    """The last month (its first day) whose close is final, None before the first."""
    return stored_table(spark, f"{folder}/closed", "month date").agg(F.max("month")).first()[0]


def close_months(spark: SparkSession, tables: Tables, folder: str, policy: Policy = DEFAULT_POLICY) -> None:
    """Store every close that isn't final yet under ``folder``, one partition per month.

    ``ledgers`` keeps the changes, from which ``ledger_at_close`` reads any close's ledger, and
    ``adjustments`` what each close pays. A close is final once the newest export is from after
    it; its partitions are never written again. Months after that are provisional: the next
    run replaces them, and with them what a run that stopped midway left.
    """
    done = closed_through(spark, folder)
    is_open = F.lit(True) if done is None else F.col("month") > F.lit(done)
    _replace(payment_changes(tables, policy).where(is_open), f"{folder}/ledgers")
    _replace(monthly_close_adjustments(read_changes(spark, folder).where(is_open)), f"{folder}/adjustments")
    newest = tables.prints.agg(F.add_months(arrival_month(F.max("exported_at")), -1).alias("month"))
    newest.where("month IS NOT NULL").write.mode("append").parquet(f"{folder}/closed")


def _replace(rows: DataFrame, path: str) -> None:
    """Write ``rows`` by month; partitions of other months stay as they are."""
    rows.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def read_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    schema = "machine_code bigint, location string, current decimal(18,2), adjustment decimal(18,2), due decimal(18,2), month date"
    return stored_table(spark, f"{folder}/adjustments", schema).select(*MACHINE, "month", "current", "adjustment", "due")


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    return stored_table(spark, f"{folder}/ledgers", CHANGES_SCHEMA)


def ledger_at_close(spark: SparkSession, folder: str, month) -> DataFrame:
    """The ledger up to the end of ``month`` (a date), as it was known at that month's close."""
    known = read_changes(spark, folder).where(F.col("month") <= F.lit(month))
    state = F.max_by(F.struct("earned", "machine_status", "payable"), "month")
    return known.groupBy(*MACHINE, "day").agg(state.alias("s")).select(*MACHINE, "day", "s.*")
