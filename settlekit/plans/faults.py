"""What faults in the data cost: one settlement per correction, all in one pass.

The corrections add up: implausible issue times are left out, then repeated documents count
once, then locations lose surrounding spaces, then document types and print statuses are read
whatever their case and spaces. Every document is counted for each step at once, so the raw
rows are read and shuffled a single time; from the kiosk-day figures on, the steps are rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.dates import day_sequence, to_day
from ..operators import cleaning, counts
from ..operators.panel import materialize, with_day_status
from ..policy import DEFAULT_POLICY, Policy
from ..schemas import MONEY, PERSONAL_COLUMNS
from ..sources.registry import forms_registry
from ..sources.tables import Tables

MACHINE = ["machine_code", "location"]
STEPS = ("as_delivered", "dates", "repeats", "spaces", "spelling")
#: The first step whose locations are trimmed.
TRIMMED_FROM = 4


def plain(column: str) -> Column:
    return F.lower(F.trim(column))


def documents_per_step(prints: DataFrame, policy: Policy) -> DataFrame:
    """machine_code, location, day, doc_type and in ``n1`` to ``n5`` what each step counts.

    All rows of a document meet in one place, told by a digest of what no correction touches;
    its spellings are few, and each step counts the ones that differ for it.
    """
    rows = prints.where(cleaning.settlement_filter(policy)).select(
        *MACHINE, "doc_type", "print_status", to_day("issued_at").alias("day"), cleaning.plausible_time().alias("plausible"),
        *cleaning.content_digest("machine_code", "issued_at", *PERSONAL_COLUMNS),
    )
    same = ["digest_1", "digest_2", "machine_code", "day"]
    spelt = rows.repartition("digest_1").groupBy(*same, "location", "doc_type", "print_status").agg(
        F.count("*").alias("n"), F.count_if("plausible").alias("good")
    )
    document = spelt.groupBy(
        *same, F.trim("location").alias("place"), plain("doc_type").alias("kind"), plain("print_status").alias("state")
    ).agg(F.collect_list(F.struct("location", "doc_type", "print_status", "n", "good")).alias("spellings"))

    def counted(location: Column, doc_type: Column, **per_step) -> Column:
        numbers = [F.lit(per_step.get(f"n{k}", 0)) if not isinstance(per_step.get(f"n{k}"), Column) else per_step[f"n{k}"] for k in range(1, 6)]
        return F.struct(
            location.alias("location"), doc_type.alias("doc_type"), *[n.cast("long").alias(f"n{k}") for k, n in enumerate(numbers, 1)]
        )

    good = F.filter("spellings", lambda s: s["good"] > 0)
    as_written = F.transform("spellings", lambda s: counted(s["location"], s["doc_type"], n1=s["n"], n2=s["good"], n3=s["good"] > 0))
    without_spaces = F.transform(
        F.array_distinct(F.transform(good, lambda s: F.struct(s["doc_type"].alias("doc_type"), s["print_status"].alias("print_status")))),
        lambda s: counted(F.col("place"), s["doc_type"], n4=1),
    )
    is_paid = F.col("state").isNull() | ~F.col("state").isin(*policy.cancelled_statuses)
    corrected = F.array(counted(F.col("place"), F.col("kind"), n5=(F.size(good) > 0) & is_paid))
    return document.select("machine_code", "day", F.inline(F.concat(as_written, without_spaces, corrected)))


def data_fault_costs(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per step: documents, ledger rows, earned, payable, and its change from the step before.

    Each step settles with its own correction and those before it. Steps without documents
    have zeros.
    """
    numbers = range(1, len(STEPS) + 1)
    priced = documents_per_step(tables.prints, policy).join(counts.rates(tables.rate_card), "doc_type", "left")
    daily = materialize(
        priced.groupBy(*MACHINE, "day").agg(
            *[F.sum(f"n{k}").alias(f"n{k}") for k in numbers],
            *[F.coalesce(F.sum(F.col(f"n{k}") * F.col("rate")), F.lit(0)).cast(MONEY).alias(f"earned{k}") for k in numbers],
        )
    )
    per_step = F.array(*[F.struct(F.lit(k).alias("step_no"), F.col(f"n{k}").alias("documents"), F.col(f"earned{k}").alias("earned")) for k in numbers])
    settled = daily.select(*MACHINE, "day", F.inline(per_step)).where("documents > 0")

    spans = F.broadcast(settled.groupBy("step_no").agg(F.min("day").alias("lo"), F.max("day").alias("hi")))  # a row per step
    kiosks = settled.groupBy("step_no", *MACHINE).agg(
        F.map_from_entries(F.collect_list(F.struct("day", "earned"))).alias("activity"), F.sum("documents").alias("documents")
    ).withColumn("trimmed", F.col("step_no") >= TRIMMED_FROM)
    record = lambda trim: forms_registry(tables.registry_docs, policy.family, trim).select(
        "location", "deploy_date", "remove_date", F.lit(trim).alias("trimmed"), F.lit(True).alias("registered")
    )
    known = kiosks.join(record(False).unionByName(record(True)), ["location", "trimmed"], "left").join(spans, "step_no")
    documents = kiosks.groupBy("step_no").agg(F.sum("documents").alias("documents"))

    days = known.select(
        "step_no", "activity", "registered", "deploy_date", "remove_date", F.explode(day_sequence(F.col("lo"), F.col("hi"))).alias("day")
    )
    earned = F.coalesce(F.col("activity")[F.col("day")], F.lit(0).cast(MONEY))
    status = rules.machine_status(F.coalesce("registered", F.lit(False)), F.col("deploy_date"), F.col("remove_date"), F.col("day"))
    paid = with_day_status(days, tables.holidays, policy).select(
        "step_no", earned.alias("earned"), rules.payable(earned, status, F.col("day_status"), policy.minimum).alias("payable")
    )
    totals = paid.groupBy("step_no").agg(
        F.count("*").alias("ledger_rows"), F.sum("earned").cast(MONEY).alias("earned"), F.sum("payable").cast(MONEY).alias("payable")
    ).join(documents, "step_no")

    # A handful of rows become one, so that each step can look at the one before.
    found = totals.agg(F.map_from_entries(F.collect_list(F.struct("step_no", F.struct("documents", "ledger_rows", "earned", "payable")))).alias("of"))
    steps = found.select("of", F.posexplode(F.array(*map(F.lit, STEPS))).alias("at", "step"))
    value = lambda step_no, name, kind: F.coalesce(F.col("of")[step_no][name], F.lit(0)).cast(kind)
    at = F.col("at")
    payable = value(at + 1, "payable", MONEY)
    return steps.select(
        (at + 1).cast("int").alias("step_no"),
        "step",
        value(at + 1, "documents", "long").alias("documents"),
        value(at + 1, "ledger_rows", "long").alias("ledger_rows"),
        value(at + 1, "earned", MONEY).alias("earned"),
        payable.alias("payable"),
        F.when(at == 0, F.lit(0)).otherwise(payable - value(at, "payable", MONEY)).cast(MONEY).alias("payable_change"),
    )
