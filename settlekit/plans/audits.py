"""Operational and finance audits over prints, the registry and the ledger.

Each audit is a grouping over documents or over the dense panel. Groupings over raw
rows use hash aggregation with map-side combine, so the heavy kiosk is reduced in
each task before the shuffle; per-kiosk windows run over the panel, whose rows per
kiosk are bounded by the span, not by the kiosk's volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start, to_day
from ..operators import cleaning, counts
from ..policy import ACTIVE, DEFAULT_POLICY, INACTIVE, Policy
from ..schemas import MONEY
from ..sources.registry import forms_registry, load_registry
from ..sources.tables import Tables
from . import settlement as S
from .steps import densify_daily

MACHINE = ["machine_code", "location"]


def kept_prints(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Raw rows that clean_prints keeps, with every raw column plus ``day``."""
    return tables.prints.filter(cleaning.settlement_filter(policy)).withColumn(
        "day", to_day("issued_at")
    )


def location_monthly_summary(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    p = S.settlement_panel(tables, policy)
    return p.groupBy("location", month_start("day").alias("month")).agg(
        F.count_distinct("machine_code").alias("kiosks"),
        F.sum("documents").cast("bigint").alias("documents"),
        F.sum("earned").cast(MONEY).alias("earned"),
        F.sum("payable").cast(MONEY).alias("payable"),
        F.count_if(F.col("machine_status") == F.lit(INACTIVE)).alias("inactive_days"),
        F.count_if(F.col("machine_status").isNull()).alias("unregistered_days"),
    )


def weekday_profile(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    dense = densify_daily(tables, policy)
    return dense.groupBy(*MACHINE, F.date_format("day", "EEEE").alias("weekday")).agg(
        F.count("*").alias("days"),
        F.sum("documents").cast("bigint").alias("documents"),
    ).withColumn("avg_documents", F.col("documents").cast("double") / F.col("days"))


def hourly_profile(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    docs = S.documents(tables, policy)
    return docs.groupBy("location", F.hour("issued_at").cast("int").alias("hour")).agg(
        F.count("*").alias("documents"), F.count_distinct("day").alias("days")
    )


def approx_distinct_owners(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Estimated distinct document owners per location and month.

    A DataSketches HLL sketch (lgK 14, relative standard error under 1%) is built per
    group over hashes, which also count empty names, and merged after the shuffle: only fixed-size sketches move,
    never the owner names, and the hot location costs no more than any other.
    """
    rows = kept_prints(tables, policy).filter(F.col("doc_owner").isNotNull())
    return rows.groupBy("location", month_start("day").alias("month")).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("doc_owner"), 14)).cast("double").alias("owners_est"),
    )


def approx_distinct_documents(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Estimated distinct document serials per month (lgK 16, standard error about 0.4%)."""
    rows = kept_prints(tables, policy).filter(F.col("doc_number").isNotNull())
    return rows.groupBy(month_start("day").alias("month")).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("doc_number"), 16)).cast("double").alias("documents_est"),
    )


def approx_earned_quantiles(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    dense = densify_daily(tables, policy)
    return dense.groupBy(*MACHINE).agg(
        F.count("*").alias("days"),
        F.percentile_approx("earned", 0.5, 10000).cast(MONEY).alias("p50"),
        F.percentile_approx("earned", 0.9, 10000).cast(MONEY).alias("p90"),
    )


def unregistered_locations(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Locations with documents but no registry record; they are paid as if active."""
    docs = S.documents(tables, policy)
    per_loc = docs.groupBy("location").agg(
        F.sort_array(F.collect_set("machine_code")).alias("codes"),
        F.count("*").alias("documents"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    reg = forms_registry(tables.registry_docs, policy.family).select("location")
    trimmed = reg.select(F.trim("location").alias("tloc")).distinct().withColumn(
        "trimmed_match", F.lit(True)
    )
    missing = per_loc.join(reg, "location", "left_anti")
    return missing.join(
        trimmed, F.trim(missing["location"]) == trimmed["tloc"], "left"
    ).select(
        "location",
        "codes",
        "documents",
        "first_day",
        "last_day",
        F.coalesce("trimmed_match", F.lit(False)).alias("trimmed_match"),
    )


def registry_key_whitespace(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Registry keys that differ from a print location only by surrounding spaces."""
    docs = S.documents(tables, policy)
    locs = docs.groupBy(F.col("location").alias("print_location")).agg(
        F.count("*").alias("documents")
    )
    reg = load_registry(tables.registry_docs, policy.family).select(
        F.col("location").alias("registry_location"), "machine_code"
    )
    pairs = reg.join(
        locs,
        (F.trim(reg["registry_location"]) == F.trim(locs["print_location"]))
        & (reg["registry_location"] != locs["print_location"]),
    )
    return pairs.select("registry_location", "print_location", "machine_code", "documents")


def inactive_prints(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    p = S.settlement_panel(tables, policy)
    reason = (
        F.when(F.col("deploy_date").isNull(), F.lit("no_deploy_date"))
        .when(F.col("day") < F.col("deploy_date"), F.lit("before_deploy"))
        .otherwise(F.lit("after_remove"))
    )
    return p.filter(
        (F.col("machine_status") == F.lit(INACTIVE)) & (F.col("documents") > 0)
    ).select(*MACHINE, "day", "documents", "earned", "payable", reason.alias("reason"))


def relocated_machines(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    m = counts.distinct_machines(S.documents(tables, policy))
    n = F.count("*").over(Window.partitionBy("machine_code"))
    return m.withColumn("n_locations", n).filter(F.col("n_locations") >= 2).select(
        *MACHINE, "n_locations", "first_day", "last_day", "documents"
    )


def shared_locations(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    docs = S.documents(tables, policy)
    return docs.groupBy("location").agg(
        F.sort_array(F.collect_set("machine_code")).alias("codes"),
        F.count("*").alias("documents"),
    ).filter(F.size("codes") >= 2)


def late_rows_report(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    rows = kept_prints(tables, policy)
    lag = F.date_diff(F.to_date("exported_at"), F.col("day"))
    return rows.groupBy(*MACHINE, month_start("day").alias("month")).agg(
        F.count("*").alias("rows"),
        F.count_if(lag > 2).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag"),
    ).filter(F.col("late_rows") > 0)


def idle_streaks(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Longest run of consecutive idle days per kiosk (gaps and islands).

    Consecutive idle days share ``day - rank``; the window is per kiosk over the
    panel, which is already partitioned by kiosk, so it adds no exchange.
    """
    dense = densify_daily(tables, policy)
    w = Window.partitionBy(*MACHINE, "is_gap").orderBy("day")
    runs = dense.withColumn(
        "grp", F.when(F.col("is_gap"), F.date_sub("day", F.row_number().over(w)))
    ).groupBy(*MACHINE, "is_gap", "grp").agg(
        F.count("*").alias("len"), F.min("day").alias("start")
    )
    idle = F.col("is_gap")
    return runs.groupBy(*MACHINE).agg(
        F.coalesce(F.sum(F.when(idle, F.col("len"))), F.lit(0)).cast("bigint").alias("idle_days"),
        F.coalesce(F.max(F.when(idle, F.col("len"))), F.lit(0)).cast("bigint").alias("longest_run"),
        F.min_by(
            F.when(idle, F.col("start")),
            F.struct(F.when(idle, -F.col("len")).otherwise(F.lit(0)), F.col("start")),
        ).alias("run_start"),
    )


def top_kiosks_monthly(tables: Tables, k: int = 10, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Top earners per month. The row_number filter lets Spark keep only k rows per
    month and task before the shuffle (window group limit)."""
    monthly = S.monthly_settlement(S.settlement_ledger(tables, policy))
    w = Window.partitionBy("month").orderBy(
        F.col("earned").desc(), F.col("machine_code").asc(), F.col("location").asc()
    )
    return monthly.withColumn("position", F.row_number().over(w)).filter(
        F.col("position") <= k
    ).select("month", F.col("position").cast("int"), *MACHINE, "earned", "payable")


def cancellation_rate(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    rows = tables.prints.filter(
        cleaning.has_keys(("location", "machine_code", "issued_at"))
        & cleaning.not_test_machine(policy.test_machines)
    )
    return rows.groupBy(*MACHINE, month_start(to_day("issued_at")).alias("month")).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("print_status").isin(list(policy.cancelled_statuses))).alias("cancelled"),
        F.count_if(F.col("print_status").isNull()).alias("unknown"),
    ).withColumn("rate", F.col("cancelled").cast("double") / F.col("rows"))


def deployment_reconciliation(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Registered deployment window against actual first and last document days."""
    daily = counts.daily_commission(S.documents(tables, policy), tables.rate_card)
    reg = forms_registry(tables.registry_docs, policy.family).select(
        "location", "deploy_date", "remove_date"
    )
    days = daily.select(*MACHINE, "day").join(reg, "location")
    return days.groupBy(*MACHINE, "deploy_date", "remove_date").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_if(F.col("deploy_date").isNull() | (F.col("day") < F.col("deploy_date"))).alias(
            "days_before_deploy"
        ),
        F.count_if(F.col("remove_date").isNotNull() & (F.col("day") > F.col("remove_date"))).alias(
            "days_after_remove"
        ),
    ).select(
        *MACHINE,
        "first_day",
        "last_day",
        "deploy_date",
        "remove_date",
        "days_before_deploy",
        "days_after_remove",
    )


def export_file_inventory(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    p = tables.prints
    null_key = ~cleaning.has_keys()
    return p.groupBy("export_file").agg(
        F.max("exported_at").alias("exported_at"),
        F.count("*").alias("rows"),
        F.count_if(cleaning.settlement_filter(policy)).alias("kept"),
        F.count_if(F.col("print_status").isin(list(policy.cancelled_statuses))).alias("cancelled"),
        F.count_if(null_key).alias("null_keys"),
        F.max("row_no").alias("max_row_no"),
        F.min("issued_at").alias("first_issued"),
        F.max("issued_at").alias("last_issued"),
    )


def repeated_documents(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    rows = kept_prints(tables, policy).filter(F.col("doc_number").isNotNull())
    key = [*MACHINE, "doc_type", "issued_at", "doc_number"]
    # A document's copies are few (one per overlapping export), so the set of its
    # files is small; counting it avoids the row expansion a distinct count adds.
    return rows.groupBy(*key).agg(
        F.count("*").alias("copies"),
        F.size(F.collect_set("export_file")).cast("bigint").alias("files"),
        F.min("export_file").alias("first_file"),
    ).filter(F.col("copies") > 1).select(
        *key, to_day("issued_at").alias("day"), "copies", "files", "first_file"
    )


def doc_type_audit(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    docs = S.documents(tables, policy)
    per_type = docs.groupBy("doc_type").agg(
        F.count("*").alias("rows"),
        F.count_distinct("machine_code", "location").alias("kiosks"),
    )
    card = counts.rates(tables.rate_card).select(
        F.col("doc_type").alias("card_type"), F.lit(True).alias("hit")
    )
    exact = per_type.join(card, per_type["doc_type"] == card["card_type"], "left").select(
        "doc_type", "rows", "kiosks", F.col("hit").isNotNull().alias("priced")
    )
    norm = card.select(F.col("card_type").alias("norm_type"), F.col("hit").alias("norm_hit"))
    return exact.join(
        norm, F.lower(F.trim(exact["doc_type"])) == norm["norm_type"], "left"
    ).select(
        "doc_type",
        "rows",
        "priced",
        F.col("norm_hit").isNotNull().alias("normalized_match"),
        "kiosks",
    )


def issue_time_anomalies(tables: Tables) -> DataFrame:
    p = tables.prints.filter(F.col("issued_at").isNotNull())
    after = cleaning.issued_after_export()
    return p.filter(after | cleaning.issued_long_before_export()).select(
        "export_file",
        "row_no",
        "machine_code",
        "location",
        "issued_at",
        "exported_at",
        F.date_diff(F.to_date("exported_at"), F.to_date("issued_at")).cast("int").alias("lag_days"),
        F.when(after, F.lit("after_export")).otherwise(F.lit("too_early")).alias("reason"),
    )


def daily_network_totals(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    p = S.settlement_panel(tables, policy)
    return p.groupBy("day").agg(
        F.first("day_status").alias("day_status"),
        F.count_if(F.col("documents") > 0).alias("kiosks"),
        F.sum("documents").cast("bigint").alias("documents"),
        F.sum("earned").cast(MONEY).alias("earned"),
        F.sum("payable").cast(MONEY).alias("payable"),
        F.count_if(F.col("machine_status") == F.lit(ACTIVE)).alias("active_kiosks"),
    )

