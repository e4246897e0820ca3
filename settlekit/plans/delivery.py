"""Settling a delivery as it lies: exports of several formats together with registry files.

Everything that comes out is stored under one folder:

    rows/, quarantine/    what could be read, and files and lines that couldn't, with reason
    ledger/               partitioned by month
    statements/           one folder per kiosk, days in order and the total last
    reports/              one right-to-left HTML document per location
    totals/               documents, earned and payable per kiosk and month
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..operators.panel import materialize
from ..operators.reshape import union_all
from ..policy import DEFAULT_POLICY, Policy
from ..schemas import MONEY
from ..sinks.html import render_location_html, write_html
from ..sinks.writers import write_ledger, write_statements, write_table
from ..sources.exports import read_registry_files, scan_csv_exports
from ..sources.sheets import DecodedSheets, sheets_as_prints
from ..sources.tables import Tables
from ..sources.workbooks import scan_workbooks
from . import settlement as S

MACHINE = ["machine_code", "location"]


@dataclass(frozen=True)
class Delivery:
    """Decoded exports, with coded values, and registry snapshots."""

    exports: list[DecodedSheets]
    registry_docs: DataFrame


def scan_delivery(spark: SparkSession, path: str, registry_date: str | None = None) -> Delivery:
    """The CSV exports, Excel exports and registry files (JSON) that lie in the folder ``path``."""
    exports = [scan_csv_exports(spark, path, "*.csv"), scan_workbooks(spark, path, "*.xlsx")]
    return Delivery(exports, read_registry_files(spark, path, "*.json", registry_date))


def settle_delivery(
    spark: SparkSession, delivery: Delivery, rate_card: DataFrame, holidays: DataFrame, out: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Settle all exports together, store every output under ``out`` and return the monthly totals.

    Rows and files that were sent repeatedly count each time. What can't be read changes
    nothing for the rest.
    """
    write_table(union_all([e.quarantine for e in delivery.exports]), f"{out}/quarantine")
    rows = union_all([e.rows for e in delivery.exports])
    write_table(rows, f"{out}/rows")
    stored = spark.read.schema(rows.schema).parquet(f"{out}/rows")
    # Sheets of their own are no input here: the rows are decoded already.
    tables = Tables(sheets_as_prints(stored), delivery.registry_docs, stored.limit(0), rate_card, holidays)

    settled = materialize(S.settlement_panel(tables, policy))
    ledger = S.ledger_columns(settled)
    write_ledger(ledger, f"{out}/ledger")
    write_statements(S.machine_statements(ledger), f"{out}/statements")
    write_html(render_location_html(S.settlement_report(tables, policy, settled)), f"{out}/reports")
    totals = settled.groupBy(*MACHINE, month_start("day").alias("month")).agg(
        F.sum("documents").alias("documents"), F.sum("earned").cast(MONEY).alias("earned"), F.sum("payable").cast(MONEY).alias("payable")
    )
    write_table(totals, f"{out}/totals")
    return spark.read.schema(totals.schema).parquet(f"{out}/totals")
