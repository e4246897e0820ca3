"""Named jobs: each takes a SparkSession and the folder holding the input tables.

These are the entry points a scheduler or the command line calls. Each reads the
tables it needs with declared schemas and returns a lazy DataFrame (some cut their
lineage with a checkpoint on the way); the writers in ``settlekit.sinks`` persist
them.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators.cleaning import clean_prints as clean
from .operators.counts import distinct_machines as machines
from .operators.graph import bipartite_components, component_summary
from .operators.panel import materialize
from .operators.sampling import stratified_sample, uniform_draw
from .plans import audits as A
from .plans import settlement as S
from .plans import steps as P
from .plans import closing, faults, shifts, suggestions, versions
from .plans.forecast import forecast_documents
from .plans.forecast import volume_anomalies as anomalies
from .plans.delivery import Delivery, settle_delivery
from .plans.ingest import ingest_export_sheets as load_sheets
from .plans.ingest import ingest_prints as load
from .plans.ingest import read_documents, read_sheet_rows
from .plans.restatement import late_file_restatement as restate
from .session import scratch_path
from .sinks.html import arabic_labels, write_html
from .sinks.html import render_location_html as render
from .sinks.html import render_statement_html as render_statements
from .sinks.writers import read_ledger, read_ledger_csv, write_ledger, write_ledger_csv
from .sources import registry as R
from .sources.sheets import SHEET_COLUMNS, code_values, decode_export_sheets, sheets_as_prints
from .sources.sheets import union_exports as union
from .sources.tables import Tables
from .sources.workbooks import decode_workbooks


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables.from_folder(spark, folder)


# Settlement outputs.

def settlement_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Earned and payable for every kiosk and every day of the span, with the daily minimum."""
    return S.settlement_ledger(_t(spark, folder))


def settlement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Wide daily report: counts and commission per priced form, totals, statuses, payable."""
    return S.settlement_report(_t(spark, folder))


def machine_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Days, earned and payable per kiosk over the whole ledger."""
    return S.machine_totals(S.settlement_ledger(_t(spark, folder)))


def grand_total(spark: SparkSession, folder: str) -> DataFrame:
    """One row: kiosks, ledger rows, earned and payable for the whole network."""
    return S.grand_total(S.settlement_ledger(_t(spark, folder)))


def machine_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Per-kiosk statement rows: each ledger day, then a total row with the payable sum."""
    return S.machine_statements(S.settlement_ledger(_t(spark, folder)))


def monthly_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Per kiosk and calendar month: days, working days, earned, payable and minimum top-up."""
    return S.monthly_settlement(S.settlement_ledger(_t(spark, folder)))


def network_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Month close summary for the whole network, labelled like 'Jan, 2024'."""
    return S.network_monthly_totals(S.settlement_ledger(_t(spark, folder)))


def status_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per kiosk, ledger days and payable for each kiosk-status and day-status pair."""
    return S.status_day_counts(S.settlement_ledger(_t(spark, folder)))


def minimum_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Total payable and raised days under alternative daily minimums."""
    return S.minimum_sensitivity(_t(spark, folder))


def dedup_settlement_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger counting each document once, however many export files carried it."""
    return S.dedup_settlement_ledger(_t(spark, folder))


def ledger_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Kiosk-days that the latest month of export files added to the ledger or changed in it."""
    tables, path = _t(spark, folder), scratch_path(spark, "ledger-versions")
    latest = tables.prints.agg(F.trunc(F.max("exported_at").cast("date"), "month")).scalar()
    earlier = dataclasses.replace(tables, prints=tables.prints.where(F.col("exported_at").cast("date") < latest))
    versions.store_version(S.settlement_ledger(earlier), f"{path}/before")
    versions.store_version(S.settlement_ledger(tables), f"{path}/after")
    return versions.ledger_changes(spark, f"{path}/before", f"{path}/after")


def trimmed_settlement_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger matching locations to the registry after trimming surrounding spaces."""
    return S.trimmed_settlement_ledger(_t(spark, folder))


def month_settlement_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """February 2024 settled with the month as explicit bounds, for a partition rewrite."""
    return S.month_settlement_backfill(_t(spark, folder), "2024-02")


# Intermediate steps.

def clean_prints(spark: SparkSession, folder: str) -> DataFrame:
    """Settlement-ready documents: no cancelled prints, test kiosk or rows missing a key."""
    return P.clean_prints(_t(spark, folder))


def daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per day, location, kiosk and document type."""
    return P.daily_counts(_t(spark, folder))


def pivot_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per observed kiosk-day, one count column per priced form."""
    return P.pivot_counts(_t(spark, folder))


def price_by_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per kiosk-day and type: count, rate from the rate card, commission."""
    return P.price_by_rate(_t(spark, folder))


def daily_commission(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and earned commission per observed kiosk-day."""
    return P.daily_commission(_t(spark, folder))


def distinct_machines(spark: SparkSession, folder: str) -> DataFrame:
    """The kiosks to settle (code and location) with their first/last day and volume."""
    return P.distinct_machines(_t(spark, folder))


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last document day and the span length."""
    return P.date_bounds_of(_t(spark, folder))


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Every calendar day of the observed span."""
    return P.date_spine_of(spark, _t(spark, folder))


def day_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Business calendar over the span: weekday names and day status."""
    return P.day_calendar_of(spark, _t(spark, folder))


def machine_day_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every observed kiosk paired with every day of the span."""
    return P.machine_day_grid_of(_t(spark, folder))


def densify_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Dense kiosk-day series of documents and earned, zeros on idle days."""
    return P.densify_daily(_t(spark, folder))


def machine_status(spark: SparkSession, folder: str) -> DataFrame:
    """Registry match and deployment-window status for every kiosk-day."""
    return P.machine_status_of(_t(spark, folder))


def minimum_guarantee(spark: SparkSession, folder: str) -> DataFrame:
    """Earned raised to the daily minimum on non-off days, kiosk status ignored."""
    return P.minimum_guarantee_of(_t(spark, folder))


def machine_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Single-string kiosk keys and their exact split back into code and location."""
    return P.machine_keys(_t(spark, folder))


def strip_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every print row with the personal columns removed, for sharing."""
    return P.strip_personal_data(_t(spark, folder))


def derive_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Registry skeleton from activity: latest code per location, dates to fill in."""
    return P.derive_registry(_t(spark, folder))


def period_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the span is one calendar month, with its label."""
    return P.period_check(_t(spark, folder))


# Registry.

def flatten_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every registry snapshot as a flat row."""
    return R.flatten_registry(_t(spark, folder).registry_docs)


def load_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Current registry: the latest record per family and location."""
    return R.load_registry(_t(spark, folder).registry_docs)


def registry_history(spark: SparkSession, folder: str) -> DataFrame:
    """One validity interval per distinct version of each registry key."""
    return R.registry_history(_t(spark, folder).registry_docs)


def order_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Forms registry listing ordered by kiosk code and location, with positions."""
    return R.order_registry(_t(spark, folder).registry_docs)


def registry_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Registry defects that would multiply or misstate payments."""
    return R.registry_validation(_t(spark, folder).registry_docs)


# Audits.

def location_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per location and month: kiosks, documents, money and status days."""
    return A.location_monthly_summary(_t(spark, folder))


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Average documents per kiosk for each weekday, idle days included."""
    return A.weekday_profile(_t(spark, folder))


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per location by hour of day."""
    return A.hourly_profile(_t(spark, folder))


def approx_distinct_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct document owners per location and month."""
    return A.approx_distinct_owners(_t(spark, folder))


def approx_distinct_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct document serials per month."""
    return A.approx_distinct_documents(_t(spark, folder))


def approx_earned_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of daily earned per kiosk."""
    return A.approx_earned_quantiles(_t(spark, folder))


def unregistered_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Locations with documents but no registry record (paid as if active)."""
    return A.unregistered_locations(_t(spark, folder))


def registry_key_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Registry keys that differ from print locations only by surrounding spaces."""
    return A.registry_key_whitespace(_t(spark, folder))


def inactive_prints(spark: SparkSession, folder: str) -> DataFrame:
    """Kiosk-days with documents that pay nothing, with the reason."""
    return A.inactive_prints(_t(spark, folder))


def relocated_machines(spark: SparkSession, folder: str) -> DataFrame:
    """Kiosk codes seen at several locations."""
    return A.relocated_machines(_t(spark, folder))


def shared_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Locations served by several kiosk codes."""
    return A.shared_locations(_t(spark, folder))


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late-exported documents per kiosk and issue month."""
    return A.late_rows_report(_t(spark, folder))


def idle_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Longest run of consecutive idle days per kiosk."""
    return A.idle_streaks(_t(spark, folder))


def top_kiosks_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-earning kiosks of each month."""
    return A.top_kiosks_monthly(_t(spark, folder))


def cancellation_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of cancelled prints per kiosk and month."""
    return A.cancellation_rate(_t(spark, folder))


def deployment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Registered deployment windows against actual first and last prints."""
    return A.deployment_reconciliation(_t(spark, folder))


def export_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: rows, kept, cancelled, NULL keys and issue-time range."""
    return A.export_file_inventory(_t(spark, folder))


def repeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents counted more than once because exports overlap or were loaded twice."""
    return A.repeated_documents(_t(spark, folder))


def doc_type_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Document types met, whether priced, how often and at how many kiosks."""
    return A.doc_type_audit(_t(spark, folder))


def issue_time_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Rows issued after their export or more than 60 days before it."""
    return A.issue_time_anomalies(_t(spark, folder))


def daily_network_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: active kiosks, documents, earned and payable for the network."""
    return A.daily_network_totals(_t(spark, folder))


# Export sheets, ingestion and deliveries.

def ingest_export_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV export sheets into a fresh table under the checkpoint root, each sheet once.

    Lines that can't be typed are quarantined there with file, line number and reason. Returns
    the typed rows as read back.
    """
    target = scratch_path(spark, "sheets")
    load_sheets(spark, _t(spark, folder).export_sheets, target)
    return read_sheet_rows(spark, target).withColumnRenamed("export_file", "file_name").select(*SHEET_COLUMNS)


def union_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded prints and decoded sheets as one bag of rows."""
    t = _t(spark, folder)
    return union(t.prints, decode_export_sheets(t.export_sheets).rows)


def combined_settlement_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger over loaded prints and decoded sheets together."""
    t = _t(spark, folder)
    docs = clean(union(t.prints, decode_export_sheets(t.export_sheets).rows))
    return S.ledger_columns(S.settlement_panel(t, docs=docs))


def ingest_prints(spark: SparkSession, folder: str) -> DataFrame:
    """Load the prints into a fresh documents table under the checkpoint root and
    return the loaded table as read back."""
    target = scratch_path(spark, "documents")
    load(spark, _t(spark, folder).prints, target)
    return read_documents(spark, target)


def ledger_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ledger as CSV under the checkpoint root and return it as read back."""
    target = scratch_path(spark, "ledger_csv")
    write_ledger_csv(S.settlement_ledger(_t(spark, folder)), target)
    return read_ledger_csv(spark, target)


def render_location_html(spark: SparkSession, folder: str) -> DataFrame:
    """One right-to-left HTML settlement table per location."""
    return render(S.settlement_report(_t(spark, folder)))


def machine_statement_html(spark: SparkSession, folder: str) -> DataFrame:
    """One HTML statement per kiosk, days in order and the total last."""
    return render_statements(S.machine_statements(S.settlement_ledger(_t(spark, folder))))


def late_file_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How late export files changed each kiosk's monthly payable after the close."""
    return restate(_t(spark, folder))


def monthly_close_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """What every monthly close pays: its own month, and corrections of months paid before."""
    target = scratch_path(spark, "closes")
    closing.close_months(spark, _t(spark, folder), target)
    return closing.read_adjustments(spark, target)


def adjustment_details(spark: SparkSession, folder: str) -> DataFrame:
    """The kiosk-days behind every correction of a paid month, with the cause."""
    target = scratch_path(spark, "closes")
    closing.close_months(spark, _t(spark, folder), target)
    return closing.adjustment_details(closing.read_changes(spark, target))


def data_fault_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Total payable as delivered and after correcting one kind of fault after another."""
    return faults.data_fault_costs(_t(spark, folder))


def location_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Registry records whose location is spelt nearly like an unregistered one."""
    return suggestions.location_suggestions(_t(spark, folder))


def volume_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Lasting rises and falls in each kiosk's weekly documents, and when they began."""
    return shifts.volume_shifts(_t(spark, folder))


# Deliveries as received: workbooks and registry files with Arabic values.

def ingest_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Typed and coded print rows of Excel export workbooks.

    Rows and whole workbooks that can't be read are stored with file, row and reason in a
    quarantine folder beside the accepted rows, under the checkpoint root.
    """
    target = scratch_path(spark, "workbooks")
    files = spark.read.parquet(f"{folder}/export_workbooks.parquet").select(F.col("file_name").alias("path"), "content")
    decoded = decode_workbooks(files)
    decoded.quarantine.write.parquet(f"{target}/quarantine")
    decoded.rows.write.parquet(f"{target}/rows")
    return spark.read.parquet(f"{target}/rows")


def _registry_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/registry_files.parquet").select(
        F.col("file_name").alias("doc_id"), F.col("received_at").alias("fetched_at"), "body"
    )


def _delivery(spark: SparkSession, folder: str) -> Tables:
    """The settlement inputs of a delivery: its workbooks' rows and its registry files."""
    return dataclasses.replace(
        _t(spark, folder), prints=sheets_as_prints(ingest_workbooks(spark, folder)), registry_docs=_registry_files(spark, folder)
    )


def folder_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Settle CSV exports, Excel exports and registry files together, to monthly totals per kiosk.

    Ledger, statements, printed reports and the quarantine are stored under the checkpoint root.
    """
    tables = _t(spark, folder)
    sheets = decode_export_sheets(tables.export_sheets)
    files = spark.read.parquet(f"{folder}/export_workbooks.parquet").select(F.col("file_name").alias("path"), "content")
    delivery = Delivery([dataclasses.replace(sheets, rows=code_values(sheets.rows)), decode_workbooks(files)], _registry_files(spark, folder))
    return settle_delivery(spark, delivery, tables.rate_card, tables.holidays, scratch_path(spark, "folder"))


def workbook_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Settle a delivery of workbooks and registry files; the ledger is stored by month."""
    target = scratch_path(spark, "workbook_ledger")
    ledger = S.settlement_ledger(_delivery(spark, folder))
    write_ledger(ledger, target)
    return read_ledger(spark, target).select(*ledger.columns)


def arabic_settlement_report(spark: SparkSession, folder: str) -> DataFrame:
    """The wide report of a delivery with Arabic labels; also stored as HTML for printing."""
    report = materialize(arabic_labels(S.settlement_report(_delivery(spark, folder))))
    write_html(render(report), scratch_path(spark, "arabic_report"))
    return report


# Graph, sampling, forecasting and anomalies.

def kiosk_site_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of kiosks and locations linked by shared codes or sites."""
    edges = machines(S.documents(_t(spark, folder)))
    return component_summary(bipartite_components(edges)).select(
        "machine_code", "location", "group_id", "group_pairs", "group_codes"
    )


AUDIT_COLUMNS = ["machine_code", "location", "day", "doc_type", "issued_at", "doc_number", "export_file", "row_no"]


def sampled_audit_extract(spark: SparkSession, folder: str) -> DataFrame:
    """One percent of each kiosk's documents. Draws hash the row's file and position
    in it, so repeated copies are drawn independently and a seed repeats anywhere."""
    t = _t(spark, folder)
    located = t.prints.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    rows = A.kept_prints(dataclasses.replace(t, prints=located)).select(*AUDIT_COLUMNS, "_file", "_row")
    draw = uniform_draw(17, F.col("_file"), F.col("_row"))
    return stratified_sample(rows, ["machine_code", "location"], 0.01, draw=draw).select(*AUDIT_COLUMNS)


def daily_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast documents per active kiosk for the next seven days."""
    return forecast_documents(P.densify_daily(_t(spark, folder)))


def volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Kiosk-days whose count is abnormal for that kiosk and weekday."""
    return anomalies(P.densify_daily(_t(spark, folder)))
