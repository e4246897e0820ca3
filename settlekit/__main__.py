"""Command line: run a named job over a tables folder and write its result.

    python -m settlekit list
    python -m settlekit run settlement_ledger --tables /data/exports --out /data/out/ledger
    python -m settlekit run month_settlement_backfill --month 2024-02 --tables /data/exports --out /data/out/ledger
    python -m settlekit run ledger_csv --tables /data/exports --out /data/out/ledger_csv
    python -m settlekit merge-registry --tables /data/exports --out /data/registry
    python -m settlekit store-version --tables /data/exports --out /data/versions/2024-03-01
    python -m settlekit compare --before /data/versions/2024-02-01 --after /data/versions/2024-03-01 --out /data/out/changes
    python -m settlekit settle --files /data/received --tables /data/reference --out /data/out

The session comes from ``spark-submit`` or the local defaults; checkpoints go to
``spark.checkpoint.dir``, which must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from . import jobs
from .operators.reshape import order_report
from .plans import settlement as S
from .plans import versions
from .plans.delivery import scan_delivery, settle_delivery
from .sinks import html, writers
from .sources.registry_tables import merge_history, merge_registry
from .sources.tables import Tables, read_holidays, read_rate_card


def _job_names() -> list[str]:
    return sorted(
        n for n, f in vars(jobs).items()
        if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__
    )


def _write(name: str, spark: SparkSession, tables_dir: str, out: str, fmt: str, month: str | None = None) -> None:
    t = Tables.from_folder(spark, tables_dir)
    if name == "settlement_ledger":
        writers.write_ledger(S.settlement_ledger(t), out, fmt)
    elif name in ("workbook_exports", "dedup_settlement_ledger", "trimmed_settlement_ledger", "combined_settlement_ledger"):
        writers.write_ledger(getattr(jobs, name)(spark, tables_dir), out, fmt)
    elif name == "settlement_report":
        writers.write_table(order_report(S.settlement_report(t)), out, fmt)
    elif name == "month_settlement_backfill":
        if not month:
            raise SystemExit("month_settlement_backfill needs --month, for example 2024-02")
        writers.write_ledger(S.month_settlement_backfill(t, month), out, fmt, backfill=True)
    elif name == "machine_statements":
        writers.write_statements(S.machine_statements(S.settlement_ledger(t)), out)
    elif name == "ledger_csv":
        writers.write_ledger_csv(S.settlement_ledger(t), out)
    elif name == "render_location_html":
        html.write_html(html.render_location_html(S.settlement_report(t)), out)
    elif name == "monthly_settlement":
        writers.write_table(S.monthly_settlement(S.settlement_ledger(t)), out, fmt, ("month",))
    else:
        writers.write_table(getattr(jobs, name)(spark, tables_dir), out, fmt)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="settlekit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run a job and write its output")
    run.add_argument("name")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="output path")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    run.add_argument("--month", help="month to settle again (yyyy-MM), for month_settlement_backfill")
    merge = sub.add_parser("merge-registry", help="merge registry snapshots into the current and history tables")
    merge.add_argument("--tables", required=True)
    merge.add_argument("--out", required=True, help="folder holding the current/ and history/ tables")
    settle = sub.add_parser("settle", help="settle a folder of export and registry files as it lies")
    settle.add_argument("--files", required=True, help="folder with CSV and Excel exports and registry files (JSON)")
    settle.add_argument("--tables", required=True, help="folder holding rate_card.parquet and holidays.parquet")
    settle.add_argument("--out", required=True, help="folder for ledger, statements, reports, totals and quarantine")
    settle.add_argument("--registry-date", help=r"pattern of the date in registry file names, such as \d{4}-\d\d-\d\d")
    store = sub.add_parser("store-version", help="settle and keep the ledger as a version that is never changed")
    store.add_argument("--tables", required=True)
    store.add_argument("--out", required=True, help="a new folder for the version")
    compare = sub.add_parser("compare", help="list the kiosk-days that differ between two stored versions")
    compare.add_argument("--before", required=True)
    compare.add_argument("--after", required=True)
    compare.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(_job_names() + ["ledger_csv"]))
        return
    spark = SparkSession.builder.appName(f"settlekit-{args.command}").getOrCreate()
    if args.command == "merge-registry":
        docs = Tables.from_folder(spark, args.tables).registry_docs
        merge_registry(spark, docs, f"{args.out}/current")
        merge_history(spark, docs, f"{args.out}/history")
        return
    if args.command == "store-version":
        versions.store_version(S.settlement_ledger(Tables.from_folder(spark, args.tables)), args.out)
        return
    if args.command == "compare":
        writers.write_table(versions.ledger_changes(spark, args.before, args.after), args.out)
        return
    if args.command == "settle":
        delivery = scan_delivery(spark, args.files, args.registry_date)
        rates, holidays = read_rate_card(spark, f"{args.tables}/rate_card.parquet"), read_holidays(spark, f"{args.tables}/holidays.parquet")
        settle_delivery(spark, delivery, rates, holidays, args.out)
        return
    _write(args.name, spark, args.tables, args.out, args.format, args.month)


if __name__ == "__main__":
    main()
