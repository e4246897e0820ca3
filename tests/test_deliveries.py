"""Settling from files as they arrive: Arabic values, odd column orders, damaged files.

All names, codes and serials here are made up for the tests.
"""

import csv
import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from settlekit import __main__ as command
from settlekit import jobs
from settlekit.operators.graph import connected_components
from settlekit.operators.sampling import stratified_sample
from settlekit.plans import settlement as S
from settlekit.sources.registry import flatten_registry, load_registry
from settlekit.sources.tables import Tables

ROW = ["1", "Mall", "1001", "استمارة فئة 50 جنيه", "s1", "o", "2024-01-04 09:00:00", "a", "self", ""]


def test_a_folder_is_settled_by_one_command(spark, data_root, workdir):
    """From files to a ledger by month, with a damaged workbook and unusual ones among them."""
    tables = {t: spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("export_sheets", "export_workbooks", "registry_files")}
    for r in tables["export_sheets"].collect():
        with open(f"{workdir}/{r['file_name'].rsplit('.', 1)[0]}.csv", "w", encoding="utf-8", newline="") as f:
            f.write(r["sheet_text"])
    for r in tables["export_workbooks"].collect():
        with open(f"{workdir}/{r['file_name']}", "wb") as f:
            f.write(r["content"])
    with open(f"{workdir}/empty.xlsx", "wb") as f, zipfile.ZipFile(f, "w") as z:
        z.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"/>')
    for r in tables["registry_files"].collect():
        with open(f"{workdir}/{r['received_at']:%Y-%m-%d} {r['file_name']}", "w", encoding="utf-8") as f:
            f.write(r["body"])
    out = f"{workdir}/out"
    command.main(["settle", "--files", workdir, "--tables", f"{data_root}/sf0.001", "--out", out, "--registry-date", r"\d{4}-\d\d-\d\d"])
    totals = jobs.folder_settlement(spark, f"{data_root}/sf0.001")
    stored = spark.read.parquet(f"{out}/totals")
    assert totals.count() and totals.exceptAll(stored).count() == stored.exceptAll(totals).count() == 0
    ledger = spark.read.parquet(f"{out}/ledger")
    assert ledger.agg(F.sum("payable")).first() == totals.agg(F.sum("payable")).first() and "month" in ledger.columns
    bad = spark.read.parquet(f"{out}/quarantine")
    assert bad.where("file_name = 'empty.xlsx' AND reason = 'unreadable_workbook'").count() == 1
    page = spark.read.text(f"{out}/reports", wholetext=True).first()["value"]
    assert 'dir="rtl"' in page and "يوم شغل" in page and "weekly_off" not in page


def test_a_delivery_without_rows_gives_empty_results(spark, data_root, workdir):
    for t in ("prints", "registry_docs", "export_sheets", "rate_card", "holidays", "export_workbooks", "registry_files"):
        spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet").limit(0).write.parquet(f"{workdir}/{t}.parquet")
    assert jobs.workbook_exports(spark, workdir).count() == jobs.folder_settlement(spark, workdir).count() == 0


def test_workbooks_settle_like_their_coded_rows(spark, small):
    rows = jobs.ingest_workbooks(spark, small)
    types = {r[0] for r in rows.select("doc_type").distinct().collect()}
    assert {"form_50", "form_125", "form_175"} <= types and not any(t and "استمارة" in t for t in types)
    ledger = jobs.workbook_exports(spark, small)
    report = jobs.arabic_settlement_report(spark, small)
    key = ["machine_code", "location", "day"]
    same = ledger.select(*key, "earned", "payable").exceptAll(report.select(*key, "earned", "payable"))
    assert ledger.count() == report.count() > 0 and same.count() == 0
    paid = rows.where("print_status IS NULL OR print_status != 'cancelled'").where(
        "machine_code != 9999 AND location IS NOT NULL AND doc_type IN ('form_50', 'form_125', 'form_175')"
    )
    assert report.agg(F.sum("n_total")).first()[0] == paid.count()
    assert {r[0] for r in report.select("machine_status").distinct().collect()} <= {"نشطة", "غير نشطة", None}


def test_registry_refuses_damaged_snapshots_and_dates(spark):
    entry = '{"استمارات": {"Mall": {"code": 1, "name": "n", "DeployDate": "5-1-2024", "RemoveDate": "%s", "Status": ""}}}'
    docs = lambda body: spark.createDataFrame([(1, dt.datetime(2024, 1, 1), body)], "doc_id long, fetched_at timestamp_ntz, body string")
    assert load_registry(docs(entry % ""), "forms").first()["deploy_date"] == dt.date(2024, 1, 5)
    with pytest.raises(Exception, match="damaged registry snapshot"):
        flatten_registry(docs((entry % "")[:60])).collect()
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="not a day-first date"):
            flatten_registry(docs(entry % "soon")).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_backfill_from_the_command_line_keeps_other_months(spark, small, workdir):
    out = f"{workdir}/ledger"
    months = lambda: {r["month"]: r["count"] for r in spark.read.parquet(out).groupBy("month").count().collect()}
    command._write("settlement_ledger", spark, small, out, "parquet")
    before = months()
    command._write("month_settlement_backfill", spark, small, out, "parquet", "2024-03")
    march = dt.date(2024, 3, 1)
    backfill = S.month_settlement_backfill(Tables.from_folder(spark, small), "2024-03").count()
    assert len(before) > 1 and months() == before | {march: backfill}


def test_strata_without_candidates_still_get_their_share(spark):
    rows = spark.range(1000).withColumn("kiosk", F.lit(1)).withColumn("u", F.lit(0.9) + F.col("id") / 100_000)
    assert stratified_sample(rows, ["kiosk"], 0.01, draw=F.col("u")).count() == 10


def test_components_of_a_long_chain(spark):
    chain = spark.range(3000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    apart = spark.createDataFrame([(9000, 9001), (9001, 9000), (9001, 9001), (None, 1)], "a long, b long")
    got = connected_components(chain.union(apart)).groupBy("component").count().collect()
    assert {tuple(r) for r in got} == {(0, 3001), (9000, 2)}
