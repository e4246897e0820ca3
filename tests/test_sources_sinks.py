"""Sheet decoding, registry parsing, exactly-once ingestion and the writers."""

import csv
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

from fixtures import D, GOLDEN_REGISTRY, make_tables
from settlekit.operators.cleaning import drop_cancelled, drop_test_machines
from settlekit.schemas import PERSONAL_COLUMNS
from settlekit import schemas
from settlekit.plans import ingest
from settlekit.plans import settlement as S
from settlekit.sinks import writers
from settlekit.sources import registry as R
from settlekit.sources.tables import Tables


def test_registry_dates_padded_or_not_and_blank(spark):
    body = '{"forms": {"X": {"code": 1, "name": "n", "DeployDate": "05-01-2024", "RemoveDate": "", "Status": ""},' \
           ' "Y": {"code": 2, "name": "n", "DeployDate": "5-1-2024", "RemoveDate": "6-2-2024", "Status": ""}}}'
    docs = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), body)], schemas.REGISTRY_DOCS)
    rows = {r.location: r for r in R.load_registry(docs).collect()}
    assert rows["X"].deploy_date == D(2024, 1, 5) and rows["X"].remove_date is None
    assert rows["Y"].remove_date == D(2024, 2, 6)


def test_malformed_registry_date_fails(spark):
    body = '{"forms": {"X": {"code": 1, "name": "n", "DeployDate": "31-2-2024", "RemoveDate": "", "Status": ""}}}'
    docs = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), body)], schemas.REGISTRY_DOCS)
    with pytest.raises(Exception):
        R.load_registry(docs).collect()
    issues = {r.issue for r in R.registry_validation(docs).collect()}
    assert issues == {"bad_date"}


def test_later_snapshot_wins_and_absent_keys_stay(spark):
    b1 = '{"forms": {"X": {"code": 1, "name": "a", "DeployDate": "1-1-2024", "RemoveDate": "", "Status": ""},' \
         ' "Y": {"code": 2, "name": "b", "DeployDate": "1-1-2024", "RemoveDate": "", "Status": ""}}}'
    b2 = '{"forms": {"X": {"code": 1, "name": "a", "DeployDate": "1-1-2024", "RemoveDate": "9-1-2024", "Status": ""}}}'
    docs = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), b1), (2, dt.datetime(2024, 2, 1), b2), (3, dt.datetime(2024, 2, 2), b2)],
        schemas.REGISTRY_DOCS,
    )
    cur = {r.location: r.remove_date for r in R.load_registry(docs).collect()}
    assert cur == {"X": D(2024, 1, 9), "Y": None}
    hist = R.registry_history(docs).filter("location = 'X'").orderBy("valid_from").collect()
    assert len(hist) == 2 and hist[0].valid_to == dt.datetime(2024, 2, 1) and hist[1].is_current


def test_ingest_is_exactly_once(spark, small, workdir):
    t = Tables.from_folder(spark, small)
    first = ingest.ingest_prints(spark, t.prints, workdir)
    again = ingest.ingest_prints(spark, t.prints, workdir)
    assert first.new_files > 0 and again.new_files == 0
    loaded = ingest.read_documents(spark, workdir)
    clean = S.documents(t)
    assert loaded.exceptAll(clean).count() == 0 and clean.exceptAll(loaded).count() == 0
    q = ingest.read_quarantine(spark, workdir)
    nulls = drop_test_machines(drop_cancelled(t.prints)).filter(
        F.col("location").isNull() | F.col("machine_code").isNull()
        | F.col("doc_type").isNull() | F.col("issued_at").isNull()
    ).count()
    assert q.count() == nulls
    assert not set(PERSONAL_COLUMNS) & set(q.columns)


def test_uncommitted_batch_is_ignored(spark, small, workdir):
    t = Tables.from_folder(spark, small)
    # A run that wrote documents but stopped before its manifest part.
    S.documents(t).withColumn("batch", F.lit("stopped")).write.partitionBy("batch", "day").parquet(
        f"{workdir}/documents"
    )
    assert ingest.read_documents(spark, workdir).count() == 0
    ingest.ingest_prints(spark, t.prints, workdir)
    assert ingest.read_documents(spark, workdir).count() == S.documents(t).count()


def test_csv_round_trip_keeps_awkward_locations(spark, workdir):
    spec = [(1001, ' Mall, "A" ', D(2024, 1, 4), "form_50", "printed", 2),
            (1003, "", D(2024, 1, 4), "form_50", "printed", 2),
            (1004, "two\nlines", D(2024, 1, 4), "form_50", "printed", 2),
            (1002, "سوق_الأحد", D(2024, 1, 5), "form_125", "printed", 1)]
    ledger = S.settlement_ledger(make_tables(spark, spec, {}))
    writers.write_ledger_csv(ledger, f"{workdir}/csv")
    back = writers.read_ledger_csv(spark, f"{workdir}/csv")
    expected = writers.ledger_csv_frame(ledger)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    assert {r.day_text for r in back.collect()} == {"04-01-2024", "05-01-2024"}


def test_month_overwrite_leaves_other_months(spark, workdir):
    spec = [(1001, "A", D(2024, 1, 30), "form_50", "printed", 1), (1001, "A", D(2024, 2, 2), "form_50", "printed", 1)]
    t = make_tables(spark, spec, GOLDEN_REGISTRY)
    writers.write_ledger(S.settlement_ledger(t), f"{workdir}/ledger")
    feb = S.month_settlement_backfill(t, "2024-02")
    writers.write_ledger(feb, f"{workdir}/ledger", backfill=True)
    back = spark.read.parquet(f"{workdir}/ledger")
    assert back.filter("month = '2024-01-01'").count() == 2
    assert back.filter("month = '2024-02-01'").count() == 29
    writers.write_ledger(feb, f"{workdir}/ledger", backfill=True)
    assert spark.read.parquet(f"{workdir}/ledger").count() == 31
    # A whole ledger over a shorter span leaves nothing of the longer one.
    short = make_tables(spark, spec[:1], GOLDEN_REGISTRY)
    writers.write_ledger(S.settlement_ledger(short), f"{workdir}/ledger")
    assert spark.read.parquet(f"{workdir}/ledger").count() == 1


def test_statements_one_folder_per_machine(spark, workdir):
    spec = [(1001, "A", D(2024, 1, 4), "form_50", "printed", 1), (1001, "A/B", D(2024, 1, 5), "form_50", "printed", 1)]
    st = S.machine_statements(S.settlement_ledger(make_tables(spark, spec, {})))
    writers.write_statements(st, f"{workdir}/st")
    folders = os.listdir(f"{workdir}/st/machine_code=1001")
    assert len([f for f in folders if f.startswith("location=")]) == 2


def test_registry_tables_merge_snapshot_by_snapshot(spark, small, workdir):
    from settlekit.sources import registry_tables as RT

    docs = Tables.from_folder(spark, small).registry_docs
    ids = [r.doc_id for r in docs.select("doc_id").orderBy("fetched_at", "doc_id").collect()]
    for doc_id in ids:
        one = docs.filter(F.col("doc_id") == doc_id)
        RT.merge_registry(spark, one, f"{workdir}/current")
        RT.merge_history(spark, one, f"{workdir}/history")
    cur = RT.read_latest(spark, f"{workdir}/current", RT.CURRENT_SCHEMA).drop("fetched_at")
    want = R.load_registry(docs).drop("fetched_at")
    assert cur.exceptAll(want).count() == 0 and want.exceptAll(cur).count() == 0
    hist = RT.read_latest(spark, f"{workdir}/history", RT.HISTORY_SCHEMA)
    want_h = R.registry_history(docs)
    assert hist.exceptAll(want_h).count() == 0 and want_h.exceptAll(hist).count() == 0


def test_late_snapshots_give_the_same_history(spark, workdir):
    from settlekit.sources import registry_tables as RT

    # Made-up snapshots of one kiosk whose code changes and changes back.
    def snapshot(day, code):
        body = '{"forms": {"Hall A": {"code": %d, "name": "n", "DeployDate": "", "RemoveDate": "", "Status": ""}}}'
        return day, dt.datetime(2024, 1, day), body % code

    rows = [snapshot(day, code) for day, code in enumerate([1, 2, 1, 1, 3], start=1)]
    make = lambda some: spark.createDataFrame(some, "doc_id bigint, fetched_at timestamp_ntz, body string")
    for row in (rows[0], rows[3], rows[1], rows[4], rows[2], rows[2]):
        RT.merge_history(spark, make([row]), f"{workdir}/history")
    got = RT.read_latest(spark, f"{workdir}/history", RT.HISTORY_SCHEMA)
    assert sorted(got.collect()) == sorted(R.registry_history(make(rows)).collect())
    assert sorted((r.valid_from.day, r.machine_code) for r in got.collect()) == [(1, 1), (2, 2), (3, 1), (5, 3)]


def test_registry_validation_finds_each_defect(spark):
    # Made-up snapshot with one record per defect and one clean record.
    forms = {
        "Hall A": {"code": 1, "name": "n", "DeployDate": "1-1-2024", "RemoveDate": "", "Status": ""},
        "Hall A ": {"code": 2, "name": "n", "DeployDate": "1-1-2024", "RemoveDate": "", "Status": ""},
        "Hall B": {"code": 3, "name": "n", "DeployDate": "10-1-2024", "RemoveDate": "5-1-2024", "Status": ""},
        "Hall C": {"code": 3, "name": "n", "DeployDate": "1-13-2024", "RemoveDate": "", "Status": ""},
        "Hall D": {"code": 4, "name": "n", "DeployDate": "", "RemoveDate": "", "Status": ""},
    }
    import json

    docs = spark.createDataFrame([(7, dt.datetime(2024, 1, 1), json.dumps({"forms": forms}))], schemas.REGISTRY_DOCS)
    got = {(r.location, r.issue) for r in R.registry_validation(docs).collect()}
    assert got == {
        ("Hall A", "trim_collision"),
        ("Hall A ", "trim_collision"),
        ("Hall B", "remove_before_deploy"),
        ("Hall B", "code_reused"),
        ("Hall C", "code_reused"),
        ("Hall C", "bad_date"),
    }
