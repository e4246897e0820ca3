"""Streaming jobs on made-up export files: alerts, late rows, replays and restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fixtures import print_rows
from settlekit import schemas
from settlekit.streaming import jobs as sj

D = dt.date


def drop_file(spark, landing, name, spec, exported):
    rows = [r[:-1] + (exported,) for r in print_rows(spec)]
    spark.createDataFrame(rows, schemas.PRINTS).coalesce(1).write.parquet(os.path.join(landing, name))


@pytest.mark.parametrize("zone", ["UTC", "Africa/Cairo"])
def test_alerts_follow_late_rows(spark, workdir, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        check_alerts(spark, workdir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def check_alerts(spark, workdir):
    landing = os.path.join(workdir, "landing")
    # Four cancellations in one hour: no alert yet.
    drop_file(spark, landing, "f1", [(1001, "A", D(2024, 1, 4), "form_50", "cancelled", 4),
                                     (1002, "B", D(2024, 1, 4), "form_50", "cancelled", 6)], dt.datetime(2024, 1, 5))
    sj.run_cancellation_alerts(sj.export_stream(spark, landing), f"{workdir}/alerts", f"{workdir}/ck")
    first = {(r.machine_code, r.cancelled) for r in sj.read_alerts(spark, f"{workdir}/alerts").collect()}
    assert first == {(1002, 6)}
    # A late file brings the fifth cancellation for the same hour, plus other rows.
    drop_file(spark, landing, "f2", [(1001, "A", D(2024, 1, 4), "form_50", "cancelled", 1),
                                     (1001, "A", D(2024, 1, 4), "form_125", "printed", 3),
                                     (9999, "T", D(2024, 1, 4), "form_50", "cancelled", 9)], dt.datetime(2024, 1, 25))
    sj.run_cancellation_alerts(sj.export_stream(spark, landing), f"{workdir}/alerts", f"{workdir}/ck")
    alerts = {(r.machine_code, r.window_start, r.cancelled, r.rows) for r in sj.read_alerts(spark, f"{workdir}/alerts").collect()}
    assert alerts == {(1002, dt.datetime(2024, 1, 4, 9), 6, 6), (1001, dt.datetime(2024, 1, 4, 9), 5, 8)}


def test_counts_replayed_batch_is_not_double_counted(spark, workdir):
    landing = os.path.join(workdir, "landing")
    drop_file(spark, landing, "f1", [(1001, "A", D(2024, 1, 4), "form_50", "printed", 3)], dt.datetime(2024, 1, 5))
    drop_file(spark, landing, "f2", [(1001, "A", D(2024, 1, 4), "form_50", "printed", 2)], dt.datetime(2024, 1, 6))
    sj.run_daily_counts(sj.export_stream(spark, landing, files_per_batch=1), f"{workdir}/counts", f"{workdir}/ck")
    # Forget that the last batch committed, as after a crash between its write and
    # its commit: the restarted query replays that batch under the same id.
    commits = sorted(os.listdir(f"{workdir}/ck/commits"), key=lambda n: (len(n), n))
    last = [n for n in commits if n.isdigit()][-1]
    os.remove(f"{workdir}/ck/commits/{last}")
    if os.path.exists(f"{workdir}/ck/commits/.{last}.crc"):
        os.remove(f"{workdir}/ck/commits/.{last}.crc")
    sj.run_daily_counts(sj.export_stream(spark, landing, files_per_batch=1), f"{workdir}/counts", f"{workdir}/ck")
    got = sj.read_daily_counts(spark, f"{workdir}/counts").collect()
    assert [(r.machine_code, r.n) for r in got] == [(1001, 5)]


def test_ledger_upsert_restates_late_days(spark, workdir):
    from fixtures import GOLDEN_REGISTRY, make_tables
    from settlekit.plans import settlement as S

    spec1 = [(1001, "A", D(2024, 1, 4), "form_125", "printed", 41), (1001, "A", D(2024, 1, 8), "form_50", "printed", 1)]
    late = [(1001, "A", D(2024, 1, 5), "form_50", "printed", 3)]
    tables = make_tables(spark, spec1 + late, GOLDEN_REGISTRY)
    landing = os.path.join(workdir, "landing")
    drop_file(spark, landing, "f1", spec1, dt.datetime(2024, 1, 9))
    sj.run_ledger_upsert(sj.export_stream(spark, landing), tables, f"{workdir}/ledger", f"{workdir}/ck")
    drop_file(spark, landing, "f2", late, dt.datetime(2024, 1, 30))
    sj.run_ledger_upsert(sj.export_stream(spark, landing), tables, f"{workdir}/ledger", f"{workdir}/ck")
    got = sj.read_ledger(spark, f"{workdir}/ledger")
    want = S.settlement_ledger(tables)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.filter(F.col("day") == D(2024, 1, 5)).first().earned == 15


def test_repeated_documents_count_once_in_the_streamed_ledger(spark, workdir):
    from fixtures import GOLDEN_REGISTRY, make_tables
    from settlekit.plans import settlement as S

    first = [(1001, "A", D(2024, 1, 4), "form_125", "printed", 4), (1001, "A", D(2024, 1, 8), "form_50", "printed", 1)]
    # The second file overlaps the first and adds a day of another month; the third repeats all.
    second = first + [(1001, "A", D(2024, 2, 1), "form_50", "printed", 3), (1001, "A", D(2024, 2, 1), "form_50", "cancelled", 2)]
    tables = make_tables(spark, second, GOLDEN_REGISTRY)
    want = S.dedup_settlement_ledger(tables)
    landing, ledger, checkpoint = f"{workdir}/landing", f"{workdir}/ledger", f"{workdir}/ck"

    def run():
        stream = sj.export_stream(spark, landing, files_per_batch=1)
        sj.run_ledger_upsert(stream, tables, ledger, checkpoint, count_once=True)

    def check():
        got = sj.read_ledger(spark, ledger)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    drop_file(spark, landing, "f1", first, dt.datetime(2024, 1, 9))
    run()
    drop_file(spark, landing, "f2", second, dt.datetime(2024, 2, 2))
    run()
    check()
    # The last batch is replayed as after a crash before its commit, then all rows come again.
    last = max((n for n in os.listdir(f"{checkpoint}/commits") if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")
    drop_file(spark, landing, "f3", second, dt.datetime(2024, 2, 9))
    run()
    check()


def test_old_deltas_are_summed_up(spark, workdir, monkeypatch):
    """Seven batches in generations of three, each batch on the same days, give whole results."""
    from fixtures import GOLDEN_REGISTRY, make_tables
    from settlekit.plans import settlement as S

    monkeypatch.setattr(sj, "BATCHES_APART", 3)
    landing, spec = os.path.join(workdir, "landing"), []
    for i in range(7):
        batch = [(1001, "A", D(2024, 1, 4), "form_125", "printed", i + 1), (1002 + i % 2, "B", D(2024, 1, 5 + i), "form_50", "cancelled", 2),
                 (1002, "B", D(2024, 2, 1), "form_50", "printed", 1)]
        drop_file(spark, landing, f"f{i}", batch, dt.datetime(2024, 2, 2 + i))
        spec += batch
    tables = make_tables(spark, spec, GOLDEN_REGISTRY)

    def stream():
        return sj.export_stream(spark, landing, files_per_batch=1)

    def replay_last(checkpoint):
        """Forget the last commit, as after a crash before it."""
        last = max((n for n in os.listdir(f"{checkpoint}/commits") if n.isdigit()), key=int)
        assert last == "6"  # the batch that opens a generation
        for name in (last, f".{last}.crc"):
            if os.path.exists(f"{checkpoint}/commits/{name}"):
                os.remove(f"{checkpoint}/commits/{name}")

    for _ in range(2):
        sj.run_daily_counts(stream(), f"{workdir}/counts", f"{workdir}/ck1")
        sj.run_ledger_upsert(stream(), tables, f"{workdir}/ledger", f"{workdir}/ck2")
        sj.run_cancellation_alerts(stream(), f"{workdir}/alerts", f"{workdir}/ck3", threshold=2)
        counts = {(r.day, r.machine_code): r.n for r in sj.read_daily_counts(spark, f"{workdir}/counts").collect()}
        assert counts == {(D(2024, 1, 4), 1001): 28, (D(2024, 2, 1), 1002): 7}
        got, want = sj.read_ledger(spark, f"{workdir}/ledger"), S.settlement_ledger(tables)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
        assert sj.read_alerts(spark, f"{workdir}/alerts").count() == 7
        for n in (1, 2, 3):
            replay_last(f"{workdir}/ck{n}")
    # The last generation alone holds everything: sums of six batches, and the seventh.
    newest = spark.read.parquet(f"{workdir}/counts/deltas/generation=2")
    assert newest.agg(F.sum("n")).first()[0] == 35
    assert {r.batch_id for r in newest.select("batch_id").distinct().collect()} == {5, 6}
