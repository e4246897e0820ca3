"""Laws the settlement must satisfy on the given tables, whatever the data."""

import dataclasses

import pytest
from pyspark.sql import functions as F

from settlekit.plans import settlement as S
from settlekit.plans import steps as P
from settlekit.sources.registry import load_registry, registry_history
from settlekit.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables.from_folder(spark, f"{data_root}/odd")


def test_rows_are_machines_times_days(tables):
    ledger = S.settlement_ledger(tables)
    b = P.date_bounds_of(tables).first()
    machines = P.distinct_machines(tables).count()
    assert ledger.count() == machines * b.days


def test_densify_preserves_totals(tables):
    dense = P.densify_daily(tables).agg(F.sum("documents"), F.sum("earned")).first()
    sparse = P.daily_commission(tables).agg(F.sum("documents"), F.sum("earned")).first()
    assert tuple(dense) == tuple(sparse)


def test_report_and_ledger_agree(tables):
    rep = S.settlement_report(tables).select("machine_code", "location", "day", "earned", "payable")
    led = S.settlement_ledger(tables).select("machine_code", "location", "day", "earned", "payable")
    assert rep.exceptAll(led).count() == 0 and led.exceptAll(rep).count() == 0
    priced = P.clean_prints(tables).filter(F.col("doc_type").isin("form_50", "form_125", "form_175")).count()
    assert S.settlement_report(tables).agg(F.sum("n_total")).first()[0] == priced


def test_totals_add_up(tables):
    ledger = S.settlement_ledger(tables)
    g = S.grand_total(ledger).first()
    assert S.machine_totals(ledger).agg(F.sum("payable")).first()[0] == g.payable
    assert S.monthly_settlement(ledger).agg(F.sum("payable")).first()[0] == g.payable


def test_input_order_and_splitting_do_not_matter(spark, tables):
    shuffled = dataclasses.replace(
        tables, prints=tables.prints.repartition(13).orderBy(F.rand(3))
    )
    a = S.settlement_ledger(tables)
    b = S.settlement_ledger(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dedup_never_earns_more(tables):
    key = ["machine_code", "location", "day"]
    d = S.dedup_settlement_ledger(tables).select(*key, F.col("earned").alias("d"))
    full = S.settlement_ledger(tables).select(*key, F.col("earned").alias("f"))
    assert d.join(full, key).filter(F.col("d") > F.col("f")).count() == 0


def test_current_history_equals_registry(tables):
    cur = registry_history(tables.registry_docs).filter("is_current").select(
        "family", "location", "machine_code", "name", "deploy_date", "remove_date", "status"
    )
    reg = load_registry(tables.registry_docs).drop("fetched_at")
    assert cur.exceptAll(reg).count() == 0 and reg.exceptAll(cur).count() == 0


def test_no_python_evaluation_or_cartesian_product_in_ledger_plan(tables):
    plan = S.settlement_ledger(tables)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
