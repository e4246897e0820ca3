"""A five-day settlement computed by hand, covering every row of the payment rules."""

from decimal import Decimal

import pytest

from fixtures import D, GOLDEN_REGISTRY, GOLDEN_SPEC, HOLIDAYS, make_tables
from settlekit.plans import settlement as S
from settlekit.plans import steps as P


@pytest.fixture(scope="module")
def golden(spark):
    return make_tables(spark, GOLDEN_SPEC, GOLDEN_REGISTRY)


def test_ledger_cells(golden):
    rows = {(r.machine_code, r.day.day): (r.earned, r.payable, r.day_status, r.machine_status)
            for r in S.settlement_ledger(golden).collect()}
    assert len(rows) == 20
    expected = {
        1001: [(410, 410), (15, 15), (400, 400), (20, 20), (0, 400)],
        1002: [(500, 0), (5, 5), (5, 400), (0, 0), (10, 0)],
        1003: [(5, 400), (0, 0), (0, 400), (0, 0), (0, 400)],
        1005: [(5, 0), (0, 0), (0, 0), (0, 0), (0, 0)],
    }
    for code, cells in expected.items():
        for day, (earned, payable) in zip(range(4, 9), cells):
            got = rows[(code, day)]
            assert (got[0], got[1]) == (Decimal(earned), Decimal(payable)), (code, day, got)
    assert rows[(1001, 5)][2] == "weekly_off"
    assert rows[(1001, 7)][2] == "holiday"
    assert rows[(1003, 4)][3] is None
    assert rows[(1005, 4)][3] == "inactive"
    assert rows[(1002, 5)][3] == "active" and rows[(1002, 6)][3] == "active"
    assert rows[(1002, 4)][3] == "inactive" and rows[(1002, 8)][3] == "inactive"


def test_totals(golden):
    g = S.grand_total(S.settlement_ledger(golden)).first()
    assert (g.machines, g.ledger_rows, g.earned, g.payable) == (4, 20, Decimal(1375), Decimal(2850))
    totals = {r.machine_code: r.payable for r in S.machine_totals(S.settlement_ledger(golden)).collect()}
    assert totals == {1001: Decimal(1245), 1002: Decimal(405), 1003: Decimal(1200), 1005: Decimal(0)}


def test_report_agrees_with_ledger(golden):
    rep = {(r.machine_code, r.day): (r.earned, r.payable, r.n_total) for r in S.settlement_report(golden).collect()}
    led = {(r.machine_code, r.day): (r.earned, r.payable) for r in S.settlement_ledger(golden).collect()}
    assert {k: v[:2] for k, v in rep.items()} == led
    assert rep[(1001, D(2024, 1, 4))][2] == 41


def test_statements_total_row_last_per_machine(golden):
    st = S.machine_statements(S.settlement_ledger(golden)).collect()
    totals = {r.machine_code: r.payable for r in st if r.is_total}
    assert totals[1001] == Decimal(1245)
    assert all(r.day is None and r.earned is None for r in st if r.is_total)
    assert len(st) == 24


def test_empty_input_keeps_schema(spark):
    t = make_tables(spark, [(1001, "A", D(2024, 1, 4), "form_50", "cancelled", 3)], GOLDEN_REGISTRY)
    ledger = S.settlement_ledger(t)
    assert ledger.count() == 0
    assert ledger.columns == ["machine_code", "location", "day", "earned", "day_name", "day_status", "machine_status", "payable"]
    g = S.grand_total(ledger).first()
    assert (g.machines, g.ledger_rows, g.earned, g.payable) == (0, 0, 0, 0)


def test_holiday_on_friday_is_weekly_off(spark):
    t = make_tables(spark, [(1001, "A", D(2024, 1, 12), "form_50", "printed", 1)], GOLDEN_REGISTRY,
                    holidays=HOLIDAYS + [(D(2024, 1, 12), "Friday closure")])
    assert S.settlement_ledger(t).first().day_status == "weekly_off"


def test_unpriced_type_creates_machine_and_earns_nothing(spark):
    t = make_tables(spark, [(1001, "A", D(2024, 1, 4), "birth_certificate", "printed", 2),
                            (1001, "A", D(2024, 1, 6), "Form_125", "printed", 1)], GOLDEN_REGISTRY)
    rows = S.settlement_ledger(t).collect()
    assert len(rows) == 3 and all(r.earned == 0 for r in rows)
    rep = S.settlement_report(t).collect()
    assert all(r.n_form_50 == 0 and r.n_form_175 == 0 and r.n_total == 0 for r in rep)


def test_underscore_location_round_trips(spark):
    t = make_tables(spark, [(1001, "a_b & <c>", D(2024, 1, 4), "form_50", "printed", 1)], {})
    k = P.machine_keys(t).first()
    assert k.machine_key == "1001_a_b & <c>" and k.split_location == "a_b & <c>" and k.split_code == 1001
