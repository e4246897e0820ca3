"""Fault costs, location suggestions and volume shifts against plain versions. Names are made up."""

import itertools
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixtures import make_tables
from settlekit.operators import cleaning
from settlekit.plans import audits, faults, shifts, suggestions
from settlekit.plans import settlement as S
from settlekit.sources.registry import load_registry
from settlekit.sources.tables import Tables


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_fault_costs_equal_one_settlement_per_step(spark, data_root, folder):
    tables = Tables.from_folder(spark, f"{data_root}/{folder}")
    raw = tables.prints
    content = ["location", "machine_code", "doc_type", "doc_number", "doc_owner", "issued_at", "applicant", "kinship", "print_status"]
    dated = raw.where("NOT coalesce(issued_at > exported_at OR issued_at < exported_at - INTERVAL 60 DAYS, false)")
    trimmed = dated.withColumn("location", F.trim("location"))
    spelt = trimmed.withColumns({c: F.lower(F.trim(c)) for c in ("doc_type", "print_status")})
    steps = [raw, dated, *(x.dropDuplicates(content) for x in (dated, trimmed, spelt))]
    want, before = [], None
    for k, (name, prints) in enumerate(zip(faults.STEPS, steps), 1):
        docs = cleaning.clean_prints(prints)
        total = S.grand_total(S.ledger_columns(S.settlement_panel(tables, docs=docs, trim=k >= 4))).first()
        want.append((k, name, docs.count(), total["ledger_rows"], total["earned"], total["payable"], total["payable"] - (before or total["payable"])))
        before = total["payable"]
    assert sorted(tuple(r) for r in faults.data_fault_costs(tables).collect()) == want


def test_fault_costs_without_documents(spark):
    got = [tuple(r) for r in faults.data_fault_costs(make_tables(spark, [], {})).orderBy("step_no").collect()]
    assert got == [(k, name, 0, 0, Decimal(0), Decimal(0), Decimal(0)) for k, name in enumerate(faults.STEPS, 1)]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_near_names_are_found_at_every_length(spark):
    draw = random.Random(8)
    names = ["", "a", "ab", "مول", "a b"] + ["".join(draw.choices("abc دم", k=n)) for n in (3, 4, 6, 12, 37, 38, 39, 40, 41, 42, 43, 90) for _ in range(3)]

    def edited(name):
        text = list(name)
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(text) + 1)
            text[at : at + draw.randrange(2)] = draw.choices("abcد", k=draw.randrange(2))
        return "".join(text)

    others = sorted({edited(n) for n in names for _ in range(8)})
    left, right = (spark.createDataFrame([(n,) for n in x], "name string") for x in (sorted(set(names)), others))
    want = {(a, b, d) for a, b in itertools.product(names, others) if (d := distance(a, b)) <= 2}
    assert {tuple(r) for r in suggestions.near_names(left, right).collect()} == want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_suggestions_equal_comparing_all_pairs(spark, data_root, folder):
    tables = Tables.from_folder(spark, f"{data_root}/{folder}")

    def fold(name):
        for a, b in zip("أإآىة", ["ا", "ا", "ا", "ي", "ه"]):
            name = name.lower().replace(a, b)
        return " ".join(x for x in name.split(" ") if x)

    missing = audits.unregistered_locations(tables).collect()
    used = {r[0] for r in S.documents(tables).select("location").distinct().collect()}
    registry = load_registry(tables.registry_docs, "forms").collect()
    want = [
        (m["location"], r["location"], d, r["machine_code"], r["machine_code"] in m["codes"], r["location"] in used, m["documents"])
        for m in missing for r in registry if (d := distance(fold(m["location"]), fold(r["location"]))) <= 2
    ]
    got = suggestions.location_suggestions(tables).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want)) and want


def every_division(n, start=0):
    """All lists of breaks that leave three weeks or more between them."""
    yield []
    for at in range(start + 3, n - 2):
        for rest in every_division(n, at):
            yield [at, *rest]


def test_breaks_equal_trying_all_divisions():
    draw = np.random.default_rng(9)
    series = [draw.poisson(draw.choice([2, 9, 30]), n) for n in (5, 6, 9, 13) for _ in range(12)]
    series += [np.array(x) for x in ([0] * 9, [1, 1, 1, 5, 5, 5], [0, 0, 0, 9, 9, 9, 0, 0, 0], [3] * 5 + [0] * 6, [0, 1, 0, 1, 0, 1, 0, 1])]
    for weeks in series:
        price = 1.5 * (np.diff(weeks) ** 2).mean() * np.log(len(weeks))
        cost = lambda b: sum(((s - s.mean()) ** 2).sum() for s in np.split(weeks, b)) + price * len(b)
        assert shifts.best_breaks(weeks) == min(every_division(len(weeks)), key=lambda b: (round(cost(b), 6), len(b), b))


def test_a_kiosk_that_falls_silent_is_found(spark):
    import datetime as dt

    days = [dt.date(2024, 1, 1) + dt.timedelta(days=k) for k in range(84)]
    spec = [(1, "A", d, "form_50", "printed", 5 if k < 42 else 0) for k, d in enumerate(days)] + [(2, "B", d, "form_50", "printed", 3) for d in days]
    got = shifts.volume_shifts(make_tables(spark, spec, {})).collect()
    assert [tuple(r) for r in got] == [(1, "A", dt.date(2024, 2, 12), 35.0, 0.0)]
    assert shifts.volume_shifts(make_tables(spark, [], {})).count() == 0
