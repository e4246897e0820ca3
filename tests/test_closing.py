"""Monthly closes against settling everything again at every close. Inputs are made up."""

import dataclasses
import datetime as dt
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fixtures import make_tables, registry_body
from settlekit import schemas
from settlekit.plans import closing
from settlekit.plans import settlement as S
from settlekit.sources.tables import Tables

D = dt.date


def next_month(m):
    return (m + dt.timedelta(days=32)).replace(day=1)


def at_close(tables, month):
    close = dt.datetime.combine(next_month(month).replace(day=6), dt.time())
    return dataclasses.replace(
        tables, prints=tables.prints.where(F.col("exported_at") < F.lit(close)), registry_docs=tables.registry_docs.where(F.col("fetched_at") < F.lit(close))
    )


def slowly(tables):
    """Adjustments and details by settling as known at each close."""
    first, last = tables.prints.agg(F.min(F.when(F.expr("print_status IS DISTINCT FROM 'cancelled' AND machine_code != 9999 AND location IS NOT NULL AND doc_type IS NOT NULL"), F.col("issued_at"))), F.max("exported_at")).first()
    month, last = first.date().replace(day=1), last.date().replace(day=1)
    old, paid, details = {}, {}, []
    while month <= last:
        new = {(r["machine_code"], r["location"], r["day"]): r for r in S.settlement_ledger(at_close(tables, month)).collect()}
        sums = defaultdict(lambda: [Decimal(0), Decimal(0)])
        for key in new.keys() | old.keys():
            after, before = (x[key]["payable"] if key in x else Decimal(0) for x in (new, old))
            if key[2] < month and after != before:
                sums[key[:2]][1] += after - before
                if key not in old:
                    cause = "machine" if any(k[2] == key[2] for k in old) else "span"
                else:
                    turned = (new[key]["machine_status"] == "inactive") != (old[key]["machine_status"] == "inactive")
                    documents = new[key]["earned"] != old[key]["earned"]
                    cause = "both" if documents and turned else "documents" if documents else "registry"
                details.append((month, *key, before, after, after - before, cause))
            elif month <= key[2] < next_month(month):
                sums[key[:2]][0] += after
        paid |= {(*k, month, c, a, c + a): 1 for k, (c, a) in sums.items() if c or a}
        old, month = new, next_month(month)
    return sorted(paid), sorted(details)


def restated(spark):
    """Late documents, a kiosk and days that appear late, and a registry that changes its mind."""
    jan, feb = D(2024, 1, 10), D(2024, 2, 12)
    spec = [(1, "A", jan, "form_125", "printed", 45), (2, "B", jan, "form_50", "printed", 1), (1, "A", feb, "form_50", "printed", 2)]
    tables = make_tables(spark, spec, {"A": (1, "1-1-2024", ""), "B": (2, "1-1-2024", "")})
    at = lambda day, hour=9: dt.datetime.combine(day, dt.time(hour))
    late = [
        (1, "A", at(D(2024, 1, 10)), "form_125", at(D(2024, 2, 20))),
        (2, "B", at(D(2024, 1, 15)), "form_175", at(D(2024, 2, 6), 0)),  # exported as January closes
        (3, "C", at(D(2024, 1, 20)), "form_50", at(D(2024, 3, 1))),
        (3, "C", at(D(2024, 1, 2)), "form_50", at(D(2024, 3, 20))),
        (2, "B", at(D(2024, 1, 16)), "form_125", at(D(2024, 3, 21))),
    ]
    rows = [(i, loc, code, kind, f"L-{i}", "Owner", day, "Applicant", "self", None, "late.xls", out) for i, (code, loc, day, kind, out) in enumerate(late)]
    docs = [
        (2, at(D(2024, 2, 10)), registry_body({"B": (2, "1-1-2024", "14-1-2024"), "A": (1, "1-1-2024", "")})),
        (3, at(D(2024, 3, 10)), registry_body({"A": (1, "11-1-2024", "")})),
        (4, at(D(2024, 3, 25)), registry_body({"B": (2, "1-1-2024", "")})),
    ]
    return dataclasses.replace(
        tables, prints=tables.prints.unionByName(spark.createDataFrame(rows, schemas.PRINTS)), registry_docs=tables.registry_docs.unionByName(spark.createDataFrame(docs, schemas.REGISTRY_DOCS))
    )


@pytest.mark.parametrize("source", ["made up", "odd"])
def test_closes_equal_settling_again(spark, data_root, source):
    tables = restated(spark) if source == "made up" else Tables.from_folder(spark, f"{data_root}/{source}")
    paid, details = slowly(tables)
    changes = closing.payment_changes(tables).cache()
    assert sorted(tuple(r) for r in closing.monthly_close_adjustments(changes).collect()) == paid
    got = sorted(tuple(r) for r in closing.adjustment_details(changes).collect())
    assert got == details
    if source == "made up":
        assert {r[-1] for r in got} == {"span", "machine", "documents", "registry", "both"}


def test_final_closes_are_never_written_again(spark, workdir):
    tables = restated(spark)
    until = lambda day: dataclasses.replace(tables, prints=tables.prints.where(F.col("exported_at") < F.lit(day)))
    closing.close_months(spark, until(D(2024, 2, 25)), workdir)
    assert closing.closed_through(spark, workdir) == D(2024, 1, 1)
    files = lambda: {p: p.stat().st_mtime_ns for t in ("ledgers", "adjustments") for p in Path(workdir, t, "month=2024-01-01").iterdir()}
    before = files()
    closing.close_months(spark, tables, workdir)
    assert before and files() == before
    paid, _ = slowly(tables)
    assert sorted(tuple(r) for r in closing.read_adjustments(spark, workdir).collect()) == paid
    known = {(r["machine_code"], r["location"], r["day"]): r["payable"] for r in closing.ledger_at_close(spark, workdir, D(2024, 2, 1)).collect()}
    want = S.settlement_ledger(at_close(tables, D(2024, 2, 1))).where("day < '2024-03-01'").collect()
    assert known == {(r["machine_code"], r["location"], r["day"]): r["payable"] for r in want}


def test_no_prints_no_closes(spark, workdir):
    tables = make_tables(spark, [], {"A": (1, "", "")})
    closing.close_months(spark, tables, workdir)
    assert closing.read_adjustments(spark, workdir).count() == 0 and closing.closed_through(spark, workdir) is None
