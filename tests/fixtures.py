"""Small hand-built inputs. Names, places and serials are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import SparkSession

from settlekit import schemas
from settlekit.sources.tables import Tables

RATES = [("form_50", Decimal("5.00")), ("form_125", Decimal("10.00")), ("form_175", Decimal("10.00"))]
HOLIDAYS = [(dt.date(2024, 1, 7), "Holiday A"), (dt.date(2024, 1, 25), "Holiday B")]


def registry_body(entries: dict) -> str:
    """entries: location -> (code, DeployDate, RemoveDate), all in the forms family."""
    forms = {
        loc: {"code": c, "name": f"Forms - {loc}", "DeployDate": d, "RemoveDate": r, "Status": "x"}
        for loc, (c, d, r) in entries.items()
    }
    return json.dumps({"forms": forms, "certificates": {"T": {"code": 9999, "name": "t", "DeployDate": "", "RemoveDate": "", "Status": ""}}})


def print_rows(spec):
    """spec: (code, location, day, doc_type, status, copies) -> raw print rows."""
    rows = []
    n = 0
    for code, loc, day, doc_type, status, copies in spec:
        for i in range(copies):
            n += 1
            ts = dt.datetime.combine(day, dt.time(9, 0)) + dt.timedelta(minutes=i)
            rows.append(
                (n, loc, code, doc_type, f"D-{n}", "Owner", ts, "Applicant", "self", status,
                 "export-1.xls", ts + dt.timedelta(days=1))
            )
    return rows


def make_tables(spark: SparkSession, spec, registry: dict, holidays=HOLIDAYS, rates=RATES) -> Tables:
    return Tables(
        prints=spark.createDataFrame(print_rows(spec), schemas.PRINTS),
        registry_docs=spark.createDataFrame(
            [(1, dt.datetime(2024, 1, 1), registry_body(registry))], schemas.REGISTRY_DOCS
        ),
        export_sheets=spark.createDataFrame([], schemas.EXPORT_SHEETS),
        rate_card=spark.createDataFrame(rates, schemas.RATE_CARD),
        holidays=spark.createDataFrame(holidays, schemas.HOLIDAYS),
    )


D = dt.date
GOLDEN_SPEC = [
    (1001, "A", D(2024, 1, 4), "form_125", "printed", 41),
    (1001, "A", D(2024, 1, 5), "form_50", "printed", 3),
    (1001, "A", D(2024, 1, 6), "form_50", "printed", 80),
    (1001, "A", D(2024, 1, 7), "form_175", "printed", 2),
    (1001, "A", D(2024, 1, 8), "form_50", "cancelled", 2),
    (1002, "B", D(2024, 1, 4), "form_125", "printed", 50),
    (1002, "B", D(2024, 1, 5), "form_50", "printed", 1),
    (1002, "B", D(2024, 1, 6), "form_50", "printed", 1),
    (1002, "B", D(2024, 1, 8), "form_175", "printed", 1),
    (1003, "C", D(2024, 1, 4), "form_50", None, 1),
    (1005, "E", D(2024, 1, 4), "form_50", "printed", 1),
    (9999, "T", D(2024, 1, 9), "form_50", "printed", 5),
]
GOLDEN_REGISTRY = {
    "A": (1001, "1-12-2023", ""),
    "B": (1002, "5-1-2024", "6-1-2024"),
    "D": (1004, "1-12-2023", ""),
    "E": (1005, "", ""),
}
