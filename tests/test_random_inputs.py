"""Random dirty inputs: the Spark plans and the SQL statements must agree.

Kiosks, sites, statuses and dates are drawn from small made-up pools so that
collisions (repeated rows, shared sites, relocated codes, trailing spaces, unpriced
or mis-cased types, NULL keys) are frequent.
"""

import datetime as dt
import json
import tempfile
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import assert_same, duck
from settlekit import jobs, schemas
from settlekit.plans import audits_sql, settlement_sql

SITES = ["A", "A ", "B", "a_b", "<C>&"]
CODES = [1001, 1002, 1003, 9999]
TYPES = ["form_50", "form_125", "form_175", "Form_125", "form_50 ", "birth_certificate"]
STATUSES = ["printed", "cancelled", "Cancelled ", None, "other"]
DATES = ["", "1-1-2024", "05-01-2024", "10-1-2024", "3-1-2024"]

row = st.tuples(
    st.one_of(st.none(), st.sampled_from(SITES)),
    st.one_of(st.none(), st.sampled_from(CODES)),
    st.one_of(st.none(), st.sampled_from(TYPES)),
    st.integers(0, 12),
    st.integers(0, 23),
    st.sampled_from(STATUSES),
    st.integers(1, 3),
)
registry = st.dictionaries(
    st.sampled_from(SITES), st.tuples(st.sampled_from(CODES), st.sampled_from(DATES), st.sampled_from(DATES)), max_size=4
)


def write_tables(spark, rows, reg):
    folder = tempfile.mkdtemp(prefix="settlekit-random-", dir="/tmp")
    prints = []
    for i, (loc, code, typ, day, hour, status, copies) in enumerate(rows):
        issued = dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=day)
        for _ in range(copies):
            prints.append((i, loc, code, typ, f"N{i}", "o", issued, "a", None, status, f"f{i % 3}", issued + dt.timedelta(days=2)))
    body = json.dumps({"forms": {k: {"code": c, "name": "n", "DeployDate": d, "RemoveDate": r, "Status": ""} for k, (c, d, r) in reg.items()}})
    spark.createDataFrame(prints, schemas.PRINTS).coalesce(1).write.parquet(f"{folder}/prints.parquet")
    spark.createDataFrame([(1, dt.datetime(2024, 1, 1), body)], schemas.REGISTRY_DOCS).write.parquet(f"{folder}/registry_docs.parquet")
    spark.createDataFrame([], schemas.EXPORT_SHEETS).write.parquet(f"{folder}/export_sheets.parquet")
    spark.createDataFrame(
        [("form_50", Decimal("5.00")), ("form_125", Decimal("10.00")), ("form_175", Decimal("10.00"))], schemas.RATE_CARD
    ).write.parquet(f"{folder}/rate_card.parquet")
    spark.createDataFrame([(dt.date(2024, 1, 7), "h")], schemas.HOLIDAYS).write.parquet(f"{folder}/holidays.parquet")
    return folder


CHECKS = [
    ("settlement_ledger", settlement_sql.SETTLEMENT_LEDGER),
    ("settlement_report", settlement_sql.SETTLEMENT_REPORT),
    ("dedup_settlement_ledger", settlement_sql.DEDUP_SETTLEMENT_LEDGER),
    ("trimmed_settlement_ledger", settlement_sql.TRIMMED_SETTLEMENT_LEDGER),
    ("idle_streaks", audits_sql.IDLE_STREAKS),
    ("unregistered_locations", audits_sql.UNREGISTERED_LOCATIONS),
]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(row, min_size=0, max_size=25), reg=registry)
def test_random_inputs_agree_with_sql(spark, rows, reg):
    folder = write_tables(spark, rows, reg)
    con = duck(folder)
    for name, sql in CHECKS:
        assert_same(getattr(jobs, name)(spark, folder), con, sql)
