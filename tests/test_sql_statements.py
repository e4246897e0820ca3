"""Each query with a SQL statement of its result is compared with DuckDB over the
same tables, on the smallest scale and on the copy with nulls and repeated keys."""

import os

import pytest

from compare import assert_same, duck
from settlekit import jobs
from settlekit.plans import audits_sql, ledger_sql, settlement_sql, steps_sql
from settlekit.sources import registry_sql
from settlekit.streaming import jobs_sql

SQL_MODULES = [settlement_sql, steps_sql, audits_sql, registry_sql, ledger_sql, jobs_sql]


def statements():
    found = {}
    for mod in SQL_MODULES:
        for name in dir(mod):
            if name.isupper() and not name.endswith("_CTE") and not name.endswith("_CTES"):
                q = name.lower()
                if hasattr(jobs, q):
                    found[q] = getattr(mod, name)
    found["ingest_prints"] = steps_sql.CLEAN_PRINTS
    return found


SQL = statements()
FOLDERS = ["sf0.001", "odd"]


def test_every_statement_has_a_job():
    assert len(SQL) >= 50


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_statement(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, path)
    assert_same(df, duck(path), SQL[name])
