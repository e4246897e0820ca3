"""Stored ledger versions: changes between them, and that equal parts are not read."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from settlekit.plans import versions
from settlekit.schemas import LEDGER_COLUMNS

D = dt.date
TYPES = "machine_code bigint, location string, day date, earned decimal(18,2), day_name string, day_status string, machine_status string, payable decimal(18,2)"


def ledger(spark, changes=(), kiosks=range(40), days=(D(2024, 1, 30), D(2024, 1, 31), D(2024, 2, 1))):
    rows = {(k, f"Site {k}", d): (k + d.day, "Thursday", "regular", "active", 50) for k in kiosks for d in days}
    rows |= dict(changes)
    return spark.createDataFrame([], TYPES).union(
        spark.createDataFrame([(*key, *v) for key, v in rows.items() if v], TYPES.replace("decimal(18,2)", "int"))
        .withColumn("earned", F.col("earned").cast("decimal(18,2)"))
        .withColumn("payable", F.col("payable").cast("decimal(18,2)"))
    ).select(*LEDGER_COLUMNS)


def test_changes_are_exactly_the_rows_that_differ(spark, workdir):
    day = D(2024, 1, 31)
    changes = {
        (3, "Site 3", day): (99, "Thursday", "regular", "active", 99),  # other amounts
        (4, "Site 4", day): (35, "Thursday", "regular", None, 50),  # a status gone
        (5, "Site 5", day): None,  # no longer in the ledger
        (77, "Site 77", day): (1, "Thursday", "regular", "active", 50),  # a new kiosk
    }
    versions.store_version(ledger(spark), f"{workdir}/old")
    versions.store_version(ledger(spark, changes).repartition(5), f"{workdir}/new")
    got = versions.ledger_changes(spark, f"{workdir}/old", f"{workdir}/new")
    assert {(r.machine_code, r.day, r.change, r.payable_difference) for r in got.collect()} == {
        (3, day, "changed", 49), (4, day, "changed", 0), (5, day, "removed", -50), (77, day, "added", 50)
    }
    # Nothing changed in February, and at most one group of kiosks for each change in January.
    parts = versions.changed_parts(spark, f"{workdir}/old", f"{workdir}/new").collect()
    assert {p.month for p in parts} == {D(2024, 1, 1)} and len(parts) <= 4
    read = {f.split("/ledger/")[1].rsplit("/", 1)[0] for f in files_read(got)}
    assert read == {f"month={p.month}/kiosk_group={p.kiosk_group}" for p in parts}


def files_read(df):
    """Files that the plan's scans select after partition pruning."""
    plan, found = df._jdf.queryExecution().sparkPlan(), []
    leaves = plan.collectLeaves()
    for i in range(leaves.size()):
        partitions = leaves.apply(i).inputRDDs().head().partitions()
        for partition in partitions:
            found += [f.urlEncodedPath() for f in partition.files()]
    return found


def test_equal_and_empty_versions(spark, workdir):
    versions.store_version(ledger(spark), f"{workdir}/one")
    versions.store_version(ledger(spark).orderBy(F.desc("day")), f"{workdir}/same")
    versions.store_version(ledger(spark).limit(0), f"{workdir}/empty")
    assert versions.ledger_changes(spark, f"{workdir}/one", f"{workdir}/same").count() == 0
    removed = versions.ledger_changes(spark, f"{workdir}/one", f"{workdir}/empty")
    assert {r["change"]: r["count"] for r in removed.groupBy("change").count().collect()} == {"removed": 120}
    with pytest.raises(AnalysisException):
        versions.store_version(ledger(spark), f"{workdir}/one")  # a version is never written again
