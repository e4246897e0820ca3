"""Approximate, sampled, graph, restatement and forecast queries against exact or
brute-force versions computed on small data."""

import dataclasses
import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from settlekit import jobs
from settlekit.operators.graph import bipartite_components, component_summary
from settlekit.operators.sampling import sample_size, stratified_sample
from settlekit.plans import audits as A
from settlekit.plans import settlement as S
from settlekit.plans import steps as P
from settlekit.plans.forecast import forecast_documents, weekday_mean_baseline
from settlekit.plans.restatement import late_file_restatement
from settlekit.sources.tables import Tables


@pytest.fixture(scope="module")
def t01(spark, data_root):
    return Tables.from_folder(spark, f"{data_root}/sf0.01")


def test_approx_distinct_within_bounds(t01):
    kept = A.kept_prints(t01)
    exact = {
        (r.location, r.month): r.n
        for r in kept.filter(F.col("doc_owner").isNotNull()).groupBy(
            "location", F.trunc("day", "month").alias("month")
        ).agg(F.count_distinct("doc_owner").alias("n")).collect()
    }
    for r in A.approx_distinct_owners(t01).collect():
        assert abs(r.owners_est - exact[(r.location, r.month)]) <= 0.05 * exact[(r.location, r.month)]
    exact_docs = {
        r.month: r.n
        for r in kept.filter(F.col("doc_number").isNotNull()).groupBy(
            F.trunc("day", "month").alias("month")
        ).agg(F.count_distinct("doc_number").alias("n")).collect()
    }
    for r in A.approx_distinct_documents(t01).collect():
        assert abs(r.documents_est - exact_docs[r.month]) <= 0.02 * exact_docs[r.month]


def test_approx_quantiles_rank_condition(t01):
    values = defaultdict(list)
    for r in P.densify_daily(t01).collect():
        values[(r.machine_code, r.location)].append(r.earned)
    for r in A.approx_earned_quantiles(t01).collect():
        v = sorted(values[(r.machine_code, r.location)])
        n = len(v)
        assert r.days == n
        tol = max(1, 0.01 * n)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert any(abs(k - target) <= tol for k in ranks)


def test_stratified_sample_is_exact_with_a_hot_stratum(spark):
    # Made-up rows: one stratum holds most rows, plus many tiny strata and copies.
    rows = [("hot", i % 50) for i in range(20000)] + [(f"s{i}", i) for i in range(300)] + [("dup", 1)] * 7
    df = spark.createDataFrame(rows, "k string, v long").repartition(6)
    sample = stratified_sample(df, ["k"], 0.01, seed=5)
    got = Counter(r.k for r in sample.collect())
    want = Counter(r[0] for r in rows)
    assert got == Counter({k: sample_size(n, 0.01) for k, n in want.items()})
    again = stratified_sample(df, ["k"], 0.01, seed=5)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, sample.collect()))
    # Sampled rows come from the input bag.
    assert not (Counter(map(tuple, sample.collect())) - Counter(rows))


def test_audit_extract_sizes(spark, data_root, t01):
    ext = jobs.sampled_audit_extract(spark, f"{data_root}/sf0.01")
    per = Counter((r.machine_code, r.location) for r in ext.collect())
    sizes = {(r.machine_code, r.location): r.documents for r in P.distinct_machines(t01).collect()}
    assert per == Counter({k: sample_size(n, 0.01) for k, n in sizes.items()})


def test_components_match_union_find(spark, t01):
    edges = [(r.machine_code, r.location) for r in P.distinct_machines(t01).collect()]
    # Extra made-up edges chaining codes through shared sites.
    edges += [(1, "x"), (2, "x"), (2, "y"), (3, "y"), (4, "z")]
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            a = parent[a]
        return a

    for c, loc in edges:
        parent[find(("c", c))] = find(("l", loc))
    groups = defaultdict(list)
    for c, loc in edges:
        groups[find(("c", c))].append((c, loc))
    expected = {}
    for members in groups.values():
        gid = min(c for c, _ in members)
        for c, loc in members:
            expected[(c, loc)] = (gid, len(members), len({m for m, _ in members}))
    df = spark.createDataFrame(edges, "machine_code long, location string")
    got = {
        (r.machine_code, r.location): (r.group_id, r.group_pairs, r.group_codes)
        for r in component_summary(bipartite_components(df)).collect()
    }
    assert got == expected


def test_restatement_matches_settling_each_month_at_its_close(spark, data_root):
    t = Tables.from_folder(spark, f"{data_root}/sf0.001")
    got = {(r.machine_code, r.location, r.month): (r.payable_at_close, r.payable_final, r.late_rows)
           for r in late_file_restatement(t).collect()}
    final = {(r.machine_code, r.location, r.month): r.payable
             for r in S.monthly_settlement(S.settlement_ledger(t)).collect()}
    expected = {}
    for m in sorted({k[2] for k in final}):
        nxt = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        close = dt.datetime.combine(nxt + dt.timedelta(days=5), dt.time())
        sub = dataclasses.replace(t, prints=t.prints.filter(F.col("exported_at") < F.lit(close)))
        at = {(r.machine_code, r.location): r.payable
              for r in S.monthly_settlement(S.settlement_ledger(sub)).filter(F.col("month") == F.lit(m)).collect()}
        late = Counter(
            (r.machine_code, r.location)
            for r in A.kept_prints(t).filter(
                (F.trunc("day", "month") == F.lit(m)) & (F.col("exported_at") >= F.lit(close))
            ).collect()
        )
        for k in set(at) | {k[:2] for k in final if k[2] == m}:
            a, f, n = at.get(k, 0), final.get((*k, m), 0), late.get(k, 0)
            if f != a or n:
                expected[(*k, m)] = (a, f, n)
    assert got == expected


def test_forecast_beats_weekday_mean_on_held_out_weeks(spark, t01):
    dense = P.densify_daily(t01)
    last = dense.agg(F.max("day")).first()[0]
    actual = {(r.machine_code, r.location, r.day): r.documents for r in dense.collect()}
    err_model = err_base = 0.0
    for weeks_back in (1, 2, 3):
        as_of = last - dt.timedelta(days=7 * weeks_back)
        fc = {(r.machine_code, r.location, r.day): r.forecast for r in forecast_documents(dense, as_of).collect()}
        base = {(r.machine_code, r.location, r.day): r.baseline for r in weekday_mean_baseline(dense, as_of).collect()}
        assert fc and all(v >= 0 and math.isfinite(v) for v in fc.values())
        for k, v in fc.items():
            err_model += abs(v - actual[k])
            err_base += abs(base[k] - actual[k])
    assert err_model < err_base


def test_global_position_matches_sorted_order(spark):
    from settlekit.operators.ordering import global_position

    # Made-up keys with ties on the first column and a skewed key range.
    rows = [(i % 7 if i % 3 else 1, f"k{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "a long, b string")
    got = [(r.a, r.b, r.position) for r in global_position(df, ["a", "b"], partitions=5).collect()]
    want = [(a, b, i + 1) for i, (a, b) in enumerate(sorted(rows))]
    assert sorted(got, key=lambda x: x[2]) == want


def test_audit_extract_repeats_under_other_splits(spark, data_root):
    folder = f"{data_root}/sf0.01"
    first = sorted(map(tuple, jobs.sampled_audit_extract(spark, folder).collect()))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        again = sorted(map(tuple, jobs.sampled_audit_extract(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert first == again


def _python_anomalies(dense_rows, threshold=3.5):
    by_kiosk = defaultdict(list)
    for r in dense_rows:
        by_kiosk[(r.machine_code, r.location)].append(r)
    flagged = set()
    for key, rows in by_kiosk.items():
        active = [r.day for r in rows if r.documents > 0]
        if not active:
            continue
        lo, hi = min(active), max(active)
        groups = defaultdict(list)
        for r in rows:
            if lo <= r.day <= hi:
                groups[r.day.strftime("%A")].append(r)
        for wd, g in groups.items():
            vals = sorted(r.documents for r in g)
            n = len(vals)
            if n < 4:
                continue
            med = vals[math.ceil(0.5 * n) - 1]
            dev = sorted(abs(v - med) for v in vals)
            mad = dev[math.ceil(0.5 * n) - 1]
            for r in g:
                score = (r.documents - med) / (1.4826 * mad + 1.0)
                if abs(score) > threshold:
                    flagged.add((key[0], key[1], r.day))
    return flagged


def test_volume_anomalies_match_python(spark, t01):
    from settlekit.plans.forecast import volume_anomalies

    dense = P.densify_daily(t01)
    got = {(r.machine_code, r.location, r.day) for r in volume_anomalies(dense).collect()}
    assert got == _python_anomalies(dense.collect())


def test_volume_anomalies_flag_a_spike(spark):
    from settlekit.plans.forecast import volume_anomalies

    # Made-up panel: a steady kiosk with one spike, and a quiet kiosk with a single print.
    start = dt.date(2024, 1, 1)
    rows = []
    for i in range(70):
        day = start + dt.timedelta(days=i)
        rows.append((1, "steady", day, 100 if i == 35 else 10 + (i % 3)))
        rows.append((2, "quiet", day, 1 if i == 20 else 0))
    dense = spark.createDataFrame(rows, "machine_code long, location string, day date, documents long")
    got = {(r.machine_code, r.day, r.direction) for r in volume_anomalies(dense).collect()}
    assert (1, start + dt.timedelta(days=35), "high") in got
    assert all(code == 1 for code, _, _ in got)
