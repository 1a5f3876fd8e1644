"""Synthetic data, iterative limits and the approximate counts, checked
against brute force on small rows built here."""

import math
import random
import statistics

import pytest

from qcspark.operators import reports, synth
from qcspark.operators.limits import iterative_control_limits
from qcspark.plans.analysis import analyse, reliable_checkpoint
from qcspark.sources.tables import ASSAY_RESULTS_SCHEMA, PRODUCTS_SCHEMA

PRODUCTS = [
    ("B-2", "Compound two", "TAB", 100.0, 0.7, 97.5, 102.5, 3, None),
    ("A-1", "Compound one", "CAP", 99.5, 0.55, 98.0, 102.0, 2, None),
]


def _products(spark):
    return spark.createDataFrame(PRODUCTS, PRODUCTS_SCHEMA)


def test_sampling_plan_ids_and_dates(spark):
    plan = {r["sample_id"]: r for r in synth.sampling_plan(_products(spark), batches=18).collect()}
    assert len(plan) == 18 * 3 + 18 * 2
    r = plan["S-1007-2"]
    assert r["product"] == "A-1" and r["batch_id"] == "A-1-007" and r["replicate"] == 2.0
    assert str(r["test_date"]) == "2025-01-27 00:00:00"
    assert str(plan["S-2001-1"]["test_date"]) == "2025-03-04 00:00:00"


def test_seeded_measurements_reproducible_under_any_partitioning(spark):
    products = _products(spark)
    plan = synth.sampling_plan(products, batches=40)
    a = sorted(map(tuple, synth.seeded_measurements(plan.repartition(1), products, 7).collect()))
    b = sorted(map(tuple, synth.seeded_measurements(plan.repartition(9), products, 7).collect()))
    c = sorted(map(tuple, synth.seeded_measurements(plan, products, 8).collect()))
    assert a == b and a != c
    values = [r[7] for r in a if r[0] == "B-2"]
    assert abs(statistics.mean(values) - 100.0) < 0.25
    assert 0.5 < statistics.stdev(values) < 1.1
    assert {r[8] for r in a} <= {"AN-01", "AN-02", "AN-03", "AN-04"}
    assert {r[9] for r in a} == {"HPLC-01", "HPLC-02", "HPLC-03"}
    assert all(round(v, 3) == v for v in values)


def _brute_iterative(values, k=3.0):
    current = list(values)
    passes = removed = 0
    while True:
        n = len(current)
        mean = sum(current) / n
        sd = statistics.stdev(current) if n > 1 else None
        if sd is None:
            return mean, sd, n, passes, removed
        keep = [v for v in current if mean - k * sd <= v <= mean + k * sd]
        if len(keep) == n:
            return mean, sd, n, passes, removed
        passes += 1
        removed += n - len(keep)
        current = keep


def test_iterative_limits_equal_brute_force(spark):
    rnd = random.Random(5)
    rows, by_product = [], {}
    for p, n in (("P", 400), ("Q", 60), ("R", 1)):
        for i in range(n):
            v = round(rnd.gauss(100, 1), 3)
            if i % 37 == 0:
                v = round(v + rnd.choice([-1, 1]) * rnd.uniform(3, 4.5), 3)
            rows.append((f"{p}-{i}", "b", p, None, 1.0, v, 90.0, 110.0, "a", "i", None, "f", None))
            by_product.setdefault(p, []).append(v)
    rows = [r[:3] + (__import__("datetime").datetime(2025, 1, 1),) + r[4:] for r in rows]
    accepted = spark.createDataFrame(rows, ASSAY_RESULTS_SCHEMA)
    got = {r["product"]: r for r in iterative_control_limits(accepted, checkpoint=reliable_checkpoint(spark)).collect()}
    for p, values in by_product.items():
        mean, sd, n, passes, removed = _brute_iterative(values)
        r = got[p]
        assert (r["reference_n"], r["passes"], r["removed_n"]) == (n, passes, removed)
        assert r["reference_mean"] == pytest.approx(mean, abs=1e-9)
        assert (sd is None and r["reference_sd"] is None) or r["reference_sd"] == pytest.approx(sd, abs=1e-9)
    assert got["P"]["passes"] >= 1


def test_approx_batch_counts_within_tolerance(spark, sf_small):
    from qcspark.plans import jobs

    a = analyse(jobs.accepted_results(spark, sf_small))
    approx = {r["product"]: r for r in reports.approx_batch_counts(a.analysed).collect()}
    exact = {
        r["product"]: r["n"]
        for r in a.analysed.where("product IS NOT NULL").groupBy("product")
        .agg(__import__("pyspark.sql.functions", fromlist=["F"]).count_distinct("batch_id").alias("n")).collect()
    }
    for p, n in exact.items():
        est = approx[p]["approx_batch_count"]
        assert abs(est - n) <= 0.05 * n and (n == 0 or est >= 1)


def test_check_required_columns_reads_names_only(spark):
    from qcspark.operators.validation import check_required_columns

    row = check_required_columns(spark, ["sample_id", "Product", "extra"]).first()
    assert row["missing_count"] == 9 and row["missing_columns"][0] == "analyst_id"
    assert "product" in row["missing_columns"]
    assert math.isclose(check_required_columns(spark, list(ASSAY_RESULTS_SCHEMA.fieldNames())).first()["missing_count"], 0)


def test_approx_filter_kpis_within_tolerance(spark, sf_small):
    from qcspark.plans import jobs

    exact = {r["filter_id"]: r for r in jobs.filter_kpis(spark, sf_small).collect()}
    approx = {r["filter_id"]: r for r in jobs.approx_filter_kpis(spark, sf_small).collect()}
    assert exact.keys() == approx.keys()
    for fid, e in exact.items():
        a = approx[fid]
        assert (a["results"], a["oos_results"], a["oot_results"]) == (e["results"], e["oos_results"], e["oot_results"])
        if e["batches"] == 0:
            assert a["approx_batches"] == 0
        else:
            assert abs(a["approx_batches"] - e["batches"]) <= 0.05 * e["batches"]
