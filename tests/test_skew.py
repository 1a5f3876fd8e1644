"""Hot keys: one sample_id carries a third of all rows and one product
most of the rest.  Results must equal a brute-force count.  The rows are
made up for the test."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from qcspark.config import REQUIRED_COLUMNS
from qcspark.operators.validation import accepted_results, quarantined_results
from qcspark.plans.analysis import analyse
from qcspark.sources.tables import ASSAY_RESULTS_SCHEMA


def _rows(n=6000, seed=11):
    rnd = random.Random(seed)
    hot = ("S-HOT", "B-HOT", "P-BIG", dt.datetime(2025, 3, 1), 1.0, 100.5, 97.0, 103.0, "AN-1", "I-1")
    rows = []
    for i in range(n):
        if i % 3 == 0:
            base = hot
        else:
            product = "P-BIG" if rnd.random() < 0.8 else rnd.choice(["P-A", "P-B", None])
            b = rnd.randint(1, 300)
            base = (f"S-{i}", f"B-{b}", product, dt.datetime(2025, 1, 1) + dt.timedelta(days=b % 90), float(1 + i % 3),
                    round(rnd.gauss(100, 1.2), 3), 97.0, 103.0, "AN-2", rnd.choice(["I-1", "I-2"]))
        rows.append(base + (None, f"f{i % 7}.csv", dt.datetime(2025, 4, 1)))
    return rows


def test_hot_sample_collapses_and_a_late_conflict_rejects_it(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, ASSAY_RESULTS_SCHEMA).repartition(9)
    accepted = {r["sample_id"] for r in accepted_results(df).collect()}
    assert "S-HOT" in accepted and len(accepted) == len({r[0] for r in rows})
    conflict = rows[0][:5] + (100.6,) + rows[0][6:]
    df2 = spark.createDataFrame(rows + [conflict], ASSAY_RESULTS_SCHEMA).repartition(9)
    q = quarantined_results(df2).groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in q} == {"key_conflict": 2001}
    assert "S-HOT" not in {r["sample_id"] for r in accepted_results(df2).collect()}


def test_hot_product_limits_and_batches_equal_brute_force(spark):
    rows = _rows()
    a = analyse(spark.createDataFrame(rows, ASSAY_RESULTS_SCHEMA).repartition(9))
    unique = {r[0]: r[:10] for r in rows}
    by_product = defaultdict(list)
    for r in unique.values():
        if r[2] is not None and r[6] <= r[5] <= r[7]:
            by_product[r[2]].append(r[5])
    limits = {r["product"]: r for r in a.limits.collect()}
    for p, values in by_product.items():
        assert limits[p]["reference_n"] == len(values)
        assert abs(limits[p]["reference_mean"] - sum(values) / len(values)) < 1e-9
    batches = defaultdict(int)
    for r in unique.values():
        batches[(r[2], r[1], r[3])] += 1
    got = {(r["product"], r["batch_id"], r["test_date"]): r["result_count"] for r in a.batches.collect()}
    assert got == dict(batches)
    assert a.analysed.agg(F.count(F.lit(1))).first()[0] == len(unique)
    assert set(a.analysed.columns) >= set(REQUIRED_COLUMNS)


def test_written_versions_give_the_same_accepted_results_without_sorting_rows(spark, tmp_path):
    rows = _rows()
    odd = [rows[3][:5] + (x,) + rows[3][6:] for x in (float("nan"), None, -0.0)]
    odd = [(f"S-ODD-{k % 2}", *r[1:]) for k, r in enumerate(odd * 2)] + [(None, *rows[5][1:])]
    df = spark.createDataFrame(rows + odd, ASSAY_RESULTS_SCHEMA).repartition(9)
    plans = []

    def checkpoint(table):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        table.write.parquet(str(tmp_path / str(len(plans))))
        return spark.read.parquet(str(tmp_path / str(len(plans))))

    written = accepted_results(df, checkpoint=checkpoint)
    assert sorted(map(str, written.collect())) == sorted(map(str, accepted_results(df).collect()))
    assert plans and not any("SortAggregate" in plan for plan in plans)
