"""Positions and lags from range partitioning equal a plain sort."""

import random

from pyspark.sql import functions as F

from qcspark.operators.ordering import assign_group_index, assign_positions, previous_in_order
from qcspark.plans.analysis import reliable_checkpoint


def _rows(n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # a third of the rows share one hot group
        g = "hot" if i % 3 == 0 else rnd.choice(["a", "b", None, "B", " a"])
        rows.append((g, rnd.randint(0, 50) if rnd.random() > 0.05 else None, f"k{i:05d}", float(i)))
    return rows


def _key(v):
    return (v is None, v)


def test_positions_equal_sorted_order(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, t int, k string, v double").repartition(7)
    got = {r["k"]: r["position"] for r in assign_positions(df, ["g", "t", "k"], reliable_checkpoint(spark), num_partitions=5).collect()}
    expected = sorted(rows, key=lambda r: (_key(r[0]), _key(r[1]), r[2]))
    assert got == {r[2]: i for i, r in enumerate(expected)}


def test_group_index_and_lag_equal_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, t int, k string, v double").repartition(6)
    ckpt = reliable_checkpoint(spark)
    idx = {r["k"]: r["i"] for r in assign_group_index(df, ["g"], ["t", "k"], ckpt, "i").collect()}
    lag = {r["k"]: r["prev"] for r in previous_in_order(df, "g", ["t", "k"], "v", ckpt, "prev").collect()}
    groups = {}
    for r in sorted(rows, key=lambda r: (_key(r[1]), r[2])):
        groups.setdefault(r[0], []).append(r)
    for members in groups.values():
        for i, r in enumerate(members):
            assert idx[r[2]] == i
            assert lag[r[2]] == (members[i - 1][3] if i else None)


def test_positions_do_not_depend_on_partitioning(spark):
    rows = _rows(800, seed=9)
    ckpt = reliable_checkpoint(spark)
    results = []
    for parts in (1, 3, 11):
        df = spark.createDataFrame(rows, "g string, t int, k string, v double").repartition(parts)
        results.append(sorted(map(tuple, assign_positions(df, ["g", "t", "k"], ckpt, num_partitions=parts + 1)
                                  .select("k", "position").collect())))
    assert results[0] == results[1] == results[2]


def test_control_chart_points_use_no_product_window(spark, sf_small):
    from qcspark.plans import jobs

    plan = jobs.control_chart_points(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan or "partitionBy" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert jobs.control_chart_points(spark, sf_small).where(F.col("observation_index") < 0).count() == 0


def test_review_order_writes_only_the_ids(spark):
    from qcspark.operators.reports import canonical_order

    rows = [(f"s{i}", "A" if i % 2 else "B", f"b{i % 3}", i % 5, 1.0) for i in range(50)]
    analysed = spark.createDataFrame(rows, "sample_id string, product string, batch_id string, test_date int, replicate double")
    written = []

    def checkpoint(df):
        written.append(set(df.columns))
        return reliable_checkpoint(spark)(df)

    got = {r.sample_id: r.position for r in canonical_order(analysed, checkpoint).collect()}
    assert got == {r[0]: i for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[3], r[2], r[4], r[0])))}
    assert written == [{"sample_id", "_rowid"}]
