"""Runs of shifted batches, outcomes of corrections and changed labels.  All
rows are made up for the test."""

import datetime as dt
import itertools
import random

import pytest

from qcspark.operators import comparisons, corrections, shifts
from qcspark.plans.analysis import analyse, reliable_checkpoint
from qcspark.sources.tables import RESULT_CORRECTIONS_SCHEMA
from tests.fixtures import fixture_df, fixture_rows, replace

DAY = dt.datetime(2025, 1, 1)


@pytest.mark.parametrize("block_rows", [1, 4, 1000])
def test_runs_equal_brute_force_also_across_blocks(spark, block_rows):
    random.seed(3)
    rows = []
    for product in ("a", "b", "c"):
        level = 100.0
        for k in range(60):
            level = random.choice([level] * 6 + [99.0, 101.0, 100.0, float("nan"), None, 100.0000001])
            rows.append((product, None if k == 59 else DAY + dt.timedelta(days=k // 2), f"b{k:02}", level))
    batches = spark.createDataFrame(rows, "product string, test_date timestamp_ntz, batch_id string, mean_assay_pct double")
    limits = spark.createDataFrame([("a", 100.0), ("b", 100.0)], "product string, reference_mean double")
    side = lambda r: "above" if r[3] and r[3] > 100.5 else "below" if r[3] and r[3] < 99.5 else None
    wanted = []
    for (product, way), run in itertools.groupby([r for r in rows if r[0] != "c"], key=lambda r: (r[0], side(r))):
        run = list(run)
        if way and len(run) >= 3:
            wanted.append((product, *run[0][1:3], *run[-1][1:3], way, len(run), 1.0 if way == "above" else -1.0))
    got = shifts.sustained_shifts(batches, limits, reliable_checkpoint(spark), 3, block_rows).collect()
    assert wanted and sorted(map(tuple, got), key=repr) == sorted(wanted, key=repr)


def test_every_correction_has_one_outcome(spark):
    rows = fixture_rows()
    rows.append(rows[8][:5] + (1.0,) + rows[8][6:])  # sample B3-3 arrives with two results
    later = DAY + dt.timedelta(days=1)
    given = [
        (1, "B1-1", None, later), (2, "nowhere", 5.0, DAY), (3, "B3-3", 100.0, DAY), (4, "B1-1", 99.0, DAY),
        (5, "B1-1", 120.0, DAY), (6, "B2-2", 100.0, DAY), (7, "nowhere", None, DAY),
    ]
    given = spark.createDataFrame([(i, s, v, "r", "b", at) for i, s, v, at in given], RESULT_CORRECTIONS_SCHEMA)
    delivered = fixture_df(spark, rows)
    analysed = analyse(delivered).analysed
    got = {r.correction_id: (r.outcome, r.original_result_pct, r.original_status, r.corrected_status)
           for r in corrections.correction_audit(given, delivered, analysed).collect()}
    assert got == {
        1: ("no_value", 100.0, "PASS", None), 2: ("unknown_sample", None, None, None), 3: ("not_analysed", None, None, None),
        4: ("superseded", 100.0, "PASS", None), 5: ("applied", 100.0, "PASS", "OOS"), 6: ("applied", 103.0, "OOT", "PASS"),
        7: ("no_value", None, None, None),
    }


def test_changed_and_vanished_labels(spark):
    rows = fixture_rows()
    earlier = analyse(fixture_df(spark, rows)).analysed
    # Later deliveries widen the limits of P1 and contradict one result.
    wide = [r[:0] + (f"new{k}",) + r[1:5] + (97.0 + 6 * (k % 2),) + r[6:] for k, r in enumerate(rows[:20])]
    present = analyse(fixture_df(spark, rows + wide + [replace(rows, "B1-1", assay_result_pct=99.0)[0]])).analysed
    got = {r.sample_id: (r.earlier_status, r.present_status, r.present_upper is None) for r in comparisons.relabelled_results(earlier, present).collect()}
    assert got == {"B1-1": ("PASS", None, True), "B2-2": ("OOT", "PASS", False), "B4-1": ("OOT", "PASS", False)}
