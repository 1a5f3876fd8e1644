"""The hand-computed fixture and one case per edge rule."""

import math

import pytest
from pyspark.sql import functions as F

from qcspark.config import QCConfig
from qcspark.operators import batches as batch_ops
from qcspark.operators import reports
from qcspark.operators.classify import approved_limit_classification
from qcspark.operators.validation import accepted_results, quarantined_results
from qcspark.plans.analysis import analyse, reliable_checkpoint
from tests.fixtures import (
    EXPECTED_BATCHES,
    EXPECTED_INSTRUMENTS,
    EXPECTED_LIMITS,
    EXPECTED_RATES,
    fixture_df,
    fixture_rows,
    replace,
)


def by(rows, key):
    return {r[key]: r for r in rows}


@pytest.fixture(scope="module")
def analysis(spark):
    return analyse(fixture_df(spark))


def test_limits_match_hand_computation(analysis):
    limits = by(analysis.limits.collect(), "product")
    for product, (n, mean, sd, lo, hi) in EXPECTED_LIMITS.items():
        row = limits[product]
        assert row["reference_n"] == n
        assert row["reference_mean"] == pytest.approx(mean, abs=1e-9)
        assert row["reference_sd"] == pytest.approx(sd, abs=1e-6)
        assert row["control_lower_3sd"] == pytest.approx(lo, abs=1e-6)
        assert row["control_upper_3sd"] == pytest.approx(hi, abs=1e-6)


def test_batches_match_hand_computation(spark, analysis):
    rows = by(analysis.batches.collect(), "batch_id")
    assert len(rows) == 9
    changes = by(reports.batch_over_batch(analysis.batches, reliable_checkpoint(spark)).collect(), "batch_id")
    for batch, (mean, oos, oot, status, change) in EXPECTED_BATCHES.items():
        r = rows[batch]
        assert r["mean_assay_pct"] == pytest.approx(mean, abs=5e-4)
        assert (r["oos_count"], r["oot_count"], r["batch_status"]) == (oos, oot, status)
        assert r["result_count"] == 3
        c = changes[batch]["change_from_previous"]
        assert (c is None and change is None) or c == pytest.approx(change, abs=1e-9)


def test_product_rates_and_instrument_signal(analysis):
    rates = by(reports.product_rates(analysis.analysed).collect(), "product")
    for product, expected in EXPECTED_RATES.items():
        r = rates[product]
        assert (r["total_results"], r["oos_results"], r["oos_rate_pct"], r["oot_results"]) == expected
    signal = by(reports.instrument_signal(analysis.analysed).collect(), "instrument_id")
    for inst, expected in EXPECTED_INSTRUMENTS.items():
        r = signal[inst]
        assert (r["result_count"], r["mean_assay_pct"], r["flagged_results"]) == expected


def test_status_never_both_and_rows_preserved(analysis):
    rows = analysis.analysed.collect()
    assert len(rows) == 27
    assert not any(r["is_oos"] and r["is_oot"] for r in rows)
    counts = analysis.batches.agg(F.sum("result_count")).first()[0]
    assert counts == 27


def test_values_on_specification_limits_are_inside(analysis):
    rows = by(analysis.analysed.collect(), "sample_id")
    assert rows["B4-1"]["is_oos"] is False  # 97 is the lower limit
    assert rows["B2-2"]["is_oos"] is False  # 103 is the upper limit
    assert rows["B2-2"]["qc_status"] == "OOT"
    assert rows["B4-3"]["qc_status"] == "OOS"


def test_constant_baseline_keeps_its_value_as_mean(spark):
    rows = [r for r in fixture_rows() if r[2] == "P1"]
    for i, v in enumerate((0.1, 0.1, 0.1), start=1):
        rows.append((f"C1-{i}", "C1", "P2", rows[0][3], float(i), v, 0.0, 1.0, "A1", f"I{i}", None, "f", rows[0][12]))
    a = analyse(fixture_df(spark, rows))
    p2 = a.analysed.where("product = 'P2'").collect()
    assert {r["qc_status"] for r in p2} == {"PASS"}
    assert a.limits.where("product = 'P2'").first()["reference_mean"] == 0.1


def test_product_without_baseline_is_kept_as_oos(spark):
    rows = [r for r in fixture_rows() if r[2] == "P1"]
    for i in (1, 2, 3):
        rows.append((f"C1-{i}", "C1", "P2", rows[0][3], float(i), 60.0, 45.0, 55.0, "A1", f"I{i}", None, "f", rows[0][12]))
    kept = analyse(fixture_df(spark, rows))
    p2 = kept.analysed.where("product = 'P2'").collect()
    assert len(p2) == 3 and {r["qc_status"] for r in p2} == {"OOS"}
    assert all(r["reference_mean"] is None for r in p2)
    dropped = analyse(fixture_df(spark, rows), QCConfig(keep_unmatched=False))
    assert dropped.analysed.where("product = 'P2'").count() == 0


def test_null_product_and_batch_are_kept(spark):
    rows = replace(fixture_rows(), "B1-1", product=None)
    rows = replace(rows, "B3-1", batch_id=None)
    a = analyse(fixture_df(spark, rows))
    assert a.analysed.count() == 27
    null_product = a.analysed.where("product IS NULL").first()
    assert null_product["is_oot"] is False and null_product["reference_mean"] is None
    assert a.batches.where("batch_id IS NULL").count() == 1


def test_batch_on_two_dates_gives_two_summary_rows(spark):
    import datetime as dt

    rows = replace(fixture_rows(), "B1-3", test_date=dt.datetime(2025, 1, 9))
    a = analyse(fixture_df(spark, rows))
    assert a.batches.count() == 10
    assert reports.run_totals(a.analysed).first()["batch_count"] == 9


def test_infinite_result_is_oos_and_mean_infinite(spark):
    rows = replace(fixture_rows(), "B7-2", assay_result_pct=float("inf"))
    a = analyse(fixture_df(spark, rows))
    row = a.analysed.where("sample_id = 'B7-2'").first()
    assert row["qc_status"] == "OOS"
    assert math.isinf(a.batches.where("batch_id = 'B7'").first()["mean_assay_pct"])


def test_same_date_batches_keep_batch_order(spark):
    import datetime as dt

    rows = fixture_rows()
    for r in (1, 2, 3):
        rows = replace(rows, f"B2-{r}", test_date=dt.datetime(2025, 1, 1))
    a = analyse(fixture_df(spark, rows))
    order = reports.batch_order(a.batches, reliable_checkpoint(spark)).collect()
    pos = {r["batch_id"]: r["position"] for r in order}
    assert pos["B1"] < pos["B2"]


def test_reanalysis_is_idempotent(spark, analysis):
    again = analyse(analysis.analysed).analysed
    assert again.columns == analysis.analysed.columns
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, analysis.analysed.collect()))


def test_supplied_limits_bounds_are_inside(spark):
    approved = spark.createDataFrame(
        [("P1", 1, 97.0, 103.0)], "product string, limit_version int, control_lower_pct double, control_upper_pct double"
    )
    accepted = accepted_results(fixture_df(spark))
    rows = by(approved_limit_classification(accepted, approved).collect(), "sample_id")
    assert rows["B4-1"]["qc_status"] == "PASS"
    assert rows["B2-2"]["qc_status"] == "PASS"
    assert rows["C1-1"]["limit_version"] is None


def test_quarantine_reasons_in_order(spark):
    import datetime as dt

    rows = fixture_rows()
    rows = replace(rows, "B1-1", sample_id=None)
    rows = replace(rows, "B1-2", assay_result_pct=float("nan"))
    rows = replace(rows, "B1-3", spec_lower_pct=103.0)
    rows = replace(rows, "B3-1", replicate=21.0)
    rows = replace(rows, "B3-2", replicate=1.5)
    rows.append(rows[-1])
    conflict = list(rows[5])
    conflict[5] = 99.0
    rows.append(tuple(conflict))
    rows = replace(rows, "B5-1", test_date=None)
    delivered = fixture_df(spark, rows)
    reasons = {(r["sample_id"], r["reason"]) for r in quarantined_results(delivered).collect()}
    assert (None, "missing_key") in reasons
    assert ("B1-2", "invalid_value") in reasons
    assert ("B1-3", "spec_order") in reasons
    assert ("B3-1", "replicate_range") in reasons
    assert ("B5-1", "invalid_value") in reasons
    assert (rows[5][0], "key_conflict") in reasons
    accepted = {r["sample_id"] for r in accepted_results(delivered).collect()}
    assert "B3-2" in accepted and "C1-3" in accepted and rows[5][0] not in accepted
    total = quarantined_results(delivered).count() + len(accepted) + 1
    assert total == len(rows)


def test_investigation_list_matches_batches(analysis):
    rows = batch_ops.investigation_list(analysis.analysed, analysis.batches).collect()
    assert len(rows) == 5
    assert all(r["batch_status"] != "PASS" for r in rows)
