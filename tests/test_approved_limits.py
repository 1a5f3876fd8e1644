"""Approved limits: usable versions, duplicates and the fitted-band
comparison.  The limits are made up for the test."""

import datetime as dt

from qcspark.operators.limits import approved_limits_conflicts, fitted_vs_approved, usable_approved_limits

SCHEMA = (
    "limit_id bigint, product string, limit_version int, center_pct double, control_lower_pct double, "
    "control_upper_pct double, approved_at timestamp_ntz, approved_by string"
)
T0 = dt.datetime(2024, 1, 1)
APPROVED = [
    (1, "A", 1, 100.0, 97.0, 103.0, T0, "qa"),
    (2, "A", 2, 100.0, 98.0, 102.0, T0, "qa"),
    (3, "B", 1, 50.0, 48.0, 52.0, T0, "qa"),
    (4, "B", 2, 50.0, 48.5, 51.5, T0, "qa"),
    (5, "B", 2, 50.0, 48.6, 51.4, T0, "qa"),
    (6, "C", 1, 10.0, 9.0, 11.0, T0, "qa"),
    (7, "E", 3, 1.0, 0.5, 1.5, T0, "qa"),
]
FITTED = [
    ("A", 98.5, 101.5),
    ("B", 48.0, 52.0),
    ("C", 8.0, 10.5),
    ("D", 1.0, 2.0),
    ("E", None, None),
]


def test_usable_limits_take_the_single_latest_version(spark):
    approved = spark.createDataFrame(APPROVED, SCHEMA)
    usable = {r["product"]: r for r in usable_approved_limits(approved).collect()}
    assert set(usable) == {"A", "C", "E"}
    assert (usable["A"]["limit_version"], usable["A"]["control_lower_pct"]) == (2, 98.0)
    conflicts = [tuple(r) for r in approved_limits_conflicts(approved).collect()]
    assert conflicts == [("B", 2, 2)]


def test_fitted_band_against_approved_band(spark):
    approved = spark.createDataFrame(APPROVED, SCHEMA)
    fitted = spark.createDataFrame(FITTED, "product string, control_lower_3sd double, control_upper_3sd double")
    rows = {r["product"]: r for r in fitted_vs_approved(fitted, approved).collect()}
    assert set(rows) == {"A", "B", "C", "D", "E"}
    assert rows["A"]["within_approved"] is True
    assert rows["B"]["within_approved"] is None and rows["B"]["approved_lower"] is None
    assert rows["C"]["within_approved"] is False
    assert rows["D"]["within_approved"] is None and rows["D"]["limit_version"] is None
    assert rows["E"]["within_approved"] is None and rows["E"]["limit_version"] == 3
