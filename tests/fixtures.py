"""A hand-computed fixture: 27 invented assay results of two products.

The values are made up for the tests.  Each batch line holds three
replicates; replicate r has sample_id '<batch>-<r>' and instrument 'I<r>'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from qcspark.sources.tables import ASSAY_RESULTS_SCHEMA

# product, batch_id, test day in January 2025, three results
BATCHES = [
    ("P1", "B1", 1, (100.0, 100.0, 100.0)),
    ("P1", "B2", 2, (100.0, 103.0, 100.0)),
    ("P1", "B3", 3, (100.0, 100.0, 100.0)),
    ("P1", "B4", 4, (97.0, 100.0, 104.0)),
    ("P1", "B5", 5, (100.0, 100.0, 100.0)),
    ("P1", "B6", 6, (96.0, 105.0, 100.0)),
    ("P1", "B7", 7, (100.0, 100.0, 100.0)),
    ("P1", "B8", 8, (100.0, 100.0, 100.0)),
    ("P2", "C1", 1, (49.0, 50.0, 51.0)),
]
SPECS = {"P1": (97.0, 103.0), "P2": (45.0, 55.0)}

# Expected per batch: mean, oos, oot, status, change from previous batch.
EXPECTED_BATCHES = {
    "B1": (100.0, 0, 0, "PASS", None),
    "B2": (101.0, 0, 1, "OOT", 1.0),
    "B3": (100.0, 0, 0, "PASS", -1.0),
    "B4": (100.333, 1, 1, "OOS", 0.333),
    "B5": (100.0, 0, 0, "PASS", -0.333),
    "B6": (100.333, 2, 0, "OOS", 0.333),
    "B7": (100.0, 0, 0, "PASS", -0.333),
    "B8": (100.0, 0, 0, "PASS", 0.0),
    "C1": (50.0, 0, 0, "PASS", None),
}

# Expected limits: n, mean, sd, lower, upper.
EXPECTED_LIMITS = {
    "P1": (21, 100.0, 0.948683, 97.153950, 102.846050),
    "P2": (3, 50.0, 1.0, 47.0, 53.0),
}

EXPECTED_RATES = {"P1": (24, 3, 12.5, 2), "P2": (3, 0, 0.0, 0)}
EXPECTED_INSTRUMENTS = {"I1": (9, 93.556, 2), "I2": (9, 95.333, 2), "I3": (9, 95.0, 1)}


def fixture_rows(batches=BATCHES, specs=SPECS) -> list[tuple]:
    rows = []
    for product, batch, day, values in batches:
        lo, hi = specs[product]
        for r, v in enumerate(values, start=1):
            rows.append(
                (
                    f"{batch}-{r}", batch, product, dt.datetime(2025, 1, day), float(r), v, lo, hi, "A1", f"I{r}",
                    None, "fixture.csv", dt.datetime(2025, 2, 1),
                )
            )
    return rows


def fixture_df(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else fixture_rows(), ASSAY_RESULTS_SCHEMA)


def replace(rows: list[tuple], key: str, **changes) -> list[tuple]:
    names = [f.name for f in ASSAY_RESULTS_SCHEMA.fields]
    out = []
    for row in rows:
        if row[0] == key:
            values = list(row)
            for k, v in changes.items():
                values[names.index(k)] = v
            row = tuple(values)
        out.append(row)
    return out
