"""Published tables for other jobs: written whole, but no row is moved or written more often than needed."""

import datetime as dt
import os

import pytest

from qcspark.config import REQUIRED_COLUMNS
from qcspark.operators.validation import accepted_results
from qcspark.plans import publish
from qcspark.plans.analysis import reliable_checkpoint
from qcspark.sources import storage
from qcspark.sources.tables import RESULT_CORRECTIONS_SCHEMA
from tests.fixtures import fixture_df, fixture_rows, replace


@pytest.fixture
def base_dir(spark, tmp_path):
    fixture_df(spark).write.parquet(f"{tmp_path}/assay_results.parquet")
    corrections = [(1, "B1-1", 90.0, "made up for the test", "Q1", dt.datetime(2025, 3, 1))]
    spark.createDataFrame(corrections, RESULT_CORRECTIONS_SCHEMA).write.parquet(f"{tmp_path}/result_corrections.parquet")
    return str(tmp_path)


@pytest.fixture
def labelled_rows_stay(spark, monkeypatch):
    """Fails a test that sorts the labelled results into key ranges again."""
    frame = type(spark.range(1))
    ranged = frame.repartitionByRange

    def checked(self, *args):
        assert "is_oos" not in self.columns
        return ranged(self, *args)

    monkeypatch.setattr(frame, "repartitionByRange", checked)


def test_published_tables_have_no_csv_copies(spark, base_dir):
    row = publish.record_reconciliation(spark, base_dir).first()
    assert row["delivered_rows"] == row["analysed_rows"] == 27
    out = publish.published_dir(spark, base_dir).removeprefix("file:")
    written = os.listdir(f"{out}/runs/{storage.latest_run(spark, out)}")
    assert {*publish.PUBLISHED_TABLES, "control_chart_points", "control_chart_lines"} <= set(written)
    assert "csv" not in written


def test_labelled_results_keep_the_order_of_raw_results(spark, base_dir, labelled_rows_stay):
    publish.sql_report_views(spark, base_dir)
    raw, analysed = ([r["sample_id"] for r in spark.table(name).collect()] for name in ("raw_results", "analysed_results"))
    assert analysed == raw and len(raw) == 27


def test_corrected_results_keep_their_order(spark, base_dir, labelled_rows_stay):
    corrected = publish.apply_result_corrections(spark, base_dir).collect()
    published = storage.read_published(spark, publish.published_dir(spark, base_dir), "analysed_results").collect()
    assert [r["sample_id"] for r in corrected] == [r["sample_id"] for r in published]
    assert {r["sample_id"]: r["qc_status"] for r in corrected if r["correction_id"]} == {"B1-1": "OOS"}


def test_only_repeated_samples_are_compared(spark):
    rows = fixture_rows()
    rows += [rows[0], *replace(rows[3:4], rows[3][0], assay_result_pct=99.0), *replace(rows[6:7], rows[6][0], sample_id=None)]
    delivered, written = fixture_df(spark, rows), []

    def checkpoint(df):
        written.append(reliable_checkpoint(spark)(df))
        return written[-1]

    got = accepted_results(delivered, checkpoint=checkpoint, few_repeats=True)
    expected = accepted_results(delivered)
    assert got.columns == expected.columns == list(REQUIRED_COLUMNS)
    assert sorted(got.collect()) == sorted(expected.collect()) and got.count() == 26
    assert max(df.count() for df in written) == 3
