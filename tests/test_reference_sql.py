"""Every job with reference SQL gives the same rows as DuckDB running it."""

import pytest

from qcspark.plans import publish
from qcspark.plans import reference_sql as sql

# Jobs whose inputs exercise dirty rows most, also checked on the odd tables.
ODD = [
    "accepted_results", "quarantined_results", "analysed_results", "batch_summary", "batch_over_batch",
    "instrument_signal", "duplicate_sample_ids", "filter_kpis", "control_chart_points", "strict_validation",
    "keyed_overrides", "apply_result_corrections", "approved_limit_classification", "split_batches",
    "lab_export_ingest", "lab_export_validation", "batch_release_check",
]

# Jobs whose reference SQL averages in floating point.
ROUNDED = {"sustained_shifts", "annual_product_review", "contract_lab_comparison", "variance_components"}


def test_sql_reports_match_dataframe_reports(spark, sf_small):
    from qcspark.operators import batches as batch_ops
    from qcspark.operators import reports
    from qcspark.plans.analysis import reliable_checkpoint
    from qcspark.sources import storage

    out = publish.published_dir(spark, sf_small)
    publish.sql_report_views(spark, sf_small)
    analysed = storage.read_published(spark, out, "analysed_results")
    batches = storage.read_published(spark, out, "batch_summary")
    expected = {
        "product_rates": reports.product_rates(analysed),
        "batches_to_investigate": batch_ops.batches_to_investigate(batches),
        "batch_over_batch": reports.batch_over_batch(batches, reliable_checkpoint(spark)),
        "instrument_signal": reports.instrument_signal(analysed),
    }
    for name, df in expected.items():
        got = publish.sql_report(spark, name)
        assert sorted(map(tuple, got.select(*df.columns).collect()), key=repr) == sorted(
            map(tuple, df.collect()), key=repr
        ), name
