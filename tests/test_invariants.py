"""Invariants: results do not depend on partitioning or input order, and
plans stay inside the JVM without Python functions."""

import random

import pytest

from qcspark.plans import jobs
from qcspark.plans.analysis import analyse
from qcspark.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_analysis_is_identical_under_any_partitioning(spark, sf_small):
    delivered = tables.assay_results(spark, sf_small)
    rows = delivered.collect()
    random.Random(1).shuffle(rows)
    shuffled = spark.createDataFrame(rows, delivered.schema).repartition(13)
    a = analyse(delivered)
    b = analyse(shuffled)
    assert _sorted_rows(a.limits) == _sorted_rows(b.limits.select(*a.limits.columns))
    assert _sorted_rows(a.analysed) == _sorted_rows(b.analysed)
    assert _sorted_rows(a.batches) == _sorted_rows(b.batches)


@pytest.mark.parametrize(
    "name",
    ["analysed_results", "batch_summary", "product_rates", "instrument_signal", "filter_kpis", "filter_results",
     "investigation_list", "lab_export_ingest", "keyed_overrides", "strict_validation", "monthly_product_trend"],
)
def test_plans_use_no_python_functions(spark, sf_small, name):
    plan = getattr(jobs, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_reports_read_only_needed_columns(spark, sf_small):
    plan = jobs.check_spec_order(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<spec_lower_pct:double,spec_upper_pct:double>" in plan
    plan = jobs.accepted_results(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "remark" not in plan and "loaded_at" not in plan


def test_per_sample_check_aggregates_before_the_shuffle(spark, sf_small):
    plan = jobs.accepted_results(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan and "partial_max" in plan
    plan = jobs.batch_summary(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and "partial_count" in plan
    assert "BroadcastHashJoin" in plan


def test_empty_input_runs_through(spark, tmp_path):
    from qcspark.operators import reports
    from qcspark.plans import publish
    from qcspark.plans.analysis import reliable_checkpoint
    from qcspark.sources.tables import ASSAY_RESULTS_SCHEMA

    empty = spark.createDataFrame([], ASSAY_RESULTS_SCHEMA)
    a = analyse(empty)
    assert a.analysed.count() == 0 and a.batches.count() == 0
    assert reports.canonical_order(a.analysed, reliable_checkpoint(spark)).count() == 0
    assert reports.control_chart_points(a.analysed, reliable_checkpoint(spark)).count() == 0
    out = str(tmp_path / "empty")
    run_id = publish.run_analysis(empty, out)
    summary = publish.run_summary_of(spark, out, run_id).collect()
    assert [(r["qc_status"], r["result_count"], r["batch_count"]) for r in summary] == [(None, 0, 0)]


def test_every_delivered_row_is_accepted_or_quarantined_once(spark, odd_dir):
    from pyspark.sql import functions as F

    from qcspark.operators.validation import accepted_results, quarantined_results

    delivered = tables.assay_results(spark, odd_dir)
    accepted = accepted_results(delivered).select("sample_id")
    quarantined = quarantined_results(delivered)
    rows_of_accepted = delivered.join(accepted, "sample_id", "left_semi").count()
    assert rows_of_accepted + quarantined.count() == delivered.count()
    overlap = quarantined.where(F.col("sample_id").isNotNull()).join(accepted, "sample_id", "left_semi").count()
    assert overlap == 0
