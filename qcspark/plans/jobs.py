"""Named QC jobs.  Each takes a SparkSession and the base directory of the
input tables and returns the job's result as a DataFrame.

Jobs that only read build a lazy plan; jobs that publish, export or stream
write under the session's shared working folder and return what they read
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qcspark.config import DEFAULT_CONFIG
from qcspark.operators import batches as batch_ops
from qcspark.operators import comparisons
from qcspark.operators import corrections as corr_ops
from qcspark.operators import limits as limit_ops
from qcspark.operators import reports
from qcspark.operators import review
from qcspark.operators import shifts
from qcspark.operators import synth
from qcspark.operators import validation as val
from qcspark.operators.classify import approved_limit_classification as classify_approved
from qcspark.operators.classify import holdout_classification, strip_derived
from qcspark.plans import publish
from qcspark.plans.analysis import Analysis, analyse, reliable_checkpoint, written_once
from qcspark.sources import lab_exports
from qcspark.sources import storage
from qcspark.sources import tables

HOLDOUT_CUTOFF = "2025-01-01 00:00:00"
EARLIER_RUN = "2025-01-01 00:00:00"


def _analysis(spark: SparkSession, base_dir: str) -> Analysis:
    """Analysis of the delivered results.  Reports on the same input share one
    written copy of the accepted results and their limits."""
    name = f"{base_dir} {tables.identity(spark, base_dir, 'assay_results')}"
    accepted = written_once(spark, f"accepted {name}", lambda: val.accepted_results(
        tables.assay_results(spark, base_dir), checkpoint=reliable_checkpoint(spark)))
    limits = written_once(spark, f"limits {name}", lambda: limit_ops.product_control_limits(accepted))
    return analyse(tables.assay_results(spark, base_dir), DEFAULT_CONFIG, accepted=accepted, limits=limits)


# ------------------------------------------------------------ validation


def accepted_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered results that pass validation, one row per sample_id."""
    return val.accepted_results(tables.assay_results(spark, base_dir))


def _quarantined(delivered: DataFrame) -> DataFrame:
    conflicts = reliable_checkpoint(delivered.sparkSession)(val.conflicting_samples(delivered))
    return val.quarantined_results(delivered, DEFAULT_CONFIG, conflicts)


def quarantined_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rejected delivered row with the first reason that applies."""
    return _quarantined(tables.assay_results(spark, base_dir))


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected rows per delivery file and reason."""
    return val.quarantine_summary(_quarantined(tables.assay_results(spark, base_dir)))


def duplicate_sample_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample IDs delivered more than once, with their number of versions."""
    return val.duplicate_sample_ids(tables.assay_results(spark, base_dir))


def check_required_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Required column names absent from the results table; reads no rows."""
    return val.check_required_columns(spark, tables.read_as_delivered(spark, base_dir).columns)


def check_not_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of the delivered results and a violation when it is zero."""
    return val.check_not_empty(tables.assay_results(spark, base_dir))


def check_unique_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with a missing sample_id and rows repeating a present one."""
    return val.unique_key_counts(tables.assay_results(spark, base_dir))


def check_valid_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per checked column, the rows where it is missing or not a number."""
    return val.check_valid_values(tables.assay_results(spark, base_dir))


def check_spec_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose lower specification limit is not below the upper one."""
    return val.check_spec_order(tables.assay_results(spark, base_dir))


def check_replicate_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose replicate number is missing or outside 1 to 20."""
    return val.check_replicate_range(tables.assay_results(spark, base_dir))


def strict_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ordered seven checks over the results as delivered."""
    return val.strict_checks(tables.read_as_delivered(spark, base_dir))


def split_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batches whose accepted results carry more than one test date."""
    return val.split_batches(accepted_results(spark, base_dir))


def product_spec_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products whose accepted results carry more than one specification, with when each was used."""
    return val.product_spec_variants(accepted_results(spark, base_dir))


# ---------------------------------------------------------------- limits


def in_spec_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted results within their own specification: the baseline for control limits."""
    return limit_ops.in_spec_rows(accepted_results(spark, base_dir))


def reference_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: mean, sample standard deviation and count of the baseline."""
    return limit_ops.reference_stats(accepted_results(spark, base_dir))


def variance_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spread of each product's baseline within its batches and between them."""
    return limit_ops.variance_components(_analysis(spark, base_dir).accepted)


def product_control_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-sigma control limits fitted on each product's baseline over all history."""
    return limit_ops.product_control_limits(accepted_results(spark, base_dir))


def check_baseline_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products whose limits rest on fewer than two baseline results."""
    return limit_ops.baseline_size_violations(product_control_limits(spark, base_dir))


def iterative_control_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Limits refitted after removing baseline results outside three sigma until none is removed."""
    return limit_ops.iterative_control_limits(
        accepted_results(spark, base_dir), DEFAULT_CONFIG, reliable_checkpoint(spark)
    )


def holdout_limits_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Limits fitted on results tested before 2025 label later results."""
    accepted = _analysis(spark, base_dir).accepted
    early = reliable_checkpoint(spark)(limit_ops.holdout_limits(accepted, HOLDOUT_CUTOFF))
    return holdout_classification(accepted, early, HOLDOUT_CUTOFF)


def control_limit_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product and quarter: limits fitted on the quarter against the all-history limits."""
    a = _analysis(spark, base_dir)
    return limit_ops.control_limit_drift(a.accepted, a.limits)


def approved_limits_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products whose current approved limits version appears on more than one row."""
    return limit_ops.approved_limits_conflicts(tables.approved_limits(spark, base_dir))


def approved_limit_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted results labelled against the approved limits instead of fitted ones."""
    usable = limit_ops.usable_approved_limits(tables.approved_limits(spark, base_dir))
    return classify_approved(accepted_results(spark, base_dir), usable)


def fitted_vs_approved_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitted and approved control bands side by side, and whether the fitted band stays inside."""
    return limit_ops.fitted_vs_approved(product_control_limits(spark, base_dir), tables.approved_limits(spark, base_dir))


# -------------------------------------------------------------- analysis


def analysed_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every accepted result with its product's limits and its PASS, OOT or OOS label."""
    return _analysis(spark, base_dir).analysed


def batch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled results rolled up per product, batch and test date; the worst label wins."""
    return _analysis(spark, base_dir).batches


def investigation_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged results with their batch's summary, the working list for investigations."""
    a = _analysis(spark, base_dir)
    return batch_ops.investigation_list(a.analysed, a.batches)


def canonical_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each analysed result's position in review order: product, test date, batch, replicate."""
    return reports.canonical_order(_analysis(spark, base_dir).analysed, reliable_checkpoint(spark))


def batch_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each batch-summary row's position in product and test-date order."""
    return reports.batch_order(_analysis(spark, base_dir).batches, reliable_checkpoint(spark))


def reanalyse_published(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analysis of the published analysed results, used as delivered results."""
    published = storage.read_published(spark, publish.published_dir(spark, base_dir), "analysed_results")
    # Each sample is published once, so the accepted rows are read from the published table itself.
    accepted = val.accepted_results(strip_derived(published), DEFAULT_CONFIG, reliable_checkpoint(spark), few_repeats=True)
    return analyse(published, DEFAULT_CONFIG, accepted=accepted).analysed


# --------------------------------------------------------------- reports


def product_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 1: per product, results, OOS count and share, and OOT count."""
    return reports.product_rates(_analysis(spark, base_dir).analysed)


def batches_to_investigate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 2: batch-summary rows not labelled PASS, by test date."""
    return batch_ops.batches_to_investigate(_analysis(spark, base_dir).batches)


def batch_over_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 3: each batch's mean against the previous batch of its product."""
    return reports.batch_over_batch(_analysis(spark, base_dir).batches, reliable_checkpoint(spark))


def sustained_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight or more consecutive batches of a product on one side of its reference mean."""
    a = _analysis(spark, base_dir)
    return shifts.sustained_shifts(a.batches, a.limits, reliable_checkpoint(spark))


def relabelled_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Results whose label changed, or which are no longer accepted, since the run of EARLIER_RUN, which saw
    the rows loaded before it."""
    loaded = F.col("loaded_at") < F.lit(EARLIER_RUN).cast("timestamp_ntz")
    earlier = analyse(tables.assay_results(spark, base_dir).where(loaded)).analysed
    return comparisons.relabelled_results(earlier, _analysis(spark, base_dir).analysed)


def annual_product_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product and year: results, batches, flags, corrections and capability, after corrections."""
    return comparisons.annual_product_review(
        corrected_analysis(spark, base_dir), tables.products(spark, base_dir), tables.result_corrections(spark, base_dir)
    )


def instrument_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 4: per instrument, results, mean assay and results flagged OOS or OOT."""
    return reports.instrument_signal(_analysis(spark, base_dir).analysed)


def analyst_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 4 per analyst: results, mean assay and flagged results."""
    return reports.analyst_signal(_analysis(spark, base_dir).analysed)


def instrument_product_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product and instrument: results, mean assay, OOS and OOT counts and flagged share."""
    return reports.instrument_product_signal(_analysis(spark, base_dir).analysed)


def instrument_bias(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product and instrument: distance of the instrument's mean from the product's reference mean."""
    return reports.instrument_bias(_analysis(spark, base_dir).analysed)


def status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analysed results per label, most frequent first."""
    return reports.status_counts(_analysis(spark, base_dir).analysed)


def product_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analysed results per product and label."""
    return reports.product_status_counts(_analysis(spark, base_dir).analysed)


def run_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analysed results and distinct batches of a run."""
    return reports.run_totals(_analysis(spark, base_dir).analysed)


def distinct_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products present in the analysed results, for filter choices and chart panels."""
    return reports.distinct_products(_analysis(spark, base_dir).analysed)


def monthly_product_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product and calendar month: results, batches, mean assay, OOS and OOT counts."""
    return reports.monthly_product_trend(_analysis(spark, base_dir).analysed)


def approx_batch_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: exact result count and a sketch estimate of distinct batches."""
    return reports.approx_batch_counts(_analysis(spark, base_dir).analysed)


def control_chart_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's control chart: every result with its observation index, value and label."""
    return reports.control_chart_points(_analysis(spark, base_dir).analysed, reliable_checkpoint(spark))


def control_chart_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each charted product's reference mean, control limits and first specification."""
    a = _analysis(spark, base_dir)
    return reports.control_chart_lines(a.analysed, a.limits)


# ---------------------------------------------------------------- review


def _filters(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.review_filters(spark, base_dir)


def filter_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analysed results selected by each saved review filter."""
    return review.filter_results(_analysis(spark, base_dir).analysed, _filters(spark, base_dir))


def filter_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch-summary rows of each saved filter's products; statuses do not apply to batches."""
    return review.filter_batches(_analysis(spark, base_dir).batches, _filters(spark, base_dir))


def flagged_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per saved filter, the selected results that are not PASS, in short form."""
    return review.flagged_results(filter_results(spark, base_dir))


def batches_for_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per saved filter, the batches of its products that are not PASS."""
    return review.batches_for_review(filter_batches(spark, base_dir))


def filter_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per saved filter: results, batches, OOS results and OOT results."""
    a = _analysis(spark, base_dir)
    return review.filter_kpis(a.analysed, a.batches, _filters(spark, base_dir))


def approx_filter_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per saved filter: the review figures with a sketch estimate of the batch count."""
    a = _analysis(spark, base_dir)
    k = review.filter_kpis(a.analysed, a.batches, _filters(spark, base_dir), approximate_batches=True)
    return k.select("filter_id", "results", F.col("batches").alias("approx_batches"), "oos_results", "oot_results")


def filtered_chart_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each saved filter's control charts, numbering the selected results of each product."""
    return review.filtered_chart_points(_analysis(spark, base_dir).analysed, _filters(spark, base_dir), reliable_checkpoint(spark))


# ----------------------------------------------------------- corrections


def keyed_overrides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered rows with the result of corrected samples replaced by their latest correction."""
    corrections = tables.result_corrections(spark, base_dir)
    latest = reliable_checkpoint(spark)(corr_ops.latest_corrections(corrections))
    return corr_ops.keyed_overrides(tables.assay_results(spark, base_dir), corrections, latest)


def corrected_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full analysis rerun on corrected results, refitting the limits."""
    return analyse(keyed_overrides(spark, base_dir), DEFAULT_CONFIG).analysed


def batch_release_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each delivered batch is complete and free of flags after corrections."""
    corrected = reliable_checkpoint(spark)(keyed_overrides(spark, base_dir))
    return batch_ops.batch_release_check(corrected, analyse(corrected).analysed, _quarantined(corrected), tables.products(spark, base_dir))


def correction_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What became of every correction: its outcome, and the sample's label before and after it."""
    delivered = tables.assay_results(spark, base_dir)
    return corr_ops.correction_audit(tables.result_corrections(spark, base_dir), delivered, _analysis(spark, base_dir).analysed)


# ------------------------------------------------------------ lab exports


def _ingest(lines: DataFrame) -> DataFrame:
    return lab_exports.ingest(lines, reliable_checkpoint(lines.sparkSession)(lab_exports.headers(lines)))


def lab_export_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contract-laboratory CSV lines parsed by header name into typed result records."""
    return _ingest(tables.lab_export_lines(spark, base_dir))


def export_missing_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contract-laboratory exports whose header lacks required columns."""
    return lab_exports.export_missing_columns(tables.lab_export_lines(spark, base_dir))


def lab_export_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per contract-laboratory export: violation counts and whether it can be accepted whole."""
    lines = tables.lab_export_lines(spark, base_dir)
    return lab_exports.export_validation(_ingest(lines), lines)


def contract_lab_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: the contract laboratories' baseline against the manufacturer's own."""
    lab = analyse(lab_export_ingest(spark, base_dir).drop("export_id", "line_no"))
    return comparisons.contract_lab_comparison(_analysis(spark, base_dir).limits, lab.limits, lab.analysed)


def lab_export_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contract-laboratory records analysed on their own; rejected records are written beside them
    with their reasons."""
    records = reliable_checkpoint(spark)(lab_export_ingest(spark, base_dir))
    out, run_id = publish.output_dir_for(spark, base_dir, "lab-exports"), storage.new_run_id()
    storage.write_table(_quarantined(records), out, run_id, "quarantined_results")
    storage.log_run(spark, out, run_id, "lab_exports", ["quarantined_results"])
    return analyse(records.drop("export_id", "line_no"), DEFAULT_CONFIG).analysed


def lab_export_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected contract-laboratory records with their reasons."""
    return _quarantined(lab_export_ingest(spark, base_dir))


# ------------------------------------------------------------- synthetic


def sampling_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product master expanded into product x batch x replicate with IDs, dates and specifications."""
    return synth.sampling_plan(tables.products(spark, base_dir), checkpoint=reliable_checkpoint(spark))


def seeded_measurements(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sampling plan with reproducible simulated results, analysts and instruments."""
    products = tables.products(spark, base_dir)
    plan = synth.sampling_plan(products, checkpoint=reliable_checkpoint(spark))
    return synth.seeded_measurements(plan, products, seed=42)


def synthetic_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plan, seeded measurements and planted overrides, as a complete delivered-results table.  The
    values of the corrections table are planted in generated samples chosen by hash."""
    generated = reliable_checkpoint(spark)(seeded_measurements(spark, base_dir))
    overrides = synth.assign_to_samples(tables.result_corrections(spark, base_dir), generated)
    return corr_ops.keyed_overrides(generated, overrides).select(
        *[c for c in ("sample_id", "batch_id", "product", "test_date", "replicate", "assay_result_pct",
                      "spec_lower_pct", "spec_upper_pct", "analyst_id", "instrument_id")]
    )
