"""Reports over analysed results and batch summaries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qcspark.config import BATCH_KEYS, DEFAULT_CONFIG, OOS, OOT, QCConfig
from qcspark.functions.stats import mean_from, moment_columns, rounded_mean_from, rounded_percent
from qcspark.functions.values import rounded_difference
from qcspark.operators.ordering import assign_group_index, assign_positions, previous_in_order


def _count() -> F.Column:
    return F.count(F.lit(1))


def _status_count(status: str) -> F.Column:
    return F.count_if(F.col("qc_status") == status)


def product_rates(analysed: DataFrame) -> DataFrame:
    """Per product: results, OOS count and share in percent, OOT count."""
    agg = analysed.groupBy("product").agg(
        _count().alias("total_results"),
        _status_count(OOS).alias("oos_results"),
        _status_count(OOT).alias("oot_results"),
    )
    return agg.select(
        "product",
        F.col("total_results").cast("bigint"),
        F.col("oos_results").cast("bigint"),
        rounded_percent("oos_results", "total_results", 2).alias("oos_rate_pct"),
        F.col("oot_results").cast("bigint"),
    )


def _signal(analysed: DataFrame, key: str, cfg: QCConfig) -> DataFrame:
    agg = analysed.groupBy(key).agg(
        _count().alias("result_count"),
        *moment_columns("assay_result_pct", cfg.measurement_scale, "_m"),
        F.count_if(F.col("qc_status").isin(OOS, OOT)).alias("flagged_results"),
    )
    return agg.select(
        key,
        F.col("result_count").cast("bigint"),
        rounded_mean_from("_m", 3).alias("mean_assay_pct"),
        F.col("flagged_results").cast("bigint"),
    )


def instrument_signal(analysed: DataFrame, cfg: QCConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per instrument, pooled over products; most flagged first."""
    return _signal(analysed, "instrument_id", cfg).orderBy(
        F.desc("flagged_results"), F.asc_nulls_last("instrument_id")
    )


def analyst_signal(analysed: DataFrame, cfg: QCConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per analyst, pooled over products; most flagged first."""
    return _signal(analysed, "analyst_id", cfg).orderBy(F.desc("flagged_results"), F.asc_nulls_last("analyst_id"))


def instrument_product_signal(analysed: DataFrame, cfg: QCConfig = DEFAULT_CONFIG) -> DataFrame:
    agg = analysed.groupBy("product", "instrument_id").agg(
        _count().alias("result_count"),
        *moment_columns("assay_result_pct", cfg.measurement_scale, "_m"),
        _status_count(OOS).alias("oos_results"),
        _status_count(OOT).alias("oot_results"),
    )
    return agg.select(
        "product",
        "instrument_id",
        F.col("result_count").cast("bigint"),
        mean_from("_m").alias("mean_assay_pct"),
        F.col("oos_results").cast("bigint"),
        F.col("oot_results").cast("bigint"),
        (F.lit(100.0) * (F.col("oos_results") + F.col("oot_results")).cast("double") / F.col("result_count").cast("double")).alias("flagged_rate_pct"),
    )


def status_counts(analysed: DataFrame) -> DataFrame:
    return (
        analysed.groupBy("qc_status")
        .agg(_count().cast("bigint").alias("result_count"))
        .orderBy(F.desc("result_count"), F.asc("qc_status"))
    )


def product_status_counts(analysed: DataFrame) -> DataFrame:
    return analysed.groupBy("product", "qc_status").agg(_count().cast("bigint").alias("result_count"))


def run_totals(analysed: DataFrame) -> DataFrame:
    """Analysed rows and distinct non-null batch_id values.

    The distinct count is a second aggregation over per-batch partial
    counts, which Spark plans as two partial aggregates."""
    per_batch = analysed.groupBy("batch_id").agg(_count().alias("rows"))
    return per_batch.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("result_count"),
        F.count("batch_id").cast("bigint").alias("batch_count"),
    )


def run_summary(analysed: DataFrame) -> DataFrame:
    """Rows per label, plus a total row with null label and the distinct
    batch count, as reported at the end of a run."""
    per_status = analysed.groupBy("qc_status").agg(_count().cast("bigint").alias("result_count")).select(
        "qc_status", "result_count", F.lit(None).cast("bigint").alias("batch_count")
    )
    totals = run_totals(analysed).select(F.lit(None).cast("string").alias("qc_status"), "result_count", "batch_count")
    return per_status.unionByName(totals)


def distinct_products(analysed: DataFrame) -> DataFrame:
    return analysed.where(F.col("product").isNotNull()).select("product").distinct().orderBy("product")


def monthly_product_trend(analysed: DataFrame, cfg: QCConfig = DEFAULT_CONFIG) -> DataFrame:
    month = F.trunc(F.to_date("test_date"), "month")
    with_month = analysed.withColumn("month", month)
    agg = with_month.groupBy("product", "month").agg(
        _count().alias("result_count"),
        F.count_distinct("batch_id").alias("batch_count"),
        *moment_columns("assay_result_pct", cfg.measurement_scale, "_m"),
        _status_count(OOS).alias("oos_results"),
        _status_count(OOT).alias("oot_results"),
    )
    return agg.select(
        "product",
        "month",
        F.col("result_count").cast("bigint"),
        F.col("batch_count").cast("bigint"),
        mean_from("_m").alias("mean_assay_pct"),
        F.col("oos_results").cast("bigint"),
        F.col("oot_results").cast("bigint"),
    )


def approx_batch_counts(analysed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact result counts and a HyperLogLog estimate of distinct batches,
    whose sketches merge map-side, so the cost does not grow with the
    number of distinct batches."""
    agg = analysed.where(F.col("product").isNotNull()).groupBy("product").agg(
        _count().cast("bigint").alias("result_count"),
        F.approx_count_distinct("batch_id", rsd).alias("_approx"),
        F.max(F.col("batch_id").isNotNull()).alias("_any"),
    )
    return agg.select(
        "product",
        "result_count",
        F.when(F.col("_any"), F.greatest(F.col("_approx"), F.lit(1))).otherwise(F.lit(0)).cast("bigint").alias("approx_batch_count"),
    )


def batch_over_batch(batches: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each batch row's mean against the previous row of its product, in
    test_date then batch_id order (nulls last)."""
    base = batches.select(*BATCH_KEYS, "mean_assay_pct")
    lagged = previous_in_order(base, "product", ["test_date", "batch_id"], "mean_assay_pct", checkpoint, "previous_batch_mean")
    return lagged.select(
        *BATCH_KEYS,
        "mean_assay_pct",
        "previous_batch_mean",
        rounded_difference("mean_assay_pct", "previous_batch_mean", 3).alias("change_from_previous"),
    )


def canonical_order(analysed: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Position of every analysed result in review order."""
    keys = ["product", "test_date", "batch_id", "replicate", "sample_id"]
    return assign_positions(analysed.select(*keys), keys, checkpoint, keep=["sample_id"])


def batch_order(batches: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]) -> DataFrame:
    keys = ["product", "test_date", "batch_id"]
    return assign_positions(batches.select(*keys), keys, checkpoint).select(
        "product", "batch_id", "test_date", "position"
    )


CHART_ORDER = ("test_date", "batch_id", "replicate", "sample_id")


def control_chart_points(analysed: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every charted result with its zero-based index within its product's chart."""
    shown = ["sample_id", "assay_result_pct", "qc_status"]
    rows = analysed.where(F.col("product").isNotNull()).select("product", *CHART_ORDER, "assay_result_pct", "qc_status")
    indexed = assign_group_index(rows, ["product"], CHART_ORDER, checkpoint, "observation_index", keep=shown)
    return indexed.select("product", "observation_index", *shown)


def control_chart_lines(analysed: DataFrame, limits: DataFrame) -> DataFrame:
    """Horizontal lines of each charted product: reference mean, control
    limits and the specification of its first result in chart order."""
    order_key = F.struct(
        *[e for c in ("test_date", "batch_id", "replicate", "sample_id") for e in (F.col(c).isNull(), F.col(c))]
    )
    first_spec = (
        analysed.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.min_by(F.struct("spec_lower_pct", "spec_upper_pct"), order_key).alias("_first"))
    )
    lim = limits.select("product", "reference_mean", "control_lower_3sd", "control_upper_3sd")
    return first_spec.join(lim, "product", "left").select(
        "product",
        "reference_mean",
        "control_lower_3sd",
        "control_upper_3sd",
        F.col("_first.spec_lower_pct").alias("spec_lower_pct"),
        F.col("_first.spec_upper_pct").alias("spec_upper_pct"),
    )


def instrument_bias(analysed: DataFrame, cfg: QCConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per product and instrument: how far the instrument's mean result lies
    from the product's reference mean, in percent of label claim and in
    standard errors (reference_sd / sqrt(result_count)).  A large positive
    bias_se marks an instrument that reads high for that product.  Only
    rows of products with fitted limits and finite results take part."""
    rows = analysed.where(
        F.col("product").isNotNull() & F.col("reference_sd").isNotNull() & (F.abs("assay_result_pct") < F.lit(float("inf")))
    )
    agg = rows.groupBy("product", "instrument_id").agg(
        _count().alias("result_count"),
        *moment_columns("assay_result_pct", cfg.measurement_scale, "_m"),
        F.max("reference_mean").alias("reference_mean"),
        F.max("reference_sd").alias("reference_sd"),
    )
    bias = mean_from("_m") - F.col("reference_mean")
    se = F.col("reference_sd") / F.sqrt(F.col("result_count").cast("double"))
    return agg.select(
        "product",
        "instrument_id",
        F.col("result_count").cast("bigint"),
        mean_from("_m").alias("mean_assay_pct"),
        "reference_mean",
        bias.alias("bias_pct"),
        F.when(se > 0, bias / se).alias("bias_se"),
    )
