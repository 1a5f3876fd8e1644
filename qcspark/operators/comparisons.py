"""Comparisons of two analyses, and of a year's results with the specification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qcspark.config import DEFAULT_CONFIG, OOS, OOT, QCConfig
from qcspark.functions.stats import mean_from, moment_columns, sd_from
from qcspark.functions.values import is_finite, within
from qcspark.operators.corrections import latest_corrections


def relabelled_results(earlier: DataFrame, present: DataFrame) -> DataFrame:
    """Results of an earlier analysis whose label is another one in the present
    analysis, or which that no longer accepts, with the limits of both."""
    def labels(analysed: DataFrame, name: str, *more: str) -> DataFrame:
        return analysed.select(
            "sample_id", *more, F.col("qc_status").alias(f"{name}_status"),
            F.col("control_lower_3sd").alias(f"{name}_lower"), F.col("control_upper_3sd").alias(f"{name}_upper"),
        )

    joined = labels(earlier, "earlier", "product", "assay_result_pct").join(labels(present, "present"), "sample_id", "left")
    return joined.where(~F.col("earlier_status").eqNullSafe(F.col("present_status"))).select(
        "sample_id", "product", "assay_result_pct", "earlier_status", "present_status",
        "earlier_lower", "earlier_upper", "present_lower", "present_upper",
    )


def annual_product_review(analysed: DataFrame, products: DataFrame, corrections: DataFrame,
                          cfg: QCConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per product and calendar year of testing: results, batches, OOS and OOT
    results, corrected results, and mean, deviation and capability (ppk) of the
    finite results.

    ppk is the distance from the mean to the nearer limit of the product's
    present specification in units of three deviations.  It is null for a
    product that the master lacks and where all results are equal."""
    corrected = latest_corrections(corrections).select("sample_id", F.lit(True).alias("_corrected"))
    rows = analysed.where(F.col("product").isNotNull()).join(corrected, "sample_id", "left")
    rows = rows.withColumns({"year": F.year("test_date"), "_finite": F.when(is_finite("assay_result_pct"), F.col("assay_result_pct"))})
    years = rows.groupBy("product", "year").agg(
        F.count(F.lit(1)).alias("result_count"), F.count_distinct("batch_id").alias("batch_count"),
        F.count_if(F.col("qc_status") == OOS).alias("oos_results"), F.count_if(F.col("qc_status") == OOT).alias("oot_results"),
        F.count("_corrected").alias("corrected_results"), *moment_columns("_finite", cfg.measurement_scale, "_m"),
    )
    years = years.withColumns({"mean_assay_pct": mean_from("_m"), "sd_assay_pct": sd_from("_m")})
    master = products.select("product", "product_name", "spec_lower_pct", "spec_upper_pct")
    nearer = F.when(F.col("spec_upper_pct").isNotNull() & F.col("spec_lower_pct").isNotNull(), F.least(
        F.col("spec_upper_pct") - F.col("mean_assay_pct"), F.col("mean_assay_pct") - F.col("spec_lower_pct")))
    ppk = F.when(F.col("_m_min") < F.col("_m_max"), nearer / (3 * F.col("sd_assay_pct")))
    return years.join(master, "product", "left").select(
        "product", "year", "product_name", "result_count", "batch_count", "oos_results", "oot_results", "corrected_results",
        "mean_assay_pct", "sd_assay_pct", ppk.alias("ppk"),
    )


def contract_lab_comparison(own: DataFrame, lab: DataFrame, lab_results: DataFrame) -> DataFrame:
    """Per product with a baseline in both: the baselines of the manufacturer
    and of the contract laboratories, their difference in percent and in
    standard errors, and the laboratories' results that are within their
    specification but outside the manufacturer's control limits.

    own and lab: control limits; lab_results: the laboratories' analysed results."""
    def baseline(limits: DataFrame, name: str, *more: str) -> DataFrame:
        stats = [F.col(f"reference_{c}").alias(f"{name}_{c}") for c in ("n", "mean", "sd")]
        return limits.where(F.col("reference_mean").isNotNull()).select("product", *stats, *more)

    ours = baseline(own, "own", "control_lower_3sd", "control_upper_3sd")
    inside = within("assay_result_pct", "_lower", "_upper")
    bounds = ours.select("product", F.col("control_lower_3sd").alias("_lower"), F.col("control_upper_3sd").alias("_upper"))
    outside = lab_results.where(F.col("qc_status") != OOS).select("product", "assay_result_pct").join(bounds, "product").groupBy("product").agg(
        F.count_if(F.col("_lower").isNotNull() & ~inside).alias("outside")
    )
    difference = F.col("lab_mean") - F.col("own_mean")
    error = F.sqrt(F.col("own_sd") * F.col("own_sd") / F.col("own_n") + F.col("lab_sd") * F.col("lab_sd") / F.col("lab_n"))
    return ours.join(baseline(lab, "lab"), "product").join(outside, "product", "left").select(
        "product", "own_n", "own_mean", "own_sd", "lab_n", "lab_mean", "lab_sd", difference.alias("difference_pct"),
        F.when(error > 0, difference / error).alias("difference_se"), F.coalesce("outside", F.lit(0).cast("long")).alias("lab_outside_own"),
    )
