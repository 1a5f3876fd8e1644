"""Corrections of single results, keyed by sample_id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qcspark.config import ANALYSED_COLUMNS
from qcspark.operators.classify import with_flags


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Per sample_id, the latest correction with a value: greatest
    corrected_at, then greatest correction_id.  Aggregated map-side, so
    a sample corrected many times costs one partial row per task."""
    latest = (
        corrections.where(F.col("corrected_result_pct").isNotNull() & F.col("sample_id").isNotNull())
        .groupBy("sample_id")
        .agg(F.max(F.struct("corrected_at", "correction_id", "corrected_result_pct")).alias("_c"))
    )
    return latest.select(
        "sample_id",
        F.col("_c.corrected_result_pct").alias("corrected_result_pct"),
        F.col("_c.correction_id").alias("correction_id"),
    )


def keyed_overrides(delivered: DataFrame, corrections: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Replace the result of corrected samples; other rows are unchanged and
    corrections naming no delivered sample add nothing.

    latest: the output of latest_corrections, when already computed."""
    if latest is None:
        latest = latest_corrections(corrections)
    latest = latest.select("sample_id", F.col("corrected_result_pct").alias("_corrected"))
    joined = delivered.join(latest, "sample_id", "left")
    return joined.select(
        *[
            F.coalesce(F.col("_corrected"), F.col(c)).alias(c) if c == "assay_result_pct" else F.col(c)
            for c in delivered.columns
        ]
    )


def apply_result_corrections(analysed: DataFrame, corrections: DataFrame,
                             latest: DataFrame | None = None) -> DataFrame:
    """Upsert corrected values into analysed results and relabel the
    corrected rows against their existing, unrefitted limits.  The value
    before the first correction is kept for audit, so applying the same
    corrections to the result again changes nothing."""
    if latest is None:
        latest = latest_corrections(corrections)
    applied = {"original_result_pct": "_original", "correction_id": "_applied"}
    for name, kept in applied.items():
        before = F.col(name) if name in analysed.columns else F.lit(None)
        analysed = analysed.withColumn(kept, before.cast("double" if name == "original_result_pct" else "bigint")).drop(name)
    joined = analysed.join(latest, "sample_id", "left")
    joined = joined.withColumn("correction_id", F.coalesce("correction_id", "_applied"))
    corrected = joined.withColumn("original_result_pct", F.coalesce("_original", "assay_result_pct")).withColumn(
        "assay_result_pct", F.coalesce(F.col("corrected_result_pct"), F.col("assay_result_pct"))
    )
    relabelled = with_flags(corrected.drop("is_oos", "is_oot", "qc_status"))
    return relabelled.select(*ANALYSED_COLUMNS, "original_result_pct", F.col("correction_id").cast("bigint"))


def correction_audit(corrections: DataFrame, delivered: DataFrame, analysed: DataFrame) -> DataFrame:
    """What became of every correction, one row each, with the sample's result
    and label before it and, where it was applied, the label after it.

    outcome is the first that applies: no_value (the correction has none),
    unknown_sample (never delivered), not_analysed (delivered, but rejected),
    superseded (a later correction of the sample has a value) or applied.

    Only rows of corrected samples are kept of the two large tables before they
    meet the corrections."""
    samples = corrections.select("sample_id").distinct()
    known = delivered.select("sample_id").join(samples, "sample_id", "left_semi").distinct().withColumn("_delivered", F.lit(True))
    before = analysed.join(samples, "sample_id", "left_semi")
    after = apply_result_corrections(before, corrections).where("correction_id IS NOT NULL")
    labels = before.select("sample_id", F.col("assay_result_pct").alias("original_result_pct"), F.col("qc_status").alias("original_status"))
    applied = after.select("sample_id", "correction_id", F.col("qc_status").alias("corrected_status"))
    joined = corrections.join(known, "sample_id", "left").join(labels, "sample_id", "left").join(applied, ["sample_id", "correction_id"], "left")
    outcome = (
        F.when(F.col("corrected_result_pct").isNull(), "no_value").when(F.col("_delivered").isNull(), "unknown_sample")
        .when(F.col("original_status").isNull(), "not_analysed").when(F.col("corrected_status").isNull(), "superseded").otherwise("applied")
    )
    return joined.select(
        "correction_id", "sample_id", "corrected_at", "corrected_result_pct", outcome.alias("outcome"),
        "original_result_pct", "original_status", "corrected_status",
    )
