"""Batch-level rollups of analysed results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qcspark.config import BATCH_COLUMNS, BATCH_KEYS, DEFAULT_CONFIG, OOS, OOT, PASS, QCConfig
from qcspark.functions.stats import mean_from, moment_columns
from qcspark.functions.values import status_of_counts


def batch_summary(analysed: DataFrame, cfg: QCConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per (product, batch_id, test_date), nulls forming groups.

    Means are taken over every row of the group, OOS included.  A batch
    tested at two times gives two rows.  The aggregation is partial
    before the shuffle, so large batches do not gather in one task."""
    x = F.col("assay_result_pct")
    agg = analysed.groupBy(*BATCH_KEYS).agg(
        *moment_columns("assay_result_pct", cfg.measurement_scale, "_m"),
        F.min(x).alias("min_assay_pct"),
        F.max(x).alias("max_assay_pct"),
        F.count(F.lit(1)).alias("result_count"),
        F.count_if(F.col("is_oos")).alias("oos_count"),
        F.count_if(F.col("is_oot")).alias("oot_count"),
    )
    return agg.select(
        *BATCH_KEYS,
        mean_from("_m").alias("mean_assay_pct"),
        "min_assay_pct",
        "max_assay_pct",
        F.col("result_count").cast("bigint"),
        F.col("oos_count").cast("bigint"),
        F.col("oot_count").cast("bigint"),
        status_of_counts(F.col("oos_count"), F.col("oot_count")).alias("batch_status"),
    ).select(*BATCH_COLUMNS)


def batches_to_investigate(batches: DataFrame) -> DataFrame:
    """Batch rows not labelled PASS, by test date."""
    return (
        batches.where(F.col("batch_status").isin(OOS, OOT))
        .select("product", "batch_id", "test_date", "mean_assay_pct", "oos_count", "oot_count", "batch_status")
        .orderBy(F.asc_nulls_last("test_date"), F.asc_nulls_last("product"), F.asc_nulls_last("batch_id"))
    )


def investigation_list(analysed: DataFrame, batches: DataFrame) -> DataFrame:
    """Flagged results with their batch's summary.

    Only flagged results and non-PASS batches take part, so both sides of
    the join are small compared with the results; batch keys match with
    nulls equal."""
    flagged = analysed.where(F.col("qc_status").isin(OOS, OOT)).select(
        "sample_id", "product", "batch_id", "test_date", "replicate", "assay_result_pct", "qc_status"
    )
    b = batches.where(F.col("batch_status") != "PASS").select(
        F.col("product").alias("_p"),
        F.col("batch_id").alias("_b"),
        F.col("test_date").alias("_t"),
        "batch_status",
        F.col("mean_assay_pct").alias("batch_mean_assay_pct"),
        F.col("result_count").alias("batch_result_count"),
        F.col("oos_count").alias("batch_oos_count"),
        F.col("oot_count").alias("batch_oot_count"),
    )
    cond = (
        F.col("product").eqNullSafe(F.col("_p"))
        & F.col("batch_id").eqNullSafe(F.col("_b"))
        & F.col("test_date").eqNullSafe(F.col("_t"))
    )
    return flagged.join(b, cond, "inner").drop("_p", "_b", "_t")


def batch_release_check(delivered: DataFrame, analysed: DataFrame, rejected: DataFrame, products: DataFrame) -> DataFrame:
    """Whether every planned result of each delivered batch arrived, was
    accepted and has no flag: one row per batch_id, also for batches whose rows
    were all rejected.

    A batch delivered under several products, or without one, has a null
    product and no planned replicates, so it is never ready.  Of a product that
    the master lists twice, the larger number of replicates counts."""
    name = F.when(F.min("product") == F.max("product"), F.min("product"))
    batches = delivered.where(F.col("batch_id").isNotNull()).groupBy("batch_id").agg(name.alias("product"))
    planned = products.groupBy("product").agg(F.max("replicates").alias("planned_replicates"))
    replicate = F.col("replicate")
    accepted = analysed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_accepted"), F.count_if("is_oos").alias("_oos"), F.count_if("is_oot").alias("_oot"),
        F.collect_set(F.when(replicate == F.floor(replicate), replicate)).alias("_replicates"),  # few: their range is checked
    )
    rows = batches.join(planned, "product", "left").join(accepted, "batch_id", "left").join(
        rejected.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_rejected")), "batch_id", "left"
    )
    present = F.coalesce(F.size(F.filter("_replicates", lambda r: r <= F.col("planned_replicates"))), F.lit(0))
    missing = F.when(F.col("planned_replicates") > 0, F.col("planned_replicates") - present)
    status = F.when(F.col("_accepted") > 0, status_of_counts(F.col("_oos"), F.col("_oot")))
    return rows.select(
        "batch_id", "product", "planned_replicates", F.coalesce("_accepted", F.lit(0)).alias("accepted_results"),
        F.coalesce("_rejected", F.lit(0)).alias("rejected_rows"),
        F.when(F.col("planned_replicates") <= 0, 0).otherwise(missing).cast("bigint").alias("missing_replicates"),
        status.alias("batch_status"),
    ).withColumn("ready", F.coalesce((F.col("batch_status") == PASS) & (F.col("missing_replicates") == 0), F.lit(False)))
