"""Labelling of results against specification and control limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qcspark.config import (
    ANALYSED_COLUMNS,
    FLAG_COLUMNS,
    LIMIT_COLUMNS,
    REQUIRED_COLUMNS,
)
from qcspark.functions.values import outside_control, outside_spec, status_of


def one_row_per_product(limits: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The limits with their columns; a second row for a product, which would
    double its results, stops the query with an error that names the product."""
    rows = limits.groupBy("product").agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*columns)).alias("_l"))
    message = F.concat(F.lit("more than one row of control limits for product "), F.col("product"))
    only = F.when((F.col("_n") > 1) & F.col("product").isNotNull(), F.raise_error(message).cast("int")).otherwise(1)
    return rows.where(only == 1).select("product", *[F.col("_l")[c].alias(c) for c in columns])


def with_flags(df: DataFrame, lcl: str = "control_lower_3sd", ucl: str = "control_upper_3sd") -> DataFrame:
    """Add is_oos, is_oot and qc_status from the row's specification and the
    given control-limit columns."""
    oos = outside_spec()
    oot = outside_control("assay_result_pct", lcl, ucl, oos)
    return df.withColumns({"is_oos": oos, "is_oot": oot}).withColumn(
        "qc_status", status_of(F.col("is_oos"), F.col("is_oot"))
    )


def analysed_results(accepted: DataFrame, limits: DataFrame, keep_unmatched: bool = True) -> DataFrame:
    """Every accepted result with its product's limits and its label.

    Derived columns already present on the input are replaced, so analysing
    an analysed table gives the same table.  Rows of products without
    limits are kept with null limits (they can only be PASS or OOS)."""
    base = accepted.select(*REQUIRED_COLUMNS)
    joined = base.join(one_row_per_product(limits, LIMIT_COLUMNS), "product", "left" if keep_unmatched else "inner")
    return with_flags(joined).select(*ANALYSED_COLUMNS)


def approved_limit_classification(accepted: DataFrame, usable_approved: DataFrame) -> DataFrame:
    """Label results against approved limits instead of fitted ones."""
    lim = usable_approved.select("product", "limit_version", "control_lower_pct", "control_upper_pct")
    joined = accepted.join(lim, "product", "left")
    flagged = with_flags(joined, "control_lower_pct", "control_upper_pct")
    return flagged.select(
        "sample_id", "product", "batch_id", "test_date", "assay_result_pct", "spec_lower_pct",
        "spec_upper_pct", "limit_version", "control_lower_pct", "control_upper_pct", *FLAG_COLUMNS,
    )


def holdout_classification(accepted: DataFrame, early_limits: DataFrame, cutoff: str) -> DataFrame:
    """Label results tested from the cutoff on against limits fitted before it."""
    late = accepted.where(F.col("test_date") >= F.lit(cutoff).cast("timestamp_ntz"))
    lim = early_limits.select("product", "reference_n", "control_lower_3sd", "control_upper_3sd")
    flagged = with_flags(late.join(lim, "product", "left"))
    return flagged.select(
        "sample_id", "product", "test_date", "assay_result_pct", "reference_n",
        "control_lower_3sd", "control_upper_3sd", *FLAG_COLUMNS,
    )


def strip_derived(df: DataFrame) -> DataFrame:
    """Drop limit and flag columns so that an analysed table can be fed back."""
    return df.drop(*[c for c in LIMIT_COLUMNS + FLAG_COLUMNS if c in df.columns])
