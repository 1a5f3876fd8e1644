"""Validation of delivered result records.

A delivered row is rejected when its key is missing, a value is missing or
not a number, its specification limits are out of order, its replicate is
out of range, or its sample_id also appears on a row that differs in a
required column.  Rows equal in all required columns are one result.

Rejected rows are quarantined with the first reason that applies, so no
regulated record disappears silently; accepted samples become the common
input of every analysis.

Scale: the per-sample test is one aggregation keyed by sample_id that keeps
the smallest and largest version of the required columns.  Both are
mergeable, so exact copies collapse map-side before the shuffle, and even a
sample_id carried by a third of all rows costs one small partial row per
task.  Only the conflicting sample_ids are joined back to the rows.  Jobs that
write tables on their way keep the distinct versions instead, and find the
conflicts among the sample_ids alone (versions_and_conflicts).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qcspark.config import (
    DEFAULT_CONFIG,
    DOUBLE_VALUE_COLUMNS,
    REQUIRED_COLUMNS,
    VALUE_COLUMNS,
    QCConfig,
)
from qcspark.functions.values import is_missing


def row_rejection_reason(cfg: QCConfig = DEFAULT_CONFIG) -> Column:
    """First reason a row fails on its own, or null when it passes."""
    missing_key = F.col("sample_id").isNull()
    invalid = F.col("test_date").isNull()
    for c in DOUBLE_VALUE_COLUMNS:
        invalid = invalid | is_missing(c)
    spec_order = F.col("spec_lower_pct") >= F.col("spec_upper_pct")
    out_of_range = ~F.col("replicate").between(cfg.replicate_min, cfg.replicate_max)
    return (
        F.when(missing_key, F.lit("missing_key"))
        .when(invalid, F.lit("invalid_value"))
        .when(spec_order, F.lit("spec_order"))
        .when(out_of_range, F.lit("replicate_range"))
    )


def _required_struct() -> Column:
    return F.struct(*[F.col(c) for c in REQUIRED_COLUMNS])


def sample_versions(delivered: DataFrame) -> DataFrame:
    """One row per non-null sample_id: row_count, the smallest and largest
    version of its required columns, and whether they differ.

    Two rows are the same version when every required column is equal,
    nulls equal nulls and NaN equals NaN.  Exact copies are first collapsed
    by a hash aggregation on all required columns, which Spark runs map-side,
    so repeated deliveries of a hot sample cost one row per task; the
    per-sample comparison then runs on distinct versions only."""
    copies = (
        delivered.where(F.col("sample_id").isNotNull())
        .groupBy(*REQUIRED_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    v = _required_struct()
    return (
        copies.groupBy("sample_id")
        .agg(
            F.sum("_copies").alias("row_count"),
            F.min(v).alias("first_version"),
            F.max(v).alias("last_version"),
        )
        .withColumn("conflict", ~F.col("first_version").eqNullSafe(F.col("last_version")))
    )


def sample_versions_one_pass(delivered: DataFrame) -> DataFrame:
    """The same table as sample_versions in a single aggregation, for
    streaming queries, which allow one stateful aggregation per query."""
    v = _required_struct()
    return (
        delivered.where(F.col("sample_id").isNotNull())
        .groupBy("sample_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min(v).alias("first_version"),
            F.max(v).alias("last_version"),
        )
        .withColumn("conflict", ~F.col("first_version").eqNullSafe(F.col("last_version")))
    )


def accepted_results(delivered: DataFrame, cfg: QCConfig = DEFAULT_CONFIG,
                     checkpoint: Callable[[DataFrame], DataFrame] | None = None, few_repeats: bool = False) -> DataFrame:
    """One row per accepted sample_id with its required values unchanged.

    checkpoint: writes a table and reads it back.  With it the full rows are
    shuffled and written once; without it everything is one lazy plan.

    few_repeats: hardly any sample_id is on several rows, as in a published
    table.  Then the sample_ids are counted first, and only rows that share one
    are shuffled and compared.  The result is the same for any table."""
    if checkpoint and few_repeats:
        known = delivered.where(F.col("sample_id").isNotNull()).select(*REQUIRED_COLUMNS)
        counts = known.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n"))
        repeated = checkpoint(counts.where(F.col("n") > 1).select("sample_id"))
        single = known.where(row_rejection_reason(cfg).isNull()).join(repeated, "sample_id", "left_anti")
        compared = accepted_results(known.join(repeated, "sample_id", "left_semi"), cfg, checkpoint)
        return single.select(*REQUIRED_COLUMNS).unionByName(compared)
    if checkpoint:
        return accepted_from_versions(*versions_and_conflicts(delivered, checkpoint), cfg)
    single = sample_versions(delivered).where(~F.col("conflict"))
    rows = single.select(*[F.col("first_version")[c].alias(c) for c in REQUIRED_COLUMNS])
    return rows.where(row_rejection_reason(cfg).isNull())


def versions_and_conflicts(delivered: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The distinct versions of all samples, and the sample_ids that have more
    than one.  Only sample_ids are shuffled to find these."""
    versions = checkpoint(delivered.where(F.col("sample_id").isNotNull()).select(*REQUIRED_COLUMNS).distinct())
    counts = versions.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n"))
    return versions, checkpoint(counts.where(F.col("n") > 1).select("sample_id"))


def accepted_from_versions(versions: DataFrame, conflicts: DataFrame, cfg: QCConfig = DEFAULT_CONFIG) -> DataFrame:
    """Accepted results from the output of versions_and_conflicts: samples with
    a single version that passes the row checks."""
    return versions.where(row_rejection_reason(cfg).isNull()).join(conflicts, "sample_id", "left_anti").select(*REQUIRED_COLUMNS)


def conflicting_samples(delivered: DataFrame) -> DataFrame:
    """sample_id values delivered with more than one version."""
    return sample_versions(delivered).where(F.col("conflict")).select("sample_id")


def quarantined_results(delivered: DataFrame, cfg: QCConfig = DEFAULT_CONFIG,
                        conflicts: DataFrame | None = None) -> DataFrame:
    """Every rejected delivered row, unchanged, with its first reason.  See
    with_reasons for conflicts."""
    return with_reasons(delivered, cfg, conflicts).where(F.col("reason").isNotNull())


def with_reasons(delivered: DataFrame, cfg: QCConfig = DEFAULT_CONFIG,
                 conflicts: DataFrame | None = None) -> DataFrame:
    """Every delivered row with the first reason to reject it, null for rows of
    accepted samples.

    conflicts: the conflicting sample_ids, when already computed.  Read from
    a written table, Spark knows their size and, while they are small,
    broadcasts them, so the wide delivered rows are not shuffled."""
    if conflicts is None:
        conflicts = conflicting_samples(delivered)
    conflicted = conflicts.select("sample_id", F.lit(True).alias("_conflict"))
    flagged = delivered.join(conflicted, "sample_id", "left")
    reason = F.coalesce(
        row_rejection_reason(cfg),
        F.when(F.col("_conflict"), F.lit("key_conflict")),
    )
    return flagged.select(*delivered.columns, reason.alias("reason"))


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    return quarantined.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("rejected_rows"))


def duplicate_sample_ids(delivered: DataFrame) -> DataFrame:
    """Sample IDs on more than one row, with their number of versions."""
    versions = delivered.where(F.col("sample_id").isNotNull()).groupBy(*REQUIRED_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies")
    )
    return (
        versions.groupBy("sample_id")
        .agg(F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("version_count"))
        .where(F.col("row_count") > 1)
        .select("sample_id", F.col("row_count").cast("bigint"), F.col("version_count").cast("bigint"))
    )


# ---------------------------------------------------------------- checks


def missing_required_columns(columns: list[str]) -> list[str]:
    present = set(columns)
    return sorted(c for c in REQUIRED_COLUMNS if c not in present)


def check_required_columns(spark, columns: list[str]) -> DataFrame:
    """One row: missing_count and the sorted missing names.  Reads no rows."""
    missing = missing_required_columns(columns)
    return spark.createDataFrame(
        [(len(missing), missing)], "missing_count bigint, missing_columns array<string>"
    )


def check_not_empty(delivered: DataFrame) -> DataFrame:
    return delivered.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.when(F.col("row_count") == 0, 1).otherwise(0).cast("bigint").alias("violations")
    )


def unique_key_counts(delivered: DataFrame) -> DataFrame:
    """null_keys, repeated_keys and violations in one aggregate.

    repeated_keys is the non-null row count minus the distinct non-null
    sample_id count; the distinct count is taken over per-key partial
    counts so that hot keys collapse before the shuffle."""
    per_key = delivered.groupBy("sample_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("sample_id").isNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col("sample_id").isNotNull(), F.col("rows") - 1)), F.lit(0)).cast("bigint").alias("repeated_keys"),
    ).withColumn("violations", F.col("null_keys") + F.col("repeated_keys"))


def check_valid_values(delivered: DataFrame) -> DataFrame:
    """Five rows, one per checked column, with the invalid row count."""
    counts = delivered.agg(
        *[F.count_if(is_missing(c) if c in DOUBLE_VALUE_COLUMNS else F.col(c).isNull()).alias(c) for c in VALUE_COLUMNS]
    )
    stack = ", ".join(f"'{c}', `{c}`" for c in VALUE_COLUMNS)
    return counts.selectExpr(f"stack({len(VALUE_COLUMNS)}, {stack}) as (column_name, invalid_count)").select(
        "column_name", F.col("invalid_count").cast("bigint")
    )


def spec_order_violation() -> Column:
    lo, hi = F.col("spec_lower_pct"), F.col("spec_upper_pct")
    return ~is_missing(lo) & ~is_missing(hi) & (lo >= hi)


def replicate_range_violation(cfg: QCConfig = DEFAULT_CONFIG) -> Column:
    r = F.col("replicate")
    return is_missing(r) | ~r.between(cfg.replicate_min, cfg.replicate_max)


def check_spec_order(delivered: DataFrame) -> DataFrame:
    return delivered.agg(F.count_if(spec_order_violation()).cast("bigint").alias("violations"))


def check_replicate_range(delivered: DataFrame, cfg: QCConfig = DEFAULT_CONFIG) -> DataFrame:
    return delivered.agg(F.count_if(replicate_range_violation(cfg)).cast("bigint").alias("violations"))


def split_batches(accepted: DataFrame) -> DataFrame:
    """Batches whose accepted results carry more than one test date."""
    return (
        accepted.where(F.col("product").isNotNull() & F.col("batch_id").isNotNull())
        .groupBy("product", "batch_id")
        .agg(
            F.count_distinct("test_date").alias("date_count"),
            F.min("test_date").alias("first_test_date"),
            F.max("test_date").alias("last_test_date"),
            F.count(F.lit(1)).alias("result_count"),
        )
        .where(F.col("date_count") > 1)
    )


def product_spec_variants(accepted: DataFrame) -> DataFrame:
    """Products with more than one specification, and when each was used."""
    pairs = (
        accepted.where(F.col("product").isNotNull())
        .groupBy("product", "spec_lower_pct", "spec_upper_pct")
        .agg(
            F.count(F.lit(1)).alias("result_count"),
            F.min("test_date").alias("first_test_date"),
            F.max("test_date").alias("last_test_date"),
        )
    )
    multi = pairs.groupBy("product").agg(F.count(F.lit(1)).alias("_pairs")).where(F.col("_pairs") > 1)
    return pairs.join(multi.select("product"), "product", "left_semi")


# ------------------------------------------------------ strict validation

STRICT_CHECKS = (
    "required_columns",
    "not_empty",
    "unique_key",
    "valid_values",
    "spec_order",
    "replicate_range",
    "baseline_size",
)


def strict_counts(delivered: DataFrame, cfg: QCConfig) -> DataFrame:
    """One row with the violations of all checks, in order.

    Rows are counted by product, which takes little memory.  Only the number of
    distinct sample_ids needs a row for each sample; these rows hold nothing but
    the sample_id."""
    invalid = F.col("test_date").isNull()
    for c in DOUBLE_VALUE_COLUMNS:
        invalid = invalid | is_missing(c)
    in_spec = F.col("assay_result_pct").between(F.col("spec_lower_pct"), F.col("spec_upper_pct"))
    by_product = delivered.groupBy("product").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(invalid).alias("invalid"), F.count_if(spec_order_violation()).alias("order"),
        F.count_if(replicate_range_violation(cfg)).alias("range"), F.count_if(in_spec).alias("in_spec"),
    )
    samples = delivered.where(F.col("sample_id").isNotNull()).select("sample_id").distinct().agg(F.count(F.lit(1)).alias("samples"))
    total = by_product.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "invalid", "order", "range")],
        F.count_if(F.col("product").isNotNull() & (F.col("in_spec") == 1)).alias("small"),
    )
    return total.crossJoin(samples).select(F.array(
        F.lit(0).cast("long"), F.when(F.col("n") == 0, 1).otherwise(0).cast("long"), F.col("n") - F.col("samples"),
        "invalid", "order", "range", "small",
    ).alias("violations"))


def strict_checks(delivered: DataFrame, cfg: QCConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ordered all-or-nothing validation of delivered results: one row
    per check with its violation count, whether it passed, and whether it
    is the first failure.  All checks are evaluated; nothing is written.

    Checks that need a missing column report a null count."""
    missing = missing_required_columns(delivered.columns)
    if missing:
        counts = delivered.sparkSession.createDataFrame(
            [(i + 1, None if i else len(missing)) for i in range(len(STRICT_CHECKS))], "check_order int, violations bigint"
        )
    else:
        counts = strict_counts(delivered, cfg).select(F.posexplode("violations").alias("place", "violations"))
        counts = counts.select((F.col("place") + 1).cast("int").alias("check_order"), "violations")
    checks = counts
    names = F.element_at(F.array(*[F.lit(n) for n in STRICT_CHECKS]), F.col("check_order"))
    failed = F.coalesce(F.col("violations") > 0, F.lit(False))
    first = F.min(F.when(failed, F.col("check_order"))).over(Window.partitionBy(F.lit(0)))
    return checks.select(
        "check_order",
        names.alias("check_name"),
        "violations",
        (F.col("violations") == 0).alias("passed"),
        F.coalesce(F.col("check_order") == first, F.lit(False)).alias("first_failure"),
    )


class ValidationError(ValueError):
    """Raised when strict validation fails; names the first failed check."""


# Error text of each strict check; callers match on these phrases.
CHECK_MESSAGES = {
    "required_columns": "Missing required columns",
    "not_empty": "No results were delivered",
    "unique_key": "Each row needs a unique sample_id",
    "valid_values": "A date or number is missing or unreadable",
    "spec_order": "A specification's limits are in the wrong order",
    "replicate_range": "A replicate number is not between 1 and 20",
    "baseline_size": "A product has fewer than two results to fit its limits on",
}


def validated_results(delivered: DataFrame, cfg: QCConfig = DEFAULT_CONFIG) -> DataFrame:
    """All-or-nothing validation: run every strict check and raise naming
    the first failed one; otherwise return the delivered rows unchanged.
    Sorting is left to the reports and exports that need an order."""
    missing = missing_required_columns(delivered.columns)
    if missing:
        raise ValidationError(f"{CHECK_MESSAGES['required_columns']}: {missing}")
    enforce(strict_checks(delivered, cfg))
    return delivered


def enforce(checks: DataFrame) -> None:
    """Raise before anything is written when a strict check fails."""
    first = checks.where(F.col("first_failure")).select("check_name", "violations").first()
    if first is not None:
        name = first["check_name"]
        raise ValidationError(
            f"{CHECK_MESSAGES[name]} (check {name}: {first['violations']} violations)"
        )
