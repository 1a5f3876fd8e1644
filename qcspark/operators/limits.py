"""Control limits per product.

Fitted limits: mean +/- k standard deviations of each product's baseline,
the accepted results within their own specification (bounds inside), over
all history.  The limits table has one row per product, so it is small and
its size is bounded by the number of products, not by the number of
results; classification joins it to the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qcspark.config import DEFAULT_CONFIG, QCConfig
from qcspark.functions.stats import exact_decimal, mean_from, moment_columns, sd_from
from qcspark.functions.values import is_finite, round_half_up, within


def in_spec_rows(accepted: DataFrame) -> DataFrame:
    """Finite accepted results within their own specification, bounds inside."""
    return accepted.where(is_finite("assay_result_pct") & within("assay_result_pct", "spec_lower_pct", "spec_upper_pct"))


def baseline_sums(accepted: DataFrame, cfg: QCConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per non-null product: the sums over its baseline that limits are fitted from."""
    base = in_spec_rows(accepted).where(F.col("product").isNotNull())
    return base.groupBy("product").agg(*moment_columns("assay_result_pct", cfg.measurement_scale, "_m"))


def updated_sums(before: DataFrame, removed: DataFrame, added: DataFrame, accepted: DataFrame, checkpoint,
                 cfg: QCConfig = DEFAULT_CONFIG) -> DataFrame:
    """Baseline sums after some results were removed and others added, equal to
    baseline_sums(accepted).

    Decimal sums are exact, so those of the removed results can be taken off.
    Only products whose smallest or largest value was removed, or that hold
    values summed in floating point, are summed again from accepted, the
    results as they are now.  checkpoint writes the few rows of sums first, so
    Spark knows their size when it joins them to the results."""
    sums = ["_m_n", "_m_s", "_m_ss", "_m_inexact", "_m_pinf", "_m_ninf", "_m_nan"]
    ends = ["_m_min", "_m_max"]
    parts = before.select("product", *sums, *ends, F.lit("before").alias("part"))
    parts = parts.unionByName(removed.select("product", *[(-F.col(c)).alias(c) for c in sums], *ends, F.lit("removed").alias("part")))
    parts = parts.unionByName(added.select("product", *sums, *ends, F.lit("added").alias("part")))

    def of(part: str, c: str):
        return F.max(F.when(F.col("part") == part, F.col(c)))

    low, high = (of("removed", c) for c in ends)
    known_low = low.isNull() | (low > of("before", "_m_min")) | F.coalesce(of("added", "_m_min") <= low, F.lit(False))
    known_high = high.isNull() | (high < of("before", "_m_max")) | F.coalesce(of("added", "_m_max") >= high, F.lit(False))
    merged = checkpoint(parts.groupBy("product").agg(
        *[F.sum(c).alias(c) for c in sums],
        F.least(of("before", "_m_min"), of("added", "_m_min")).alias("_m_min"),
        F.greatest(of("before", "_m_max"), of("added", "_m_max")).alias("_m_max"),
        (known_low & known_high & (F.sum("_m_inexact") == 0)).alias("_known"),
    ).where("_m_n > 0"))
    again = baseline_sums(accepted.join(merged.where("NOT _known").select("product"), "product", "left_semi"), cfg)
    return merged.where("_known").drop("_known").unionByName(again, allowMissingColumns=True)


def reference_stats(accepted: DataFrame, cfg: QCConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per non-null product: mean, sample deviation and count of its baseline."""
    return stats_from_sums(baseline_sums(accepted, cfg))


def stats_from_sums(sums: DataFrame) -> DataFrame:
    return sums.select(
        "product",
        mean_from("_m").alias("reference_mean"),
        sd_from("_m").alias("reference_sd"),
        F.col("_m_n").cast("bigint").alias("reference_n"),
    )


def with_control_band(stats: DataFrame, cfg: QCConfig = DEFAULT_CONFIG) -> DataFrame:
    k = F.lit(float(cfg.sigma_multiplier))
    return stats.withColumns(
        {
            "control_lower_3sd": F.col("reference_mean") - k * F.col("reference_sd"),
            "control_upper_3sd": F.col("reference_mean") + k * F.col("reference_sd"),
        }
    )


def product_control_limits(accepted: DataFrame, cfg: QCConfig = DEFAULT_CONFIG) -> DataFrame:
    """Three-sigma limits fitted on each product's baseline."""
    return with_control_band(reference_stats(accepted, cfg), cfg)


def variance_components(accepted: DataFrame, cfg: QCConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per product: how far its baseline spreads within batches and between
    them, by a one-way analysis of variance for batches of unequal size.

    It tells whether wide control limits come from the measurement
    (within_sd) or from the process (between_sd); between_share_pct is the
    process's share of the variance.  within_sd is null when no batch has two
    results, between_sd also when there is one batch only, and the share also
    when all results are equal.  Results without product or batch are left
    out.  Rows are combined to one per batch before anything is joined."""
    base = in_spec_rows(accepted).where(F.col("product").isNotNull() & F.col("batch_id").isNotNull())
    batches = base.groupBy("product", "batch_id").agg(*moment_columns("assay_result_pct", cfg.measurement_scale, "_m"))
    n, size = F.col("_m_n"), F.col("result_count")
    batches = batches.withColumns({"_mean": mean_from("_m"), "_within": F.coalesce(sd_from("_m"), F.lit(0.0)) ** 2 * (n - 1)})
    products = batches.groupBy("product").agg(
        F.sum(n).alias("result_count"), F.count(F.lit(1)).alias("batch_count"), F.sum(n.cast("double") * n).alias("_squares"),
        F.sum("_within").alias("_within_sum"), (F.sum(n * F.col("_mean")) / F.sum(n)).alias("_center"),
        (F.min("_m_min") < F.max("_m_max")).alias("_differ"),
    )
    between = batches.join(products.select("product", "_center"), "product").groupBy("product").agg(
        F.sum(n * (F.col("_mean") - F.col("_center")) ** 2).alias("_between_sum")
    )
    others = F.nullif(F.col("batch_count") - 1, F.lit(0))
    within_var = F.col("_within_sum") / F.nullif(size - F.col("batch_count"), F.lit(0))
    excess = (F.col("_between_sum") / others - F.col("_w")) / ((size - F.col("_squares") / size) / others)
    out = products.join(between, "product").withColumn("_w", within_var)
    out = out.withColumn("_b", F.when(excess < 0, 0.0).otherwise(excess))
    share = F.when(F.col("_differ"), 100 * F.col("_b") / F.nullif(F.col("_b") + F.col("_w"), F.lit(0.0)))
    return out.select(
        "product", "result_count", "batch_count", round_half_up(F.sqrt("_w"), 6).alias("within_sd"),
        round_half_up(F.sqrt("_b"), 6).alias("between_sd"), round_half_up(share, 6).alias("between_share_pct"),
    )


def baseline_size_violations(limits: DataFrame) -> DataFrame:
    """Products whose limits rest on fewer than two baseline results."""
    sd = F.col("reference_sd")
    return limits.agg(
        F.count_if((F.col("reference_n") < 2) | sd.isNull() | F.isnan(sd)).cast("bigint").alias("violations")
    )


def holdout_limits(accepted: DataFrame, cutoff: str, cfg: QCConfig = DEFAULT_CONFIG) -> DataFrame:
    """Limits fitted only on results tested before the cutoff instant."""
    early = accepted.where(F.col("test_date") < F.lit(cutoff).cast("timestamp_ntz"))
    return product_control_limits(early, cfg)


def iterative_control_limits(accepted: DataFrame, cfg: QCConfig = DEFAULT_CONFIG, checkpoint=None) -> DataFrame:
    """Limits refitted after removing baseline results outside the band,
    pass after pass, until a pass removes nothing.

    Removed results never return, so after any number of passes a
    product's remaining set is its baseline inside the intersection of all
    bands so far, which is itself one interval per product.  Each pass is
    therefore one aggregation of the baseline against a per-product
    interval.  The baseline is first reduced to (product, value, count),
    which keeps the passes cheap at any scale without changing the result.

    checkpoint: optional function cutting the lineage of the small
    per-product state after each pass, such as reliable_checkpoint(spark);
    with it the cached baseline is released once the result is written.
    """
    scale = cfg.measurement_scale
    k = float(cfg.sigma_multiplier)
    values = (
        in_spec_rows(accepted)
        .where(F.col("product").isNotNull())
        .groupBy("product", "assay_result_pct")
        .agg(F.count(F.lit(1)).alias("w"))
    )
    values = values.persist()

    def fit(bounds: DataFrame) -> DataFrame:
        inside = values.join(bounds, "product").where(
            within("assay_result_pct", "lo", "hi")
        )
        expanded = inside.select("product", "assay_result_pct", "w")
        return _weighted_stats(expanded, scale)

    bounds = values.groupBy("product").agg(
        F.lit(float("-inf")).alias("lo"), F.lit(float("inf")).alias("hi"),
        F.sum("w").alias("start_n"),
    )
    state = bounds.select(
        "product", "lo", "hi", "start_n", F.col("start_n").alias("n"), F.lit(0).alias("passes"),
    )
    while True:
        stats = fit(state.select("product", "lo", "hi"))
        band = stats.select(
            "product",
            (F.col("mean") - k * F.col("sd")).alias("b_lo"),
            (F.col("mean") + k * F.col("sd")).alias("b_hi"),
            "mean", "sd", F.col("n").alias("cur_n"),
        )
        narrowed = state.join(band, "product").select(
            "product", "start_n", "n", "passes", "mean", "sd", "cur_n",
            F.when(F.col("b_lo").isNull(), F.col("lo")).otherwise(F.greatest("lo", "b_lo")).alias("lo"),
            F.when(F.col("b_hi").isNull(), F.col("hi")).otherwise(F.least("hi", "b_hi")).alias("hi"),
        )
        after = values.join(narrowed.select("product", "lo", "hi"), "product").where(
            within("assay_result_pct", "lo", "hi")
        ).groupBy("product").agg(F.sum("w").alias("next_n"))
        state = (
            narrowed.join(after, "product", "left")
            .withColumn("next_n", F.coalesce("next_n", F.lit(0)))
            .select(
                "product", "lo", "hi", "start_n", "mean", "sd",
                F.col("cur_n").alias("n"),
                F.col("next_n"),
                F.when(F.col("next_n") < F.col("cur_n"), F.col("passes") + 1).otherwise(F.col("passes")).alias("passes"),
            )
        )
        if checkpoint is not None:
            state = checkpoint(state)
        else:
            state = state.persist()
        removed_any = state.where(F.col("next_n") < F.col("n")).limit(1).count() > 0
        if not removed_any:
            break
        state = state.select(
            "product", "lo", "hi", "start_n", F.col("next_n").alias("n"), "passes"
        )
    result = state.select(
        "product",
        F.col("mean").alias("reference_mean"),
        F.col("sd").alias("reference_sd"),
        F.col("n").cast("bigint").alias("reference_n"),
        (F.col("mean") - k * F.col("sd")).alias("control_lower_3sd"),
        (F.col("mean") + k * F.col("sd")).alias("control_upper_3sd"),
        F.col("passes").cast("int").alias("passes"),
        (F.col("start_n") - F.col("n")).cast("bigint").alias("removed_n"),
    )
    if checkpoint is not None:
        result = checkpoint(result)
        values.unpersist()
    return result


def _weighted_stats(values: DataFrame, scale: int) -> DataFrame:
    """Mean, sample deviation and count from (product, value, weight) rows,
    with the same exact arithmetic as the unweighted fit."""
    from pyspark.sql import types as T

    x = F.col("assay_result_pct")
    w = F.col("w")
    dec = exact_decimal(x, scale)
    exact = dec.isNotNull()
    wd = w.cast(T.DecimalType(20, 0))
    agg = values.groupBy("product").agg(
        F.sum(w).alias("n"),
        F.sum(F.when(exact, dec * wd)).alias("s"),
        F.sum(F.when(exact, dec * dec * wd)).alias("ss"),
        F.sum(F.when(~exact, w)).alias("inexact"),
        (F.sum(x * w) / F.sum(w)).alias("favg"),
        F.sum(w * x * x).alias("fsq"),
        F.min(x).alias("vmin"),
        F.max(x).alias("vmax"),
    )
    n = F.col("n")
    exact_mean = F.col("s").cast("double") / n.cast("double")
    num = n.cast(T.DecimalType(20, 0)) * F.col("ss") - F.col("s") * F.col("s")
    exact_var = num.cast("double") / (n.cast("double") * (n - 1).cast("double"))
    float_var = (F.col("fsq") - n * F.col("favg") * F.col("favg")) / (n - 1)
    inexact = F.coalesce(F.col("inexact"), F.lit(0)) > 0
    return agg.select(
        "product",
        F.least(F.greatest(F.when(inexact, F.col("favg")).otherwise(exact_mean), F.col("vmin")), F.col("vmax")).alias("mean"),
        F.when(n < 2, F.lit(None).cast("double"))
        .when(inexact, F.sqrt(F.greatest(float_var, F.lit(0.0))))
        .otherwise(F.sqrt(F.greatest(exact_var, F.lit(0.0))))
        .alias("sd"),
        n.alias("n"),
    )


def usable_approved_limits(approved: DataFrame) -> DataFrame:
    """Each product's single row at its greatest limit_version.

    A product whose greatest version has several rows has no usable limits.
    One aggregation keeps, per product, the greatest version, how many rows
    carry it and one of its rows."""
    per_version = approved.groupBy("product", "limit_version").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.max(F.struct("control_lower_pct", "control_upper_pct", "center_pct", "limit_id")).alias("limits"),
    )
    latest = per_version.groupBy("product").agg(
        F.max(F.struct("limit_version", "row_count", "limits")).alias("latest")
    )
    return latest.where(F.col("latest.row_count") == 1).select(
        "product",
        F.col("latest.limit_version").alias("limit_version"),
        F.col("latest.limits.center_pct").alias("center_pct"),
        F.col("latest.limits.control_lower_pct").alias("control_lower_pct"),
        F.col("latest.limits.control_upper_pct").alias("control_upper_pct"),
        F.col("latest.limits.limit_id").alias("limit_id"),
    )


def approved_limits_conflicts(approved: DataFrame) -> DataFrame:
    """Products whose current version appears on more than one row."""
    per_version = approved.groupBy("product", "limit_version").agg(F.count(F.lit(1)).alias("row_count"))
    latest = per_version.groupBy("product").agg(F.max(F.struct("limit_version", "row_count")).alias("latest"))
    return latest.where(F.col("latest.row_count") > 1).select(
        "product",
        F.col("latest.limit_version").alias("limit_version"),
        F.col("latest.row_count").cast("bigint").alias("row_count"),
    )


def fitted_vs_approved(fitted: DataFrame, approved: DataFrame) -> DataFrame:
    """Fitted and approved bands side by side for every product present in
    either table; within_approved is null when any bound is unknown."""
    f = fitted.select(
        "product",
        F.col("control_lower_3sd").alias("fitted_lower"),
        F.col("control_upper_3sd").alias("fitted_upper"),
    )
    a = usable_approved_limits(approved).select(
        "product",
        F.col("control_lower_pct").alias("approved_lower"),
        F.col("control_upper_pct").alias("approved_upper"),
        "limit_version",
    )
    products = fitted.select("product").union(approved.select("product")).distinct()
    joined = products.join(f, "product", "left").join(a, "product", "left")
    bounds = ["fitted_lower", "fitted_upper", "approved_lower", "approved_upper"]
    any_null = F.lit(False)
    for b in bounds:
        any_null = any_null | F.col(b).isNull()
    inside = (F.col("fitted_lower") >= F.col("approved_lower")) & (F.col("fitted_upper") <= F.col("approved_upper"))
    return joined.select(
        "product", "fitted_lower", "fitted_upper", "approved_lower", "approved_upper", "limit_version",
        F.when(~any_null, inside).alias("within_approved"),
    )


def control_limit_drift(accepted: DataFrame, limits: DataFrame, cfg: QCConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per product and calendar quarter of testing: the baseline fitted on
    that quarter alone against the all-history fit.  mean_shift_sd is the
    quarter's mean minus the overall mean in overall standard deviations;
    sd_ratio is the quarter's deviation over the overall one.  Drift
    shows as a growing shift or ratio before approved limits are renewed."""
    base = in_spec_rows(accepted).where(F.col("product").isNotNull()).withColumn(
        "quarter", F.trunc(F.to_date("test_date"), "quarter")
    )
    m = base.groupBy("product", "quarter").agg(*moment_columns("assay_result_pct", cfg.measurement_scale, "_m"))
    quarters = m.select(
        "product",
        "quarter",
        F.col("_m_n").cast("bigint").alias("quarter_n"),
        mean_from("_m").alias("quarter_mean"),
        sd_from("_m").alias("quarter_sd"),
    )
    overall = limits.select(
        "product", F.col("reference_mean").alias("overall_mean"), F.col("reference_sd").alias("overall_sd")
    )
    joined = quarters.join(overall, "product", "left")
    sd_ok = F.col("overall_sd") > 0
    return joined.select(
        "product", "quarter", "quarter_n", "quarter_mean", "quarter_sd", "overall_mean", "overall_sd",
        F.when(sd_ok, (F.col("quarter_mean") - F.col("overall_mean")) / F.col("overall_sd")).alias("mean_shift_sd"),
        F.when(sd_ok, F.col("quarter_sd") / F.col("overall_sd")).alias("sd_ratio"),
    )
