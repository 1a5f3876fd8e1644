"""Synthetic assay results from a product master, as a distributed source.

The plan expands each product into batches and replicates with explode,
so each product row fans out where it lies.  Random values are derived by
hashing (seed, key, stream), never from a sequential generator, so the
same seed gives the same rows under any partitioning and any executor
loss: a batch's shift is keyed by its batch_id and a result's noise by its
sample_id.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qcspark.operators.ordering import assign_positions

# First test date of the plan; batch b of product p is tested
# 3 * (p * B + b) days later.
PLAN_START = "2025-01-06 00:00:00"
DAYS_BETWEEN_BATCHES = 3
DEFAULT_BATCHES = 18
BATCH_SHIFT_SIGMA = 0.35
ANALYSTS = 4
INSTRUMENTS = 3

MASK_53 = (1 << 53) - 1


def sampling_plan(products: DataFrame, batches: int = DEFAULT_BATCHES,
                  checkpoint: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Product x batch x replicate rows with IDs, test dates and the
    product's specification.  Products are numbered from 0 in code-point
    order by their position in a range partitioning, so no single task
    has to see the whole product master.

    checkpoint: function that materialises a DataFrame, used to number the
    products; without it they are numbered by a window over the master."""
    base = products.select("product", "spec_lower_pct", "spec_upper_pct", "replicates")
    if checkpoint is not None:
        numbered = assign_positions(base, ["product"], checkpoint, "p")
    else:
        numbered = base.withColumn("p", F.row_number().over(Window.orderBy("product")) - 1)
    per_batch = numbered.select("*", F.explode(F.sequence(F.lit(1), F.lit(batches))).alias("b"))
    rows = per_batch.select(
        "*", F.explode(F.sequence(F.lit(1), F.greatest(F.col("replicates"), F.lit(1)))).alias("r")
    ).where(F.col("r") <= F.col("replicates"))
    days = F.lit(DAYS_BETWEEN_BATCHES) * (F.col("p") * F.lit(batches) + F.col("b"))
    test_date = F.lit(PLAN_START).cast("timestamp_ntz") + F.make_dt_interval(days)
    width = max(3, len(str(batches)))  # so that IDs stay unique with any number of batches
    return rows.select(
        "product",
        F.format_string(f"%s-%0{width}d", F.col("product"), F.col("b")).alias("batch_id"),
        F.format_string(f"S-%d%0{width}d-%d", F.col("p") + 1, F.col("b"), F.col("r")).alias("sample_id"),
        test_date.alias("test_date"),
        F.col("r").cast("double").alias("replicate"),
        "spec_lower_pct",
        "spec_upper_pct",
    )


def uniform(seed: int, key: Column, stream: str) -> Column:
    """Uniform in (0, 1) from a 64-bit hash of (seed, key, stream)."""
    h = F.xxhash64(F.lit(seed), key, F.lit(stream))
    return (h.bitwiseAND(F.lit(MASK_53)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


def normal(seed: int, key: Column, stream: str) -> Column:
    """Standard normal by the Box-Muller transform of two hashed uniforms."""
    u1 = uniform(seed, key, stream + ":u1")
    u2 = uniform(seed, key, stream + ":u2")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def pick(seed: int, key: Column, stream: str, n: int) -> Column:
    """Uniform integer in 1..n."""
    return F.pmod(F.xxhash64(F.lit(seed), key, F.lit(stream)), F.lit(n)) + 1


def seeded_measurements(plan: DataFrame, products: DataFrame, seed: int = 42) -> DataFrame:
    """Plan rows plus simulated result, analyst and instrument."""
    params = products.select("product", "target_pct", "sigma_pct")
    joined = plan.join(params, "product", "left")
    shift = normal(seed, F.col("batch_id"), "batch_shift") * F.lit(BATCH_SHIFT_SIGMA) * F.col("sigma_pct")
    value = F.col("target_pct") + shift + normal(seed, F.col("sample_id"), "result") * F.col("sigma_pct")
    return joined.select(
        *plan.columns,
        F.bround(value, 3).alias("assay_result_pct"),
        F.format_string("AN-%02d", pick(seed, F.col("sample_id"), "analyst", ANALYSTS)).alias("analyst_id"),
        F.format_string("HPLC-%02d", pick(seed, F.col("sample_id"), "instrument", INSTRUMENTS)).alias("instrument_id"),
    )


def assign_to_samples(corrections: DataFrame, generated: DataFrame) -> DataFrame:
    """Corrections with the sample_id of generated samples in place of their
    own.  Both are hashed to as many slots as there are samples, so most
    corrections meet a sample; the others plant nothing."""
    slots = F.lit(max(generated.count(), 1))
    samples = generated.select("sample_id", F.pmod(F.xxhash64("sample_id"), slots).alias("slot"))
    placed = corrections.drop("sample_id").withColumn("slot", F.pmod(F.xxhash64("correction_id"), slots))
    return placed.join(samples, "slot").drop("slot")
