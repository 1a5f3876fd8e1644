"""Lasting shifts of a product that its control limits miss.

A run is an unbroken stretch of batches whose means lie on one side of the
product's reference mean.  Batches are numbered in order without gathering a
product, and runs are found inside blocks of consecutive numbers.  Only runs
that touch the border of a block, at most two for each block, can go on in the
next one; these are joined afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qcspark.operators.ordering import assign_positions

MIN_BATCHES = 8
TOLERANCE = 1e-6  # a mean this close to the reference mean is on neither side
BLOCK_ROWS = 100_000


def merged(parts: DataFrame, *key: str) -> DataFrame:
    """Parts of runs with the same key as one run."""
    return parts.groupBy("product", "side", *key).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("batch_rows").alias("batch_rows"), F.sum("shift").alias("shift"),
        F.min_by("start", "first").alias("start"), F.max_by("end", "last").alias("end"),
    )


def sustained_shifts(batches: DataFrame, limits: DataFrame, materialize: Callable[[DataFrame], DataFrame],
                     min_batches: int = MIN_BATCHES, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Runs of at least min_batches batch rows: their first and last batch, side
    (above or below), batch_rows and mean_shift_pct, the average distance from
    the reference mean.

    Batches are taken by test date, then batch ID, nulls last.  A batch whose
    mean is on neither side, or is not a number, ends a run.  Products without
    limits have no runs."""
    shift = F.col("mean_assay_pct") - F.col("reference_mean")
    side = F.when(F.isnan(shift), None).when(shift > TOLERANCE, "above").when(shift < -TOLERANCE, "below")
    rows = batches.select("product", "test_date", "batch_id", "mean_assay_pct").join(limits.select("product", "reference_mean"), "product")
    rows = rows.select("product", "test_date", "batch_id", shift.alias("shift"), side.alias("side"))
    rows = assign_positions(rows, ["product", "test_date", "batch_id"], materialize, "place").where("side IS NOT NULL")
    rows = rows.withColumn("block", F.floor(F.col("place") / block_rows))
    # Within a run, places and row numbers of its side grow together.
    nth = F.row_number().over(Window.partitionBy("block", "product", "side").orderBy("place"))
    batch = F.struct("test_date", "batch_id")
    parts = rows.withColumn("run", F.col("place") - nth).select(
        "product", "side", "block", "run", "shift", F.col("place").alias("first"), F.col("place").alias("last"),
        F.lit(1).cast("long").alias("batch_rows"), batch.alias("start"), batch.alias("end"),
    )
    parts = materialize(merged(parts, "block", "run"))
    at_border = (F.col("first") % block_rows == 0) | (F.col("last") % block_rows == block_rows - 1)
    in_order = Window.partitionBy("product", "side").orderBy("first")
    opens = F.coalesce((F.col("first") != F.lag("last").over(in_order) + 1).cast("int"), F.lit(1))
    crossing = parts.where(at_border).withColumn("opens", opens).withColumn("run", F.sum("opens").over(in_order))
    runs = parts.where(~at_border).drop("block", "run").unionByName(merged(crossing, "run").drop("run"))
    return runs.where(F.col("batch_rows") >= min_batches).select(
        "product", F.col("start.test_date").alias("first_test_date"), F.col("start.batch_id").alias("first_batch_id"),
        F.col("end.test_date").alias("last_test_date"), F.col("end.batch_id").alias("last_batch_id"), "side", "batch_rows",
        (F.col("shift") / F.col("batch_rows")).alias("mean_shift_pct"),
    )
