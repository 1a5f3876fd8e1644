"""Positions in a sort order, without gathering a group in one task.

A window ordered within one product puts the whole product on one task,
and a hot product can hold a large share of all rows.  Positions are
instead computed from a range partitioning on the full sort key: Spark
samples the key to cut the data into balanced, ordered ranges, each task
sorts its range, and each row's position is its index in its range plus
the row count of the ranges before it.  Only one row per range travels to
the driver-side plan as a broadcast table, whose size is bounded by the
number of partitions.

The ranged and numbered rows are checkpointed before the per-range counts
are taken, so both uses see exactly the same partitioning even if a stage
is recomputed after an executor loss.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOCAL_BITS = 33


def sort_columns(order: Sequence[str]):
    return [F.asc_nulls_last(c) for c in order]


def assign_positions(
    df: DataFrame,
    order: Sequence[str],
    checkpoint: Callable[[DataFrame], DataFrame],
    position_col: str = "position",
    num_partitions: int | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the zero-based position of every row in the given order
    (ascending, nulls last).  The order should be unique for positions to
    be reproducible; ties are broken by the physical order.

    keep: the columns to return, by default all; others are not written."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = sort_columns(order)
    numbered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .select(*(df.columns if keep is None else keep), F.monotonically_increasing_id().alias("_rowid"))
    )
    numbered = checkpoint(numbered)
    numbered = numbered.withColumns(
        {
            "_range": F.shiftright("_rowid", LOCAL_BITS),
            "_local": F.col("_rowid").bitwiseAND(F.lit((1 << LOCAL_BITS) - 1)),
        }
    )
    counts = numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (
        numbered.join(F.broadcast(offsets), "_range")
        .withColumn(position_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_rowid", "_range", "_local", "_offset")
    )


def assign_group_index(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    checkpoint: Callable[[DataFrame], DataFrame],
    index_col: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Zero-based index of every row within its group, in the given order.
    keep: the columns to return besides the groups, by default all.

    The group's first position comes from a per-group minimum, which Spark
    aggregates map-side.  It is written first, so Spark knows its size and
    broadcasts it to the rows while it is small."""
    kept = None if keep is None else [*groups, *keep]
    positioned = assign_positions(df, list(groups) + list(order), checkpoint, "_pos", keep=kept)
    joined = _with_group_starts(positioned, groups, {"_start": "_pos"}, checkpoint)
    return joined.withColumn(index_col, (F.col("_pos") - F.col("_start")).cast("bigint")).drop(
        "_pos", "_start", *[f"_g_{g}" for g in groups]
    )


def _with_group_starts(df: DataFrame, groups: Sequence[str], starts: dict[str, str],
                       checkpoint: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Join every row to the least value of some columns in its group."""
    first = df.groupBy(*groups).agg(*[F.min(c).alias(name) for name, c in starts.items()])
    first = checkpoint(first.select(*[F.col(g).alias(f"_g_{g}") for g in groups], *starts))
    cond = None
    for g in groups:
        c = F.col(g).eqNullSafe(F.col(f"_g_{g}"))
        cond = c if cond is None else cond & c
    return df.join(first, cond, "inner")


def count_before(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    column: str,
    values: Sequence[str],
    checkpoint: Callable[[DataFrame], DataFrame],
    keep: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """For every row, how many rows before it in its group have each of the
    values in column: the array `before`, beside the groups and the columns to
    keep.  The index of a row among the rows with some of the values is the sum
    of their counts, so any number of such selections share one sort.

    Rows are counted within their range while it is sorted; as with positions,
    only the totals of each range are then added."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = sort_columns([*groups, *order])
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).select(*groups, *keep, F.col(column).alias("_value"))
    seen = [f"_seen{k}" for k in range(len(values))]

    def running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [0] * len(values)
        for batch in batches:
            for k, value in enumerate(values):
                hit = pc.fill_null(pc.equal(batch["_value"], value), False).to_numpy(zero_copy_only=False)
                upto = total[k] + np.cumsum(hit, dtype=np.int64)
                batch = batch.append_column(seen[k], pa.array(upto - hit))
                total[k] = int(upto[-1]) if len(upto) else total[k]
            yield batch

    schema = T.StructType(ranged.schema.fields + [T.StructField(name, T.LongType()) for name in seen])
    counted = checkpoint(ranged.mapInArrow(running, schema).withColumn("_range", F.spark_partition_id()))
    totals = counted.groupBy("_range").agg(*[F.count_if(F.col("_value") == v).alias(name) for v, name in zip(values, seen)])
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_offset{name}") for name in seen])
    placed = counted.join(F.broadcast(offsets), "_range").select(
        *groups, *keep, *[(F.col(name) + F.col(f"_offset{name}")).alias(name) for name in seen]
    )
    joined = _with_group_starts(placed, groups, {f"_start{name}": name for name in seen}, checkpoint)
    return joined.select(*groups, *keep, F.array(*[F.col(name) - F.col(f"_start{name}") for name in seen]).alias("before"))


def previous_in_order(
    df: DataFrame,
    partition: str,
    order: Sequence[str],
    value: str,
    checkpoint: Callable[[DataFrame], DataFrame],
    out_col: str,
) -> DataFrame:
    """The value of the preceding row of the same partition (a LAG), by
    joining each row to the row one position before it.  The join key is a
    unique position, so no key is hot.  Null partition values form one
    partition."""
    positioned = assign_positions(df, [partition] + list(order), checkpoint, "_pos")
    prev = positioned.select(
        (F.col("_pos") + 1).alias("_pos"),
        F.col(partition).alias("_prev_part"),
        F.col(value).alias("_prev_value"),
        F.lit(True).alias("_has_prev"),
    )
    joined = positioned.join(prev, "_pos", "left")
    same = F.coalesce(F.col("_has_prev"), F.lit(False)) & F.col("_prev_part").eqNullSafe(F.col(partition))
    return joined.withColumn(out_col, F.when(same, F.col("_prev_value"))).drop(
        "_pos", "_prev_part", "_prev_value", "_has_prev"
    )
