"""Groups of nearly parallel vectors by tiled comparison.

Vectors are turned to their principal components, so the leading coordinates
carry most of their length, and are packed in tiles of a bounded size, ordered
by the first coordinate; where many vectors lie close together, a hash of their
ids splits the tile.  Only vectors with equally many numbers are compared, and
each such length has components of its own.  Two tiles are compared only if their first
coordinates come near enough.  Inside, products are summed over the leading
coordinates first; the lengths of the remaining parts bound what the rest can
add, and pairs that cannot reach the threshold are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qcspark.llm.graph import connected_components, smallest_reachable
from qcspark.llm.vectors import matrix, rows, usable
from qcspark.plans.analysis import reliable_checkpoint

MIN_COSINE = 0.93
TILE_ROWS = 2048
STRIP_ROWS = 256
MAX_SAMPLE = 10_000  # vectors that the components and tile borders are taken from
MIN_SAMPLE = 16  # sampled vectors between two tile borders


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares stay finite
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def linked_pairs(a: np.ndarray, b: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows of a and b with a product of at least min_cosine."""
    width = a.shape[1]
    steps = sorted({max(width // 4, 1), max(width // 2, 1), width})
    found_a, found_b = [], []
    for top in range(0, len(a), STRIP_ROWS):
        strip = a[top:top + STRIP_ROWS]
        done, total = 0, np.zeros((len(strip), len(b)))
        for step in steps:
            total += strip[:, done:step] @ b[:, done:step].T
            done = step
            rest_a = np.sqrt((strip[:, done:]**2).sum(axis=1))
            rest_b = np.sqrt((b[:, done:]**2).sum(axis=1))
            open_pairs = total + rest_a[:, None] * rest_b[None, :] >= min_cosine - 1e-9
            n = np.count_nonzero(open_pairs)
            if n == 0 or n * 20 < open_pairs.size:
                break
        i, j = np.nonzero(open_pairs)
        hit = np.einsum("ij,ij->i", strip[i], b[j]) >= min_cosine if n * 20 < open_pairs.size else total[i, j] >= min_cosine
        found_a.append(i[hit] + top)
        found_b.append(j[hit])
    return np.concatenate(found_a), np.concatenate(found_b)


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Orthogonal matrix whose columns go from most to least variance."""
    return np.linalg.eigh(sample.T @ sample)[1][:, ::-1]


def similar_vector_groups(vectors: DataFrame, min_cosine: float = MIN_COSINE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """One row per vector: vec_id, n_links (other vectors of its label with a
    cosine of at least min_cosine), component_id (smallest vec_id reachable
    over links, itself included) and kept (vec_id = component_id).

    Vectors without a label, or that are null, zero or hold null or non-finite
    numbers, have no links.  Vectors of different lengths are not compared.
    Equal vectors are compared once and counted as often as they occur; a
    repeated row counts as another vector.  Other columns are ignored."""
    materialize = reliable_checkpoint(vectors.sparkSession)
    vectors = vectors.select("vec_id", "label", "embedding")
    good = vectors.where(usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    classes = materialize(good.groupBy("label", "embedding").agg(F.min("vec_id").alias("head"), F.count(F.lit(1)).alias("copies")))
    n = classes.count()
    sample = classes.orderBy(F.xxhash64("head")).limit(MAX_SAMPLE).select("label", "embedding").toPandas()
    if not n:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                              F.lit(True).alias("kept"))
    sample["width"] = sample["embedding"].map(len)
    axes, borders = {}, {}  # by length; first coordinates between tiles, by length and label
    for width, same in sample.groupby("width"):
        turned = unit(np.stack(same["embedding"].to_list()).astype(np.float64))
        axes[width] = principal_axes(turned)
        first = turned @ axes[width][:, 0]
        for label, at in same.groupby("label").indices.items():
            tiles = min(int(np.ceil(n * len(at) / len(sample) / tile_rows)), max(len(at) // MIN_SAMPLE, 1))
            borders[width, label] = np.quantile(first[at], np.linspace(0, 1, tiles + 1)[1:-1])
    single = np.zeros(0)
    kind = classes.schema["label"].dataType.simpleString()

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column("embedding")).to_numpy(zero_copy_only=False)
            for width in np.unique(lengths).tolist():
                own = batch.filter(pa.array(lengths == width))
                x = unit(matrix(own.column("embedding"), width))
                x = x @ axes[width] if width in axes else x
                labels = own.column("label").to_pylist()
                tile = [int(np.searchsorted(borders.get((width, k), single), v)) for k, v in zip(labels, x[:, 0].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(own.column(c) for c in ("label", "head", "copies")), pa.array([width] * len(own), pa.int32()),
                     pa.array(tile, pa.int64()), rows(x)],
                    ["label", "head", "copies", "width", "tile", "x"],
                )

    def pack(table: pa.Table) -> pa.Table:
        x = matrix(table["x"].combine_chunks(), table["width"][0].as_py())
        return pa.table({
            "label": table["label"][:1], "width": table["width"][:1], "tile": table["tile"][:1],
            "low": [x[:, 0].min()], "high": [x[:, 0].max()],
            "heads": pa.array([table["head"].to_numpy().astype(np.int64).tobytes()], pa.binary()),
            "copies": pa.array([table["copies"].to_numpy().astype(np.int64).tobytes()], pa.binary()),
            "x": pa.array([x.tobytes()], pa.binary()),
        })

    turned = classes.mapInArrow(turn, f"label {kind}, head long, copies long, width int, tile long, x array<double>")
    key = ["label", "width", "tile"]
    # Tiles that hold too many vectors are split by a hash of their ids.
    parts = materialize(turned.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / tile_rows).alias("parts")))
    part = F.pmod(F.xxhash64("head"), F.col("parts"))
    turned = turned.join(parts, key).withColumn("tile", F.shiftleft("tile", 32) + part).drop("parts")
    packed = materialize(turned.groupBy(*key).applyInArrow(
        pack, f"label {kind}, width int, tile long, low double, high double, heads binary, copies binary, x binary"
    ))

    # Unit vectors with this cosine are at most this far apart, in any coordinate.
    reach = float(np.sqrt(2 - 2 * min_cosine)) + 1e-9
    left = packed.select("label", "width", F.col("tile").alias("a"), F.col("low").alias("low_a"), F.col("high").alias("high_a"))
    right = packed.select("label", "width", F.col("tile").alias("b"), F.col("low").alias("low_b"))
    near = left.join(right, ["label", "width"]).where((F.col("a") <= F.col("b")) & (F.col("low_b") - F.col("high_a") <= reach))
    near = materialize(near.select("label", "width", "a", "b"))
    body = ["heads", "copies", "x"]
    for side in ("a", "b"):
        own = packed.select("label", "width", F.col("tile").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in body))
        near = near.join(own, ["label", "width", side])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                get = lambda c, t: np.frombuffer(batch.column(c)[k].as_buffer(), t)
                same = batch.column("a")[k].as_py() == batch.column("b")[k].as_py()
                width = batch.column("width")[k].as_py()
                xa, xb = get("x_a", np.float64).reshape(-1, width), get("x_b", np.float64).reshape(-1, width)
                heads, copies = get("heads_a", np.int64), get("copies_a", np.int64)
                i, j = linked_pairs(xa, xb, min_cosine)
                if same:
                    i, j = i[i < j], j[i < j]
                else:
                    j = j + len(heads)
                    heads = np.concatenate([heads, get("heads_b", np.int64)])
                    copies = np.concatenate([copies, get("copies_b", np.int64)])
                if not len(i):
                    continue
                links = np.bincount(i, copies[j], len(heads)) + np.bincount(j, copies[i], len(heads))
                low = smallest_reachable(i, j, heads)
                linked = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(heads[linked]), pa.array(links[linked].astype(np.int64)), pa.array(low[linked])],
                    ["head", "links", "low"],
                )

    links = materialize(near.mapInArrow(compare, "head long, links long, low long"))
    groups = connected_components(links.select(F.col("head").alias("a"), F.col("low").alias("b")), materialize)
    counts = links.groupBy("head").agg(F.sum("links").alias("links"))
    found = classes.join(counts, "head", "left").join(groups.withColumnRenamed("node", "head"), "head", "left")
    found = materialize(found.select(
        "label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "head").alias("component"),
    ))
    component = F.coalesce("component", "vec_id")
    return vectors.join(found, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of nearly parallel embeddings with equal labels."""
    return similar_vector_groups(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
