"""Nearest neighbours with randomly rotated one-bit codes.

Each vector, taken from the centre and turned by a random rotation, is stored
as one bit per coordinate, its length and the cosine between it and its code.
From these an inner product is estimated with a known error.  Only vectors
whose distance can still be among the nearest are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qcspark.llm.vectors import common_length, matrix, usable
from qcspark.plans.analysis import reliable_checkpoint

MAX_SAMPLE = 10_000  # vectors that the centre is taken from
QUERY_BLOCK = 2048  # queries that one pass over the index serves
SCAN_ROWS = 1024
ERROR_WIDTH = 3.0  # standard errors of an estimate that still count


def rotation(width: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.Generator(np.random.PCG64(1)).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


def encode(x: np.ndarray, center: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed bits, length and code cosine of each row."""
    moved = (x - center) @ turn
    length = np.sqrt((moved**2).sum(axis=1))
    cosine = np.abs(moved).sum(axis=1) / np.maximum(length, 1e-300) / np.sqrt(x.shape[1])
    return np.packbits(moved > 0, axis=1), length, np.where(length > 0, cosine, 1.0)


def build_index(vectors: DataFrame, width: int, center: np.ndarray) -> DataFrame:
    """vec_id, embedding, code, length and cosine of every vector."""
    turn = rotation(width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                bits, length, cosine = encode(matrix(batch.column("embedding"), width), center, turn)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([b.tobytes() for b in bits], pa.binary()), pa.array(length), pa.array(cosine)],
                    ["vec_id", "embedding", "code", "length", "cosine"],
                )

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(
        run, f"vec_id long, embedding {kind}, code binary, length double, cosine double"
    )


class Nearest:
    """The k nearest vectors found so far for each query of a block."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, center: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        moved = (queries - center) @ rotation(queries.shape[1])
        self.length = np.sqrt((moved**2).sum(axis=1))
        self.moved = moved / np.maximum(self.length, 1e-300)[:, None]
        self.found_q = np.zeros(0, np.int64)
        self.found_id = np.zeros(0, np.int64)
        self.found_d = np.zeros(0)
        self.limit = np.full(len(ids), np.inf)  # distance of the k-th found

    def _compare(self, vec_ids: np.ndarray, x: np.ndarray, row: np.ndarray, query: np.ndarray) -> None:
        """Exact distances of the chosen pairs."""
        other = vec_ids[row] != self.ids[query]
        row, query = row[other], query[other]
        distance = np.concatenate([
            np.sqrt(((x[row[a:a + 65536]] - self.queries[query[a:a + 65536]])**2).sum(axis=1))
            for a in range(0, len(row), 65536)
        ] or [np.zeros(0)])
        near = distance <= self.limit[query]
        q = np.concatenate([self.found_q, query[near]])
        i = np.concatenate([self.found_id, vec_ids[row[near]]])
        d = np.concatenate([self.found_d, distance[near]])
        order = np.lexsort((i, d, q))
        q, i, d = q[order], i[order], d[order]
        first = np.searchsorted(q, np.arange(len(self.ids)))
        rank = np.arange(len(q)) - first[q]
        keep = rank < self.k
        last = np.flatnonzero(rank == self.k - 1)
        self.limit[q[last]] = d[last]
        self.found_q, self.found_id, self.found_d = q[keep], i[keep], d[keep]

    def scan(self, vec_ids: np.ndarray, x: np.ndarray, code: np.ndarray, length: np.ndarray, cosine: np.ndarray) -> None:
        width = x.shape[1]
        signs = np.unpackbits(code, axis=1, count=width).astype(np.float64) * 2 - 1
        estimate = signs @ self.moved.T / np.sqrt(width) / cosine[:, None]
        error = ERROR_WIDTH * np.sqrt(np.maximum(1 / cosine**2 - 1, 0) / max(width - 1, 1))
        both = 2 * length[:, None] * self.length[None, :]
        square = length[:, None]**2 + self.length[None, :]**2 - both * estimate
        open_queries = np.flatnonzero(np.isinf(self.limit))
        if len(open_queries):  # first distances, from the best estimates
            n = min(2 * self.k, len(x))
            best = np.argpartition(square[:, open_queries], n - 1, axis=0)[:n]
            seen = np.zeros(square.shape, dtype=bool)
            seen[best, open_queries[None, :]] = True
            self._compare(vec_ids, x, best.ravel(), np.tile(open_queries, n))
            square[seen] = np.inf
        least = square - both * error[:, None]
        self._compare(vec_ids, x, *np.nonzero(least <= self.limit[None, :]**2 * (1 + 1e-12)))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k nearest other vectors of each query: query_id, rank (from 1),
    vec_id and score, the Euclidean distance, ties to the smaller vec_id.

    Queries are the rows for which is_query holds; they search all rows but
    those with their own vec_id.  Null, zero and non-finite vectors, and those
    whose length differs from the most common one, take no part.  With fewer
    than k others, all are returned.  Repeated rows are separate candidates;
    a repeated query is answered once.  Other columns are ignored.

    A pass over the index serves a block of QUERY_BLOCK queries, so what is
    sent to each task has a fixed size and passes grow with the queries."""
    spark = vectors.sparkSession
    materialize = reliable_checkpoint(spark)
    good = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    width = common_length(good, "embedding")
    good = good.where(F.size("embedding") == width)
    sample = good.orderBy(F.xxhash64("vec_id")).limit(MAX_SAMPLE).toPandas()
    center = np.stack(sample["embedding"].to_list()).astype(np.float64).mean(axis=0) if len(sample) else np.zeros(width)
    index = materialize(build_index(good, width, center))
    queries = index.where(is_query).dropDuplicates(["vec_id"]).select("vec_id", "embedding")
    blocks = -(-queries.count() // QUERY_BLOCK)
    found = spark.createDataFrame([], "query_id long, vec_id long, score double")
    for block in range(blocks):
        chosen = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        if len(chosen):
            ids, x = chosen["vec_id"].to_numpy(), np.stack(chosen["embedding"].to_list()).astype(np.float64)
            found = found.union(materialize(_search(index, ids, x, center, k)))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search(index: DataFrame, ids: np.ndarray, queries: np.ndarray, center: np.ndarray, k: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = Nearest(ids, queries, center, k)
        for whole in batches:
            for at in range(0, len(whole), SCAN_ROWS):
                batch = whole.slice(at, SCAN_ROWS)
                code = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(len(batch), -1)
                nearest.scan(batch.column("vec_id").to_numpy(), matrix(batch.column("embedding"), queries.shape[1]), code,
                             batch.column("length").to_numpy(), batch.column("cosine").to_numpy())
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[nearest.found_q]), pa.array(nearest.found_id), pa.array(nearest.found_d)],
            ["query_id", "vec_id", "score"],
        )

    return index.mapInArrow(run, "query_id long, vec_id long, score double")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth vector."""
    return nearest_neighbours(spark.read.parquet(f"{base_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
