"""Groups of near-copy documents by min-max hashing.

A document's set holds its distinct five-word shingles.  Under each of many
permutations of all 64-bit values both the smallest and the largest member of
a set are kept, so one hash evaluation gives two signature values.  Documents
that agree in all values of a band are compared, first by one bit of every
signature value, then exactly on their full sets.

Copies with equal sets are one class from the start.  Classes that agree in a
band and in enough signature bits belong to one family.  Only inside a family
are full sets compared, in tiles of a bounded size.  Tasks return the groups
that they found and not the pairs, so the rows that move grow with the number
of documents, not with the square of a family's size, and no link between
different texts is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qcspark.llm.flat import mix, text_slices, word_hashes, word_spans
from qcspark.llm.graph import connected_components, smallest_reachable
from qcspark.plans.analysis import reliable_checkpoint

SHINGLE_WORDS = 5
PERMUTATIONS = 64  # 128 signature values
BAND_PERMUTATIONS = 2  # four values a band, 32 bands
MIN_EQUAL_BITS = 96  # of 128; sets that share three quarters agree in 112 on average
WHOLE_BUCKET = 4096  # a bucket of more classes is one family without a look at its bits
TILE_SETS = 512
TILE_SHINGLES = 500_000

_RANDOM = np.random.Generator(np.random.PCG64(75))
_FACTORS = _RANDOM.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64)
_PLACES = _RANDOM.integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text of a slice."""
    starts, ends, first = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    n = max(len(words) - SHINGLE_WORDS + 1, 0)
    rolled = np.zeros(n, dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        rolled += words[k:k + n] * _PLACES[k]
    rolled = mix(rolled)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(rolled[a:b - SHINGLE_WORDS + 1])
        elif b > a:  # the whole sequence is the one shingle
            yield mix((words[a:b] * _PLACES[:b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, dtype=np.uint64)


def min_max(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest value of a set under every permutation."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max)
    high = np.zeros(PERMUTATIONS, dtype=np.uint64)
    for at in range(0, len(values), 4096):
        moved = values[None, at:at + 4096] * _FACTORS[:, None]
        moved += _SHIFTS[:, None]
        np.minimum(low, moved.min(axis=1), out=low)
        np.maximum(high, moved.max(axis=1), out=high)
    return low, high


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets), bands and two words
    of signature bits of every text.  Texts without words have null bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                sizes, keys, bits_low, bits_high, bands = [], [], [], [], []
                for s in shingle_sets(data, offsets):
                    sizes.append(len(s))
                    low, high = min_max(s)
                    keys.append(mix(s).sum())
                    bits_low.append(np.packbits((low >> np.uint64(20) & np.uint64(1)).astype(np.uint8)))
                    bits_high.append(np.packbits((high >> np.uint64(20) & np.uint64(1)).astype(np.uint8)))
                    both = mix(low * np.uint64(3) + mix(high)).reshape(-1, BAND_PERMUTATIONS)
                    band = both[:, 0]
                    for k in range(1, BAND_PERMUTATIONS):
                        band = mix(band * np.uint64(5) + both[:, k])
                    bands.append(mix(band + np.arange(len(band), dtype=np.uint64)))
                sizes = np.array(sizes, dtype=np.int64)
                bands = np.stack(bands)
                bands = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, bands.size + 1, bands.shape[1], dtype=np.int32)),
                    pa.array(bands.ravel().view(np.int64)),
                )
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, last - first).cast(pa.int64()),
                    pa.array(sizes),
                    pa.array(np.array(keys, dtype=np.uint64).view(np.int64)),
                    pa.array(np.stack(bits_low).view(np.int64).ravel()),
                    pa.array(np.stack(bits_high).view(np.int64).ravel()),
                    bands,
                ], ["doc_id", "n_shingles", "set_key", "bits_low", "bits_high", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key long, bits_low long, bits_high long, bands array<long>"
    )


def with_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and the full shingle set of the documents whose id is listed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                sets = list(shingle_sets(data, offsets))
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, last - first).cast(pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64))),
                ], ["doc_id", "shingles"])

    chosen = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    return chosen.mapInArrow(run, "doc_id long, shingles array<long>")


def pairs_within(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All index pairs (i, j), i before j, within consecutive groups."""
    later = np.concatenate([np.arange(n - 1, -1, -1) for n in sizes.tolist()] or [np.zeros(0, np.int64)])
    i = np.repeat(np.arange(len(later)), later)
    return i, i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(later) - later, later)


def families(shared: DataFrame) -> DataFrame:
    """Edges (a, b) that connect the classes of a bucket whose signature bits
    agree; at most one edge for each class in a batch of buckets.

    shared: bucket, first (smallest class of the bucket), size, doc_id and the
    signature bits."""
    member = F.struct("doc_id", "bits_low", "bits_high")
    small = shared.where(F.col("size") <= WHOLE_BUCKET).groupBy("bucket").agg(F.collect_list(member).alias("members"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            edges = []
            for at in range(0, len(whole), 256):
                members = whole.column("members").slice(at, 256)
                ids, low, high = (c.to_numpy() for c in members.flatten().flatten())
                low, high = low.view(np.uint64), high.view(np.uint64)
                sizes = members.value_lengths().to_numpy()
                ends = np.cumsum(sizes)
                cuts = np.searchsorted(np.cumsum(sizes.astype(np.int64) ** 2) // (1 << 22), np.arange(1, 1 << 10))
                for own in np.split(np.arange(len(sizes)), np.unique(cuts[cuts < len(sizes)])):
                    if not len(own):
                        continue
                    i, j = pairs_within(sizes[own])
                    first = ends[own[0]] - sizes[own[0]]
                    i, j = i + first, j + first
                    different = np.bitwise_count(low[i] ^ low[j]) + np.bitwise_count(high[i] ^ high[j])
                    near = different <= 128 - MIN_EQUAL_BITS
                    i, j = i[near], j[near]
                    if len(i):
                        root = smallest_reachable(i, j, np.arange(len(ids)))
                        moved = np.flatnonzero(root != np.arange(len(ids)))
                        edges.append(np.stack([ids[moved], ids[root[moved]]]))
            if edges:  # a class in many buckets of the batch needs one edge only
                ids, ends = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
                i, j = ends.reshape(2, -1)
                low = smallest_reachable(i, j, ids)
                moved = np.flatnonzero(low != ids)
                yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(low[moved])], ["a", "b"])

    large = shared.where(F.col("size") > WHOLE_BUCKET).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    return small.select("members").mapInArrow(run, "a long, b long").union(large.where("a <> b")).distinct()


def linked_sets(owner_a: np.ndarray, values_a: np.ndarray, sizes_a: np.ndarray, owner_b: np.ndarray, values_b: np.ndarray,
                sizes_b: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets, one of a tile each, that share at least percent of their
    union.  values are sorted; owner tells the set of each value."""
    shared = np.zeros(len(sizes_a) * len(sizes_b), dtype=np.int64)
    low = np.searchsorted(values_b, values_a)
    count = np.searchsorted(values_b, values_a, side="right") - low
    hit = np.flatnonzero(count)
    low, count, owner = low[hit], count[hit], owner_a[hit].astype(np.int64)
    done = np.concatenate([[0], np.cumsum(count)])
    start = 0
    while start < len(hit):  # about two million common values at once
        stop = max(int(np.searchsorted(done, done[start] + (1 << 21), side="right")) - 1, start + 1)
        n = count[start:stop]
        at = np.repeat(low[start:stop] - (done[start:stop] - done[start]), n) + np.arange(int(n.sum()))
        shared += np.bincount(np.repeat(owner[start:stop], n) * len(sizes_b) + owner_b[at], minlength=len(shared))
        start = stop
    shared = shared.reshape(len(sizes_a), len(sizes_b))
    union = sizes_a[:, None] + sizes_b[None, :] - shared
    return np.nonzero((shared > 0) & (shared * 100 >= union * percent))


def links_in_families(docs: DataFrame, family: DataFrame, percent: int, materialize) -> DataFrame:
    """Edges (a, b) that connect the documents whose full sets are linked.

    family: node, component and n_shingles.  Small families share a tile; the
    sets of a large one are dealt to several tiles, and each pair of its tiles
    is one piece of work."""
    sizes = family.groupBy("component").agg(F.count(F.lit(1)).alias("sets"), F.sum("n_shingles").alias("shingles"))
    tiles = F.ceil(F.greatest(F.col("sets") / TILE_SETS, F.col("shingles") / TILE_SHINGLES)).cast("int")
    sizes = materialize(sizes.withColumn("tiles", tiles))
    total = sizes.where("tiles = 1").agg(F.sum("sets"), F.sum("shingles")).first()
    shelves = max(1, 2 * (total[0] or 0) // TILE_SETS, 2 * (total[1] or 0) // TILE_SHINGLES)
    shelf = F.when(F.col("tiles") == 1, -1 - F.pmod(F.xxhash64("component"), F.lit(shelves))).otherwise(F.col("component"))
    placed = family.join(sizes, "component").select(
        F.col("node").alias("doc_id"), shelf.alias("shelf"), F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int").alias("tile")
    )
    sets = with_sets(docs, placed.select("doc_id")).dropDuplicates(["doc_id"]).join(placed, "doc_id")

    def pack(table: pa.Table) -> pa.Table:
        column = table["shingles"].combine_chunks()
        n = column.value_lengths().to_numpy().astype(np.int64)
        values = column.flatten().to_numpy()
        order = np.argsort(values, kind="stable")
        binary = lambda x: pa.array([x.tobytes()], pa.binary())
        return pa.table({
            "shelf": table["shelf"][:1], "tile": table["tile"][:1], "ids": binary(table["doc_id"].to_numpy()), "sizes": binary(n),
            "owner": binary(np.repeat(np.arange(len(n), dtype=np.int32), n)[order]), "shingles": binary(values[order]),
        })

    body = ["ids", "sizes", "owner", "shingles"]
    packed = materialize(sets.groupBy("shelf", "tile").applyInArrow(
        pack, "shelf long, tile int, " + ", ".join(f"{c} binary" for c in body)
    ))
    pairs = packed.select("shelf", F.col("tile").alias("i")).join(packed.select("shelf", F.col("tile").alias("j")), "shelf")
    pairs = materialize(pairs.where("i <= j"))
    for side in ("i", "j"):
        own = packed.select("shelf", F.col("tile").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in body))
        pairs = pairs.join(own, ["shelf", side])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"ids": np.int64, "sizes": np.int64, "owner": np.int32, "shingles": np.int64}
        for batch in batches:
            for k in range(len(batch)):
                a, b = ({c: np.frombuffer(batch.column(f"{c}_{s}")[k].as_buffer(), t) for c, t in kinds.items()} for s in "ij")
                i, j = linked_sets(a["owner"], a["shingles"], a["sizes"], b["owner"], b["shingles"], b["sizes"], percent)
                ids = a["ids"]
                if batch.column("i")[k].as_py() == batch.column("j")[k].as_py():
                    i, j = i[i < j], j[i < j]
                else:
                    ids, j = np.concatenate([ids, b["ids"]]), j + len(ids)
                if len(i):
                    low = smallest_reachable(i, j, ids)
                    moved = np.flatnonzero(low != ids)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(low[moved])], ["a", "b"])

    return pairs.mapInArrow(run, "a long, b long")


def near_copy_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles (size of its set),
    component_id (smallest doc_id reachable over links, itself included) and
    kept (doc_id = component_id).

    Two documents are linked when their sets share at least percent of their
    union.  Null texts and texts without words have an empty set and no link.
    Fewer words than a shingle make one shingle.  Rows that repeat a doc_id
    are one node of the graph and each get its row; a row with a null doc_id
    has no links, a null component_id and kept true.  Other columns are
    ignored."""
    materialize = reliable_checkpoint(docs.sparkSession)
    signed = materialize(signatures(docs))
    usable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = usable.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    members = usable.select("doc_id", "set_key", "n_shingles").distinct()
    classes = materialize(classes)
    copies = members.join(classes.withColumnRenamed("doc_id", "b"), ["set_key", "n_shingles"]).where("doc_id <> b")
    copies = materialize(copies.select(F.col("doc_id").alias("a"), "b"))

    heads = usable.join(classes, ["doc_id", "set_key", "n_shingles"], "left_semi")
    banded = heads.select("doc_id", "bits_low", "bits_high", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = materialize(banded.join(buckets, "bucket"))

    family = connected_components(families(shared), materialize)
    family = materialize(family.join(classes.withColumnRenamed("doc_id", "node"), "node").groupBy("node", "component").agg(
        F.max("n_shingles").alias("n_shingles")
    ))
    links = materialize(links_in_families(docs, family, percent, materialize))
    components = connected_components(copies.union(links), materialize)
    return signed.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"),
    )


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-copy groups of all documents; one document of each group is kept."""
    return near_copy_groups(spark.read.parquet(f"{base_dir}/documents.parquet"))
