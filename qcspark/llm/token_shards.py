"""Token-id shards compressed by grammar, with random access.

A shard is one row of a Parquet table.  Re-Pair compression replaces frequent
pairs of neighbouring ids by new symbols, round after round.  Stored are the
remaining symbol sequence, the two symbols of each rule and the number of ids
that each rule expands to, so a reader can find and expand any document, or
any range of ids in it, without decoding the rest of the shard.

Columns of a shard row (binary columns hold little-endian arrays):

part, place     position of the shard: partition, then order in it
part_offset     ids before the shard in its partition
n_docs, n_tokens
doc_ids         64-bit ids, doc_nulls: 1 where the id is null
doc_tokens      ids of each document, the end id included
doc_symbols     symbols of each document in the compressed sequence
base            first rule symbol; smaller symbols are token ids
rules           pairs of symbols, rule k makes symbol base + k
rule_lengths    ids that each rule expands to
symbols         the compressed sequence
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qcspark.llm.bpe import tokenizer_path
from qcspark.llm.flat import gather, text_slices
from qcspark.llm.pieces import PieceEncoder, printable_bytes, read_vocabulary
from qcspark.session import checkpoint_dir

SHARD_TOKENS = 1 << 20
MIN_PAIR_COUNT = 64  # a rule must replace at least so many pairs of its shard
LEFT, RIGHT, NEW = 1, 2, 4  # places of a symbol in pairs
SHARD_SCHEMA = (
    "part int, place int, part_offset long, n_docs int, n_tokens long, doc_ids binary, doc_nulls binary, "
    "doc_tokens binary, doc_symbols binary, base int, rules binary, rule_lengths binary, symbols binary"
)


def frequent_pairs(left: np.ndarray, right: np.ndarray, min_count: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that occur at least min_count times, most frequent first.
    Counts of hashed pairs rule out most of them before the exact count."""
    bins = (left * np.uint32(0x9E3779B1) ^ right * np.uint32(0x85EBCA6B)) >> np.uint32(14)
    at = np.flatnonzero((np.bincount(bins, minlength=1 << 18) >= min_count)[bins])
    pairs, counts = np.unique(left[at].astype(np.uint64) << np.uint64(32) | right[at], return_counts=True)
    enough = counts >= min_count
    pairs, counts = pairs[enough], counts[enough]
    order = np.argsort(-counts, kind="stable")
    return (pairs[order] >> np.uint64(32)).astype(np.uint32), (pairs[order] & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def compatible(left: np.ndarray, right: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Flags of pairs that can be replaced at once: no symbol is the left part
    of one chosen pair and the right part of another, so no two occurrences
    overlap.  A pair of equal symbols has its symbol for itself.  More frequent
    pairs choose first; the others wait a round.  side gets LEFT and RIGHT for
    the symbols of the chosen pairs."""
    chosen = np.zeros(len(left), dtype=bool)
    for k, (a, b) in enumerate(zip(left.tolist(), right.tolist(), strict=True)):
        if (side[a] | side[b]) == 0 if a == b else not (side[a] & RIGHT or side[b] & LEFT):
            side[a] |= LEFT
            side[b] |= RIGHT
            chosen[k] = True
    return chosen


def pair_starts(symbols: np.ndarray, closed: np.ndarray) -> np.ndarray:
    """Flags of the places where a pair may start: not at a closed symbol (the
    end of a document), and in a run of one symbol at every second place."""
    starts = ~closed[:-1]
    equal = np.flatnonzero((symbols[:-1] == symbols[1:]) & starts)
    if len(equal):
        begins = np.diff(equal, prepend=-2) != 1
        run = equal[np.maximum.accumulate(np.where(begins, np.arange(len(equal)), 0))]
        starts[equal[(equal - run) % 2 == 1]] = False
    return starts


def compress(ids: np.ndarray, ends: np.ndarray, base: int) -> dict:
    """Grammar of one shard.  ends: offset after each document's last id.

    Rounds go on until no pair occurs MIN_PAIR_COUNT times.  After the first
    one, only pairs with a new symbol and pairs that had to wait can be
    frequent, so only these are counted."""
    symbols = ids.astype(np.uint32)
    closed = np.zeros(len(symbols), dtype=bool)
    closed[ends[ends > 0] - 1] = True
    rules = [np.zeros((0, 2), np.uint32)]
    lengths = np.ones(base, dtype=np.int64)
    news = np.full(base, NEW, dtype=np.uint8)  # what each symbol may be part of
    while len(symbols) > 1:
        of_left, of_right = news[symbols[:-1]], news[symbols[1:]]
        countable = ((of_left | of_right) & NEW > 0) | ((of_left & LEFT > 0) & (of_right & RIGHT > 0))
        at = np.flatnonzero(countable & pair_starts(symbols, closed))
        left, right = frequent_pairs(symbols[at], symbols[at + 1], MIN_PAIR_COUNT)
        if not len(left):
            break
        side = np.zeros(len(lengths), dtype=np.uint8)
        chosen = compatible(left, right, side)
        news = np.zeros(len(lengths) + int(chosen.sum()), dtype=np.uint8)
        news[len(lengths):] = NEW
        news[left[~chosen]] |= LEFT
        news[right[~chosen]] |= RIGHT
        left, right = left[chosen], right[chosen]
        keys = left.astype(np.uint64) << np.uint64(32) | right
        order = np.argsort(keys)
        keys = keys[order]
        at = at[(side[symbols[at]] & LEFT > 0) & (side[symbols[at + 1]] & RIGHT > 0)]
        pairs = symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]
        found = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
        hit = keys[found] == pairs
        at = at[hit]
        symbols[at] = len(lengths) + order[found[hit]]
        closed[at] = closed[at + 1]
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols, closed = symbols[keep], closed[keep]
        rules.append(np.stack([left, right], axis=1))
        lengths = np.concatenate([lengths, lengths[left] + lengths[right]])
    return {"rules": np.concatenate(rules), "rule_lengths": lengths[base:].astype(np.uint32), "symbols": symbols,
            "closed": closed}


def expansions(rules: np.ndarray, rule_lengths: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of every symbol as (all ids, start, length)."""
    lengths = np.concatenate([np.ones(base, np.int64), rule_lengths.astype(np.int64)])
    starts = np.cumsum(lengths) - lengths
    pool = np.zeros(int(lengths.sum()), dtype=np.uint32)
    pool[:base] = np.arange(base)
    for k, (a, b) in enumerate(rules.tolist(), start=base):
        s, n = starts[k], lengths[a]
        pool[s:s + n] = pool[starts[a]:starts[a] + n]
        pool[s + n:s + lengths[k]] = pool[starts[b]:starts[b] + lengths[b]]
    return pool, starts, lengths


def read_range(shard: dict, doc: int, start: int, stop: int) -> np.ndarray:
    """Ids [start, stop) of the shard's document number doc, expanding only
    the symbols that cover them."""
    counts = np.frombuffer(shard["doc_symbols"], np.uint32).astype(np.int64)
    first = int(counts[:doc].sum())
    own = np.frombuffer(shard["symbols"], np.uint32)[first:first + int(counts[doc])].astype(np.int64)
    rules = np.frombuffer(shard["rules"], np.uint32).reshape(-1, 2)
    base, rule_lengths = shard["base"], np.frombuffer(shard["rule_lengths"], np.uint32)
    lengths = np.ones(len(own), dtype=np.int64)
    lengths[own >= base] = rule_lengths[own[own >= base] - base]
    ends = np.cumsum(lengths)
    a = int(np.searchsorted(ends, start, side="right"))
    b = int(np.searchsorted(ends, stop, side="left")) + 1
    out, stack = [], own[a:b][::-1].tolist()
    while stack:
        s = stack.pop()
        if s < base:
            out.append(s)
        else:
            stack += [int(rules[s - base, 1]), int(rules[s - base, 0])]
    skipped = int(ends[a - 1]) if a else 0
    return np.array(out, dtype=np.uint32)[start - skipped:stop - skipped]


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode every whole text with the tokenizer and write the shards.

    Documents are ordered by doc_id (nulls first) over all shards.  Each gets
    end_id after its ids, so a null or empty text has that id alone.  Repeated
    rows are written repeatedly; other columns are ignored."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        v = vocabulary.value
        library = Tokenizer.from_str(v.source)
        shown = {b: c for c, b in printable_bytes().items()}

        def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
            ids, lengths = [], []
            for piece in pieces:
                own = library.model.tokenize(piece.encode("utf-8").decode("latin-1").translate(shown))
                ids += [t.id for t in own]
                lengths.append(len(own))
            return np.array(ids, dtype=np.int64), np.array(lengths, dtype=np.int64)

        encoder = PieceEncoder(encode, v.specials)
        base = max(len(v.token_lengths), end_id + 1)
        part, place, before = TaskContext.get().partitionId(), 0, 0
        held, size = [], 0

        def shard() -> pa.RecordBatch:
            nonlocal place, before, held, size
            doc_ids, ids, tokens = (np.concatenate(x) for x in zip(*((h[0], h[2], h[3]) for h in held), strict=True))
            nulls = np.concatenate([h[1] for h in held])
            ends = np.cumsum(tokens)
            g = compress(ids, ends, base)
            per_doc = np.diff(np.r_[0, np.flatnonzero(g["closed"]) + 1])
            row = {
                "part": part, "place": place, "part_offset": before, "n_docs": len(doc_ids), "n_tokens": len(ids),
                "doc_ids": doc_ids.tobytes(), "doc_nulls": nulls.tobytes(),
                "doc_tokens": tokens.astype(np.uint32).tobytes(), "doc_symbols": per_doc.astype(np.uint32).tobytes(),
                "base": base, "rules": g["rules"].tobytes(), "rule_lengths": g["rule_lengths"].tobytes(),
                "symbols": g["symbols"].tobytes(),
            }
            place, before, held, size = place + 1, before + len(ids), [], 0
            return pa.RecordBatch.from_pylist([row], schema=ARROW_SHARD)

        for batch in batches:
            keys = batch.column("doc_id").cast(pa.int64())
            nulls = keys.is_null().to_numpy(zero_copy_only=False).astype(np.uint8)
            keys = keys.fill_null(0).to_numpy(zero_copy_only=False)
            for first, last, data, offsets in text_slices(batch.column("text")):
                ids, ends = encoder(data, offsets)
                with_end = np.insert(ids, ends[1:], end_id)
                held.append((keys[first:last], nulls[first:last], with_end, np.diff(ends) + 1))
                size += len(with_end)
                if size >= SHARD_TOKENS:
                    yield shard()
        if held:
            yield shard()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


ARROW_SHARD = pa.schema([
    (name, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[kind])
    for name, kind in (c.split() for c in SHARD_SCHEMA.split(", "))
])


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it),
    n_tokens and ids_crc32, the unsigned crc32 of its ids as little-endian
    unsigned 32-bit integers."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One total per written partition, not per shard or document.
    totals = sorted(shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect())
    offsets, before = {}, 0
    for part, n in totals:
        offsets[part] = before
        before += n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in batch.to_pylist():
                rules = np.frombuffer(s["rules"], np.uint32).reshape(-1, 2)
                pool, starts, lengths = expansions(rules, np.frombuffer(s["rule_lengths"], np.uint32), s["base"])
                symbols = np.frombuffer(s["symbols"], np.uint32)
                ids = gather(pool, starts[symbols], lengths[symbols])
                tokens = np.frombuffer(s["doc_tokens"], np.uint32).astype(np.int64)
                ends = np.cumsum(tokens)
                raw = memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip((ends - tokens).tolist(), ends.tolist(), strict=True)]
                nulls = np.frombuffer(s["doc_nulls"], np.uint8).astype(bool)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.frombuffer(s["doc_ids"], np.int64), mask=nulls),
                    pa.array(offsets[s["part"]] + s["part_offset"] + ends - tokens),
                    pa.array(tokens),
                    pa.array(crc, pa.int64()),
                ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    columns = ["part", "part_offset", "doc_ids", "doc_nulls", "doc_tokens", "base", "rules", "rule_lengths", "symbols"]
    return shards.select(*columns).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_shard_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as compressed token shards and return the position,
    length and checksum of each document as read back from the files."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    path = f"{checkpoint_dir(spark).rstrip('/')}/token-shards/{uuid.uuid4().hex}"
    write_shards(docs, path, tokenizer_path())
    return read_shards(spark, path)
