"""Byte-pair encoding of whole documents and decoding back, in batches.

New pieces are encoded by merge rounds over one flat array that holds the
symbols of all of them.  In each round the rank of every neighbouring pair is
found by binary search over the sorted pair keys, and each piece merges its
lowest-ranked pair wherever it occurs.  The work is one pass over the
documents without a shuffle.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from qcspark.llm.flat import gather, text_slices
from qcspark.llm.pieces import PieceEncoder, Vocabulary, read_vocabulary

NO_RANK = np.iinfo(np.int64).max


def merge_rounds(vocabulary: Vocabulary, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all pieces one after the other, and the ids of each piece."""
    raw = [p.encode("utf-8") for p in pieces]
    sizes = np.array([len(r) for r in raw], dtype=np.int64)
    symbols = vocabulary.byte_ids[np.frombuffer(b"".join(raw), dtype=np.uint8)]
    piece = np.repeat(np.arange(len(pieces)), sizes)
    done_symbols, done_pieces = [], []
    keys, last = vocabulary.pair_keys, len(vocabulary.pair_keys) - 1
    while len(symbols):
        pairs = symbols[:-1] << 32 | symbols[1:]
        found = np.minimum(np.searchsorted(keys, pairs), last)
        known = (keys[found] == pairs) & (piece[:-1] == piece[1:])
        rank = np.full(len(symbols), NO_RANK)
        rank[:-1][known] = vocabulary.pair_ranks[found[known]]
        heads = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
        lowest = np.minimum.reduceat(rank, heads)
        counts = np.diff(np.r_[heads, len(symbols)])
        active = np.repeat(lowest < NO_RANK, counts)
        chosen = (rank == np.repeat(lowest, counts)) & active
        # A pair of equal symbols may overlap itself: of a run of matches,
        # every second one counts, from the left.
        at = np.flatnonzero(chosen)
        if len(at):
            run = np.flatnonzero(np.r_[True, np.diff(at) != 1])
            place = np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))
            at = at[place % 2 == 0]
            symbols = symbols.copy()
            symbols[at] = vocabulary.pair_ids[found[at]]
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        over = ~active
        done_symbols.append(symbols[over])
        done_pieces.append(piece[over])
        keep &= active
        symbols, piece = symbols[keep], piece[keep]
    if not done_symbols:
        return np.zeros(0, np.int64), sizes
    piece = np.concatenate(done_pieces)
    order = np.argsort(piece, kind="stable")
    return np.concatenate(done_symbols)[order], np.bincount(piece, minlength=len(pieces))


def decode(vocabulary: Vocabulary, ids: np.ndarray) -> bytes:
    """UTF-8 bytes of the text that the ids stand for; bytes that form no
    character become U+FFFD."""
    raw = gather(vocabulary.token_bytes, vocabulary.token_starts[ids], vocabulary.token_lengths[ids]).tobytes()
    return raw.decode("utf-8", errors="replace").encode("utf-8")


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(docs: DataFrame, tokenizer: str, with_ids: bool = True) -> DataFrame:
    """Encode and decode every text.

    Returns one row per document: doc_id, n_tokens, ids_sha256 (of the decimal
    ids joined by commas), decoded_sha256 (of the decoded text) and, with
    with_ids, the ids themselves as array token_ids.

    Null and empty texts have no ids.  Repeated rows give repeated results,
    a null doc_id stays null, and other columns are ignored.  A string that
    the tokenizer lists as special becomes its special id."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary.value
        encoder = PieceEncoder(lambda pieces: merge_rounds(v, pieces), v.specials)
        decimals = [f"{i},".encode() for i in range(len(v.token_lengths))]
        decimal_lengths = np.array([len(d) for d in decimals], dtype=np.int64)
        decimal_starts = np.cumsum(decimal_lengths) - decimal_lengths
        decimals = np.frombuffer(b"".join(decimals), dtype=np.uint8)
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                ids, ends = encoder(data, offsets)
                shown, text = [], []
                for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                    own = ids[a:b]
                    joined = gather(decimals, decimal_starts[own], decimal_lengths[own])
                    shown.append(hashlib.sha256(joined[:-1]).hexdigest())
                    text.append(hashlib.sha256(decode(v, own)).hexdigest())
                columns = [
                    batch.column("doc_id").slice(first, last - first).cast(pa.int64()),
                    pa.array(np.diff(ends)),
                    pa.array(shown, pa.string()),
                    pa.array(text, pa.string()),
                ]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids, pa.int32())))
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"]
                yield pa.RecordBatch.from_arrays(columns, names[:len(columns)])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of every document, to compare two encoders or
    two runs without moving the ids."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return encode_documents(docs, tokenizer_path(), with_ids=False)
