"""Removal of passages that repeat across documents, exact to the word.

Texts are cut into chunks where a gear rolling hash of the last words is the
smallest of its neighbourhood.  Such cuts follow the content, so an insertion
moves only the cuts beside it, and a passage has the same chunks wherever it
stands.  Chunks whose digest several documents hold tell where repeats can lie.
There, matches are extended to their true ends: a passage repeats when a window
of MIN_WORDS words, or several that overlap, also stand in a document with a
smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qcspark.llm.flat import span_hashes, text_slices, word_hashes, word_spans
from qcspark.plans.analysis import reliable_checkpoint

MIN_WORDS = 50  # of a passage
GEAR_WORDS = 4  # words that the rolling hash holds


def running(extreme: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """np.minimum or np.maximum of every width neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = extreme(values[:-step], values[step:])
        done += step
    return values


def chunk_ends(words: np.ndarray, reach: int) -> np.ndarray:
    """Places of the last words of chunks, for a sequence of hashed words.

    The gear hash shifts by 16 bits a word, so it holds the last GEAR_WORDS
    words.  A chunk ends where it is the smallest of some reach neighbouring
    hashes: any reach words hold an end, and whether a word is one depends only
    on fewer than reach words after it and reach + GEAR_WORDS - 1 before it."""
    gear = words.copy()
    for k in range(1, GEAR_WORDS):
        gear[k:] += words[:-k] << np.uint64(16 * k)
    if len(gear) < 2 * reach - 1:
        return np.zeros(0, np.int64)
    lowest = running(np.maximum, running(np.minimum, gear, reach), reach)
    return np.flatnonzero(lowest == gear[reach - 1:len(gear) - reach + 1]) + reach - 1


def word_windows(data: np.ndarray, offsets: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every window of min_words words within one text of a slice: number of
    its text, place of its first word, digest of a chunk in it, own digest.

    The chunk is the longest one whose ends no word outside the window can
    change, so equal windows name equal chunks."""
    starts, ends, first = word_spans(data, offsets)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = np.flatnonzero(text[:max(len(text) - min_words + 1, 0)] == text[min_words - 1:])
    if not len(place):
        return place, place, place, place
    words = word_hashes(data, starts, ends, lower=False)
    reach = (min_words - 1) // 4  # leaves room for two ends, so for a whole chunk
    cuts = chunk_ends(words, reach)
    lengths = np.minimum(np.diff(cuts), 63).astype(np.uint64)
    chunks = lengths << np.uint64(58) | span_hashes(words, cuts[:-1] + 1, cuts[1:] + 1) >> np.uint64(6)
    before = np.zeros(len(words) + 1, dtype=np.int64)  # number of ends before each word
    before[cuts + 1] = 1
    before = np.cumsum(before)
    inner = np.column_stack([before[place + reach + GEAR_WORDS - 2], before[place + min_words - reach + 1] - 1])
    new = np.r_[True, (inner[1:] != inner[:-1]).any(axis=1)]
    longest = np.maximum.reduceat(np.append(chunks, np.uint64(0)), inner[new].ravel())[::2]
    return (text[place], place, longest[np.cumsum(new) - 1].view(np.int64),
            span_hashes(words, place, place + min_words).view(np.int64))


def distinct_digests(text: np.ndarray, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each digest once for each text."""
    for ordered in (False, True):  # neighbours first, which leaves little to sort
        if ordered:
            order = np.lexsort((digests, text))
            text, digests = text[order], digests[order]
        new = np.ones(len(text), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (digests[1:] != digests[:-1])
        text, digests = text[new], digests[new]
    return text, digests


def chunk_table(docs: DataFrame, min_words: int) -> DataFrame:
    """doc_id and digest of the chunks of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64()).to_numpy(zero_copy_only=False)
            for first, _, data, offsets in text_slices(batch.column("text")):
                text, _, chunks, _ = word_windows(data, offsets, min_words)
                text, chunks = distinct_digests(text, chunks)
                yield pa.RecordBatch.from_arrays([pa.array(ids[first + text]), pa.array(chunks)], ["doc_id", "digest"])

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(run, "doc_id long, digest long")


def window_table(docs: DataFrame, chunks: DataFrame, min_words: int) -> DataFrame:
    """doc_id and digest of the windows whose chunk is listed for their
    document.  chunks: doc_id and digests."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64()).to_numpy(zero_copy_only=False)
            listed = batch.column("digests")
            for first, last, data, offsets in text_slices(batch.column("text")):
                text, _, own, digests = word_windows(data, offsets, min_words)
                borders = np.searchsorted(text, np.arange(last - first + 1))
                near = np.zeros(len(text), dtype=bool)
                for k, (a, b) in enumerate(zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True)):
                    near[a:b] = np.isin(own[a:b], listed[first + k].values.to_numpy())
                text, digests = distinct_digests(text[near], digests[near])
                yield pa.RecordBatch.from_arrays([pa.array(ids[first + text]), pa.array(digests)], ["doc_id", "digest"])

    return docs.select("doc_id", "text").join(chunks, "doc_id").mapInArrow(run, "doc_id long, digest long")


def repeated_spans(places: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Spans (first word, word after the last) that windows at the given
    ascending places cover."""
    if not len(places):
        return []
    gap = np.flatnonzero(np.diff(places) > min_words)
    firsts, lasts = places[np.r_[0, gap + 1]], places[np.r_[gap, len(places) - 1]]
    return list(zip(firsts.tolist(), (lasts + min_words).tolist(), strict=True))


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All columns of docs, with repeated passages cut from text, and
    removed_words, the number of words cut.

    A passage has at least min_words words (5 or more), equal but for the white space
    between them, and is cut from its first to its last word.  It stays in the
    document with the smallest doc_id that holds it, and each cut leaves one
    space.  Every row is returned, also when nothing is
    left of its text.  Null and empty texts stay as they are, rows with a null
    doc_id are neither cut nor count as a copy, and rows that repeat a doc_id
    are one document.  n_chars, where present, follows the new text; a column
    removed_words is replaced."""
    if min_words < 5:
        raise ValueError("min_words must be 5 or more")
    materialize = reliable_checkpoint(docs.sparkSession)
    docs = docs.drop("removed_words")
    repeats = "_".join(["repeats", *docs.columns])  # no column of docs has this name
    chunks = materialize(chunk_table(docs, min_words))
    shared = materialize(chunks.groupBy("digest").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
                         .where("keeper < last").select("digest"))
    chunks = materialize(chunks.join(shared, "digest").groupBy("doc_id").agg(F.collect_set("digest").alias("digests")))
    windows = materialize(window_table(docs, chunks, min_words))
    shared = windows.groupBy("digest").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
    shared = materialize(shared.where("keeper < last").select("digest", "keeper"))
    hits = materialize(windows.join(shared, "digest").where("doc_id > keeper").groupBy("doc_id").agg(
        F.collect_set("digest").alias(repeats)
    ))
    fields = docs.schema.fields

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, cut = batch.column("text"), np.zeros(len(batch), dtype=np.int64)
            hit = batch.column(repeats)
            changed: dict[int, str] = {}
            for row in np.flatnonzero(hit.is_valid().to_numpy(zero_copy_only=False)).tolist():
                raw = (texts[row].as_py() or "").encode("utf-8")
                data, offsets = np.frombuffer(raw, np.uint8), np.array([0, len(raw)])
                _, places, _, digests = word_windows(data, offsets, min_words)
                places = places[np.isin(digests, hit[row].values.to_numpy())]
                starts, ends, _ = word_spans(data, offsets)
                parts, at = [], 0
                for a, b in repeated_spans(places, min_words):
                    parts.append(raw[at:starts[a]].rstrip(b" "))
                    cut[row] += b - a
                    at = ends[b - 1]
                if parts:
                    parts.append(raw[at:].lstrip(b" "))
                    changed[row] = b" ".join(p for p in parts if p).decode("utf-8")
            if changed:
                texts = pa.array([changed.get(k, t) for k, t in enumerate(texts.to_pylist())], texts.type)
            columns = [texts if f.name == "text" else batch.column(f.name) for f in fields]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(cut)], [*(f.name for f in fields), "removed_words"])

    out = docs.join(hits, "doc_id", "left").select(*docs.columns, repeats)
    out = out.mapInArrow(run, T.StructType([*fields, T.StructField("removed_words", T.LongType())]))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.col("removed_words") > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return out


def without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text of every document without the passages of earlier documents."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "text", "removed_words", F.length("text").alias("n_chars"))
