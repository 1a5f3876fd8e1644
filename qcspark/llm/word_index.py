"""A positional inverted index of documents, and phrase search in it.

The index has one row for each segment, a run of whole documents.  For every
word of the segment it holds the ascending places of the word, so each segment
can be searched on its own: building and searching move no rows between tasks,
and no word, however frequent, is gathered anywhere.

A phrase is found by its rarest words first.  The places of its rarest word in
a segment, each less the word's offset in the phrase, are the candidate
starts; the lists of the next rarer words then strike out more and more of
them.  With slop, a word may stand that many words before or after its place
in the phrase.

Words are runs of ASCII letters, digits and non-ASCII characters; A to Z count
as a to z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qcspark.llm.flat import text_slices, word_hashes, word_spans
from qcspark.plans.analysis import reliable_checkpoint

SEGMENT_BYTES = 2 << 20
WINDOW = 10  # words of a phrase
BLOCK_TERMS = 2_000_000  # words of searched items that are sent to the tasks at once
PHRASES_AT_ONCE = 100_000
CANDIDATES_AT_ONCE = 2_000_000  # starts of phrases in a segment that are looked at together
# A segment is a row of some megabytes.  Tasks write and read a row group at
# once, so it holds few of them, however long the file is.
INDEX_LAYOUT = {"parquet.block.row.count.limit": 4}

BETWEEN_WORDS = np.ones(256, dtype=bool)
BETWEEN_WORDS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

INDEX_SCHEMA = (
    "segment long, doc_ids array<long>, doc_starts array<int>, terms array<long>, term_starts array<int>, places array<int>"
)
MATCH_SCHEMA = "segment long, doc int, doc_id long, item_id long, starts array<int>, words array<int>"


def terms_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of each text's first word (one more
    entry: the number of words)."""
    starts, ends, first = word_spans(data, offsets, BETWEEN_WORDS)
    return word_hashes(data, starts, ends).view(np.int64), first


def lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """Consecutive runs of values as one list each."""
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(values))


def index_documents(docs: DataFrame) -> DataFrame:
    """The index of all documents, one row for each segment.

    doc_ids      the documents in order, null ids included
    doc_starts   place of each document's first word, and the end
    terms        hashes of the segment's words, ascending
    term_starts  where the places of each word begin, and the end
    places       places of all words, ascending for each word

    Null and empty texts have no words, repeated rows are documents of their
    own, and other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64())
            for first, last, data, offsets in text_slices(batch.column("text"), SEGMENT_BYTES):
                terms, doc_starts = terms_of(data, offsets)
                places = np.argsort(terms, kind="stable").astype(np.int32)
                terms = terms[places]
                heads = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]]) if len(terms) else np.zeros(0, np.int64)
                whole = lambda values: lists(values, np.array([0, len(values)]))
                yield pa.RecordBatch.from_arrays([
                    pa.array([segment]),
                    pa.ListArray.from_arrays(pa.array([0, last - first], pa.int32()), ids.slice(first, last - first)),
                    whole(doc_starts.astype(np.int32)),
                    whole(terms[heads]),
                    whole(np.append(heads, len(terms)).astype(np.int32)),
                    whole(places),
                ], ["segment", "doc_ids", "doc_starts", "terms", "term_starts", "places"])
                segment += 1

    return docs.select("doc_id", "text").mapInArrow(run, INDEX_SCHEMA)


@dataclass(frozen=True)
class Phrases:
    """Word sequences to search for.  Every `window` consecutive words of an
    item are a phrase; an item of fewer words is one phrase."""

    item_ids: np.ndarray
    vocabulary: np.ndarray  # distinct terms, ascending
    terms: np.ndarray  # of all items one after the other, as places in the vocabulary
    starts: np.ndarray  # first term of each phrase
    lengths: np.ndarray
    items: np.ndarray  # number of each phrase's item

    @staticmethod
    def of(item_ids: list[int | None], terms: list[np.ndarray], window: int) -> Phrases:
        sizes = np.array([len(t) for t in terms], dtype=np.int64)
        vocabulary, coded = np.unique(np.concatenate([np.zeros(0, np.int64), *terms]), return_inverse=True)
        counts = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
        items = np.repeat(np.arange(len(sizes)), counts)
        nth = np.arange(len(items)) - np.repeat(np.cumsum(counts) - counts, counts)
        return Phrases(np.array(item_ids, dtype=object), vocabulary, coded, (np.cumsum(sizes) - sizes)[items] + nth,
                       np.minimum(sizes, window)[items], items)


class Segment:
    """One row of the index, ready to search."""

    def __init__(self, doc_starts: np.ndarray, terms: np.ndarray, term_starts: np.ndarray, places: np.ndarray):
        self.doc_starts, self.terms, self.places = doc_starts.astype(np.int64), terms, places.astype(np.int64)
        self.term_starts = term_starts.astype(np.int64)
        # Ascending keys of all (term, place), to ask whether a word stands in a range of places.
        self.keys = np.repeat(np.arange(len(terms), dtype=np.int64) << 32, np.diff(self.term_starts)) | self.places

    def find(self, phrases: Phrases, slop: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matches as numbers of the phrase and the document, and start place
        in the segment.  Without slop, all words of a match are consecutive."""
        none = np.zeros(0, np.int64)
        if not len(self.terms) or not len(phrases.vocabulary):
            return none, none, none
        known = np.minimum(np.searchsorted(self.terms, phrases.vocabulary), len(self.terms) - 1)
        counts = np.where(self.terms[known] == phrases.vocabulary, np.diff(self.term_starts)[known], 0)
        absent = np.r_[0, np.cumsum(counts[phrases.terms] == 0)]
        possible = np.flatnonzero(absent[phrases.starts + phrases.lengths] == absent[phrases.starts])
        parts = [self._find(phrases, possible[at:at + PHRASES_AT_ONCE], known, counts, slop)
                 for at in range(0, len(possible), PHRASES_AT_ONCE)]
        return tuple(np.concatenate([none, *p]) for p in zip(*parts, strict=True)) if parts else (none, none, none)

    def _find(self, phrases, chosen, known, counts, slop):
        lengths = phrases.lengths[chosen]
        heads = np.cumsum(lengths) - lengths
        phrase = np.repeat(np.arange(len(chosen)), lengths)
        offsets = np.arange(len(phrase)) - heads[phrase]
        terms = phrases.terms[phrases.starts[chosen][phrase] + offsets]
        order = np.lexsort((counts[terms], phrase))  # the words of each phrase, the rarest first
        offsets, terms = offsets[order], known[terms[order]]
        # Candidates: the places of the rarest word, shifted to the phrase's start.
        lead = terms[heads]
        sizes = np.diff(self.term_starts)[lead]
        if len(chosen) > 1 and sizes.sum() > CANDIDATES_AT_ONCE:
            middle = len(chosen) // 2
            halves = [self._find(phrases, half, known, counts, slop) for half in (chosen[:middle], chosen[middle:])]
            return tuple(np.concatenate(x) for x in zip(*halves, strict=True))
        phrase = np.repeat(np.arange(len(chosen)), sizes)
        at = np.arange(len(phrase)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + self.term_starts[lead][phrase]
        place = self.places[at]
        doc = np.searchsorted(self.doc_starts, place, side="right") - 1
        start = place - offsets[heads][phrase]
        if slop:
            shift = np.tile(np.arange(-slop, slop + 1), len(start))
            phrase, doc, start = (np.repeat(x, 2 * slop + 1) for x in (phrase, doc, start))
            start = start + shift
        low, high = self.doc_starts[doc], self.doc_starts[doc + 1] - 1
        for rank in range(int(lengths.max(initial=0))):
            more = lengths[phrase] > rank
            word = heads[phrase] + np.where(more, rank, 0)
            wanted = start + offsets[word]
            first, last = np.maximum(wanted - slop, low), np.minimum(wanted + slop, high)
            key = terms[word] << 32
            found = np.minimum(np.searchsorted(self.keys, key | first), len(self.keys) - 1)
            keep = (first <= last) & (self.keys[found] >= key | first) & (self.keys[found] <= key | np.maximum(last, 0))
            phrase, doc, start, low, high = (x[keep] for x in (phrase, doc, start, low, high))
        return chosen[phrase], doc, start


def phrase_blocks(items: DataFrame, window: int, block_terms: int = BLOCK_TERMS) -> Iterator[Phrases]:
    """The phrases of all items in blocks of about block_terms words, so what
    is sent to the tasks at once does not grow with the items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("item_id").cast(pa.int64())
            for first, last, data, offsets in text_slices(batch.column("text")):
                terms, starts = terms_of(data, offsets)
                yield pa.RecordBatch.from_arrays([ids.slice(first, last - first), lists(terms, starts)], ["item_id", "terms"])

    terms = reliable_checkpoint(items.sparkSession)(
        items.select("item_id", "text").mapInArrow(run, "item_id long, terms array<long>").where("size(terms) > 0")
    )
    total = terms.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = -(-total // block_terms)
    for block in range(blocks):
        rows = terms.where(F.pmod(F.xxhash64("item_id", "terms"), F.lit(blocks)) == block).collect()
        yield Phrases.of([r.item_id for r in rows], [np.array(r.terms, np.int64) for r in rows], window)


def phrase_matches(index: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """Where documents hold phrases of the items: one row for each document
    and item with a match, and each block of items.

    segment, doc      the document's place in the index
    starts            places in the document at which a phrase starts
    words             places of the document's words that lie in a phrase

    index: from index_documents, read from a written table.  items: item_id
    and text; null and empty texts match nothing.  slop: how far a word may
    stand from its place in the phrase; 0 finds exact phrases only."""
    spark = index.sparkSession

    def matches(phrases: Phrases) -> DataFrame:
        sent = spark.sparkContext.broadcast(phrases)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = sent.value
            for batch in batches:
                for row in range(len(batch)):
                    values = {n: batch.column(n)[row].values for n in ("doc_ids", "doc_starts", "terms", "term_starts", "places")}
                    segment = Segment(*(values[n].to_numpy() for n in ("doc_starts", "terms", "term_starts", "places")))
                    phrase, doc, start = segment.find(own, slop)
                    if not len(phrase):
                        continue
                    item = own.items[phrase]
                    order = np.lexsort((start, item, doc))
                    phrase, doc, start, item = phrase[order], doc[order], start[order], item[order]
                    start = start - segment.doc_starts[doc]
                    heads = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (item[1:] != item[:-1])])
                    ends = np.append(heads[1:], len(doc))
                    sizes = np.diff(segment.doc_starts)[doc[heads]]
                    words = [covered(start[a:b], own.lengths[phrase[a:b]], n) for a, b, n in zip(heads, ends, sizes, strict=True)]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(heads), batch.column("segment")[row].as_py())),
                        pa.array(doc[heads].astype(np.int32)),
                        values["doc_ids"].take(pa.array(doc[heads])),
                        pa.array(own.item_ids[item[heads]].tolist(), pa.int64()),
                        lists(start.astype(np.int32), np.append(heads, len(doc))),
                        lists(np.concatenate(words).astype(np.int32), np.cumsum([0, *map(len, words)])),
                    ], ["segment", "doc", "doc_id", "item_id", "starts", "words"])

        return index.mapInArrow(run, MATCH_SCHEMA)

    found = spark.createDataFrame([], MATCH_SCHEMA)
    for phrases in phrase_blocks(items, window):
        found = found.union(matches(phrases))
    return found


def covered(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Places from 0 to size that lie in one of the spans."""
    first, last = np.clip(starts, 0, size), np.clip(starts + lengths, 0, size)
    depth = np.bincount(first, minlength=size + 1) - np.bincount(last, minlength=size + 1)
    return np.flatnonzero(np.cumsum(depth))


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document is text of the items.

    One row for each row of docs: doc_id, n_words, n_hit (words inside a
    phrase of window words that an item holds too), item_ids (of those items,
    in ascending order of their text), contaminated.  Items with a null id mark words but are not
    listed.  Empty tables give no rows, or documents without hits."""
    materialize = reliable_checkpoint(docs.sparkSession)
    index = materialize(index_documents(docs), **INDEX_LAYOUT)
    found = materialize(phrase_matches(index, items, window))
    hits = found.groupBy("segment", "doc").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("words")))).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"),
    )
    each = index.select("segment", "doc_starts", F.posexplode("doc_ids").alias("doc", "doc_id"))
    each = each.select("segment", "doc", "doc_id", (F.col("doc_starts")[F.col("doc") + 1] - F.col("doc_starts")[F.col("doc")]).cast("long").alias("n_words"))
    return each.join(hits, ["segment", "doc"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with the words and items of the benchmark that they hold; the
    items are given by number and digest."""
    found = contamination(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated",
    )
