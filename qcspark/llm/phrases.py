"""Frequent phrases and collocations by dynamic itemset counting.

The corpus is cut into shards that are read in a cycle.  Words are counted
from the start.  A longer phrase is counted from the shard after the one at
which both phrases that it holds, without its last and without its first word,
have reached the least count, and it is counted for one full cycle.  So
lengths interleave, and most phrases need no pass of their own.

While counting, a phrase is a 64-bit key.  Which phrases have reached the least
count is sent to the tasks as bit tables of fixed size, one for each length.
Bits are only ever added, so the tables of a full cycle ago tell which phrases
have been counted completely.  Phrases that share a key or a bit can only make
more phrases be counted.  A last pass counts the phrases that are left by their
text, so the results are exact.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qcspark.llm.flat import gather, mix, span_hashes, text_slices, word_spans
from qcspark.plans.analysis import reliable_checkpoint
from qcspark.session import checkpoint_dir

SHARDS = 4
MIN_COUNT = 100
MAX_WORDS = 5
BIT_TABLE = 1 << 22  # bits that say which phrases of one length have reached the least count
LENGTH_BITS = 3  # of a key, for its number of words
KEYS_AT_ONCE = 4_000_000
BITMAP_BITS = 1 << 15  # of one bitmap of Spark's bitmap functions
TOP = 2000
SALTS = 64

SPACE, PIECE_END = 0x20, 0x0A
NORMAL = np.arange(256, dtype=np.uint8)  # lower case, piece ends as line feeds, tabs as spaces
NORMAL[ord("A"):ord("Z") + 1] += 32
NORMAL[list(b".,;:!?\n\v\f\r")] = PIECE_END
NORMAL[ord("\t")] = SPACE
IS_GAP = np.zeros(256, dtype=bool)
IS_GAP[[SPACE, PIECE_END]] = True
_HASH_VALUES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def normal_text(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts in lower case with one space between words and one line feed
    between pieces and after each text."""
    data = NORMAL[np.insert(data, offsets[1:], PIECE_END)]
    offsets = offsets + np.arange(len(offsets))
    gap = IS_GAP[data]
    first = np.flatnonzero(gap & ~np.r_[False, gap[:-1]])
    after = np.flatnonzero(gap & ~np.r_[gap[1:], False]) + 1
    ends = np.r_[0, np.cumsum(data == PIECE_END)]
    data[first] = np.where(ends[after] > ends[first], PIECE_END, SPACE)
    keep = ~gap
    keep[first] = True
    return data[keep], np.r_[0, np.cumsum(keep)][offsets]


def write_shards(docs: DataFrame, shards: int) -> DataFrame:
    """shard, lang and text: normal texts of one language, one after the other,
    written by shard."""
    schema = "shard int, lang string, text string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for first, last, data, offsets in text_slices(batch.column("text")):
                data, offsets = normal_text(data, offsets)
                own = langs.indices.to_numpy()[first:last]
                for lang in np.unique(own).tolist():
                    rows = np.flatnonzero(own == lang)
                    text = gather(data, offsets[rows], offsets[rows + 1] - offsets[rows])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([shard % shards], pa.int32()), pa.array([langs.dictionary[lang].as_py()]), pa.array([text.tobytes().decode()])],
                        ["shard", "lang", "text"],
                    )
                shard += 1

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    path = f"{checkpoint_dir(docs.sparkSession).rstrip('/')}/tables/{uuid.uuid4().hex}"
    texts.mapInArrow(run, schema).write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def word_places(text: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of a normal text, start and end of its words and the number of the
    piece that each word is in."""
    data = np.frombuffer(text.as_buffer(), np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]), IS_GAP)
    return data, starts, ends, np.cumsum(data == PIECE_END)[starts]


def phrase_keys(lang: str, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lengths: list[int]) -> dict[int, np.ndarray]:
    """For each length, the key of the phrase that starts at each word."""
    salt = np.uint64(zlib.crc32(lang.encode()) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    n = len(starts)
    lengths = [k for k in lengths if k <= n]
    keys = span_hashes(_HASH_VALUES[data], np.concatenate([starts[:n - k + 1] for k in lengths]), np.concatenate([ends[k - 1:] for k in lengths]))
    parts = np.split((keys ^ salt) << np.uint64(LENGTH_BITS), np.cumsum([n - k + 1 for k in lengths])[:-1])
    return {k: own | np.uint64(k) for k, own in zip(lengths, parts, strict=True)}


def marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set."""
    slots = keys >> np.uint64(LENGTH_BITS) & np.uint64(8 * len(bits) - 1)
    return (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def count_shard(texts: DataFrame, reached: Broadcast, complete: Broadcast, lengths: list[int]) -> DataFrame:
    """key and n of the phrases to count in these texts, several rows for each.

    reached: bits of the phrases that have the least count; complete: the same
    a full cycle ago; lengths: numbers of words of the phrases to count."""

    def found(lang: str, text: pa.Scalar) -> Iterator[np.ndarray]:
        data, starts, ends, piece = word_places(text)
        if not len(starts):
            return
        keys = phrase_keys(lang, data, starts, ends, sorted({*lengths, *(k - 1 for k in lengths if k > 1)}))
        for k in lengths:
            if k == 1:
                yield keys[k]
            elif k in keys:
                now, before = marked(reached.value[k - 1], keys[k - 1]), marked(complete.value[k - 1], keys[k - 1])
                yield keys[k][now[:-1] & now[1:] & ~(before[:-1] & before[1:]) & (piece[k - 1:] == piece[:len(piece) - k + 1])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counted() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *waiting]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                for keys in found(lang, text):
                    waiting.append(keys)
                    size += len(keys)
                if size > KEYS_AT_ONCE:
                    yield counted()
                    waiting, size = [], 0
        yield counted()

    return texts.select("lang", "text").mapInArrow(run, "key long, n long")


def bits_of(keys: DataFrame, lengths: int, size: int) -> np.ndarray:
    """Bit tables for phrases of 0 to lengths words in which the bits of these
    keys are set."""
    slot = F.shiftrightunsigned("key", LENGTH_BITS).bitwiseAND(F.lit(size - 1)) + 1
    maps = keys.select(F.col("key").bitwiseAND(F.lit((1 << LENGTH_BITS) - 1)).alias("words"), slot.alias("slot"))
    maps = maps.groupBy("words", F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )
    table = np.zeros((lengths + 1, size // BITMAP_BITS, BITMAP_BITS // 8), dtype=np.uint8)
    for row in maps.collect():  # at most size / BITMAP_BITS rows for each length
        table[row.words, row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return table.reshape(lengths + 1, -1)


def count_texts(texts: DataFrame, reached: Broadcast, max_words: int) -> DataFrame:
    """lang, phrase, words and n of the phrases that have reached the least
    count, and of each text's words together (phrase null), several rows for
    each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                data, starts, ends, piece = word_places(text)
                columns = [(pa.nulls(1, pa.string()), 0, np.array([len(starts)]))]
                keys = phrase_keys(lang, data, starts, ends, list(range(1, max_words + 1))) if len(starts) else {}
                for k, own in keys.items():
                    at = np.flatnonzero(marked(reached.value[k], own) & (piece[k - 1:] == piece[:len(own)]))
                    _, one, counts = np.unique(own[at], return_index=True, return_counts=True)
                    first, last = starts[at[one]], ends[at[one] + k - 1]
                    offsets = np.r_[0, np.cumsum(last - first)].astype(np.int32)
                    phrases = pa.StringArray.from_buffers(len(one), pa.py_buffer(offsets), pa.py_buffer(gather(data, first, last - first)))
                    columns.append((phrases, k, counts))
                for phrases, k, counts in columns:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(counts), pa.string()), phrases, pa.array(np.full(len(counts), k, np.int32)), pa.array(counts, pa.int64())],
                        ["lang", "phrase", "words", "n"],
                    )

    return texts.select("lang", "text").mapInArrow(run, "lang string, phrase string, words int, n long")


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, shards: int = SHARDS,
                  bit_table: int = BIT_TABLE) -> tuple[DataFrame, DataFrame]:
    """Words and phrases of at most max_words words that occur at least
    min_count times in a language, and the number of words of each language.

    The first table has lang, phrase (joined by spaces), words and a (its
    occurrences, overlapping ones included), the second lang and n.

    docs: lang and text.  A to Z count as a to z.  Phrases do not run across
    . , ; : ! ? or line ends.  A null lang is `und`; null and empty texts have
    no words; repeated rows count each time.  bit_table: a power of two from
    32768 bits; a smaller one takes longer and changes no result."""
    send = docs.sparkSession.sparkContext.broadcast
    materialize = reliable_checkpoint(docs.sparkSession)
    texts = write_shards(docs, shards)
    reached = [send(np.zeros((max_words + 1, bit_table // 8), dtype=np.uint8))] * (shards + 1)  # after each of the last steps
    pending = None  # counts so far of phrases within their cycle
    step = 0
    while True:
        changed = (reached[-1].value != reached[0].value).any(axis=1)
        lengths = [1] * (step < shards) + [k for k in range(2, max_words + 1) if changed[k - 1]]
        if not lengths:
            break
        new = count_shard(texts.where(F.col("shard") == step % shards), reached[-1], reached[0], lengths).withColumn("since", F.lit(step))
        if pending is not None:
            new = pending.where(F.col("since") > step - shards).union(new)
        new = materialize(new.groupBy("key").agg(F.sum("n").alias("n"), F.min("since").alias("since")))
        more = bits_of(new.where(F.col("n") >= min_count), max_words, bit_table) & ~reached[-1].value
        reached = [*reached[1:], send(reached[-1].value | more) if more.any() else reached[-1]]
        pending = new.where(F.col("n") < min_count)
        step += 1
    counts = count_texts(texts, reached[-1], max_words).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("a"))
    counts = materialize(counts.where((F.col("a") >= min_count) | F.col("phrase").isNull()))
    return counts.where("phrase IS NOT NULL"), counts.where("phrase IS NULL").select("lang", F.col("a").alias("n"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, absorb_percent: int = 100) -> DataFrame:
    """Phrases of two words or more whose parts occur together more often than
    apart: lang, phrase, a (occurrences), l and r (those of the two parts),
    n (words of the language) and score.

    A phrase can be cut after each of its words but the last.  The score of a
    cut is 1000 a n / (l r), rounded down; the cut with the lowest score
    counts, the first of equal ones.  A phrase inside a longer frequent one
    that has at least absorb_percent % of its occurrences is left out.  See
    phrase_counts for the input."""
    frequent, sizes = phrase_counts(docs, min_count, max_words)
    phrases = frequent.where("words > 1")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring_index(phrase, ' ', k - words)"))
    part = lambda text, count: frequent.select("lang", F.col("phrase").alias(text), F.col("a").alias(count))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(sizes, "lang")
    exact = lambda c: f"CAST({c} AS DECIMAL(18, 0))"
    score = F.expr(f"({exact('1000 * a')} * {exact('n')}) div ({exact('l')} * {exact('r')})")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = F.expr("""flatten(transform(sequence(2, words - 1), m ->
        transform(sequence(1, words - m + 1), i -> concat_ws(' ', slice(split(phrase, ' '), i, m)))))""")
    inside = frequent.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorb_percent * F.col("a"), F.lit(True)))
    return kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def best_of_each_language(found: DataFrame, top: int) -> DataFrame:
    """The first rows of each language by score, a (both descending) and
    phrase, with their rank.  Parts of a language are ranked first, so a
    language with most of the phrases is not sorted by one task."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salted = found.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    for key in (["lang", "salt"], ["lang"]):
        salted = salted.withColumn("rank", F.row_number().over(Window.partitionBy(*key).orderBy(*order))).where(F.col("rank") <= top)
    return salted.drop("salt")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    found = collocations(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return best_of_each_language(found, TOP).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
