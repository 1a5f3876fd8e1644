"""Language of whole documents, also of texts that mix languages.

Each word is scored for every language by its letter trigrams.  The script of
a word narrows the languages that it can belong to.  The best sequence of
languages over all words, with a penalty for each switch, labels spans of a
text (Viterbi); the language that covers most of the text is the document's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qcspark.llm.flat import IS_SPACE, segment_sums, text_slices, word_spans
from qcspark.llm.quality import fold, labelled_sample

UNKNOWN = "und"
MAX_TRAINING_ROWS = 20_000
SWITCH_PENALTY = 15.0
BUCKETS = 1 << 16

# Scripts by ranges of code points: (first, last, script).
SCRIPT_RANGES = [
    (0x41, 0x24F, 1), (0x1E00, 0x1EFF, 1),  # Latin
    (0x370, 0x3FF, 2), (0x1F00, 0x1FFF, 2),  # Greek
    (0x400, 0x52F, 3),  # Cyrillic
    (0x530, 0x58F, 4),  # Armenian
    (0x590, 0x5FF, 5),  # Hebrew
    (0x600, 0x77F, 6),  # Arabic
    (0x900, 0xDFF, 7),  # Indic scripts
    (0xE00, 0xEFF, 8),  # Thai and Lao
    (0x10A0, 0x10FF, 9),  # Georgian
    (0x1100, 0x11FF, 10), (0xAC00, 0xD7AF, 10),  # Hangul
    (0x3040, 0x30FF, 11),  # Kana
    (0x3400, 0x9FFF, 12),  # Han
]
N_SCRIPTS = 13


def _script_table() -> np.ndarray:
    """Script by the first two UTF-8 bytes of a character; 0 is no letter."""
    table = np.zeros(1 << 16, dtype=np.uint8)
    for first, last, script in SCRIPT_RANGES:
        for cp in range(first, last + 1):
            if chr(cp).isalpha() and not 0xD800 <= cp < 0xE000:
                raw = chr(cp).encode("utf-8")
                if len(raw) == 1:
                    table[(raw[0] << 8):(raw[0] << 8) + 256] = script
                else:
                    table[raw[0] << 8 | raw[1]] = script
    return table


SCRIPTS = _script_table()
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LOWER[IS_SPACE] = 32


@dataclass(frozen=True)
class LanguageModel:
    names: list[str]
    scores: np.ndarray  # (BUCKETS, languages): log-likelihood of a trigram
    allowed: np.ndarray  # (N_SCRIPTS, languages)


def letter_trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigram around every byte, and the script of the character that
    starts there (0: none).  Texts do not run into each other."""
    low = _LOWER[data]
    before, after, second = np.full(len(low), 32, np.uint32), np.full(len(low), 32, np.uint32), np.zeros(len(low), np.uint32)
    before[1:], after[:-1], second[:-1] = low[:-1], low[1:], data[1:]
    filled = offsets[1:] > offsets[:-1]
    before[offsets[:-1][filled]] = 32
    after[offsets[1:][filled] - 1] = 32
    buckets = ((before << 16 | low << 8 | after) * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return buckets, SCRIPTS[data.astype(np.uint32) << 8 | second]


def fit_languages(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel:
    """Count trigrams of a bounded sample of labelled texts by language.

    labels: doc_id and label, the language's name.  The counts are added up by
    Spark; the driver gets at most one number per trigram bucket and language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("label").to_pylist()
            counts: dict[str, np.ndarray] = {}
            for first, _, data, offsets in text_slices(batch.column("text")):
                buckets, scripts = letter_trigrams(data, offsets)
                letter = scripts > 0
                for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                    own = counts.setdefault(names[first + k], np.zeros(BUCKETS + N_SCRIPTS, np.int64))
                    own += np.bincount(
                        np.concatenate([buckets[a:b][letter[a:b]], BUCKETS + scripts[a:b].astype(np.uint32)]),
                        minlength=BUCKETS + N_SCRIPTS,
                    )
            for name, own in counts.items():
                used = np.flatnonzero(own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(own[used])],
                    ["label", "bucket", "n"],
                )

    sample = labelled_sample(docs, labels, max_rows).select("label", "text")
    got = sample.mapInArrow(run, "label string, bucket int, n long").groupBy("label", "bucket").agg(F.sum("n").alias("n"))
    got = got.toPandas()
    names = sorted(got["label"].unique())
    counts = np.zeros((BUCKETS + N_SCRIPTS, len(names)))
    counts[got["bucket"].to_numpy(), got["label"].map({x: k for k, x in enumerate(names)}).to_numpy(dtype=int)] = got["n"]
    grams, scripts = counts[:BUCKETS], counts[BUCKETS:]
    scores = np.log((grams + 0.5) / (grams.sum(axis=0) + 0.5 * BUCKETS))
    # A language uses a script that makes up over a hundredth of its letters.
    allowed = scripts > 0.01 * scripts[1:].sum(axis=0)
    allowed[~allowed.any(axis=1)] = True
    return LanguageModel(names, (scores - scores.mean(axis=1, keepdims=True)).astype(np.float32), allowed)


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """Language of each word on the best path through one text."""
    value = [0.0] * scores.shape[1]
    top = 0.0
    stays, best = [], []
    for row in scores.tolist():
        entry = top - penalty  # value of coming from the best other language
        stays.append([v >= entry for v in value])
        best.append(value.index(top))
        value = [(v if v >= entry else entry) + s for v, s in zip(value, row, strict=True)]
        top = max(value)
    path = np.zeros(len(stays), dtype=np.int64)
    now = value.index(top)
    for k in range(len(stays) - 1, -1, -1):
        path[k] = now
        if not stays[k][now]:
            now = best[k]
    return path


def label_words(model: LanguageModel, data: np.ndarray, offsets: np.ndarray,
                penalty: float = SWITCH_PENALTY) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Language of every word, the words' letters, the first word of each text
    and the words' start bytes."""
    starts, ends, first = word_spans(data, offsets)
    buckets, scripts = letter_trigrams(data, offsets)
    letter = scripts > 0
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), first, starts
    grams = model.scores[buckets]
    grams[~letter] = 0
    scores = np.add.reduceat(grams, starts, axis=0).astype(np.float64)
    letters = np.add.reduceat(letter.astype(np.int64), starts)
    script = np.maximum.reduceat(scripts, starts)
    scores[~model.allowed[script] & (script > 0)[:, None]] -= 100
    # One language is the best path of a text if no span gains more than half
    # the penalty by another one: a path with n switches has at most n + 1 such
    # spans, which then gain no more than n penalties.  The largest gain of a span is the largest rise
    # of the running sum; each text starts below all earlier sums.
    totals = segment_sums(scores, first)
    main = totals.argmax(axis=1)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    mixed = np.zeros(len(first) - 1, dtype=bool)
    own = scores[np.arange(len(text)), main[text]]
    for k in range(scores.shape[1]):
        gain = scores[:, k] - own
        ends_at = np.cumsum(gain)
        begins_at = ends_at - gain
        drop = text * (2 * np.abs(ends_at).max() + 1)
        rise = (ends_at - drop) - np.minimum.accumulate(begins_at - drop)
        mixed[text[rise > penalty / 2]] = True
    path = main[text]
    for d in np.flatnonzero(mixed):
        path[first[d]:first[d + 1]] = best_path(scores[first[d]:first[d + 1]], penalty)
    return path, letters, first, starts


def identify(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """One row per document: doc_id, lang_pred, score (the share of the text's
    letters in spans of that language) and spans, the labelled stretches as
    (language, first byte, byte after the last).

    A null text and a text without any letter give `und`, score 0 and no
    spans.  Letters of a script that no learned language uses still give the
    nearest learned language.  Other columns are ignored."""
    if not model.names:
        empty = F.array().cast("array<struct<lang:string,start:long,stop:long>>").alias("spans")
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), empty)
    span_type = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_langs = len(model.names)
        names = pa.array(model.names, pa.string())
        for batch in batches:
            for first_row, last_row, data, offsets in text_slices(batch.column("text")):
                path, letters, first, starts = label_words(model, data, offsets, penalty)
                n = last_row - first_row
                text = np.repeat(np.arange(n), np.diff(first))
                cover = np.bincount(text * n_langs + path, letters, n * n_langs).reshape(n, n_langs)
                total = cover.sum(axis=1)
                best = cover.argmax(axis=1)
                lang = [model.names[k] for k in best.tolist()]
                score = cover.max(axis=1) / np.maximum(total, 1)
                # Two bytes do not always tell a letter from a digit or a sign.
                latin = np.r_[0, np.cumsum((_LOWER[data] >= ord("a")) & (_LOWER[data] <= ord("z")))]
                for k in np.flatnonzero(latin[offsets[1:]] == latin[offsets[:-1]]).tolist():
                    own = data[offsets[k]:offsets[k + 1]]
                    if not ((own >= 0x80).any() and any(c.isalpha() for c in own.tobytes().decode("utf-8"))):
                        lang[k], total[k], score[k] = UNKNOWN, 0, 0
                new = np.ones(len(path), dtype=bool)
                new[1:] = (path[1:] != path[:-1]) | (text[1:] != text[:-1])
                at = np.flatnonzero(new & (total[text] > 0))
                after = np.append(starts[at[1:]], len(data)) if len(at) else at
                spans = pa.StructArray.from_arrays([
                    names.take(pa.array(path[at])), pa.array(starts[at] - offsets[text[at]]),
                    pa.array(np.minimum(after, offsets[text[at] + 1]) - offsets[text[at]]),
                ], ["lang", "start", "stop"])
                borders = np.searchsorted(text[at], np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first_row, n).cast(pa.int64()), pa.array(lang, pa.string()),
                    pa.array(score), pa.ListArray.from_arrays(pa.array(borders), spans).cast(span_type),
                ], ["doc_id", "lang_pred", "score", "spans"])

    schema = "doc_id long, lang_pred string, score double, spans array<struct<lang:string,start:long,stop:long>>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document.  A quarter of the ids (held_out) never
    serves for training, so accuracy can be measured on it."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = docs.where(fold("doc_id", 4) != 2).select("doc_id", F.col("lang").alias("label"))
    model = fit_languages(docs, labels)
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out")
    return identify(docs, model).select("doc_id", held_out, "lang_pred", "score")
