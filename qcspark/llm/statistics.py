"""Counts and shares that describe a whole text, for many texts at once."""

from __future__ import annotations

import numpy as np

from qcspark.llm.flat import IS_SPACE, segment_sums, word_hashes, word_spans

STATISTICS = (
    "log_bytes", "log_words", "word_length", "distinct_words", "repeated_neighbours", "short_words", "upper",
    "digits", "symbols", "sentence_marks", "exclamations", "bars", "wide", "line_breaks", "marked_words", "same_byte_runs",
)


def _table(chars: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(chars.encode("latin-1"), dtype=np.uint8)] = True
    return table


UPPER = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGIT = _table("0123456789")
SYMBOL = _table("#$%&*+<=>@\\^_`{|}~/[]")
SENTENCE = _table(".,;:?")


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of STATISTICS per text of a slice; an empty text has zeros."""
    starts, ends, first = word_spans(data, offsets)
    hashes = word_hashes(data, starts, ends)
    n_words = np.diff(first)
    n_bytes = np.diff(offsets)
    words, size = np.maximum(n_words, 1), np.maximum(n_bytes, 1)
    per_byte = [UPPER[data], DIGIT[data], SYMBOL[data], SENTENCE[data], data == ord("!"), data == ord("|"),
                data >= 0xC0, data == 0x0A]
    upper, digits, symbols, sentence, exclaim, bars, wide, lines = (
        segment_sums(x.astype(np.uint8), offsets) for x in per_byte
    )
    spans = ends - starts
    same = np.zeros(len(hashes), dtype=np.uint8)
    same[1:] = hashes[1:] == hashes[:-1]
    same[first[:-1][n_words > 0]] = 0
    odd = (SYMBOL[data] | (data == ord("!"))).astype(np.int64)
    odd = np.concatenate([[0], np.cumsum(odd)])
    runs = np.zeros(len(data), dtype=np.uint8)
    runs[1:] = (data[1:] == data[:-1]) & ~IS_SPACE[data[1:]]
    runs[offsets[:-1][n_bytes > 0]] = 0
    distinct = np.array([
        len(np.unique(hashes[a:b])) for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)
    ], dtype=np.int64)
    return np.stack([
        np.log1p(n_bytes), np.log1p(n_words), segment_sums(spans, first) / words, distinct / words,
        segment_sums(same, first) / words, segment_sums((spans <= 3).astype(np.uint8), first) / words, upper / size,
        digits / size, symbols / size, sentence / words, exclaim / words, bars / words, wide / size, lines / words,
        segment_sums((odd[ends] > odd[starts]).astype(np.uint8), first) / words, segment_sums(runs, offsets) / size,
    ], axis=1)
