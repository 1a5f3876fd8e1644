"""Byte-level BPE over whole texts, one distinct piece at a time.

A byte-level BPE tokenizer first splits a text into pieces (a word with its
leading space, a number, punctuation, white space) and then encodes each
piece on its own.  `PieceEncoder` finds the borders of all pieces of many
texts at once on a flat array of code points, looks the pieces up by hash and
encodes only those it has not met, with the function it is given.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from qcspark.llm.flat import gather, mix, span_hashes

SPACE, LETTER, NUMBER, OTHER = range(4)
# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
MAX_CACHED_PIECES = 1_000_000


@lru_cache(maxsize=1)
def char_classes() -> np.ndarray:
    """Class of every code point."""
    table = np.full(sys.maxunicode + 1, OTHER, dtype=np.uint8)
    kinds = {"L": LETTER, "N": NUMBER}
    for cp in range(sys.maxunicode + 1):
        kind = kinds.get(unicodedata.category(chr(cp))[0])
        if kind:
            table[cp] = kind
    table[WHITE_SPACE] = SPACE
    return table


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer file, read on the driver and sent to tasks."""

    source: str  # the JSON text
    byte_ids: np.ndarray  # id of each single byte
    pair_keys: np.ndarray  # left id * 2**32 + right id of each merge, sorted
    pair_ranks: np.ndarray
    pair_ids: np.ndarray  # id of the merged symbol
    token_bytes: np.ndarray  # bytes of all tokens, one after the other
    token_starts: np.ndarray
    token_lengths: np.ndarray
    specials: dict[str, int]


def printable_bytes() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte:
    printable Latin-1 characters stand for themselves, the other bytes for
    code points from 256 in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE file of the tokenizers library."""
    with open(path, encoding="utf-8") as f:
        source = f.read()
    model = json.loads(source)
    vocab, merges = model["model"]["vocab"], model["model"]["merges"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
    products = [vocab[a + b] for a, b in merges]
    if len(set(products)) != len(products):
        raise ValueError("merge rounds need a vocabulary in which each symbol has one merge")
    keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], dtype=np.int64)
    order = np.argsort(keys)
    chars = printable_bytes()
    specials = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
    texts = {i: bytes(chars[c] for c in t) for t, i in vocab.items() if t not in specials}
    texts |= {i: t.encode() for t, i in specials.items()}
    tokens = [texts.get(i, b"") for i in range(max(texts) + 1)]
    lengths = np.array([len(t) for t in tokens], dtype=np.int64)
    return Vocabulary(
        source=source,
        byte_ids=np.array([vocab[c] for c, _ in sorted(chars.items(), key=lambda x: x[1])], dtype=np.int64),
        pair_keys=keys[order],
        pair_ranks=order.astype(np.int64),
        pair_ids=np.array(products, dtype=np.int64)[order],
        token_bytes=np.frombuffer(b"".join(tokens), dtype=np.uint8),
        token_starts=np.cumsum(lengths) - lengths,
        token_lengths=lengths,
        specials=specials,
    )


def piece_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Flags of the code points at which a piece starts.

    points: code points of many texts; first: flags of those that start a
    text.  The borders are those of the pattern
    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
    """
    kind = char_classes()[points]
    start = first.copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last white-space character before other text stands apart from its
    # run; a plain space joins the piece that follows it.
    after = np.flatnonzero(start & (kind != SPACE) & ~first)
    after = after[kind[after - 1] == SPACE]
    start[after - 1] = True
    start[after] = points[after - 1] != 0x20
    # Contractions: an apostrophe that starts a piece takes s, t, m, d, re,
    # ve or ll with it.
    n = len(points)
    quote = np.flatnonzero(start & (points == 0x27))
    quote = quote[quote + 1 < n]
    quote = quote[~first[quote + 1]]
    if len(quote):
        one = points[quote + 1]
        two = np.where(quote + 2 < n, points[np.minimum(quote + 2, n - 1)], 0)
        two[(quote + 2 < n) & first[np.minimum(quote + 2, n - 1)]] = 0
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        start[quote[short | long] + 1] = False
        for taken, length in ((quote[short], 2), (quote[long], 3)):
            end = taken + length
            start[end[end < n]] = True
    return start


class HashIndex:
    """Position of each known 64-bit hash, looked up for whole arrays."""

    PROBES = 6

    def __init__(self, bits: int = 21):
        self.bits = bits
        self.keys = np.zeros(1 << bits, dtype=np.uint64)
        self.at = np.zeros(1 << bits, dtype=np.int32)
        self.rest: dict[int, int] = {}

    def _slots(self, keys: np.ndarray, probe: int) -> np.ndarray:
        return ((keys * np.uint64(2 * probe + 1)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, -1 for unknown ones."""
        slots = self._slots(keys, 0)
        out = np.where(self.keys[slots] == keys, self.at[slots], np.int32(-1))
        left = np.flatnonzero(out < 0)
        for probe in range(1, self.PROBES):
            if not len(left):
                return out
            wanted = keys[left]
            slots = self._slots(wanted, probe)
            hit = self.keys[slots] == wanted
            out[left[hit]] = self.at[slots[hit]]
            left = left[~hit]
        if self.rest and len(left):
            out[left] = [self.rest.get(k, -1) for k in keys[left].tolist()]
        return out

    def add(self, keys: np.ndarray, at: np.ndarray) -> None:
        """Add distinct unknown keys."""
        for probe in range(self.PROBES):
            slots = self._slots(keys, probe)
            free = np.flatnonzero(self.keys[slots] == 0)
            _, one = np.unique(slots[free], return_index=True)
            placed = free[one]
            self.keys[slots[placed]] = keys[placed]
            self.at[slots[placed]] = at[placed]
            keys, at = np.delete(keys, placed), np.delete(at, placed)
        self.rest.update(zip(keys.tolist(), at.tolist(), strict=True))


class PieceEncoder:
    """Encodes texts with a cache of the pieces met so far.

    encode: maps a list of distinct pieces to their ids as (all ids one after
    the other, number of ids of each piece).  The cache starts anew beyond
    MAX_CACHED_PIECES, which bounds its memory and changes no result."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], specials: dict[str, int]):
        self.encode = encode
        self.specials = specials
        self.special = re.compile("|".join(map(re.escape, sorted(specials, key=len, reverse=True)))) if specials else None
        self._clear()

    def _clear(self) -> None:
        self.index = HashIndex()
        self.ids = np.zeros(1 << 16, dtype=np.int32)
        self.used = 0
        self.starts = np.zeros(1 << 16, dtype=np.int64)
        self.lengths = np.zeros(1 << 16, dtype=np.int32)
        self.count = 0

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        ids, lengths = self.encode(pieces)
        for k, piece in enumerate(pieces):
            if piece in self.specials:  # the only piece that such a string can be
                at = int(lengths[:k].sum())
                ids = np.concatenate([ids[:at], [self.specials[piece]], ids[at + int(lengths[k]):]])
                lengths = lengths.copy()
                lengths[k] = 1
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while self.count + len(pieces) > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.lengths = np.concatenate([self.lengths, np.zeros_like(self.lengths)])
        new = slice(self.count, self.count + len(pieces))
        self.ids[self.used:self.used + len(ids)] = ids
        self.lengths[new] = lengths
        self.starts[new] = self.used + np.cumsum(lengths) - lengths
        self.index.add(hashes, np.arange(new.start, new.stop, dtype=np.int32))
        self.used += len(ids)
        self.count += len(pieces)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice, and the offset of each text in them."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        text = data.tobytes().decode("utf-8")
        points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        if len(points) == len(data):
            borders = offsets
        else:
            lead = np.zeros(len(data) + 1, dtype=np.int64)
            np.cumsum((data & 0xC0) != 0x80, out=lead[1:])
            borders = lead[offsets]
        n = len(points)
        first = np.zeros(n + 1, dtype=bool)
        first[borders] = True
        first = first[:n]
        inner = []
        if self.special:
            for m in self.special.finditer(text):
                a, b = m.span()
                if not first[a + 1:b].any():  # else it runs over the border of two texts
                    inner.append((a, b))
            for a, b in inner:
                first[a] = True
                if b < n:
                    first[b] = True
        start = piece_starts(points, first)
        for a, b in inner:
            start[a + 1:b] = False
        starts = np.flatnonzero(start)
        ends = np.append(starts[1:], n)
        values = mix(points.astype(np.uint64) + np.uint64(1))
        hashes = span_hashes(values, starts, ends) | np.uint64(1)
        at = self.index.find(hashes)
        unknown = np.flatnonzero(at < 0)
        if len(unknown):
            if self.count + len(unknown) > MAX_CACHED_PIECES and self.count:
                self._clear()
                unknown = np.arange(len(hashes))
            new, one = np.unique(hashes[unknown], return_index=True)
            one = unknown[one]
            self._learn(new, [text[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist(), strict=True)])
            at[unknown] = self.index.find(hashes[unknown])
        lengths = self.lengths[at]
        ids = gather(self.ids, self.starts[at], lengths)
        totals = np.zeros(len(at) + 1, dtype=np.int64)
        np.cumsum(lengths, out=totals[1:])
        return ids, totals[np.searchsorted(starts, borders)]
