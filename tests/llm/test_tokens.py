import os
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from qcspark.llm import bpe, flat, pieces, token_shards

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)
PATH = bpe.tokenizer_path()
VOCABULARY = pieces.read_vocabulary(PATH)
LIBRARY = Tokenizer.from_file(PATH)
ENCODER = pieces.PieceEncoder(lambda p: bpe.merge_rounds(VOCABULARY, p), VOCABULARY.specials)
ALPHABET = st.sampled_from(["'", "s", "re", "ll", "d", " ", "\n", "\t", " ", "é", "3", "½", "中", "!", "🙂", "<|endoftext|>", "The", "ing"])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.text(st.characters(codec="utf-8"), max_size=20), st.lists(ALPHABET, max_size=12).map("".join)), min_size=1, max_size=6))
def test_ids_equal_those_of_the_tokenizers_library(texts):
    for first, last, data, offsets in flat.text_slices(pa.array(texts)):
        ids, ends = ENCODER(data, offsets)
        for k, text in enumerate(texts[first:last]):
            own = ids[ends[k]:ends[k + 1]]
            assert own.tolist() == LIBRARY.encode(text, add_special_tokens=False).ids
            assert bpe.decode(VOCABULARY, own).decode() == text


def test_odd_documents_round_trip(table, odd_rows):
    got = bpe.encode_documents(table(odd_rows), PATH).collect()
    wanted = sorted(((i, LIBRARY.encode(t or "", add_special_tokens=False).ids) for i, t in odd_rows), key=str)
    assert sorted(((r.doc_id, r.token_ids) for r in got), key=str) == wanted
    assert bpe.encode_documents(table([]), PATH).count() == 0


def test_shards_give_back_all_ids_in_order(spark, table, odd_rows, tmp_path):
    path = str(tmp_path / "shards")
    token_shards.write_shards(table(odd_rows), path, PATH)
    got = sorted(token_shards.read_shards(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, 1, 2, 3, 4, 4, 5, 6, 7]
    start = 0
    texts = dict(odd_rows)
    for r in got:
        ids = [*LIBRARY.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens) == (start, len(ids))
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_grammar_expands_any_range():
    ids = np.tile(np.array([5, 6, 7, 8, 5, 6, 9]), 3000)
    ends = np.array([7 * 1000, 7 * 1000, 7 * 3000])
    g = token_shards.compress(ids, ends, 100)
    assert len(g["symbols"]) < len(ids) / 3
    per_doc = np.diff(np.r_[0, np.flatnonzero(g["closed"]) + 1])
    shard = {k: g[k].tobytes() for k in ("rules", "rule_lengths", "symbols")} | {"base": 100, "doc_symbols": per_doc.astype(np.uint32).tobytes()}
    assert token_shards.read_range(shard, 1, 13, 29).tolist() == ids[7013:7029].tolist()


def test_grammar_leaves_no_frequent_pair():
    rng = np.random.default_rng(5)
    words = [rng.integers(0, 40, rng.integers(1, 60)) for _ in range(12)] + [np.full(701, 3), np.full(64, 4)]
    docs = [np.concatenate([words[k] for k in rng.integers(0, len(words), 9)]) for _ in range(120)]
    ids, ends = np.concatenate(docs), np.cumsum([len(d) for d in docs])
    g = token_shards.compress(ids, ends, 40)
    pool, starts, lengths = token_shards.expansions(g["rules"], g["rule_lengths"], 40)
    assert flat.gather(pool, starts[g["symbols"]], lengths[g["symbols"]]).tolist() == ids.tolist()
    assert g["rule_lengths"].max() > 64 and any(a == b for a, b in g["rules"].tolist())
    counts, k, last = {}, 0, None
    while k < len(g["symbols"]) - 1:  # a run of one symbol holds half as many pairs
        pair = (int(g["symbols"][k]), int(g["symbols"][k + 1]))
        overlaps = pair[0] == pair[1] and last == (pair, k - 1)
        if not g["closed"][k] and not overlaps:
            counts[pair] = counts.get(pair, 0) + 1
            last = (pair, k)
        k += 1
    assert max(counts.values()) < token_shards.MIN_PAIR_COUNT
