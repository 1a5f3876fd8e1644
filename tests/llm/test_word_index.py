import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from qcspark.llm import word_index


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force_hits(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for item, phrase in items:
        phrase = words_of(phrase)
        n = min(window, len(phrase))
        for k in range(len(phrase) - n + 1) if n else ():
            for at in range(len(words) - n + 1):
                if words[at:at + n] == phrase[k:k + n]:
                    hit.update(range(at, at + n))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.fixture(scope="module")
def corpus(prose):
    """Texts of few different words, some with passages of the items."""
    rng = np.random.default_rng(8)
    few = ["the", "cat", "sat", "on", "a", "Mat", "été", "7"]
    items = [(k, " ".join(rng.choice(few, 4 + 3 * k))) for k in range(8)] + [(20, None), (21, " .!"), (22, "Cat"), (23, prose(1, 40))]
    rows = [(k, " ".join(rng.choice(few, 60))) for k in range(40)]
    rows += [(50, f"{prose(2, 30)}. {prose(1, 40).upper()}, {prose(3, 30)}"), (51, "cat " * 30), (52, "the-cat_sat"), (53, None)]
    return rows, items


def test_contamination_equals_brute_force(spark, table, corpus):
    rows, items = corpus
    given = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    for window in (3, 10):
        got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in word_index.contamination(table(rows), given, window).collect()}
        assert got == {i: brute_force_hits(t, items, window) for i, t in rows}


def test_blocks_of_items_give_the_same_matches(spark, table, corpus, monkeypatch):
    rows, items = corpus
    given = spark.createDataFrame(items, "item_id long, text string")
    index = word_index.index_documents(table(rows)).cache()
    matches = lambda: sorted((r.doc_id, r.item_id, r.starts) for r in word_index.phrase_matches(index, given, 5).collect())
    whole = matches()
    monkeypatch.setattr(word_index.phrase_blocks, "__defaults__", (20,))
    monkeypatch.setattr(word_index, "PHRASES_AT_ONCE", 3)
    assert whole and matches() == whole


def test_words_near_their_place_match_with_slop(spark, table, corpus):
    rows, _ = corpus
    index = word_index.index_documents(table(rows)).cache()
    phrase = ["cat", "on", "été"]
    got = {r.doc_id: set(r.starts) for r in word_index.phrase_matches(
        index, spark.createDataFrame([(1, " ".join(phrase))], "item_id long, text string"), slop=1).collect()}
    for i, text in rows:
        words = words_of(text)
        near = lambda s: all(w in words[max(s + k - 1, 0):max(s + k + 2, 0)] for k, w in enumerate(phrase))
        assert got.get(i, set()) == {s for s in range(-1, len(words)) if near(s)}


def test_odd_rows_and_empty_tables(spark, table, odd_rows):
    items = spark.createDataFrame([(1, "one"), (None, "no id"), (3, "!?"), (3, None)], "item_id long, text string")
    got = word_index.contamination(table(odd_rows), items).collect()
    assert len(got) == len(odd_rows)
    assert sorted((str(r.doc_id), r.n_hit, r.item_ids) for r in got if r.contaminated) == [("4", 1, ["1"]), ("4", 1, ["1"]), ("None", 2, [])]
    assert word_index.contamination(table([]), items).count() == 0
    assert not any(r.contaminated for r in word_index.contamination(table(odd_rows), items.limit(0)).collect())


def test_a_task_reads_and_searches_a_long_index_in_small_parts(spark, table, corpus, monkeypatch, tmp_path):
    rows, items = corpus
    monkeypatch.setattr(word_index, "SEGMENT_BYTES", 200)
    index = word_index.index_documents(table(rows).coalesce(1))
    index.write.options(**word_index.INDEX_LAYOUT).parquet(str(tmp_path / "index"))
    file, = (pq.ParquetFile(p) for p in (tmp_path / "index").glob("*.parquet"))
    sizes = [file.metadata.row_group(k).num_rows for k in range(file.num_row_groups)]
    assert len(sizes) > 3 and max(sizes) <= 4

    data = " ".join(t or "" for _, t in rows).encode()
    terms, starts = word_index.terms_of(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    places = np.argsort(terms, kind="stable")
    known, heads = np.unique(terms[places], return_index=True)
    segment = word_index.Segment(starts, known, np.append(heads, len(terms)), places)
    texts = [np.frombuffer((t or "").encode(), np.uint8) for _, t in items]
    phrases = word_index.Phrases.of([i for i, _ in items], [word_index.terms_of(t, np.array([0, len(t)]))[0] for t in texts], 3)
    whole = sorted(zip(*segment.find(phrases), strict=True))
    monkeypatch.setattr(word_index, "CANDIDATES_AT_ONCE", 10)
    assert whole and sorted(zip(*segment.find(phrases), strict=True)) == whole
