import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from qcspark.llm import chunks, languages, mixing, near_copies, quality


def brute_force_groups(rows, percent=75):
    """Component of each document by comparing all pairs of shingle sets."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(5, len(words))
        sets[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if n else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_copies_equal_brute_force(table, prose):
    rows = [(k, prose(k, 80)) for k in range(10)]
    base = prose(99, 120).split()
    rng = np.random.default_rng(3)
    for k in range(20, 60):  # copies of one text with more and more words changed
        own = base.copy()
        for at in rng.integers(0, 120, k % 7):
            own[at] = f"new{k}"
        rows.append((k, " ".join(own)))
    rows += [(70, rows[0][1].upper()), (71, "two words"), (72, "Two  words"), (73, None), (74, "")]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copy_groups(table(rows)).collect()}
    assert got == brute_force_groups(rows)


def test_near_copies_of_odd_rows(table, odd_rows):
    got = near_copies.near_copy_groups(table(odd_rows)).collect()
    assert len(got) == len(odd_rows)
    assert all(r.kept and r.component_id == r.doc_id for r in got)
    assert near_copies.near_copy_groups(table([])).count() == 0


def test_repeated_passage_stays_in_the_first_document_only(table, prose):
    passage = prose(500, 90)
    rows = [(k, f"{prose(k, 50 + k)} {passage} {prose(100 + k, 40)}") for k in range(5)] + [(9, prose(9, 300)), (10, None), (11, "")]
    got = {r.doc_id: r for r in chunks.remove_repeats(table(rows)).collect()}
    assert got[0].text == rows[0][1] and got[9].text == rows[5][1] and got[10].text is None and got[11].text == ""
    for k in range(1, 5):
        assert 70 <= got[k].removed_words <= 92
        assert got[k].text.startswith(prose(k, 50 + k)[:200]) and got[k].text.endswith(prose(100 + k, 40)[-150:])
        assert " ".join(passage.split()[20:70]) not in got[k].text


def test_repeated_passages_are_cut_to_the_word(table, prose):
    rows = []
    for k in range(300):  # passages of 42 to 61 words, two documents for each
        own, passage = 42 + k % 20, prose(1000 + k, 42 + k % 20)
        rows += [(k, f"{prose(2000 + k, 30)} a{k} {passage} b{k} {prose(3000 + k, 30)}"),
                 (1000 + k, f"c{k} d{k} {passage} e{k} f{k}" if own % 2 else f"c{k} d{k}  {passage}\ne{k} f{k}")]
    rows += [(5000, "again " * 70 + "end"), (5001, "start " + "again " * 60)]
    got = {r.doc_id: r for r in chunks.remove_repeats(table(rows)).collect()}
    for k in range(300):
        own = 42 + k % 20
        assert got[k].removed_words == 0 and got[1000 + k].removed_words == (own if own >= 50 else 0)
        assert own < 50 or got[1000 + k].text.split() == [f"c{k}", f"d{k}", f"e{k}", f"f{k}"]
    assert got[5001].text == "start" and got[5001].removed_words == 60


def words_left(rows, min_words):
    """Words of each document outside the windows that an earlier one holds, by
    comparing all windows."""
    seen, left = set(), {}
    for i, text in sorted(rows):
        words, cut = text.split(), set()
        windows = [tuple(words[k:k + min_words]) for k in range(len(words) - min_words + 1)]
        for k, window in enumerate(windows):
            if window in seen:
                cut.update(range(k, k + min_words))
        seen.update(windows)
        left[i] = [w for k, w in enumerate(words) if k not in cut]
    return left


@pytest.mark.parametrize("min_words", [5, 12, 50])
def test_repeated_passages_equal_brute_force(table, prose, min_words):
    """Texts made up of pieces of one text, with words put in or repeated."""
    rng, base, rows = np.random.default_rng(min_words), prose(7, 400).split(), []
    for k in range(80):
        words = []
        for _ in range(rng.integers(1, 5)):
            a = rng.integers(0, 390)
            words += base[a:a + rng.integers(1, 3 * min_words)] + [f"new{rng.integers(9)}"] * rng.integers(0, 4)
        rows.append((k, " ".join(words)))
    rows += [(90, "la " * 30 + "end"), (91, "la " * 80)]
    got = {r.doc_id: r.text.split() for r in chunks.remove_repeats(table(rows), min_words).collect()}
    assert got == words_left(rows, min_words)


def test_an_insertion_moves_only_the_chunks_beside_it():
    words = np.random.default_rng(4).integers(0, 1 << 63, 5000, dtype=np.uint64)
    longer = np.insert(words, 2500, words[:3])
    before, after = chunks.chunk_ends(words, 12), chunks.chunk_ends(longer, 12)
    assert np.diff(before).max() <= 12
    assert set(before[before < 2480]) == set(after[after < 2480])
    assert set(before[before > 2520] + 3) == set(after[after > 2523])


def test_chunks_of_odd_rows_stay(table, odd_rows):
    got = chunks.remove_repeats(table(odd_rows)).collect()
    assert sorted((str(r.doc_id), r.text) for r in got if r.text) == sorted((str(i), t) for i, t in odd_rows if t)
    assert chunks.remove_repeats(table([])).count() == 0


@pytest.fixture(scope="module")
def judged(table, prose, spark):
    """Prose is good, text of one repeated or marked word is bad."""
    rows = [(k, prose(k, 100) if k % 3 else " ".join(f"{w}###" for w in prose(k, 40).split())) for k in range(300)]
    labels = spark.createDataFrame([(k, int(k % 3 > 0), int(k % 5 == 0)) for k in range(300)], "doc_id long, quality int, toxic int")
    return rows, labels


def test_quality_on_held_out_documents(table, judged, odd_rows):
    rows, labels = judged
    docs = table(rows)
    forest = quality.fit_quality(docs, labels.where("doc_id < 200").withColumn("label", F.col("quality")))
    got = quality.score_documents(docs.where("doc_id >= 200"), forest).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in got]) > 0.97
    odd = quality.score_documents(table(odd_rows), forest).collect()
    assert len(odd) == len(odd_rows) and all(0 <= r.score <= 1 for r in odd)
    unlearned = quality.fit_quality(docs, labels.where("false").withColumn("label", F.col("quality")))
    assert {r.score for r in quality.score_documents(table(odd_rows), unlearned).collect()} == {0.5}


def test_languages_of_mixed_and_odd_texts(table, spark, odd_rows):
    # Two made-up languages with different syllables.
    rng = np.random.default_rng(2)
    speak = lambda syllables, n: " ".join("".join(rng.choice(syllables, 3)) for _ in range(n))
    one, two = ["ka", "to", "mi", "re"], ["schl", "ung", "ber", "ein"]
    rows = [(k, speak(one if k % 2 else two, 50)) for k in range(100)]
    labels = spark.createDataFrame([(k, "one" if k % 2 else "two") for k in range(100)], "doc_id long, label string")
    model = languages.fit_languages(table(rows), labels)
    first, second = speak(one, 60), speak(two, 20)
    got = languages.identify(table([(1, f"{first} {second}"), (2, None), (3, "12 !"), (4, speak(two, 5)), (5, "१२३ ฿"), (6, "・・")]), model)
    got = {r.doc_id: r for r in got.collect()}
    assert [(s.lang, s.start) for s in got[1].spans] == [("one", 0), ("two", len(first) + 1)]
    assert [got[k].lang_pred for k in range(1, 7)] == ["one", "und", "und", "two", "und", "und"]
    assert not got[5].spans and got[5].score == 0
    odd = languages.identify(table(odd_rows), model).collect()
    assert len(odd) == len(odd_rows) and all(0 <= r.score <= 1 for r in odd)


def test_best_path_equals_brute_force():
    rng = np.random.default_rng(4)
    for _ in range(30):
        scores = rng.normal(size=(6, 3)) * 2
        paths = np.stack(np.meshgrid(*[range(3)] * 6), -1).reshape(-1, 6)
        value = scores[np.arange(6), paths].sum(axis=1) - 1.5 * (np.diff(paths) != 0).sum(axis=1)
        own = languages.best_path(scores, 1.5)
        assert np.isclose(scores[np.arange(6), own].sum() - 1.5 * (np.diff(own) != 0).sum(), value.max())


def test_two_spans_that_only_together_outweigh_one_switch():
    data, offsets = np.frombuffer(b"abcdef uvwxyz", np.uint8), np.array([0, 13])
    buckets, _ = languages.letter_trigrams(data, offsets)
    scores = np.zeros((languages.BUCKETS, 3), np.float32)
    scores[buckets[3]], scores[buckets[10]] = [14, -50, 0], [-50, 14, 0]
    model = languages.LanguageModel(["a", "b", "c"], scores, np.ones((languages.N_SCRIPTS, 3), bool))
    assert languages.label_words(model, data, offsets, 15)[0].tolist() == [0, 1]


def test_mixture_meets_its_targets(table, judged, odd_rows):
    rows, labels = judged
    docs = table(rows)
    domains = labels.select("doc_id", F.when(F.col("quality") == 1, "good").otherwise("bad").alias("label"))
    targets = {"good": 0.9, "bad": 0.1}
    got = mixing.with_rates(docs, mixing.fit_mixture(docs, domains, targets)).collect()
    tokens = sum(np.array(r.posteriors) * r.n_tokens * r.rate for r in got)
    assert np.allclose(tokens / tokens.sum(), [0.1, 0.9], atol=0.002)
    odd = table(odd_rows)
    got = mixing.with_rates(odd, mixing.fit_mixture(odd, domains.where("false"), targets, max_rate=1.0)).collect()
    assert len(got) == len(odd_rows) and all(0 <= r.rate <= 1 for r in got)


@pytest.mark.parametrize("targets, max_rate, can_be_met", [
    ([0.6, 0.3, 0.1], np.inf, True), ([0.98, 0.01, 0.01], np.inf, True), ([0.7, 0.2, 0.1], 1.0, False), ([0.2, 0.2, 0.6], 1.5, False),
])
def test_mixing_rates_meet_targets_or_come_as_near_as_any(spark, targets, max_rate, can_be_met):
    rng, targets = np.random.default_rng(8), np.array(targets)
    p = rng.dirichlet([0.3, 0.1, 0.05], 400)
    n = rng.lognormal(5, 1.5, 400).astype(int)
    n[0] = n.sum()  # one document holds half of all words
    scored = spark.createDataFrame(list(zip(n.tolist(), p.tolist(), strict=True)), "n_tokens long, posteriors array<double>")
    total = float(n.sum()) * 0.9
    steps = mixing.fit_rates(scored, targets, max_rate, total)
    got = (n * mixing.rates(p, steps, max_rate)) @ p / total
    assert (np.abs(got - targets).max() <= mixing.TOLERANCE) == can_be_met

    # Plain projected gradient with very many steps of the same problem.
    every = (p * n[:, None]).T @ p
    weigh = np.linalg.inv(every + np.eye(3) * 0.01 * np.trace(every))
    rate = np.ones(400)
    for _ in range(100_000):
        rate = np.clip(rate - p @ (weigh @ ((n * rate) @ p - targets * total)), 0, max_rate)
    assert np.abs((n * rate) @ p / total - got).max() < 5 * mixing.TOLERANCE


def test_mixing_of_odd_rows_and_without_documents(table, spark, odd_rows):
    labels = spark.createDataFrame([(4, "clean"), (5, "toxic")], "doc_id long, label string")
    for rows in (odd_rows, []):
        docs = table(rows).withColumn("copies", F.lit("x"))
        rated = mixing.with_rates(docs, mixing.fit_mixture(docs, labels, mixing.TARGETS))
        assert rated.count() == len(rows) and rated.where("rate IS NULL OR rate < 0").count() == 0
        ones = mixing.sampled(rated.withColumn("rate", F.lit(1.0)))
        assert ones.count() == len(rows) and ones.columns == rated.columns
