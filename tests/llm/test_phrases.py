import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from qcspark.llm import phrases


def brute_force(rows, min_count, top):
    """Ranked collocations by counting every phrase of every text."""
    counts = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        n = sum(c for p, c in own.items() if len(p) == 1)
        found = {p: c for p, c in own.items() if c >= min_count and len(p) > 1}
        inner = {}
        for p, c in found.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inner[p[i:i + k]] = max(inner.get(p[i:i + k], 0), c)
        scored = []
        for p, a in found.items():
            if inner.get(p, 0) < a:
                score, k = min((1000 * a * n // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.mark.parametrize("shards, bit_table", [(4, 1 << 20), (2, 1 << 15)])
def test_collocations_equal_brute_force(spark, monkeypatch, shards, bit_table):
    rng = np.random.default_rng(6)
    words = ["the", "Big", "dog", "ate", "été", "a", "b", "c\x01", " x"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", "\n", ". ", " .\t ", " : ", "?!"]
    text = lambda n: "".join(w + g for w, g in zip(rng.choice(words, n), rng.choice(gaps, n)))
    rows = [(["en", "de", None][k % 3], text(k % 40) + " the dog ate the big b" * (k % 4)) for k in range(240)] + [("en", None), ("fr", ""), ("fr", " . ")]
    docs = spark.createDataFrame([(lang, t, "x", 1) for lang, t in rows], "lang string, text string, entry string, n int").repartition(7)
    monkeypatch.setattr(phrases.phrase_counts, "__defaults__", (20, 5, shards, bit_table))
    found = phrases.best_of_each_language(phrases.collocations(docs, 20), 15)
    got = found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 20, 15)


def test_odd_rows_and_an_empty_table(table, odd_rows):
    docs = table(odd_rows * 3).withColumn("lang", F.lit("en"))
    frequent, sizes = phrases.phrase_counts(docs, 3, 5)
    got = {r.phrase: r.a for r in frequent.collect()}
    assert got["no id"] == 3 and got["one"] == 6 and got["été 中文 🙂"] == 3 and "" not in got
    assert sizes.count() == 1
    assert phrases.collocations(docs.limit(0)).count() == 0
