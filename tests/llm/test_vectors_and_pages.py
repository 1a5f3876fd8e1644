import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from qcspark.llm import graph, main_text, neighbours, page_tree, similar_vectors, tree_model
from qcspark.plans.analysis import reliable_checkpoint

SCHEMA = "vec_id long, embedding array<float>, label int, kept string, score string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Clusters of near vectors, equal vectors, and unusable ones."""
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(12, 16))
    rows = [(k, (centers[k % 12] + rng.normal(size=16) * 0.25).astype(np.float32).tolist(), k % 2) for k in range(300)]
    rows += [(k, rows[0][1], 0) for k in range(300, 340)]
    rows += [(400, None, 0), (401, [0.0] * 16, 0), (402, [float("nan")] * 16, 0), (403, [None] * 16, 1), (404, rows[0][1], None), (405, [1.0], 0)]
    return rows, spark.createDataFrame([(*r, "x", "x") for r in rows], SCHEMA)


def test_similar_vectors_equal_brute_force(vectors):
    rows, table = vectors
    usable = [r for r in rows if r[0] < 400]
    x = np.array([r[1] for r in usable], dtype=float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.array([r[2] for r in usable])
    near = (x @ x.T >= 0.93) & (label[:, None] == label[None, :])
    group = np.arange(len(usable))
    for _ in range(20):
        group = np.where(near, group[None, :], len(usable)).min(axis=1)
    wanted = {r[0]: (int(near[k].sum()) - 1, int(usable[group[k]][0])) for k, r in enumerate(usable)}
    wanted |= {k: (0, k) for k in range(400, 406)}
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors.similar_vector_groups(table, tile_rows=64).collect()}
    assert got == wanted
    assert similar_vectors.similar_vector_groups(table.where("false")).count() == 0


def test_similar_vectors_of_several_lengths_in_crowded_tiles(spark):
    rng = np.random.default_rng(6)
    rows = []
    for k in range(240):  # a third lies close to one point
        width = (6, 11)[k % 2]
        x = np.ones(width) + rng.normal(size=width) * (0.2 if k % 3 == 0 else 2.0)
        rows.append((k, x.astype(np.float32).tolist(), k % 4 // 2))
    wanted = {}
    for k, x, label in rows:
        others = [np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) for j, y, m in rows if j != k and m == label and len(y) == len(x)]
        wanted[k] = sum(c >= 0.93 for c in others)
    table = spark.createDataFrame([(*r, "x", "x") for r in rows], SCHEMA)
    got = {r.vec_id: r.n_links for r in similar_vectors.similar_vector_groups(table, tile_rows=5).collect()}
    assert got == wanted and sum(wanted.values()) > 500


def test_neighbours_equal_brute_force(vectors):
    rows, table = vectors
    usable = [r for r in rows if r[1] is not None and len(r[1]) == 16 and r[0] not in (401, 402, 403)]
    ids, x = np.array([r[0] for r in usable]), np.array([r[1] for r in usable], dtype=float)
    got = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == {int(i) for i in ids if i % 20 == 0}
    found = 0
    for q, near in got.items():
        distance = np.sqrt(((x - x[ids == q])**2).sum(axis=1))
        distance[ids == q] = np.inf
        best = np.lexsort((ids, distance))[:10]
        found += len({i for i, _ in near} & set(ids[best].tolist()))
        assert all(np.isclose(s, distance[ids == i][0]) for i, s in near) and len(near) == 10
    assert found >= 0.95 * 10 * len(got)
    assert neighbours.nearest_neighbours(table.where("false"), F.col("vec_id") % 20 == 0).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k + 1, k) for k in range(100, 140)] + [(500, k) for k in range(501, 560)] + [(7, 7)]
    got = graph.connected_components(spark.createDataFrame(edges, "a long, b long"), reliable_checkpoint(spark)).collect()
    assert {r.node: r.component for r in got} == {k: 100 for k in range(100, 141)} | {k: 500 for k in range(500, 560)}


def test_marginals_equal_brute_force():
    rng = np.random.default_rng(7)
    parent, odds, pair = np.array([-1, 0, 0, 1, 1, 4]), rng.normal(size=6), rng.normal(size=(2, 2))
    labels = np.stack(np.meshgrid(*[range(2)] * 6), -1).reshape(-1, 6)
    weight = np.exp(labels @ odds + sum(pair[labels[:, p], labels[:, k]] for k, p in enumerate(parent) if p >= 0))
    marginal, joint = tree_model.sum_product(odds, parent, pair)
    assert np.allclose(marginal, (labels * weight[:, None]).sum(axis=0) / weight.sum())
    both = weight[(labels[:, 4] == 1) & (labels[:, 5] == 0)].sum() / weight.sum()
    assert np.isclose(joint[5, 1, 0], both)


# Made-up pages: menus, adverts and comments around an article.
PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href=/a>Home</a></ul></nav>
<div class="ad">Buy {0} now</div><article><h1>Title {0}</h1><p>First   words of text {0} &amp; <b>more</b>.<p>Second part, also text {0}.
</article><footer>&copy; {0}</footer></body></html>"""


def test_main_text_of_known_and_odd_pages(spark):
    model = main_text.fit_pages([PAGE.format(k) for k in range(60)])
    comments = PAGE.format(1).replace("</article>", "<div class=comments><p>Nice text, I liked it.</p></div></article>")
    rows = [(1, PAGE.format(7)), (2, comments), (3, None), (4, ""), (5, PAGE.format(7)[:-30]), (5, PAGE.format(7)[:-30])]
    pages = spark.createDataFrame([(i, "u", h, "x") for i, h in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages, model).collect()}
    article = "Title {0} First words of text {0} & more. Second part, also text {0}."
    assert got == {1: article.format(7), 2: article.format(1), 3: "", 4: "", 5: article.format(7)}


@pytest.mark.parametrize("tag", ["div id=content", "div"])
def test_main_text_without_article_markup(spark, tmp_path, tag):
    html = [PAGE.format(k).replace("<article>", f"<{tag}>").replace("</article>", "</div>") for k in range(30)]
    rows = [(k, "u", h) for k, h in enumerate(html)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r.text for r in main_text.main_texts(spark, str(tmp_path)).collect()}
    assert got == {k: f"Title {k} First words of text {k} & more. Second part, also text {k}." for k in range(30)}


def test_unknown_declarations_and_deep_nesting():
    started = time.process_time()
    for html, words in [("<p>one <![foo bar]> two</p>", 2), ("<p>" + "<b>word " * 50_000, 50_000), ("<div>word " * 20_000, 20_000)]:
        tree = page_tree.PageTree(html)
        marginal, _ = tree_model.sum_product(tree.features()[:, 0], np.array(tree.parent), np.zeros((2, 2)))
        assert len(tree.text(marginal > 0).split()) == words
    assert time.process_time() - started < 60
