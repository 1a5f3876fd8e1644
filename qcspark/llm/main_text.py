"""Main text of web pages by a tree-structured graphical model.

Each block element of a page is content or page furniture.  Its features give
one opinion, its parent and children give others, and sum-product weighs them
all.  The model is fitted on pages whose own markup tells which part is the
article.  Some are changed first, so that the model also reads other kinds of
pages: the names of the article are hidden, furniture stands within the
article, or paragraphs stand within furniture, as reader comments do.  Made-up
example pages are always added, so pages without such markup can be read too.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qcspark.llm.example_pages import LABEL, example_pages
from qcspark.llm.page_tree import ARTICLE_TAGS, PageTree, inside
from qcspark.llm.tree_model import TreeModel, fit, sum_product

MAX_TRAINING_PAGES = 600
MAX_TRAINING_CHARS = 100_000  # longer pages are not learned from
EXAMPLE_PAGES = 400
PAGES_AT_ONCE = 256
FURNITURE, ARTICLE, PARAGRAPH, LIST, INSIDE = 1, 2, 5, 6, 17  # columns of the features


def markup_labels(tree: PageTree, features: np.ndarray, example: bool = False) -> np.ndarray | None:
    """1 for blocks in an article element but not in furniture; None if the
    page has no such element.  Example pages name theirs by its class."""
    labels = np.zeros(len(tree.tags), dtype=np.int64)
    for k, tag in enumerate(tree.tags):
        begins = LABEL in tree.names[k] if example else tag in ARTICLE_TAGS
        inside = begins or (k > 0 and labels[tree.parent[k]] == 1)
        labels[k] = inside and not features[k, FURNITURE]
    return labels if labels.any() else None


def fit_pages(pages: list[str]) -> TreeModel:
    """Fit on the pages with article markup among a bounded list of pages, and
    on example pages."""
    all_features, parents, all_labels, n = [], [], [], 0
    for number, html in enumerate(chain(pages, example_pages(EXAMPLE_PAGES))):
        example = number >= len(pages)
        tree = PageTree(html)
        features = tree.features()
        labels = markup_labels(tree, features, example)
        if labels is None:
            continue
        parent, place = np.array(tree.parent), np.arange(len(labels))
        article, furniture = int(labels.argmax()), features[:, FURNITURE] == 1
        if number % 4 == 1:
            features[:, ARTICLE] = 0
        elif number % 4 == 2:
            parent[furniture & (place > article) & (labels[parent] == 0)] = article
        elif number % 4 == 3:
            paragraphs = np.flatnonzero(features[:, PARAGRAPH] == 1)
            if furniture.any():
                parent[paragraphs[1::3]] = np.flatnonzero(furniture)[-1]
                labels[paragraphs[1::3]] = 0
            items = paragraphs[2::3]
            features[items, PARAGRAPH], features[items, LIST] = 0, 1
        features[:, INSIDE] = inside(parent, furniture)
        all_features.append(features)
        parents.append(np.where(parent >= 0, parent + n, -1))
        all_labels.append(labels)
        n += len(labels)
    return fit(np.concatenate(all_features), np.concatenate(parents), np.concatenate(all_labels))


def content_blocks(model: TreeModel, trees: list[PageTree]) -> list[np.ndarray]:
    """Flags of the content blocks of each page."""
    sizes = np.array([len(t.tags) for t in trees])
    first = np.cumsum(sizes) - sizes
    parent = np.concatenate([np.where(np.array(t.parent) >= 0, np.array(t.parent) + a, -1) for t, a in zip(trees, first, strict=True)])
    odds = np.concatenate([t.features() for t in trees]) @ model.unary
    return np.split(sum_product(odds, parent, model.pair)[0] > 0.5, first[1:])


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """One row per page: page_id, url, text (the article, blocks joined by one
    space) and n_chars, its code points.

    A null or empty page, and one without content, has an empty text.  Markup
    may be cut off or nested wrongly.  Repeated rows each get a row; other
    columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), PAGES_AT_ONCE):
                batch = whole.slice(at, PAGES_AT_ONCE)
                trees = [PageTree(h or "") for h in batch.column("html").to_pylist()]
                texts = [t.text(c) for t, c in zip(trees, content_blocks(model, trees), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("page_id").cast(pa.int64()), batch.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_sample(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> list[str]:
    """Pages with article markup, at most max_pages of at most
    MAX_TRAINING_CHARS characters, chosen by a hash of the id."""
    telling = pages.where((F.length("html") <= MAX_TRAINING_CHARS) & F.col("html").rlike("(?i)<(article|main)[ >]"))
    ids = telling.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(max_pages)
    chosen = telling.join(F.broadcast(ids), "page_id", "left_semi").select("html").limit(max_pages)
    return [r["html"] for r in chosen.collect()]


def main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    return extract_main_text(pages, fit_pages(page_sample(pages)))
