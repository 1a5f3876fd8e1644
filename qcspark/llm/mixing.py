"""Mixing documents so that domain shares of all tokens meet target weights.

No document belongs to one domain alone: a classifier fitted on a labelled
table gives its probability of each domain.  Each document then gets a rate,
the expected number of times that it enters the mixture.  The rates are a
nonnegative solution, found from rate one on, of the least-squares problem that
the expected tokens of each domain meet its target.  A target of zero bars a
domain: documents that most likely belong to it get rate zero.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qcspark.llm.flat import text_slices, word_hashes, word_spans
from qcspark.llm.quality import fold, labelled_sample
from qcspark.llm.statistics import STATISTICS, text_statistics
from qcspark.llm.vectors import rows
from qcspark.plans.analysis import reliable_checkpoint

log = logging.getLogger(__name__)

MAX_TRAINING_ROWS = 20_000
WORD_BUCKETS = 1 << 18
MIN_Z = 4.0  # a word counts for a domain from so many standard errors on
TOLERANCE = 1e-4  # of all tokens, in each domain

# Shares of the mixture for a corpus with labels of quality and toxicity.
TARGETS = {"clean": 0.98, "low_quality": 0.01, "toxic": 0.01}
# The same domains for a corpus that must hold clean text alone.
CLEAN_ONLY = {"clean": 1.0, "low_quality": 0.0, "toxic": 0.0}


@dataclass(frozen=True)
class DomainModel:
    names: list[str]
    words: np.ndarray  # (WORD_BUCKETS, domains): log-odds of telling words, else 0
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # (features + 1, domains)

    def posteriors(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.center) / self.scale, -8, 8)
        return softmax(np.column_stack([x, np.ones(len(x))]) @ self.weights)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def word_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct hashed words of each text, and its number of words."""
    starts, ends, first = word_spans(data, offsets)
    buckets = (word_hashes(data, starts, ends) >> np.uint64(46)).astype(np.int64)
    return [np.unique(buckets[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)], np.diff(first)


def features(words: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text statistics and the summed log-odds of telling words for each
    domain; number of words of each text."""
    distinct, n_words = word_buckets(data, offsets)
    odds = np.array([words[d].sum(axis=0) for d in distinct]).reshape(len(distinct), words.shape[1])
    return np.column_stack([text_statistics(data, offsets), np.clip(odds, -20, 20)]), n_words


def word_counts(sample: DataFrame, names: list[str]) -> np.ndarray:
    """Documents of each domain that hold each hashed word; last, all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            domains = batch.column("label").to_pylist()
            counts: dict[str, np.ndarray] = {}
            for first, _, data, offsets in text_slices(batch.column("text")):
                for k, distinct in enumerate(word_buckets(data, offsets)[0]):
                    own = counts.setdefault(domains[first + k], np.zeros(WORD_BUCKETS + 1, np.int64))
                    own[distinct] += 1
                    own[-1] += 1
            for name, own in counts.items():
                used = np.flatnonzero(own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(own[used])],
                    ["label", "bucket", "n"],
                )

    got = sample.select("label", "text").mapInArrow(run, "label string, bucket int, n long")
    got = got.groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((WORD_BUCKETS + 1, len(names)))
    counts[got["bucket"].to_numpy(), got["label"].map({x: k for k, x in enumerate(names)}).to_numpy(dtype=int)] = got["n"]
    return counts


def telling_words(counts: np.ndarray) -> np.ndarray:
    """Log-odds of words that occur in clearly more (or fewer) documents of one
    domain than of the others; 0 for all other words."""
    seen, docs = counts[:-1], np.maximum(counts[-1], 1)
    others, other_docs = seen.sum(axis=1, keepdims=True) - seen, np.maximum(docs.sum() - docs, 1)
    p, q = (seen + 0.5) / (docs + 1), (others + 0.5) / (other_docs + 1)
    share = (seen + others + 1) / (docs + other_docs + 2)
    z = (p - q) / np.sqrt(share * (1 - share) * (1 / docs + 1 / other_docs))
    return np.where(np.abs(z) >= MIN_Z, np.log(p / q), 0.0)


def fit_domains(docs: DataFrame, labels: DataFrame, names: list[str], max_rows: int = MAX_TRAINING_ROWS) -> DomainModel:
    """Fit on a bounded sample of labelled documents.

    labels: doc_id and label, the domain; labels outside names and nulls are
    ignored.  A softmax regression weighs the text statistics and the telling
    words.  While it is fitted, the words of one half of the ids come from the
    other half, so it is not too sure of words that it has seen."""
    sample = labelled_sample(docs, labels.where(F.col("label").isin(names)), max_rows)
    sample = reliable_checkpoint(docs.sparkSession)(sample.withColumn("half", fold("doc_id", 2)).select("label", "text", "half"))
    counts = [word_counts(sample.where(F.col("half") == half), names) for half in (0, 1)]
    halves = [telling_words(counts[1]), telling_words(counts[0])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            half = batch.column("half").to_numpy()
            for first, last, data, offsets in text_slices(batch.column("text")):
                both = [features(words, data, offsets)[0] for words in halves]
                own = np.where(half[first:last, None] == 0, both[0], both[1])
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(first, last - first), rows(own)], ["label", "row"])

    got = sample.mapInArrow(run, "label string, row array<double>").toPandas()
    words = telling_words(counts[0] + counts[1])
    if not len(got):
        width = len(STATISTICS) + len(names)
        return DomainModel(names, words, np.zeros(width), np.ones(width), np.zeros((width + 1, len(names))))
    x = np.stack(got["row"].to_list())
    center = x.mean(axis=0)
    # Log-odds that hardly vary here may vary elsewhere: they keep their scale.
    scale = np.maximum(x.std(axis=0), np.repeat([1e-3, 1.0], [len(STATISTICS), len(names)]))
    x = np.column_stack([np.clip((x - center) / scale, -8, 8), np.ones(len(x))])
    y = (got["label"].to_numpy()[:, None] == np.array(names)[None, :]).astype(float)
    weights = np.zeros((x.shape[1], len(names)))
    speed, step = np.zeros_like(weights), 4 / np.linalg.eigvalsh(x.T @ x / len(x))[-1]
    for k in range(600):  # accelerated gradient descent
        ahead = weights + speed * (k / (k + 3))
        slope = x.T @ (softmax(x @ ahead) - y) / len(x) + 1e-5 * ahead
        speed = ahead - step / 2 * slope - weights
        weights = weights + speed
    return DomainModel(names, words, center, scale, weights)


def domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """n_tokens (words of the text) and posteriors of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                x, n_words = features(model.words, data, offsets)
                yield pa.RecordBatch.from_arrays([pa.array(n_words), rows(model.posteriors(x))], ["n_tokens", "posteriors"])

    return docs.select("text").mapInArrow(run, "n_tokens long, posteriors array<double>")


def allowed_shares(posteriors: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Posteriors given that a document is of a domain with a target above
    zero; all zero if a barred domain is likelier than each of those."""
    wanted = targets > 0
    if wanted.all():
        return posteriors
    shares = np.where(wanted, posteriors, 0.0)
    barred = np.where(wanted, 0.0, posteriors).max(axis=1) > shares.max(axis=1)
    shares[barred] = 0
    return shares / np.where(barred, 1.0, shares.sum(axis=1))[:, None]


def rates(posteriors: np.ndarray, steps: list[np.ndarray], max_rate: float) -> np.ndarray:
    """Rate of each document after the given gradient steps from rate one,
    each projected to the range from 0 to max_rate.  Documents of barred
    domains, whose posteriors are all zero, have rate zero."""
    out = posteriors.any(axis=1) * min(1.0, max_rate)
    for step in steps:
        out = np.clip(out - posteriors @ step, 0, max_rate)
    return out


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def fit_rates(scored: DataFrame, targets: np.ndarray, max_rate: float = float("inf"),
              total_tokens: float | None = None) -> list[np.ndarray]:
    """Projected-gradient steps that bring the expected tokens of each domain
    to total_tokens times its target.

    scored: n_tokens and posteriors, best read from a written table.  One
    aggregation tries several steps; only sums over domains reach the driver,
    and a document's rate is recomputed from the steps.  Without total_tokens
    the mixture is as large as the domain with the largest target allows when
    all of its tokens are used once.  Steps go on until every target is met
    within TOLERANCE, or until no rate moves any more: then the targets cannot
    be met within max_rate, are met as closely as possible, and a warning names
    the gaps."""
    k = len(targets)

    def sums(steps: list[np.ndarray], tries: list[np.ndarray]) -> np.ndarray:
        """For each step tried after the given ones: expected tokens of each
        domain, and products of the posteriors of the documents whose rate is
        then free to move; in a last row these products for all documents."""
        width = k + k * k

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(tries) + 1, width))
            for batch in batches:
                p = allowed_shares(_matrix(batch.column("posteriors"), k), targets)
                n = batch.column("n_tokens").to_numpy(zero_copy_only=False).astype(float)
                before = rates(p, steps, max_rate)
                for own, step in zip(total[:-1], tries, strict=True):
                    after = np.clip(before - p @ step, 0, max_rate)
                    free = (after > 0) & (after < max_rate)
                    own[:k] += (n * after) @ p
                    own[k:] += ((p * (n * free)[:, None]).T @ p).ravel()
                total[-1, k:] += ((p * n[:, None]).T @ p).ravel()
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], ["sums"])

        parts = scored.select("n_tokens", "posteriors").mapInArrow(run, "sums array<double>").collect()
        return np.sum([np.zeros((len(tries) + 1) * width), *(r["sums"] for r in parts)], axis=0).reshape(-1, width)

    targets = targets / targets.sum()
    best, every = sums([], [np.zeros(k)])
    if best[:k].sum() == 0:
        return []
    if total_tokens is None:
        main = int(targets.argmax())
        total_tokens = best[main] / targets[main]
    wanted, steps = targets * total_tokens, []
    # Gaps of small domains weigh more, so all domains near their targets
    # together; the added share bounds that for domains with hardly a token.
    every = every[k:].reshape(k, k)
    every = every + np.eye(k) * 0.01 * np.trace(every)
    distance = lambda gap: gap @ np.linalg.solve(every, gap)
    gap = best[:k] - wanted
    while np.abs(gap).max() > TOLERANCE * total_tokens:
        # The first step always leads nearer.  The others are longer: they count
        # on the documents that are free to move, and less and less on the rest.
        free = best[k:].reshape(k, k)
        tries = [np.linalg.solve(every, gap), *(np.linalg.solve(free + share * every, gap) for share in (0.3, 0.03, 0.003, 1e-5))]
        found = sums(steps, tries)[:-1]
        near = [distance(f[:k] - wanted) for f in found]
        chosen = int(np.argmin(near))
        if near[chosen] > distance(gap) * (1 - 1e-6):
            log.warning("targets cannot be met at rates up to %s: shares of the mixture are off by %s",
                        max_rate, (gap / total_tokens).round(5).tolist())
            break
        steps.append(tries[chosen])
        best = found[chosen]
        gap = best[:k] - wanted
    return steps


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture: gives every text its posteriors and its rate."""

    model: DomainModel
    targets: np.ndarray
    steps: list[np.ndarray]
    max_rate: float


def fit_mixture(docs: DataFrame, labels: DataFrame, targets: dict[str, float], max_rate: float = float("inf")) -> Mixture:
    """Fit the domain classifier and the rates over all documents.

    labels: doc_id and label, the domain of some documents; targets: the share
    of each domain in the mixture's tokens, zero for domains to leave out."""
    names = sorted(targets)
    model = fit_domains(docs, labels, names)
    scored = reliable_checkpoint(docs.sparkSession)(domain_posteriors(docs, model))
    shares = np.array([targets[n] for n in names])
    return Mixture(model, shares, fit_rates(scored, shares, max_rate), max_rate)


def with_rates(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """All columns of docs and n_tokens (words), posteriors (by domain, in the
    order of sorted names) and rate, the expected number of copies.

    Columns of these names are replaced.  A null or empty text has no tokens
    and the rate that its posteriors give.  Without usable labels all domains
    are equally likely.  Every row gets its own rate."""
    docs = docs.drop("n_tokens", "posteriors", "rate")
    added = [T.StructField("n_tokens", T.LongType()), T.StructField("posteriors", T.ArrayType(T.DoubleType())),
             T.StructField("rate", T.DoubleType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                x, n_words = features(mixture.model.words, data, offsets)
                p = mixture.model.posteriors(x)
                own = rates(allowed_shares(p, mixture.targets), mixture.steps, mixture.max_rate)
                columns = [c.slice(first, last - first) for c in batch.columns]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(n_words), rows(p), pa.array(own)],
                                                 [*batch.schema.names, "n_tokens", "posteriors", "rate"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *added]))


def sampled(rated: DataFrame) -> DataFrame:
    """Rows drawn by their rates: each occurs floor(rate) times, and once more
    with the remaining probability, decided by a hash of its id and text."""
    uniform = F.pmod(F.xxhash64("doc_id", "text", F.lit(10)), F.lit(1 << 53)) / float(1 << 53)
    copies = F.floor(F.col("rate") + uniform).cast("int")
    return rated.select(F.explode(F.array_repeat(F.struct("*"), copies)).alias("row")).select("row.*")


def domain_labels(labels: DataFrame) -> DataFrame:
    """Domain of each labelled document: toxic, else low_quality, else clean."""
    domain = (
        F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality")
        .when((F.col("toxic") == 0) & (F.col("quality") == 1), "clean")
    )
    return labels.select("doc_id", domain.alias("label"))


def mixing_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate of every document in a mixture of nearly only clean text."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    mixture = fit_mixture(docs, domain_labels(spark.read.parquet(f"{base_dir}/labels.parquet")), TARGETS)
    return with_rates(docs.select("doc_id", "text"), mixture).drop("text")
