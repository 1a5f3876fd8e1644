"""Quality scores of whole documents from boosted trees over text statistics.

The trees are fitted on a bounded sample of labelled documents; scoring is one
pass over all documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qcspark.llm.flat import text_slices
from qcspark.llm.statistics import text_statistics
from qcspark.llm.trees import Forest, fit

MAX_TRAINING_ROWS = 20_000


def fold(doc_id: str, folds: int):
    """crc32 of the id's decimal text, modulo the number of folds."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Texts of at most max_rows labelled documents, chosen by a hash of the
    id.  labels: doc_id and label, both not null.  The sample's ids are few
    enough to broadcast, so the documents are only scanned."""
    ids = labels.select("doc_id", "label").where("doc_id IS NOT NULL AND label IS NOT NULL")
    ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")


def collect_statistics(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and labels of a bounded sample, on the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                rows = text_statistics(data, offsets)
                yield pa.RecordBatch.from_arrays([
                    batch.column("label").slice(first, last - first).cast(pa.float64()),
                    pa.array(list(rows), pa.list_(pa.float64())),
                ], ["label", "row"])

    got = sample.mapInArrow(run, "label double, row array<double>").toPandas()
    rows = np.stack(got["row"].to_list()) if len(got) else np.zeros((0, 1))
    return rows, got["label"].to_numpy(dtype=float)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Forest:
    """Fit on labels 0 and 1; other labels and nulls are ignored."""
    return fit(*collect_statistics(labelled_sample(docs, labels.where("label IN (0, 1)"), max_rows)))


def score_documents(docs: DataFrame, forest: Forest) -> DataFrame:
    """All columns of docs (a column score is replaced) and score, the
    probability of label 1.  Null and empty texts are scored as a text without
    words.  Every row gets its own score."""
    docs = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [forest.probability(text_statistics(data, offsets))
                      for _, _, data, offsets in text_slices(batch.column("text"))]
            scores = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document.  A third of the ids (held_out) never serves for
    training, so the scores' accuracy can be measured on it."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(fold("doc_id", 3) != 1)
    forest = fit_quality(docs, labels.withColumn("label", F.col("quality")))
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out")
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_documents(docs, forest).select("doc_id", held_out, "score", predicted)
