"""Connected components of large graphs by joins and aggregations."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reachable(i: np.ndarray, j: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Smallest name that each node reaches over the links (i, j)."""
    source, target = np.concatenate([i, j]), np.concatenate([j, i])
    order = np.argsort(source, kind="stable")
    source, target = source[order], target[order]
    heads = np.flatnonzero(np.r_[True, source[1:] != source[:-1]])
    nodes = source[heads]
    label = names.copy()
    while True:
        low = np.minimum(label[nodes], np.minimum.reduceat(label[target], heads))
        if (low == label[nodes]).all():
            return label
        label[nodes] = low


def connected_components(edges: DataFrame, materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Label every node of an edge list with the smallest node it can reach.

    edges: columns a and b (long, not null), in any direction, repeats and
    loops allowed.  Returns node and component, one row per node; an empty
    edge list gives no rows.

    Each round hooks every node, and its label, to the smallest label among
    its neighbours, then lets labels point to their own label.  The number of
    rounds grows with the logarithm of the longest chain.  materialize writes
    a DataFrame to shared storage and reads it back, so a round never depends
    on the executors of the one before.  Nothing is gathered per node except a
    minimum, so a node with very many neighbours is no hot spot."""
    both = materialize(
        edges.where("a <> b").select("a", "b").union(edges.where("a <> b").select("b", "a")).distinct()
    )
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select(
        "node", F.least("node", "low").alias("component")
    ))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "component")
        near = near.groupBy("node").agg(F.min("component").alias("low"))
        hooked = near.join(labels, "node").select("node", "component", F.least("low", "component").alias("low"))
        hooked = materialize(hooked)
        # The label of a node is a node too: it also takes the smaller label.
        lows = hooked.select("node", "low").union(hooked.select(F.col("component").alias("node"), "low"))
        lows = materialize(lows.groupBy("node").agg(F.min("low").alias("low")))
        roots = lows.select(F.col("node").alias("low"), F.col("low").alias("root"))
        new = materialize(
            lows.join(roots, "low", "left").select("node", F.least("low", "root").alias("component"))
        )
        changed = new.join(labels.withColumnRenamed("component", "old"), "node").where("component <> old")
        labels = new
        if changed.isEmpty():
            return labels
