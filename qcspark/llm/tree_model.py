"""A graphical model on trees with two labels, solved by sum-product.

Every node has a log-odds of label 1 from its features; every pair of parent
and child has a weight for each combination of their labels.  Messages pass
from the leaves up and back down, one depth of all trees at a time, and give
exact marginals.  The weights maximise the likelihood of labelled trees.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeModel:
    unary: np.ndarray  # weight of each feature
    pair: np.ndarray  # (2, 2): parent's label, child's label


def depths(parent: np.ndarray) -> np.ndarray:
    """Depth of each node; parents (-1: none) come before their children."""
    above = parent.copy()
    out = (above >= 0).astype(np.int64)
    while (above >= 0).any():  # the steps upwards double each time
        inner = np.flatnonzero(above >= 0)
        out[inner] += out[above[inner]]
        above[inner] = above[above[inner]]
    return out


def _message(odds: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """Log-odds that a neighbour gets from a node with the given log-odds.
    pair: weights by (the neighbour's label, the node's label)."""
    return np.logaddexp(pair[1, 0], pair[1, 1] + odds) - np.logaddexp(pair[0, 0], pair[0, 1] + odds)


def sum_product(odds: np.ndarray, parent: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginal probability of label 1 of each node, and for each node but the
    roots the joint marginals with its parent, as (nodes, 2, 2)."""
    depth = depths(parent)
    levels = np.split(np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth)))[1:-1]
    below = odds.copy()  # with the messages of all children
    up = np.zeros_like(odds)
    for level in reversed(levels):
        up[level] = _message(below[level], pair)
        np.add.at(below, parent[level], up[level])
    full, rest = below.copy(), np.zeros_like(odds)
    for level in levels:
        rest[level] = full[parent[level]] - up[level]  # the parent without this child
        full[level] = below[level] + _message(rest[level], pair.T)
    joint = np.zeros((len(odds), 2, 2)) + pair
    joint[:, 1, :] += rest[:, None]
    joint[:, :, 1] += below[:, None]
    joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
    joint /= joint.sum(axis=(1, 2), keepdims=True)
    return 1 / (1 + np.exp(-np.clip(full, -500, 500))), joint


def fit(features: np.ndarray, parent: np.ndarray, labels: np.ndarray, steps: int = 300, rate: float = 0.1,
        decay: float = 1e-4) -> TreeModel:
    """Maximum likelihood by gradient ascent with adaptive steps."""
    inner = np.flatnonzero(parent >= 0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[parent[inner]], labels[inner]), 1)
    weights = np.zeros(features.shape[1] + 4)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    n = max(len(labels), 1)
    for step in range(1, steps + 1):
        marginal, joint = sum_product(features @ weights[:-4], parent, weights[-4:].reshape(2, 2))
        slope = np.concatenate([features.T @ (labels - marginal), (seen - joint[inner].sum(axis=0)).ravel()]) / n
        slope -= decay * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights += rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return TreeModel(weights[:-4], weights[-4:].reshape(2, 2))
