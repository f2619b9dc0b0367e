"""Boosted regression trees with squared, absolute or Huber loss, for a table that one task can hold.

Trees are grown level by level from histograms: features are cut into at most ``BINS`` ranges, and
each node splits where the squared error of the loss gradients falls most. A leaf's step suits the
loss: mean residual, median residual, or Huber's step from the median.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

BINS = 64
HUBER_QUANTILE = 0.9


def bin_edges(column: np.ndarray) -> np.ndarray:
    """Cut points halfway between neighbouring values, at most ``BINS - 1`` of them."""
    values = np.unique(column)
    edges = (values[1:] + values[:-1]) / 2
    if len(edges) >= BINS:
        edges = np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1]))
    return edges


def best_splits(sums: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each node splits, and at which feature and range, from gradients and rows by node, feature and range."""
    left, n_left = sums.cumsum(axis=2), counts.cumsum(axis=2)
    total, n = left[:, :1, -1:], n_left[:, :1, -1:]
    right, n_right = total - left, n - n_left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where((n_left > 0) & (n_right > 0), left**2 / n_left + right**2 / n_right - total**2 / n, 0.0)
    gain = gain.reshape(len(sums), -1)
    # Rounding must not choose between splits that are equally good.
    top = gain.max(axis=1, keepdims=True)
    best = (gain >= top - 1e-9 * np.abs(top)).argmax(axis=1)
    return top[:, 0] > 1e-12 * (1 + np.abs(total[:, 0, 0])), best // BINS, best % BINS


def grow(codes: np.ndarray, target: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A tree as arrays of split feature (-1: leaf) and range, and the leaf of each row.

    The children of node k are 2k + 1 (up to the split's range) and 2k + 2.
    """
    rows, columns = codes.shape
    feature, cut = np.full(2 ** (depth + 1) - 1, -1), np.zeros(2 ** (depth + 1) - 1, np.int64)
    node, active = np.zeros(rows, np.int64), np.arange(rows)
    for _ in range(depth):
        nodes, local = np.unique(node[active], return_inverse=True)
        cell = ((local[:, None] * columns + np.arange(columns)) * BINS + codes[active]).ravel()
        size = len(nodes) * columns * BINS
        sums = np.bincount(cell, np.repeat(target[active], columns), size).reshape(len(nodes), columns, BINS)
        counts = np.bincount(cell, minlength=size).reshape(len(nodes), columns, BINS)
        split, best_feature, best_cut = best_splits(sums, counts)
        feature[nodes[split]], cut[nodes[split]] = best_feature[split], best_cut[split]
        active = active[split[local]]
        if not len(active):
            break
        at = node[active]
        node[active] = 2 * at + 1 + (codes[active, feature[at]] > cut[at])
    return feature, cut, node


def medians(values: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """The median of ``values`` in each numbered group; each group has a row."""
    ordered = values[np.lexsort((values, group))]
    ends = np.cumsum(np.bincount(group, minlength=groups))
    starts = np.r_[0, ends[:-1]]
    return (ordered[(starts + ends - 1) // 2] + ordered[(starts + ends) // 2]) / 2


def leaf_steps(loss: str, residual: np.ndarray, leaf: np.ndarray, leaves: int, threshold: float) -> np.ndarray:
    """What each leaf adds, before the learning rate."""
    count = np.bincount(leaf, minlength=leaves)
    if loss == "squared":
        return np.bincount(leaf, residual, leaves) / count
    middle = medians(residual, leaf, leaves)
    if loss == "absolute":
        return middle
    beyond = np.clip(residual - middle[leaf], -threshold, threshold)
    return middle + np.bincount(leaf, beyond, leaves) / count


def fit_boosted(settings: dict, x: np.ndarray, y: np.ndarray, rounds: int = 100) -> Callable[[np.ndarray], np.ndarray]:
    """Learn ``rounds`` trees of ``max_depth``, each added at ``learning_rate``; returns the predicting function."""
    loss, rate, depth = settings["loss"], settings["learning_rate"], settings["max_depth"]
    edges = [bin_edges(c) for c in x.T]
    code = lambda values: np.stack([np.searchsorted(e, c) for e, c in zip(edges, values.T)], axis=1)
    codes, start = code(x), float(np.mean(y) if loss == "squared" else np.median(y))
    fitted, trees = np.full(len(y), start), []
    for _ in range(rounds):
        residual, threshold = y - fitted, 0.0
        target = np.sign(residual) if loss == "absolute" else residual
        if loss == "huber":
            threshold = float(np.quantile(np.abs(residual), HUBER_QUANTILE))
            target = np.clip(residual, -threshold, threshold)
        feature, cut, node = grow(codes, target, depth)
        leaves, leaf = np.unique(node, return_inverse=True)
        steps = np.zeros(len(feature))
        steps[leaves] = rate * leaf_steps(loss, residual, leaf, len(leaves), threshold)
        fitted += steps[node]
        trees.append((feature, cut, steps))

    def predict(new: np.ndarray) -> np.ndarray:
        codes, out, every = code(new), np.full(len(new), start), np.arange(len(new))
        for feature, cut, steps in trees:
            node = np.zeros(len(new), np.int64)
            for _ in range(depth):
                f = feature[node]
                node = np.where(f < 0, node, 2 * node + 1 + (codes[every, f] > cut[node]))
            out += steps[node]
        return out

    return predict
