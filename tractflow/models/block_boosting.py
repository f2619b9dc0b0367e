"""Boosted regression trees with squared or Huber loss for tables of any size, several models at once.

The rows are turned into blocks of numbers once and stay on the executors. One Spark job grows a level of
the trees of all models: each partition sums the gradients and rows of every node and feature
range, and only these sums are added up to choose the splits. Quantiles come from counts over ever finer ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractflow.blocks import PARTITIONS, quantiles, total
from tractflow.models.boosting import BINS, best_splits
from tractflow.session import work_dir

#: Rows for which a further partition pays.
ROWS_PER_PARTITION = 8_000
CHECKPOINT_EVERY = 10
#: Points that describe a feature's distribution in a block.
POINTS = 256


def leaves(feature: np.ndarray, limit: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The node that each row ends in. Values up to a node's limit go from node k to 2k + 1, others to 2k + 2."""
    node, every = np.zeros(len(values), np.int64), np.arange(len(values))
    while (feature[node] >= 0).any():
        f = feature[node]
        node = np.where(f < 0, node, 2 * node + 1 + (values[every, f] > limit[node]))
    return node


@dataclass
class Trees:
    """A start value, and for each tree the split feature (-1: leaf), limit and step of every node."""

    start: float
    feature: list[list[int]]
    limit: list[list[float]]
    step: list[list[float]]

    def predict(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.start)
        for tree in zip(self.feature, self.limit, self.step):
            feature, limit, step = map(np.array, tree)
            out += step[leaves(feature, limit, x)]
        return out

    def column(self, features: str) -> Column:
        """Predictions for a vector column."""
        @F.pandas_udf("double")
        def score(rows: pd.Series) -> pd.Series:
            return pd.Series(self.predict(np.stack(rows)) if len(rows) else np.zeros(0))

        return score(vector_to_array(F.col(features)))


def blocks_of(rows: DataFrame, features: str, label: str) -> RDD:
    """Blocks of feature values and labels, dealt evenly."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = batch.column("x").flatten().to_numpy(zero_copy_only=False).astype(float)
                yield pa.record_batch({"x": [x.tobytes()], "y": [batch.column("y").to_numpy().tobytes()]})

    rows = rows.select(vector_to_array(F.col(features)).alias("x"), F.col(label).cast("double").alias("y"))
    parts = max(1, min(rows.sparkSession.sparkContext.defaultParallelism, PARTITIONS, -(-rows.count() // ROWS_PER_PARTITION)))
    packed = rows.repartition(parts).mapInArrow(pack, "x binary, y binary").rdd
    return packed.map(lambda r: (np.frombuffer(r.x).reshape(len(r.y) // 8, -1), np.frombuffer(r.y)))


def outline(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values and how often they occur; of many values, ``POINTS`` that stand for equal shares."""
    values, counts = np.unique(column, return_counts=True)
    if len(values) <= POINTS:
        return values, counts.astype(float)
    return np.quantile(column, (np.arange(POINTS) + 0.5) / POINTS), np.full(POINTS, len(column) / POINTS)


def edges_of(outlines: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Limits between at most ``BINS`` ranges: halfway between few values, else at equal shares of the rows."""
    values, place = np.unique(np.concatenate([v for v, _ in outlines]), return_inverse=True)
    if len(values) <= BINS:
        return (values[1:] + values[:-1]) / 2
    below = np.cumsum(np.bincount(place, np.concatenate([w for _, w in outlines])))
    return np.unique(values[np.searchsorted(below, below[-1] * np.arange(1, BINS) / BINS)])


def fit_together(rows: DataFrame, members: list[dict], features: str, label: str, rounds: int = 100,
                 quantile: float = 0.9) -> list[Trees]:
    """Fit a boosted model for each of ``members`` (``max_depth``, ``learning_rate`` and ``loss``: squared or huber).

    Each Huber threshold is the ``quantile`` of the absolute residuals, and a leaf's step is its median
    residual plus the mean clipped deviation from it. With squared loss it is the mean residual.
    The first tree is added at ``first_rate``, if a member has one.
    """
    work_dir(rows.sparkSession)
    raw = blocks_of(rows, features, label).persist(StorageLevel.MEMORY_AND_DISK)
    outlines = raw.map(lambda b: ([outline(c) for c in b[0].T], len(b[1]), b[1].sum(), np.abs(b[1]).max(), b[1].min(), b[1].max())).collect()
    edges = [edges_of(list(column)) for column in zip(*(o[0] for o in outlines))]
    mean = sum(o[2] for o in outlines) / sum(o[1] for o in outlines)
    bound = 2 * (max(o[5] for o in outlines) - min(o[4] for o in outlines)) + 1e-9
    huber = [m["loss"] == "huber" for m in members]
    middle = quantiles(raw, lambda b: (b[1], np.zeros(len(b[1]), int)), 0.5, 1, max(o[3] for o in outlines) + 1e-9)[0] if any(huber) else mean
    starts = [float(middle if h else mean) for h in huber]

    def coded(block: tuple) -> tuple:
        x, y = block
        codes = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)], axis=1).astype(np.uint8)
        return codes, np.stack([y - s for s in starts])

    state, previous = raw.map(coded).persist(StorageLevel.MEMORY_AND_DISK), raw
    grown = [Trees(s, [], [], []) for s in starts]
    depths, columns = [m["max_depth"] for m in members], len(edges)
    for number in range(1, rounds + 1):
        clip = [float(quantiles(state, lambda b, k=k: (np.abs(b[1][k]), np.zeros(len(b[0]), int)), quantile, 1, bound)[0])
                if h else np.inf for k, h in enumerate(huber)]
        feature = [np.full(2 ** (d + 1) - 1, -1) for d in depths]
        cut = [np.zeros(2 ** (d + 1) - 1, np.int64) for d in depths]
        for level in range(max(depths)):
            first, nodes = 2**level - 1, 2**level
            growing = [k for k, d in enumerate(depths) if d > level]

            def sums(block: tuple) -> list[np.ndarray]:
                codes, found = block[0], []
                for k in growing:
                    node = leaves(feature[k], cut[k], codes)
                    here = node >= first
                    cell = (((node[here] - first)[:, None] * columns + np.arange(columns)) * BINS + codes[here]).ravel()
                    target = np.repeat(np.clip(block[1][k][here], -clip[k], clip[k]), columns)
                    found += [np.bincount(cell, target, nodes * columns * BINS), np.bincount(cell, minlength=nodes * columns * BINS)]
                return found

            found = total(state, sums)
            for k, s, n in zip(growing, found[::2], found[1::2]):
                split, f, c = best_splits(s.reshape(nodes, columns, BINS), n.reshape(nodes, columns, BINS))
                feature[k][first : first + nodes][split], cut[k][first : first + nodes][split] = f[split], c[split]
        centre = [np.zeros(len(f)) for f in feature]
        for k in np.flatnonzero(huber):
            ends = [n for n in range(len(feature[k])) if feature[k][n] < 0 and (n == 0 or feature[k][(n - 1) // 2] >= 0)]
            place = np.searchsorted(ends, np.arange(len(feature[k])))
            centre[k][ends] = quantiles(state, lambda b: (b[1][k], place[leaves(feature[k], cut[k], b[0])]), 0.5, len(ends), bound)

        def deviations(block: tuple) -> list[np.ndarray]:
            found = []
            for k, middles in enumerate(centre):
                node = leaves(feature[k], cut[k], block[0])
                beyond = np.clip(block[1][k] - middles[node], -clip[k], clip[k])
                found += [np.bincount(node, beyond, len(middles)), np.bincount(node, minlength=len(middles))]
            return found

        found = total(state, deviations)
        rates = [m.get("first_rate", m["learning_rate"]) if number == 1 else m["learning_rate"] for m in members]
        steps = [r * (c + s / np.maximum(n, 1)) for r, c, s, n in zip(rates, centre, found[::2], found[1::2])]
        for k, trees in enumerate(grown):
            trees.feature.append(feature[k].tolist())
            trees.limit.append([float(edges[f][c]) if f >= 0 else 0.0 for f, c in zip(feature[k], cut[k])])
            trees.step.append(steps[k].tolist())

        def advanced(block: tuple, tree: tuple = (feature, cut, steps)) -> tuple:
            return block[0], np.stack([r - s[leaves(f, c, block[0])] for r, f, c, s in zip(block[1], *tree)])

        previous.unpersist()
        previous, state = state, state.map(advanced).persist(StorageLevel.MEMORY_AND_DISK)
        if number % CHECKPOINT_EVERY == 0:
            state.checkpoint()
    previous.unpersist()
    state.unpersist()
    return grown
