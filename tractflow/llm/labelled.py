"""Text profiles, and logistic models fitted on all blocks of labelled rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD

from tractflow.blocks import total

#: Values in a text's profile.
PROFILE = 260


def text_profiles(texts: pa.Array, words: pa.DictionaryArray, offsets: np.ndarray) -> np.ndarray:
    """A row per text: square roots of the bytes' shares, then four measures of length and repetition.

    The measures are the share of distinct byte values, the log length, the share
    of distinct words and words per three bytes. ``words`` and ``offsets`` come from
    ``split_words``. Null and empty texts are all zeros.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data, numbers = np.frombuffer(texts.buffers()[2] or b"", np.uint8), words.indices.to_numpy()
    out = np.zeros((len(texts), PROFILE), np.float32)
    for k, (a, b, first, last) in enumerate(zip(*(x.tolist() for x in (ends[:-1], ends[1:], offsets[:-1], offsets[1:])))):
        if b > a:
            counts, distinct = np.bincount(data[a:b], minlength=256), len(np.unique(numbers[first:last]))
            out[k, :256] = np.sqrt(counts / (b - a))
            out[k, 256:] = (np.count_nonzero(counts) / 256, np.log(b - a) / 20, distinct / (last - first),
                            3 * (last - first) / (b - a))
    return out


def fit_logistic(blocks: RDD, rows: Callable[[tuple], tuple[np.ndarray, np.ndarray, np.ndarray]],
                 penalty: float = 1e-4, most: int = 80) -> np.ndarray | None:
    """Weights of logistic regressions without an intercept, a column for each; None without blocks.

    ``rows`` gives a block's inputs, its marks (0 or 1) and a column for each model that says which
    rows it learns from. All models share the passes over the blocks, at most ``most``, by limited-memory BFGS.
    """
    def counts(block: tuple) -> list[np.ndarray]:
        x, _, used = rows(block)
        return [used.sum(axis=0, dtype=float), np.array([len(x)]), (x**2).sum(axis=0, dtype=float)]

    found = total(blocks, counts)
    if not found:
        return None
    share = 1 / np.maximum(found[0], 1)
    flat = 1 / (found[2] / found[1] / 4 + penalty)[:, None]  # steps are longer where inputs are small or rare

    def loss(w: np.ndarray) -> tuple[float, np.ndarray]:
        def sums(block: tuple) -> list[np.ndarray]:
            x, y, used = rows(block)
            z = x @ w.astype(np.float32)
            return [((np.logaddexp(0, z) - y[:, None] * z) * used).sum(axis=0, dtype=float),
                    (x.T @ ((sigmoid(z) - y[:, None]) * used).astype(np.float32)).astype(float)]

        value, slope = total(blocks, sums)
        return float(value @ share + penalty * (w**2).sum() / 2), slope * share + penalty * w

    w = np.zeros((len(flat), len(share)))
    value, slope = loss(w)
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    size = 1.0
    for _ in range(most):
        way, scaled = slope.copy(), []
        for s, y in reversed(steps):
            scaled.append((s * way).sum() / (s * y).sum())
            way -= scaled[-1] * y
        way *= flat
        if steps:
            s, y = steps[-1]
            way *= (s * y).sum() / (flat * y**2).sum()
        for (s, y), a in zip(steps, reversed(scaled)):
            way += (a - (y * way).sum() / (s * y).sum()) * s
        new = w - size * way
        new_value, new_slope = loss(new)
        if new_value > value - 1e-4 * size * (way * slope).sum():
            size /= 4
            if size < 1e-4:
                break
            continue
        gained = value - new_value
        if ((new - w) * (new_slope - slope)).sum() > 0:
            steps = [*steps[-9:], (new - w, new_slope - slope)]
        w, value, slope, size = new, new_value, new_slope, 1.0
        if gained < 1e-4 * value:
            break
    return w


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))
