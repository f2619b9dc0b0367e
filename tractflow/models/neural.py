"""Feed-forward regression networks trained over Spark partitions with numpy.

MLlib has no network regressor, so training is written as Spark jobs over
the rows' ``features`` arrays; only weights and gradient sums travel.

* ``train_full_batch``: each Adam step is one job; every partition returns
  the sum of its gradients and the driver adds them, so the update equals a
  single-machine full-batch step exactly.
* ``train_minibatch``: mini-batch Adam for one network, run inside a task; a grid search gives each
  network and fold a task of its own (``tractflow.models.grouped``).
* ``NetworkModel``: a trained network as a pipeline stage that is saved and loaded.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractflow.models.linear import VECTOR_COL

ADAM_BETAS = (0.9, 0.999)
ADAM_EPS = 1e-8
# Rows whose gradient one task adds up in a full-batch step.
ROWS_PER_BLOCK = 10_000


@dataclass(frozen=True)
class Net:
    """Layer sizes (input, hidden..., 1) and hidden activation."""

    sizes: tuple[int, ...]
    activation: str = "relu"
    alpha: float = 0.0

    def n_params(self) -> int:
        return sum(a * b + b for a, b in zip(self.sizes[:-1], self.sizes[1:]))


def init_weights(net: Net, seed: int) -> np.ndarray:
    """Uniform(-1/sqrt(fan_in), 1/sqrt(fan_in)) weights and biases, flattened."""
    rng = np.random.default_rng(seed)
    parts = []
    for a, b in zip(net.sizes[:-1], net.sizes[1:]):
        bound = 1.0 / math.sqrt(a)
        parts += [rng.uniform(-bound, bound, a * b), rng.uniform(-bound, bound, b)]
    return np.concatenate(parts)


def _layers(net: Net, w: np.ndarray):
    out, i = [], 0
    for a, b in zip(net.sizes[:-1], net.sizes[1:]):
        out.append((w[i:i + a * b].reshape(a, b), w[i + a * b:i + a * b + b]))
        i += a * b + b
    return out


def _act(z, kind):
    return np.maximum(z, 0.0) if kind == "relu" else 1.0 / (1.0 + np.exp(-z))


def _act_grad(a, z, kind):
    return (z > 0).astype(z.dtype) if kind == "relu" else a * (1.0 - a)


def predict(net: Net, w: np.ndarray, x: np.ndarray) -> np.ndarray:
    h = x
    layers = _layers(net, w)
    for i, (wm, b) in enumerate(layers):
        z = h @ wm + b
        h = z if i == len(layers) - 1 else _act(z, net.activation)
    return h[:, 0]


def gradient(net: Net, w: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Sum of squared errors and its gradient with respect to the flat weights."""
    layers = _layers(net, w)
    acts, pre = [x], []
    h = x
    for i, (wm, b) in enumerate(layers):
        z = h @ wm + b
        pre.append(z)
        h = z if i == len(layers) - 1 else _act(z, net.activation)
        acts.append(h)
    err = acts[-1][:, 0] - y
    delta = (2.0 * err)[:, None]
    grads = []
    for i in range(len(layers) - 1, -1, -1):
        wm, _ = layers[i]
        grads.append((acts[i].T @ delta, delta.sum(0)))
        if i:
            delta = (delta @ wm.T) * _act_grad(acts[i], pre[i - 1], net.activation)
    flat = []
    for gw, gb in reversed(grads):
        flat += [gw.ravel(), gb]
    return float(err @ err), np.concatenate(flat)


def adam_step(w, g, m, v, t, lr):
    b1, b2 = ADAM_BETAS
    m = b1 * m + (1 - b1) * g
    v = b2 * v + (1 - b2) * g * g
    mh = m / (1 - b1 ** t)
    vh = v / (1 - b2 ** t)
    return w - lr * mh / (np.sqrt(vh) + ADAM_EPS), m, v


def _matrix(series: pd.Series) -> np.ndarray:
    if not len(series):
        return np.zeros((0, 0))
    return np.array([np.asarray(v, dtype=float) for v in series], dtype=float)


def train_full_batch(rows: DataFrame, net: Net, steps: int = 300, lr: float = 0.01,
                     seed: int = 1) -> np.ndarray:
    """Full-batch Adam on mean squared error; each step is one Spark job."""
    w = init_weights(net, seed)
    m, v = np.zeros_like(w), np.zeros_like(w)

    def pack(batches):
        for pdf in batches:
            if len(pdf):
                yield pd.DataFrame({"x": [_matrix(pdf["features"]).tobytes()], "n": [len(pdf)],
                                    "y": [pdf["label"].to_numpy(dtype=float).tobytes()]})

    # Rows are turned into blocks of numbers once, not at every step, and so few rows don't need many tasks.
    # The gradient is the same sum however the rows are dealt.
    n = rows.count()
    data = (rows.select("features", "label").coalesce(-(-n // ROWS_PER_BLOCK) or 1)
            .mapInPandas(pack, "x binary, n long, y binary").persist())
    for t in range(1, steps + 1):
        current = w

        def partial(batches, current=current):
            grad = np.zeros_like(current)
            for pdf in batches:
                for x, rows_in, y in zip(pdf["x"], pdf["n"], pdf["y"]):
                    grad += gradient(net, current, np.frombuffer(x).reshape(rows_in, -1), np.frombuffer(y))[1]
            yield pd.DataFrame({"grad": [grad.tolist()]})

        parts = data.mapInPandas(partial, "grad array<double>").collect()
        w, m, v = adam_step(w, sum(np.asarray(p["grad"]) for p in parts) / n, m, v, t, lr)
    data.unpersist()
    return w


def score_rows(rows: DataFrame, net: Net, w: np.ndarray, keep: Sequence[str]) -> DataFrame:
    """Add ``prediction`` to each row from its ``features`` array (Arrow batches)."""
    def run(batches):
        for pdf in batches:
            out = pdf[list(keep)].copy()
            out["prediction"] = predict(net, w, _matrix(pdf["features"])) if len(pdf) else np.zeros(0)
            yield out
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                       for f in rows.select(*keep).schema.fields) + ", prediction double"
    return rows.mapInPandas(run, schema)


def train_minibatch(net: Net, x: np.ndarray, y: np.ndarray, epochs: int = 200, lr: float = 0.001,
                    batch_size: int = 200, seed: int = 1699) -> np.ndarray:
    """Weights after ``epochs`` of mini-batch Adam on standardised rows.

    The loss of a batch is half the mean squared error plus ``alpha / (2 * batch)`` times the squared
    weights. Start and batches depend on the seed and the rows' order only.
    """
    draw, mask = np.random.default_rng(seed), _weight_mask(net)
    w = init_weights(net, seed)
    m, v, t = np.zeros_like(w), np.zeros_like(w), 0
    for _ in range(epochs):
        order = draw.permutation(len(y))
        for start in range(0, len(y), batch_size):
            batch = order[start:start + batch_size]
            _, g = gradient(net, w, x[batch], y[batch])
            t += 1
            w, m, v = adam_step(w, g / (2.0 * len(batch)) + net.alpha * mask * w / len(batch), m, v, t, lr)
    return w


def _weight_mask(net: Net) -> np.ndarray:
    """1 for weights, 0 for biases (the L2 penalty skips biases)."""
    parts = []
    for a, b in zip(net.sizes[:-1], net.sizes[1:]):
        parts += [np.ones(a * b), np.zeros(b)]
    return np.concatenate(parts)


class NetworkModel(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """A trained network that adds a prediction to rows with a feature vector."""

    sizes = Param(Params._dummy(), "sizes", "layer sizes, input to output", typeConverter=TypeConverters.toListInt)
    activation = Param(Params._dummy(), "activation", "hidden activation", typeConverter=TypeConverters.toString)
    weights = Param(Params._dummy(), "weights", "weights and biases, layer by layer",
                    typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, featuresCol=VECTOR_COL, predictionCol="prediction", sizes=None, activation=None, weights=None):
        super().__init__()
        self._setDefault(featuresCol=VECTOR_COL, predictionCol="prediction")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        net = Net(tuple(self.getOrDefault(self.sizes)), self.getOrDefault(self.activation))
        w = np.array(self.getOrDefault(self.weights))

        @F.pandas_udf("double")
        def score(features: pd.Series) -> pd.Series:
            return pd.Series(predict(net, w, _matrix(features)) if len(features) else np.zeros(0))

        return df.withColumn(self.getPredictionCol(), score(vector_to_array(F.col(self.getFeaturesCol()))))
