"""Linear least squares and Lasso solved exactly from a distributed Gram summary.

One Spark pass sums, per partition, the row count, feature sums, label sum
and the cross-product matrices ``X'X`` and ``X'y`` (numpy on Arrow batches);
only that (features + 1)^2 summary reaches the driver. The fit then runs on
the centred summary:

* least squares: the minimum-norm solution of ``C w = c`` by SVD, so
  collinear columns (full indicator sets with an intercept, ``men + women =
  totalpop``) and tract-constant measures give the unique fitted values;
* Lasso: cyclic coordinate descent on ``w'Cw / 2 - c'w + alpha |w|_1`` to a
  tight tolerance, the unpenalised intercept recovered from the means.

This is the normal-equation strategy of MLlib's linear regression with
exact local solvers in place of Cholesky and quasi-Newton, which stall on
rank-deficient designs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol, HasLabelCol, HasMaxIter, HasPredictionCol, HasTol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Singular values below this fraction of the largest are treated as exact zeros.
RCOND = 1e-10


def _features_array(df: DataFrame, col: str) -> Column:
    c = F.col(col)
    return vector_to_array(c) if isinstance(df.schema[col].dataType, VectorUDT) else c


def gram_summary(df: DataFrame, features: str, label: str) -> dict:
    """Count, sums and cross products of the feature array and label (one pass)."""
    rows = df.select(_features_array(df, features).alias("x"), F.col(label).alias("y"))

    def partial(batches):
        n, d = 0, None
        sx = sy = syy = xtx = xty = None
        for pdf in batches:
            if not len(pdf):
                continue
            x = np.vstack(pdf["x"].to_numpy()).astype(float)
            y = pdf["y"].to_numpy(dtype=float)
            if d is None:
                d = x.shape[1]
                sx, xtx, xty = np.zeros(d), np.zeros((d, d)), np.zeros(d)
                sy = syy = 0.0
            n += len(y)
            sx += x.sum(0)
            sy += y.sum()
            syy += float(y @ y)
            xtx += x.T @ x
            xty += x.T @ y
        if d is not None:
            yield pd.DataFrame({"n": [n], "sx": [sx.tolist()], "sy": [sy], "syy": [syy],
                                "xtx": [xtx.ravel().tolist()], "xty": [xty.tolist()]})

    parts = rows.mapInPandas(partial, "n long, sx array<double>, sy double, syy double, "
                                      "xtx array<double>, xty array<double>").collect()
    if not parts:
        raise ValueError("no rows to fit")
    d = len(parts[0]["sx"])
    total = {"n": 0, "sx": np.zeros(d), "sy": 0.0, "syy": 0.0,
             "xtx": np.zeros((d, d)), "xty": np.zeros(d)}
    for p in parts:
        total["n"] += p["n"]
        total["sx"] += np.asarray(p["sx"])
        total["sy"] += p["sy"]
        total["syy"] += p["syy"]
        total["xtx"] += np.asarray(p["xtx"]).reshape(d, d)
        total["xty"] += np.asarray(p["xty"])
    return total


def centred(summary: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Covariance of the features, their covariance with the label, feature and label means."""
    n = summary["n"]
    mu, ybar = summary["sx"] / n, summary["sy"] / n
    cov = summary["xtx"] / n - np.outer(mu, mu)
    cxy = summary["xty"] / n - mu * ybar
    return (cov + cov.T) / 2.0, cxy, mu, ybar


def solve_least_squares(cov: np.ndarray, cxy: np.ndarray) -> np.ndarray:
    """Minimum-norm solution of the centred normal equations."""
    u, s, vt = np.linalg.svd(cov)
    keep = s > RCOND * (s[0] if len(s) else 0.0)
    return vt[keep].T @ ((u[:, keep].T @ cxy) / s[keep])


def kkt_violation(w: np.ndarray, grad: np.ndarray, alpha: float) -> float:
    """Largest violation of the Lasso optimality conditions (``grad`` is ``Cw - c``)."""
    nonzero = w != 0.0
    on = np.abs(grad[nonzero] + alpha * np.sign(w[nonzero]))
    off = np.maximum(np.abs(grad[~nonzero]) - alpha, 0.0)
    return float(max(on.max(initial=0.0), off.max(initial=0.0)))


def _polish(cov: np.ndarray, cxy: np.ndarray, w: np.ndarray, alpha: float) -> np.ndarray | None:
    """Exact solution for the current support and signs, if it is consistent.

    On the active set ``A`` with signs ``s`` the optimality conditions are
    linear, ``C_AA w_A = c_A - alpha s_A``; the minimum-norm solution is
    returned when it keeps the signs (otherwise None).
    """
    active = np.flatnonzero(w)
    if not len(active):
        return None
    signs = np.sign(w[active])
    sol = solve_least_squares(cov[np.ix_(active, active)], cxy[active] - alpha * signs)
    if np.any(np.sign(sol) != signs):
        return None
    out = np.zeros_like(w)
    out[active] = sol
    return out


def solve_lasso(cov: np.ndarray, cxy: np.ndarray, alpha: float, max_sweeps: int = 100_000,
                tol: float = 1e-13) -> np.ndarray:
    """Lasso minimiser of ``w'Cw/2 - c'w + alpha |w|_1``.

    Coordinate descent (gradient ``Cw`` updated incrementally) finds the
    support and signs; every few sweeps the optimality conditions on that
    support are solved exactly and the result is accepted once it satisfies
    the conditions everywhere to within ``tol`` times the scale of ``c``.
    ``max_sweeps`` caps the coordinate-descent sweeps.
    """
    d = len(cxy)
    w = np.zeros(d)
    g = np.zeros(d)
    diag = [float(v) for v in np.diag(cov)]
    target = [float(v) for v in cxy]
    columns = [np.ascontiguousarray(cov[:, j]) for j in range(d)]
    usable = [j for j in range(d) if diag[j] > 0.0]
    eps = tol * max(float(np.abs(cxy).max(initial=0.0)), alpha, 1.0)
    polish_every = 10

    def sweep() -> None:
        for j in usable:
            wj = w.item(j)
            rho = target[j] - g.item(j) + diag[j] * wj
            new = (rho - alpha if rho > alpha else rho + alpha if rho < -alpha else 0.0) / diag[j]
            if new != wj:
                np.add(g, (new - wj) * columns[j], out=g)
                w[j] = new

    for sweeps in range(1, max(1, max_sweeps) + 1):
        sweep()
        if kkt_violation(w, g - cxy, alpha) <= eps:
            break
        if sweeps % polish_every == 0:
            exact = _polish(cov, cxy, w, alpha)
            if exact is not None and kkt_violation(exact, cov @ exact - cxy, alpha) <= eps:
                return exact
    return w


class _GramParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasMaxIter, HasTol):
    alpha = Param(Params._dummy(), "alpha", "L1 penalty; 0 gives least squares",
                  typeConverter=TypeConverters.toFloat)


class GramLinearModel(Model, _GramParams, DefaultParamsReadable, DefaultParamsWritable):
    """``intercept + weights . features`` as one SQL expression (no Python at scoring)."""

    weights = Param(Params._dummy(), "weights", "fitted weights",
                    typeConverter=TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "fitted intercept",
                      typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, featuresCol="features", labelCol="label", predictionCol="prediction",
                 weights=None, intercept=0.0, alpha=0.0, maxIter=100_000, tol=1e-13):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def coefficients(self) -> np.ndarray:
        return np.asarray(self.getOrDefault(self.weights))

    @property
    def fitted_intercept(self) -> float:
        return float(self.getOrDefault(self.intercept))

    def _transform(self, df: DataFrame) -> DataFrame:
        x = _features_array(df, self.getFeaturesCol())
        w = F.array(*[F.lit(float(v)) for v in self.getOrDefault(self.weights)])
        dot = F.aggregate(F.zip_with(x, w, lambda a, b: a * b), F.lit(0.0),
                          lambda acc, v: acc + v)
        return df.withColumn(self.getPredictionCol(), dot + F.lit(self.fitted_intercept))


class GramLinearRegression(Estimator, _GramParams, DefaultParamsReadable, DefaultParamsWritable):
    """Least squares (``alpha`` 0) or Lasso with intercept, from one summary pass."""

    @keyword_only
    def __init__(self, featuresCol="features", labelCol="label", predictionCol="prediction",
                 alpha=0.0, maxIter=100_000, tol=1e-13):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", predictionCol="prediction",
                         alpha=0.0, maxIter=100_000, tol=1e-13)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> GramLinearModel:
        summary = gram_summary(df, self.getFeaturesCol(), self.getLabelCol())
        alpha = self.getOrDefault(self.alpha)
        w, b = fit_summary(summary, alpha, self.getOrDefault(self.maxIter),
                           self.getOrDefault(self.tol))
        return GramLinearModel(featuresCol=self.getFeaturesCol(), labelCol=self.getLabelCol(),
                               predictionCol=self.getPredictionCol(),
                               weights=[float(v) for v in w], intercept=b,
                               alpha=float(alpha), maxIter=self.getOrDefault(self.maxIter),
                               tol=self.getOrDefault(self.tol))


def fit_summary(summary: dict, alpha: float = 0.0, max_sweeps: int = 100_000,
                tol: float = 1e-13) -> tuple[np.ndarray, float]:
    """Weights and intercept from a Gram summary (least squares or Lasso)."""
    cov, cxy, mu, ybar = centred(summary)
    w = solve_lasso(cov, cxy, alpha, max_sweeps, tol) if alpha > 0 else \
        solve_least_squares(cov, cxy)
    return w, float(ybar - mu @ w)


def summary_sse(summary: dict, w: np.ndarray, b: float) -> float:
    """Sum of squared errors of ``b + w.x`` over the rows a summary describes."""
    fitted_sq = (summary["n"] * b * b + 2.0 * b * float(w @ summary["sx"])
                 + float(w @ summary["xtx"] @ w))
    cross = b * summary["sy"] + float(w @ summary["xty"])
    return max(summary["syy"] - 2.0 * cross + fitted_sq, 0.0)
