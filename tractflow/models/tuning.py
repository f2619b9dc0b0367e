"""Cross-validated search: fixed grids, random sampling and model-guided (Bayesian) search.

Folds come from a column (a keyed hash of the row or of its tract), so the
folds are the same on every run and under any partitioning. Within a fold
the preprocessing (medians, scaling) is fitted once on the other folds and
cached, then every candidate is fitted on it; candidates are submitted from
a small thread pool so their Spark jobs overlap. Only fold scores reach the
driver.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler

from tractflow.models import evaluation, gram, grouped
from tractflow.models.linear import VECTOR_COL
from tractflow.models.preprocessing import MedianImputerModel, PopulationScalerModel, present

# The default Lasso penalty grid.
LASSO_GRID = [0.01, 0.05, 0.1, 0.5, 1.0, 2.0]


@dataclass
class Trial:
    params: dict
    fold_scores: list[float] = field(default_factory=list)

    @property
    def mean(self) -> float:
        return float(np.mean(self.fold_scores))

    @property
    def std(self) -> float:
        return float(np.std(self.fold_scores))


@dataclass
class FoldData:
    """Preprocessed training and validation rows of one fold, cached."""

    fold: int
    train: DataFrame
    valid: DataFrame
    rows: int = 0


# Rows per partition of cached fold tables. Model inputs are one row per
# tract, year and category, so they stay small; fewer, fuller partitions cut
# the per-task overhead of the many short jobs an iterative fit runs.
ROWS_PER_PARTITION = 50_000


def fold_preprocessing(rows: DataFrame, features: list[str], fold_col: str,
                       folds: Sequence[int]) -> dict[int, PipelineModel]:
    """Imputation and scaling fitted for every fold at once.

    Each row is repeated once for every fold whose training part it belongs
    to (all folds but its own) and unpivoted to (fold, feature, value); the
    medians, then the mean and population standard deviation of the filled
    values, are grouped by (fold, feature). Two small aggregate jobs fit all
    folds, and the result equals fitting each fold separately.
    """
    ids = F.array(*[F.lit(int(f)) for f in folds])
    long = rows.select(
        F.explode(F.filter(ids, lambda f: f != F.col(fold_col))).alias("_fit_fold"),
        F.posexplode(F.array(*[present(c) for c in features])).alias("_feature", "_value"))
    long = long.persist()
    medians = long.groupBy("_fit_fold", "_feature").agg(F.median("_value").alias("_median"))
    filled = long.join(F.broadcast(medians), ["_fit_fold", "_feature"]).select(
        "_fit_fold", "_feature", "_median",
        F.coalesce("_value", "_median").alias("_value"))
    stats = filled.groupBy("_fit_fold", "_feature").agg(
        F.first("_median").alias("_median"), F.avg("_value").alias("_mean"),
        F.stddev_pop("_value").alias("_std")).collect()
    long.unpersist()
    table = {(r["_fit_fold"], r["_feature"]): r for r in stats}
    models = {}
    for f in folds:
        got = [table.get((int(f), i)) for i in range(len(features))]
        # A feature that has no value outside the fold is constant there and gets no weight.
        value = [0.0 if g is None or g["_median"] is None else g["_median"] for g in got]
        models[int(f)] = PipelineModel(stages=[
            MedianImputerModel(inputCols=features, outputCols=features, values=value),
            PopulationScalerModel(inputCols=features, outputCols=features,
                                  values=[None if g is None else g["_mean"] for g in got],
                                  scales=[None if g is None else g["_std"] for g in got]),
            VectorAssembler(inputCols=features, outputCol=VECTOR_COL, handleInvalid="keep"),
        ])
    return models


def fold_data(rows: DataFrame, features: list[str], label: str, fold_col: str = "fold",
              folds: Sequence[int] | None = None) -> list[FoldData]:
    """Preprocess each fold's training and held-out rows with statistics of its training part."""
    if folds is None:
        folds = sorted(r[0] for r in rows.select(fold_col).distinct().collect())
    parts = max(1, math.ceil(rows.count() / ROWS_PER_PARTITION))
    preps = fold_preprocessing(rows, features, fold_col, folds)
    out = []
    for f in folds:
        fit_rows = rows.where(F.col(fold_col) != f)
        held = rows.where(F.col(fold_col) == f)
        prep = preps[int(f)]
        cols = [VECTOR_COL, F.col(label).cast("double").alias("label")]
        tr = (prep.transform(fit_rows).select(*cols).coalesce(parts)
              .persist(StorageLevel.MEMORY_AND_DISK))
        va = (prep.transform(held).select(*cols).coalesce(parts)
              .persist(StorageLevel.MEMORY_AND_DISK))
        out.append(FoldData(int(f), tr, va, tr.count()))
    return out


def release(folds: list[FoldData]) -> None:
    for fd in folds:
        fd.train.unpersist()
        fd.valid.unpersist()


def score(model, valid: DataFrame, metric: str) -> float:
    pred = model.transform(valid)
    return evaluation.rmse(pred) if metric == "rmse" else evaluation.r2(pred)


def evaluate(folds: list[FoldData], make_estimator: Callable[[dict, int], object],
             candidates: list[dict], metric: str = "rmse", parallelism: int = 8,
             cost: Callable[[dict], float] | None = None) -> list[Trial]:
    """Fold scores of every candidate parameter set.

    ``make_estimator(params, n)`` builds the estimator for a fold whose
    training part has ``n`` rows (for settings given as row fractions).
    With ``cost``, the most expensive fits are submitted first, which
    shortens the search when fit times differ a lot.
    """
    trials = [Trial(dict(p)) for p in candidates]

    def run(job):
        i, fd = job
        model = make_estimator(trials[i].params, fd.rows).fit(fd.train)
        return i, fd.fold, score(model, fd.valid, metric)

    jobs = [(i, fd) for fd in folds for i in range(len(trials))]
    if cost is not None:
        jobs.sort(key=lambda job: -cost(trials[job[0]].params))
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(run, jobs))
    for i, _, s in sorted(results, key=lambda r: (r[0], r[1])):
        trials[i].fold_scores.append(s)
    return trials


def linear_cv(folds: list[FoldData]) -> Callable[[dict], list[float]]:
    """Fold-RMSE scorer for linear candidates (``alpha``, optional ``max_iter``).

    Each fold's training and held-out rows are summarised once (Gram matrix
    and moments, one Spark pass each); a candidate is then a local solve on
    the training summary and an exact SSE from the held-out summary, so the
    number of passes over the data does not grow with the candidates.
    """
    summaries = [(gram.gram_summary(fd.train, VECTOR_COL, "label"),
                  gram.gram_summary(fd.valid, VECTOR_COL, "label")) for fd in folds]

    def score_candidate(params: dict) -> list[float]:
        scores = []
        for fit_part, held in summaries:
            w, b = gram.fit_summary(fit_part, float(params["alpha"]),
                                    int(params.get("max_iter", 100_000)))
            scores.append(math.sqrt(gram.summary_sse(held, w, b) / held["n"]))
        return scores

    return score_candidate


def evaluate_with(score_candidate: Callable[[dict], list[float]],
                  candidates: list[dict]) -> list[Trial]:
    """Trials from a scorer that returns the fold scores of one candidate."""
    return [Trial(dict(p), score_candidate(p)) for p in candidates]


def ranked(trials: list[Trial], metric: str = "rmse",
           tie_key: Callable[[dict], object] = lambda p: tuple(sorted(p.items()))) -> list[Trial]:
    """Best first: lowest RMSE or highest R^2; ties broken by ``tie_key``."""
    sign = 1.0 if metric == "rmse" else -1.0
    return sorted(trials, key=lambda t: (sign * t.mean, tie_key(t.params)))


def results_frame(spark: SparkSession, trials: list[Trial], metric: str = "rmse",
                  param_types: dict[str, str] | None = None,
                  tie_key=lambda p: tuple(sorted(p.items()))) -> DataFrame:
    """One row per candidate: parameters, mean and population std of fold scores, rank, best."""
    order = ranked(trials, metric, tie_key)
    rank = {id(t): i + 1 for i, t in enumerate(order)}
    names = list(trials[0].params)
    types = param_types or {n: "double" for n in names}
    rows = [tuple([t.params[n] for n in names] + [t.mean, t.std, rank[id(t)], rank[id(t)] == 1])
            for t in trials]
    schema = ", ".join(f"{n} {types[n]}" for n in names)
    schema += f", mean_{metric} double, std_{metric} double, rank int, best boolean"
    return spark.createDataFrame(rows, schema)


def fold_scores(spark: SparkSession, trials: list[Trial], param_types: dict[str, str], metric: str = "rmse") -> DataFrame:
    """One row per candidate and fold with its score."""
    rows = [(*(t.params[k] for k in param_types), f, s) for t in trials for f, s in enumerate(t.fold_scores)]
    return spark.createDataFrame(rows, ", ".join(f"{k} {v}" for k, v in param_types.items()) + f", fold int, {metric} double")


def cross_validated(rows: DataFrame, candidates: list[dict], folds: Sequence[int], train: Callable,
                    metric: str = "rmse", settings: Callable[[dict], object] = dict) -> list[Trial]:
    """Fold scores of every candidate, each of its folds fitted in a task of its own (``grouped.predictions``)."""
    fits = [grouped.Fit(settings(c), int(f)) for c in candidates for f in folds]
    found = evaluation.regression_metrics(grouped.predictions(rows, fits, train), by="fit").collect()
    scores = {r["fit"]: float(r[metric]) for r in found if r[metric] is not None}
    return [Trial(dict(c), [scores[k] for k in range(i * len(folds), (i + 1) * len(folds)) if k in scores])
            for i, c in enumerate(candidates)]


def stored_results(path: str, rows: DataFrame, asked: object, search: Callable[[], DataFrame]) -> DataFrame:
    """Results of ``search``, or those that an earlier search for the same rows and question left under ``path``.

    ``asked`` names the question: the settings searched, folds and seed.
    """
    content = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    place = f"{path}/{hashlib.sha1(repr((tuple(content), asked)).encode()).hexdigest()[:16]}"
    try:
        return rows.sparkSession.read.parquet(place).distinct()
    except AnalysisException:  # nothing stored yet
        search().write.mode("append").parquet(place)
        return rows.sparkSession.read.parquet(place).distinct()


def sample_space(space: dict[str, tuple], n: int, seed: int) -> list[dict]:
    """Random parameter sets from ``space``.

    Each entry is ``('int', lo, hi)`` (``hi`` included), ``('uniform', lo, hi)``,
    ``('loguniform', lo, hi)``, ``('logint', lo, hi)`` or ``('choice', [values])``.
    """
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(n):
        p = {}
        for name, spec in space.items():
            kind = spec[0]
            if kind == "int":
                p[name] = int(rng.integers(spec[1], spec[2] + 1))
            elif kind == "uniform":
                p[name] = float(rng.uniform(spec[1], spec[2]))
            elif kind == "loguniform":
                p[name] = float(math.exp(rng.uniform(math.log(spec[1]), math.log(spec[2]))))
            elif kind == "logint":
                p[name] = int(round(math.exp(rng.uniform(math.log(spec[1]), math.log(spec[2])))))
            else:
                values = spec[1]
                p[name] = values[int(rng.integers(0, len(values)))]
        out.append(p)
    return out


def _encode(space: dict[str, tuple], p: dict) -> list[float]:
    """Parameters mapped to [0, 1] for the surrogate model (log scale where asked)."""
    x = []
    for name, spec in space.items():
        kind = spec[0]
        if kind == "choice":
            x.append(spec[1].index(p[name]) / max(1, len(spec[1]) - 1))
        elif kind in ("loguniform", "logint"):
            lo, hi = math.log(spec[1]), math.log(spec[2])
            x.append((math.log(p[name]) - lo) / (hi - lo))
        else:
            x.append((p[name] - spec[1]) / (spec[2] - spec[1]))
    return x


def _gp_expected_improvement(x_seen: np.ndarray, y_seen: np.ndarray, x_new: np.ndarray,
                             length: float = 0.2, noise: float = 1e-6) -> np.ndarray:
    """Expected improvement (minimisation) under a Gaussian-process surrogate, RBF kernel."""
    mu_y, sd_y = y_seen.mean(), y_seen.std() or 1.0
    y = (y_seen - mu_y) / sd_y

    def k(a, b):
        d = ((a[:, None, :] - b[None, :, :]) ** 2).sum(-1)
        return np.exp(-0.5 * d / length ** 2)

    kxx = k(x_seen, x_seen) + noise * np.eye(len(x_seen))
    chol = np.linalg.cholesky(kxx)
    alpha = np.linalg.solve(chol.T, np.linalg.solve(chol, y))
    kxs = k(x_seen, x_new)
    mean = kxs.T @ alpha
    v = np.linalg.solve(chol, kxs)
    var = np.clip(1.0 - (v * v).sum(0), 1e-12, None)
    sd = np.sqrt(var)
    best = y.min()
    z = (best - mean) / sd
    cdf = 0.5 * (1.0 + np.vectorize(math.erf)(z / math.sqrt(2.0)))
    pdf = np.exp(-0.5 * z * z) / math.sqrt(2.0 * math.pi)
    return (best - mean) * cdf + sd * pdf


def bayes_search(score_candidate: Callable[[dict], list[float]],
                 space: dict[str, tuple], n_iter: int = 50, n_initial: int = 10,
                 metric: str = "rmse", seed: int = 1699, n_candidates: int = 2000) -> list[Trial]:
    """Sequential model-guided search: each trial is a full distributed cross-validation.

    The first ``n_initial`` trials are random; each later one maximises the
    expected improvement of a Gaussian-process fit to the scores so far
    (scores are minimised; R^2 is negated). Only parameters and scores live
    on the driver.
    """
    sign = 1.0 if metric == "rmse" else -1.0
    trials: list[Trial] = []
    rng_seed = seed
    for step in range(n_iter):
        if step < n_initial:
            params = sample_space(space, 1, rng_seed + step)[0]
        else:
            pool = sample_space(space, n_candidates, rng_seed + step)
            xs = np.array([_encode(space, p) for p in pool])
            seen = np.array([_encode(space, t.params) for t in trials])
            ys = np.array([sign * t.mean for t in trials])
            params = pool[int(np.argmax(_gp_expected_improvement(seen, ys, xs)))]
        trials.append(Trial(dict(params), score_candidate(params)))
    return trials
