"""Child-poverty regression on the prepared base table: fits, searches, scores, saved models.

Every step reads the prepared rows (see ``tractflow.plans.prepare``); fits
aggregate over Spark and only parameters and fold scores reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractflow.functions.hashing import row_key
from tractflow.models import evaluation, grouped, neural, trees, tuning
from tractflow.models.block_boosting import fit_together
from tractflow.models.boosting import fit_boosted
from tractflow.models.linear import (
    VECTOR_COL, coefficients, fit_on_arrays, linear_regression, predict_arrays, preprocessing_pipeline,
    regression_pipeline,
)
from tractflow.models.preprocessing import MedianImputerModel, PopulationScalerModel, present
from tractflow.plans.features import LABEL, model_input
from tractflow.plans.prepare import Prepared
from tractflow.plans.split import FOLD_SEED, KEY_COLUMNS, assign_folds
from tractflow.session import cut_lineage

DEFAULT_ALPHA = 0.1


def model_rows(p: Prepared) -> DataFrame:
    """Key, split, label and standardised feature array (statistics from training rows)."""
    return model_input(p.rows, p.features, KEY_COLUMNS)


def linear_predictions(p: Prepared, alpha: float = 0.0) -> DataFrame:
    """Fit OLS (``alpha`` 0) or Lasso on training rows; predict every row."""
    rows = cut_lineage(model_rows(p))
    model = fit_on_arrays(rows.where(F.col("split") == "train"), alpha)
    return predict_arrays(model, rows).select(*KEY_COLUMNS, "split", "label", "prediction")


def lasso_coefficients(p: Prepared, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Fitted Lasso weight per feature name plus the intercept."""
    rows = model_rows(p)
    model = fit_on_arrays(rows.where(F.col("split") == "train"), alpha)
    return rows.sparkSession.createDataFrame(coefficients(model, p.features),
                                             "feature string, weight double")


@dataclass
class LassoSearch:
    """Outcome of a Lasso penalty search and refit."""

    results: DataFrame
    alpha: float
    model: PipelineModel
    path: str


def penalty_trials(p: Prepared, grid=tuple(tuning.LASSO_GRID)) -> list[tuning.Trial]:
    """Fold RMSE of every Lasso penalty on training rows."""
    folds = tuning.fold_data(p.train(), p.features, LABEL)
    try:
        return tuning.evaluate_with(tuning.linear_cv(folds), [{"alpha": float(a)} for a in grid])
    finally:
        tuning.release(folds)


def best_penalty(trials: list[tuning.Trial]) -> float:
    """The penalty of lowest mean RMSE; among equal ones the smallest."""
    return tuning.ranked(trials, "rmse", lambda prm: prm["alpha"])[0].params["alpha"]


def lasso_grid_search(p: Prepared, model_path: str, grid=tuple(tuning.LASSO_GRID)) -> LassoSearch:
    """Five-fold search over the penalty grid, refit of the best on all training rows, save.

    Medians and scaling are refitted within each fold. The refitted pipeline
    is saved, loaded again and checked to predict exactly as before saving.
    """
    trials = penalty_trials(p, grid)
    results = tuning.results_frame(p.rows.sparkSession, trials, "rmse",
                                   tie_key=lambda prm: prm["alpha"])
    best = best_penalty(trials)
    model = refit_and_save(p, best, model_path)
    return LassoSearch(results, best, model, model_path)


def lasso_fold_scores(p: Prepared, grid=tuple(tuning.LASSO_GRID)) -> DataFrame:
    """``alpha``, ``fold``, ``rows`` and ``rmse`` of every penalty on every fold of the training rows."""
    train = p.train()
    counts = {r["fold"]: r["count"] for r in train.groupBy("fold").count().collect()}
    folds = tuning.fold_data(train, p.features, LABEL)
    try:
        trials = tuning.evaluate_with(tuning.linear_cv(folds), [{"alpha": float(a)} for a in grid])
        rows = [(t.params["alpha"], fd.fold, counts[fd.fold], score) for t in trials for fd, score in zip(folds, t.fold_scores)]
    finally:
        tuning.release(folds)
    return train.sparkSession.createDataFrame(rows, "alpha double, fold int, rows long, rmse double")


def refit_and_save(p: Prepared, alpha: float, path: str) -> PipelineModel:
    """Fit impute-scale-Lasso on all training rows, save it, reload it and verify predictions."""
    pipeline = regression_pipeline(p.features, linear_regression(alpha, label=LABEL))
    return save_and_reload(p, pipeline.fit(p.train()), path)


def save_and_reload(p: Prepared, fitted: PipelineModel, path: str) -> PipelineModel:
    """Save a fitted pipeline and return the reloaded one, which must predict the same for every row."""
    fitted.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    before = fitted.transform(p.rows).select(*KEY_COLUMNS, F.col("prediction").alias("_a"))
    after = reloaded.transform(p.rows).select(*KEY_COLUMNS, F.col("prediction").alias("_b"))
    joined = before.join(after, [before[c].eqNullSafe(after[c]) for c in KEY_COLUMNS])
    worst = joined.agg(F.max(F.abs(F.col("_a") - F.col("_b")))).first()[0]
    if worst is not None and worst > 1e-9:
        raise RuntimeError(f"reloaded model predicts differently (max difference {worst})")
    return reloaded


def split_scores(model: PipelineModel, p: Prepared, alpha: float) -> DataFrame:
    """Rows, chosen alpha, RMSE and R^2 of a model's predictions per split."""
    pred = model.transform(p.rows).select("split", F.col(LABEL).alias("label"), "prediction")
    m = evaluation.regression_metrics(pred)
    return m.select("split", "rows", F.lit(float(alpha)).alias("alpha"), "rmse", "r2")


# Tree ensembles ---------------------------------------------------------------

FOREST_TRIALS = 10
BOOSTING_TRIALS = 10
SEARCH_SEED = 42


# Boosted trees with set values: depth 5, learning rate 0.1, squared loss.
PLAIN_BOOSTING = {"max_depth": 5, "learning_rate": 0.1, "loss": "squared"}


def _param_types(space: dict) -> dict:
    kinds = {"int": "int", "uniform": "double", "loguniform": "double", "logint": "int",
             "choice": "string"}
    return {k: kinds[v[0]] for k, v in space.items()}


def _refit(p: Prepared, estimator) -> PipelineModel:
    return regression_pipeline(p.features, estimator).fit(p.train())


def grouped_rows(p: Prepared, folds: int = 5) -> DataFrame:
    """Key, split, fold, label and raw features, as ``grouped.predictions`` takes them."""
    rows = p.rows if folds == 5 else assign_folds(p.rows.drop("fold"), folds, row_key(*KEY_COLUMNS), FOLD_SEED)
    return rows.select(row_key(*KEY_COLUMNS).alias("key"), "split", "fold", F.col(LABEL).cast("double").alias("label"),
                       F.array(*[present(c) for c in p.features]).alias("features"))


def forest_random_search(p: Prepared, path: str, trials: int = FOREST_TRIALS, folds: int = 5) -> DataFrame:
    """Random search of forest settings by five-fold R^2; results are stored under ``path`` and found again."""
    def search() -> DataFrame:
        fold_sets = tuning.fold_data(p.train(), p.features, LABEL)
        try:
            candidates = tuning.sample_space(trees.FOREST_SPACE, trials, SEARCH_SEED)
            found = tuning.evaluate(fold_sets, trees.forest, candidates, "r2",
                                    cost=lambda prm: prm["num_trees"] * prm["max_depth"])
        finally:
            tuning.release(fold_sets)
        return tuning.results_frame(p.rows.sparkSession, found, "r2", _param_types(trees.FOREST_SPACE))

    return tuning.stored_results(path, p.rows, (trees.FOREST_SPACE, trials, folds, SEARCH_SEED), search)


def boosting_random_search(p: Prepared, path: str, trials: int = BOOSTING_TRIALS, folds: int = 3) -> DataFrame:
    """Random search of boosted trees (depth, rate, loss) by three-fold R^2; stored under ``path`` and found again."""
    def search() -> DataFrame:
        candidates = tuning.sample_space(trees.BOOSTING_SPACE, trials, SEARCH_SEED)
        found = tuning.cross_validated(grouped_rows(p, folds), candidates, range(folds), fit_boosted, "r2")
        return tuning.results_frame(p.rows.sparkSession, found, "r2", _param_types(trees.BOOSTING_SPACE))

    return tuning.stored_results(path, p.rows, (trees.BOOSTING_SPACE, trials, folds, SEARCH_SEED), search)


def best_settings(results: DataFrame, space: dict) -> dict:
    """The settings ranked first."""
    return results.where("best").select(*space).first().asDict()


def tuned_forest(p: Prepared, results: DataFrame) -> PipelineModel:
    """The best forest of a search, fitted on all training rows."""
    best = best_settings(results, trees.FOREST_SPACE)
    return _refit(p, trees.forest(best, p.train().count(), label=LABEL))


def forest_scores(p: Prepared, results: DataFrame) -> DataFrame:
    """Scores per split of the best forest of a search."""
    found = tuned_forest(p, results).transform(p.rows)
    return evaluation.regression_metrics(found.select("split", F.col(LABEL).alias("label"), "prediction"))


def boosting_scores(p: Prepared, settings: dict[str, dict]) -> DataFrame:
    """Scores per ``model`` and split of boosted trees fitted on all training rows, one task for each model."""
    names = F.array(*[F.lit(name) for name in settings])
    found = grouped.predictions(grouped_rows(p), [grouped.Fit(s) for s in settings.values()], fit_boosted)
    named = found.withColumn("model", names[F.col("fit")]).withColumn("_both", F.struct("model", "split"))
    return evaluation.regression_metrics(named, by="_both").select("_both.*", "rows", "mse", "rmse", "r2")


def with_best_scores(results: DataFrame, scores: DataFrame) -> DataFrame:
    """Search results with the R^2 of the refitted best setting on both splits in its row."""
    reached = {r["split"]: r["r2"] for r in scores.collect()}
    columns = [F.when(F.col("best"), F.lit(reached.get(s)).cast("double")).alias(f"{s}_r2") for s in ("train", "test")]
    return results.select("*", *columns).orderBy("rank")


def tree_model_scores(p: Prepared, forests: DataFrame, boostings: DataFrame) -> DataFrame:
    """Scores on both splits of the tuned forest, the plain and the tuned boosted trees.

    ``forests`` and ``boostings`` are results of the two random searches.
    """
    boosted = boosting_scores(p, {"boosted": PLAIN_BOOSTING, "boosted_tuned": best_settings(boostings, trees.BOOSTING_SPACE)})
    return forest_scores(p, forests).select(F.lit("forest_tuned").alias("model"), "*").unionByName(boosted)


def feature_importance(forest: PipelineModel, names: list[str], top: int = 35) -> DataFrame:
    """Impurity importance of a fitted forest's features, largest first, top ``top``."""
    ranked = trees.importances(forest.stages[-1], names)[:top]
    rows = [(i + 1, name, value) for i, (name, value) in enumerate(ranked)]
    return SparkSession.active().createDataFrame(rows, "rank int, feature string, importance double")


def huber_boosting_predictions(p: Prepared, max_depth: int = 3,
                               learning_rate: float = 0.1) -> DataFrame:
    """100 Huber-loss boosted trees fitted on training rows; predictions for every row."""
    est = trees.boosting({"loss": "huber", "max_depth": max_depth,
                          "learning_rate": learning_rate}, label=LABEL)
    model = _refit(p, est)
    return model.transform(p.rows).select(*KEY_COLUMNS, "split", F.col(LABEL).alias("label"),
                                          "prediction")


def boosted_ensemble(p: Prepared) -> DataFrame:
    """Five squared-loss boosted models blended with equal weights; scores per split.

    The members share one preprocessing fit (same training rows) and are grown
    side by side, and the blend scores both splits from the same fits.
    """
    train = p.train()
    prep = preprocessing_pipeline(p.features).fit(train)
    # The first tree counts in full, as in MLlib, so that members with a small rate also reach the labels' level.
    settings = [{"loss": "squared", "max_depth": depth, "learning_rate": rate, "first_rate": 1.0}
                for depth, rate in trees.ENSEMBLE_MEMBERS]
    members = fit_together(prep.transform(train), settings, VECTOR_COL, LABEL, trees.BOOSTING_TREES)
    names = [f"_pred{k}" for k in range(len(members))]
    scored = prep.transform(p.rows).select("*", *[m.column(VECTOR_COL).alias(n) for m, n in zip(members, names)])
    blended = trees.weighted_blend(scored, names, trees.ENSEMBLE_WEIGHTS)
    metrics = evaluation.regression_metrics(blended.withColumn("label", F.col(LABEL)))
    return metrics.select("split", "rows", "rmse", "r2")


# Neural networks --------------------------------------------------------------

# Full-batch network: hidden layers 10, 7, 5 with ReLU, 300 Adam steps at rate 0.01.
FULL_BATCH_HIDDEN = (10, 7, 5)
FULL_BATCH_STEPS = 300
FULL_BATCH_RATE = 0.01
# Mini-batch grid: layer sizes, hidden activation and L2 penalty.
MLP_HIDDEN = [(100,), (154,), (50, 50)]
MLP_ACTIVATIONS = ["logistic", "relu"]
MLP_ALPHAS = [1e-4, 5e-4, 1e-3]


def mlp_full_batch(p: Prepared) -> DataFrame:
    """ReLU network trained by full-batch Adam on training rows; scores per split."""
    rows = cut_lineage(model_rows(p))
    net = neural.Net((len(p.features),) + FULL_BATCH_HIDDEN + (1,), "relu")
    weights = neural.train_full_batch(rows.where(F.col("split") == "train"), net,
                                      FULL_BATCH_STEPS, FULL_BATCH_RATE)
    scored = neural.score_rows(rows, net, weights, KEY_COLUMNS + ["split", "label"])
    return evaluation.regression_metrics(scored)


def _network(p: Prepared, settings: dict) -> neural.Net:
    hidden = tuple(int(n) for n in settings["hidden"].split(","))
    return neural.Net((len(p.features), *hidden, 1), settings["activation"], settings["alpha"])


def _train_network(net: neural.Net, x: np.ndarray, y: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    return partial(neural.predict, net, neural.train_minibatch(net, x, y))


def network_trials(p: Prepared, folds: int = 5) -> list[tuning.Trial]:
    """Fold RMSE of every network of the grid; imputation and scaling are learned outside the fold."""
    grid = [{"hidden": ",".join(map(str, h)), "activation": act, "alpha": alpha}
            for h in MLP_HIDDEN for act in MLP_ACTIVATIONS for alpha in MLP_ALPHAS]
    return tuning.cross_validated(grouped_rows(p, folds), grid, range(folds), _train_network, settings=partial(_network, p))


def mlp_grid_search(p: Prepared, folds: int = 5) -> DataFrame:
    """Five-fold grid search of mini-batch networks; one row per candidate, best ranked 1.

    Also reports, for each candidate, the test RMSE of its network trained on all training rows.
    """
    trials = network_trials(p, folds)
    types = {"hidden": "string", "activation": "string", "alpha": "double"}
    frame = tuning.results_frame(p.rows.sparkSession, trials, "rmse", types)
    whole = grouped.predictions(grouped_rows(p), [grouped.Fit(_network(p, t.params)) for t in trials], _train_network)
    reached = {r["fit"]: r["rmse"] for r in
               evaluation.regression_metrics(whole.where(F.col("split") == "test"), by="fit").collect()}
    tests = p.rows.sparkSession.createDataFrame(
        [(*(t.params[k] for k in types), reached.get(i)) for i, t in enumerate(trials)],
        ", ".join(f"{k} {v}" for k, v in types.items()) + ", test_rmse double")
    return frame.join(tests, list(types)).orderBy("rank")


def child_poverty_network_model(p: Prepared, model_path: str, scores_path: str) -> DataFrame:
    """Tune, refit, save and reload a network; its settings and scores per split.

    The score of every setting and fold is kept as a table at ``scores_path``. The saved pipeline holds
    imputation, scaling and network; the reloaded one must predict as before.
    """
    spark, trials = p.rows.sparkSession, network_trials(p)
    tuning.fold_scores(spark, trials, {"hidden": "string", "activation": "string", "alpha": "double"}).write.mode(
        "overwrite").parquet(scores_path)
    best = tuning.ranked(trials)[0].params
    net = _network(p, best)
    weights, scaling = grouped.fitted(grouped_rows(p), net, neural.train_minibatch)
    same = {"inputCols": p.features, "outputCols": p.features}
    fitted = PipelineModel([
        MedianImputerModel(**same, values=scaling.medians.tolist()),
        PopulationScalerModel(**same, values=scaling.means.tolist(), scales=scaling.stds.tolist()),
        VectorAssembler(inputCols=p.features, outputCol=VECTOR_COL, handleInvalid="keep"),
        neural.NetworkModel(sizes=list(net.sizes), activation=net.activation, weights=weights.tolist())])
    model = save_and_reload(p, fitted, model_path)
    scores = evaluation.regression_metrics(model.transform(p.rows).select("split", F.col(LABEL).alias("label"), "prediction"))
    return scores.select("split", "rows", F.array(*map(F.lit, net.sizes[1:-1])).alias("hidden_layers"),
                         F.lit(net.activation).alias("activation"), F.lit(net.alpha).alias("alpha"), "rmse", "r2")


# Model-guided Lasso search ------------------------------------------------------

# Lasso search space: penalty and iteration cap, both on a log scale.
LASSO_BAYES_SPACE = {"alpha": ("loguniform", 1e-3, 1e3), "max_iter": ("logint", 100, 5000)}
BAYES_TRIALS = 50


def lasso_bayes_search(p: Prepared, model_path: str, trials: int = BAYES_TRIALS) -> LassoSearch:
    """50 sequential trials of five-fold CV, each proposed from the earlier scores; best saved."""
    train = p.train()
    folds = tuning.fold_data(train, p.features, LABEL)
    try:
        results = tuning.bayes_search(tuning.linear_cv(folds), LASSO_BAYES_SPACE, trials)
    finally:
        tuning.release(folds)
    frame = tuning.results_frame(p.rows.sparkSession, results, "rmse",
                                 {"alpha": "double", "max_iter": "int"})
    best = tuning.ranked(results, "rmse")[0].params
    pipeline = regression_pipeline(p.features, linear_regression(
        best["alpha"], label=LABEL, max_iter=int(best["max_iter"])))
    model = pipeline.fit(train)
    model.write().overwrite().save(model_path)
    return LassoSearch(frame, best["alpha"], PipelineModel.load(model_path), model_path)
