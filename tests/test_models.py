"""Estimators against hand-worked values, numpy optima, finite differences and round trips."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tractflow.models import neural, tuning
from tractflow.models.linear import (
    fit_on_arrays, linear_regression, regression_pipeline,
)
from tractflow.models.preprocessing import MedianImputer, PopulationScaler, approx_medians
from tractflow.plans.features import learn_categories, variance_report


def _arrays(spark, x, y):
    return spark.createDataFrame([([float(v) for v in row], float(t)) for row, t in zip(x, y)],
                                 "features array<double>, label double")


def test_lasso_hand_worked_case(spark):
    m = fit_on_arrays(_arrays(spark, [[-1], [1], [-1], [1]], [1, 5, 3, 7]), 0.5)
    assert m.coefficients[0] == pytest.approx(1.5, abs=1e-9)
    assert m.fitted_intercept == pytest.approx(4.0, abs=1e-9)


def test_ols_matches_least_squares_on_collinear_columns(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(0, 2, 300).astype(float)
    z = rng.normal(size=300)
    x = np.c_[a, 1 - a, z, 2 * z, rng.normal(size=300)]
    y = 1 + 2 * a - z + 0.3 * x[:, 4] + rng.normal(scale=0.1, size=300)
    m = fit_on_arrays(_arrays(spark, x, y), 0.0)
    design = np.c_[np.ones(len(x)), x]
    want = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    got = x @ m.coefficients + m.fitted_intercept
    assert np.abs(got - want).max() < 1e-6
    scored = [r["prediction"] for r in m.transform(_arrays(spark, x, y)).collect()]
    assert np.abs(np.array(scored) - want).max() < 1e-6


def test_ols_on_rank_deficient_design_matches_least_squares(spark):
    # Few groups with group-constant columns: far fewer distinct rows than columns allow.
    rng = np.random.default_rng(9)
    groups = rng.normal(size=(6, 10))
    rows = []
    for g in range(6):
        for k in range(5):
            onehot = [1.0 if k == j else 0.0 for j in range(5)]
            rows.append(list(groups[g]) + onehot + [rng.normal()])
    x = np.array(rows)
    y = x[:, 0] * 2 + x[:, 10] - x[:, 15] + rng.normal(scale=0.1, size=len(x))
    m = fit_on_arrays(_arrays(spark, x, y), 0.0)
    design = np.c_[np.ones(len(x)), x]
    want = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.abs(x @ m.coefficients + m.fitted_intercept - want).max() < 1e-6


def test_lasso_meets_optimality_conditions(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 6))
    y = x @ np.array([3.0, 0.0, -2.0, 0.05, 0.0, 1.0]) + rng.normal(scale=0.5, size=400)
    alpha = 0.2
    m = fit_on_arrays(_arrays(spark, x, y), alpha)
    w, b = m.coefficients, m.fitted_intercept
    resid = y - b - x @ w
    grad = -(x.T @ resid) / len(y)
    assert abs(resid.mean()) < 1e-6
    for wj, gj in zip(w, grad):
        if abs(wj) > 1e-8:
            assert gj == pytest.approx(-alpha * np.sign(wj), abs=1e-5)
        else:
            assert abs(gj) <= alpha + 1e-5


def test_exact_median_and_population_variance(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "x double")
    model = MedianImputer(inputCols=["x"], outputCols=["x"]).fit(df)
    assert model.getOrDefault(model.values) == [2.5]
    var = variance_report(df, ["x"]).first()
    assert var["variance"] == pytest.approx(1.25) and var["keep"] is True
    scaler = PopulationScaler(inputCols=["x"], outputCols=["x"]).fit(model.transform(df))
    assert scaler.getOrDefault(scaler.values)[0] == pytest.approx(2.5)


def test_approximate_median_rank_bound(spark):
    rng = np.random.default_rng(11)
    values = rng.exponential(size=5001)
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(6)
    med = approx_medians(df, ["x"])[0]
    m = len(values)
    assert med in set(values.tolist())
    slack = 0.001 * m + 1
    assert (values <= med).sum() >= m / 2 - slack and (values >= med).sum() >= m / 2 - slack


def test_one_hot_names_and_unseen_categories(spark):
    df = spark.createDataFrame([("staten island", -4, "FELONY"), ("bronx", 0, "VIOLATION")],
                               "borough string, relative_data_year int, complaint_type string")
    enc = learn_categories(df)
    assert enc.names() == ["borough_bronx", "borough_staten_island", "relative_data_year_m4",
                           "relative_data_year_0", "complaint_type_FELONY",
                           "complaint_type_VIOLATION"]
    sums = enc.transform(df).select(
        (F.col("borough_bronx") + F.col("borough_staten_island")).alias("s")).collect()
    assert all(r["s"] == 1.0 for r in sums)
    unseen = spark.createDataFrame([("queens", 0, "FELONY")], df.schema)
    with pytest.raises(Exception):
        enc.transform(unseen).collect()


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    for act in ("relu", "logistic"):
        net = neural.Net((4, 5, 3, 1), act)
        w = neural.init_weights(net, 1)
        x, y = rng.normal(size=(20, 4)), rng.normal(size=20)
        _, g = neural.gradient(net, w, x, y)
        eps = 1e-6
        for i in rng.choice(len(w), 15, replace=False):
            d = np.zeros_like(w)
            d[i] = eps
            num = (neural.gradient(net, w + d, x, y)[0] - neural.gradient(net, w - d, x, y)[0])
            assert num / (2 * eps) == pytest.approx(g[i], rel=1e-4, abs=1e-6)


def test_full_batch_training_equals_single_machine_steps(spark):
    rng = np.random.default_rng(2)
    x, y = rng.normal(size=(60, 3)), rng.normal(size=60)
    net = neural.Net((3, 4, 1), "relu")
    rows = _arrays(spark, x, y).repartition(4)
    got = neural.train_full_batch(rows, net, steps=5, lr=0.01, seed=1)
    w = neural.init_weights(net, 1)
    m, v = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, 6):
        _, g = neural.gradient(net, w, x, y)
        w, m, v = neural.adam_step(w, g / len(y), m, v, t, 0.01)
    assert np.abs(got - w).max() < 1e-9


def test_minibatch_network_learns_and_repeats():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(500, 3))
    y = 2 * x[:, 0] - x[:, 1]
    for activation in ("relu", "logistic"):
        net = neural.Net((3, 20, 1), activation, 1e-4)
        w = neural.train_minibatch(net, x, y, lr=0.01)
        assert np.sqrt(np.mean((neural.predict(net, w, x) - y) ** 2)) < 0.15 * y.std()
        assert (w == neural.train_minibatch(net, x, y, lr=0.01)).all()


def test_pipeline_save_and_load_predict_the_same(spark):
    rng = np.random.default_rng(8)
    rows = [(float(a) if i % 7 else None, float(b), float(a + 2 * b))
            for i, (a, b) in enumerate(rng.normal(size=(80, 2)))]
    df = spark.createDataFrame(rows, "a double, b double, label double")
    model = regression_pipeline(["a", "b"], linear_regression(0.05)).fit(df)
    path = tempfile.mkdtemp(prefix="model-") + "/lasso"
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    p1 = [r["prediction"] for r in model.transform(df).collect()]
    p2 = [r["prediction"] for r in again.transform(df).collect()]
    assert p1 == p2


def test_guided_search_finds_a_known_optimum():
    space = {"alpha": ("loguniform", 1e-3, 1e3), "shift": ("uniform", -1.0, 1.0)}
    trials = tuning.bayes_search(lambda p: [abs(math.log10(p["alpha"]) - 1) + (p["shift"] - 0.3) ** 2] * 2, space, n_iter=40)
    best = tuning.ranked(trials)[0]
    assert len(trials) == 40 and best.mean < 0.1
    assert best.mean < min(t.mean for t in trials[:10])


def test_grid_search_scores_equal_separate_fits(spark):
    rng = np.random.default_rng(12)
    x, y = rng.normal(size=(60, 2)), rng.normal(size=60)
    rows = [(float(a), float(b), float(a - b + t), n % 3) for n, ((a, b), t) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "a double, b double, label double, fold int")
    folds = tuning.fold_data(df, ["a", "b"], "label")
    trial = tuning.evaluate_with(tuning.linear_cv(folds), [{"alpha": 0.0}])[0]
    tuning.release(folds)
    data = np.array(rows)
    for fold, score in enumerate(trial.fold_scores):
        held = data[:, 3] == fold
        design = np.c_[np.ones(60), data[:, :2]]
        w = np.linalg.lstsq(design[~held], data[~held, 2], rcond=None)[0]
        assert score == pytest.approx(np.sqrt(np.mean((data[held, 2] - design[held] @ w) ** 2)))
