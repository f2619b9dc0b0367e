"""Queries without a SQL statement, checked by their defining properties."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tractflow import jobs
from tractflow.plans import modeling, prepare
from tractflow.plans.features import median_report
from tractflow.sources.tables import read_source


@pytest.fixture(scope="module")
def prepared(spark, sf001):
    return prepare.prepare(jobs.abt_panel_keyed(spark, sf001))


def test_model_table_is_standardised_on_training_rows(prepared):
    rows = modeling.model_rows(prepared)
    train = np.array([r["features"] for r in rows.where(F.col("split") == "train").collect()])
    assert train.shape[1] == len(prepared.features) == 48
    assert np.abs(train.mean(axis=0)).max() < 1e-9
    stds = train.std(axis=0)
    assert np.all((np.abs(stds - 1) < 1e-9) | (stds < 1e-12))


def test_lasso_predictions_follow_coefficients(spark, prepared):
    pred = modeling.linear_predictions(prepared, 0.1)
    coef = {r["feature"]: r["weight"] for r in modeling.lasso_coefficients(prepared).collect()}
    rows = modeling.model_rows(prepared).join(pred, ["census_tract", "relative_data_year",
                                                     "complaint_type"]).collect()
    w = np.array([coef[f] for f in prepared.features])
    for r in rows[:50]:
        assert r["prediction"] == pytest.approx(coef["intercept"] + np.dot(w, r["features"]),
                                                abs=1e-6)


def test_approximate_medians_within_rank_bound(prepared):
    train = prepared.train()
    approx = {r["column_name"]: r["median"] for r in
              median_report(train, prepared.features, approximate=True).collect()}
    for name in prepared.features[:20]:
        values = np.array([r[0] for r in train.select(name).collect() if r[0] is not None],
                          dtype=float)
        values = values[~np.isnan(values)]
        m, med = len(values), approx[name]
        slack = 0.001 * m + 1
        assert (values <= med).sum() >= m / 2 - slack
        assert (values >= med).sum() >= m / 2 - slack


def test_dated_evictions_preview(spark, odd):
    got = jobs.dated_evictions(spark, odd).collect()
    source = read_source(spark, odd, "evictions")
    dated = source.where(F.col("executed_date").isNotNull() & (F.col("executed_date") != ""))
    assert len(got) == min(100, dated.count())
    counts = {}
    for r in dated.collect():
        counts[tuple(r)] = counts.get(tuple(r), 0) + 1
    for r in got:
        counts[tuple(r)] -= 1
        assert counts[tuple(r)] >= 0


def test_folds_cover_training_rows_only(spark, sf001):
    folds = jobs.abt_cv_folds(spark, sf001)
    split = jobs.abt_stratified_split(spark, sf001)
    train = split.where(F.col("split") == "train").count()
    assert folds.count() == train
    assert {r[0] for r in folds.select("fold").distinct().collect()} == set(range(5))
