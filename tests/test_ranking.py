"""The ranking of tracts, gapless numbering, and models that searches leave behind."""

from __future__ import annotations

import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tractflow import jobs
from tractflow.operators.relational import global_rank, top_k
from tractflow.plans import base_table, modeling, prepare, ranking
from tractflow.models import tuning
from tractflow.sources.tables import read_source


def test_global_rank_equals_sorting(spark):
    draw = random.Random(1)
    rows = [(n, draw.choice([None, 1.0, 2.5, 2.5, -3.0])) for n in range(500)]
    df = spark.createDataFrame(rows, "n int, score double").repartition(5)
    order = [F.col("score").desc_nulls_last(), F.col("n").asc()]
    got = {r["n"]: r["rank"] for r in global_rank(df, order, parts=7).collect()}
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == {r[0]: k + 1 for k, r in enumerate(want)}
    assert [r["n"] for r in top_k(df, order, 3).collect()] == [r[0] for r in want[:3]]
    assert global_rank(df.limit(0), order).count() == 0


@pytest.fixture(scope="module")
def prepared(spark, sf001):
    return prepare.prepare(jobs.abt_panel_keyed(spark, sf001))


def test_every_tract_is_ranked_and_unlabelled_ones_leave_the_fit_alone(spark, sf001):
    census, *others = [read_source(spark, sf001, n) for n in ("census", "evictions", "crime", "grad_outcomes", "hs_info")]
    facts = base_table.borough_year_facts(*others).persist()

    def rank(tracts):
        p = prepare.prepare(base_table.panel_from_facts(tracts, facts))
        model = modeling.refit_and_save(p, 0.1, tempfile.mkdtemp(prefix="model-") + "/lasso")
        found = ranking.tract_predictions(tracts, facts, p.encoding, model)
        return {r["census_tract"]: r for r in ranking.tract_priority_ranking(tracts, found).collect()}

    unlabelled = F.col("childpoverty").isNull()
    got = rank(census)
    changed = rank(census.withColumn("income", F.when(unlabelled, F.lit(1)).otherwise(F.col("income"))))
    tracts = {r["censustract"]: r for r in census.collect()}
    assert set(got) == set(tracts)
    ranked = sorted((r for r in got.values() if r["priority_rank"]), key=lambda r: r["priority_rank"])
    assert [r["priority_rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    assert [r["predicted_rate"] for r in ranked] == sorted((r["predicted_rate"] for r in ranked), reverse=True)
    assert any(r["known_rate"] is None for r in ranked)
    for tract, row in got.items():
        assert (row["priority_rank"] is None) == (row["predicted_rate"] is None or tracts[tract]["totalpop"] == 0)
        if row["known_rate"] is not None:
            assert changed[tract]["predicted_rate"] == pytest.approx(row["predicted_rate"], abs=1e-9)
    facts.unpersist()


def test_lasso_fold_scores_agree_with_the_search(prepared):
    scores = {}
    for r in modeling.lasso_fold_scores(prepared).collect():
        scores.setdefault(r["alpha"], []).append((r["rmse"], r["rows"]))
    search = modeling.lasso_grid_search(prepared, tempfile.mkdtemp(prefix="model-") + "/lasso")
    for r in search.results.collect():
        found = np.array(scores[r["alpha"]])
        assert (found[:, 0].mean(), found[:, 0].std()) == pytest.approx((r["mean_rmse"], r["std_rmse"]))
        assert found[:, 1].sum() == prepared.train().count()


def test_search_results_are_found_again(spark):
    rows, calls, path = spark.range(10), [], tempfile.mkdtemp(prefix="search-") + "/results"

    def search():
        calls.append(1)
        return spark.createDataFrame([(1, 0.5)], "depth int, score double")

    for asked, df, done in (("a", rows, 1), ("a", rows, 1), ("b", rows, 2), ("a", spark.range(11), 3)):
        assert [tuple(r) for r in tuning.stored_results(path, df, asked, search).collect()] == [(1, 0.5)]
        assert len(calls) == done


def test_tree_models_beat_the_mean_on_both_splits(prepared):
    path = tempfile.mkdtemp(prefix="search-")
    forests = modeling.forest_random_search(prepared, f"{path}/forest", trials=2, folds=2)
    boostings = modeling.boosting_random_search(prepared, f"{path}/boosting")
    assert boostings.count() == 10 and boostings.agg(F.min("mean_r2")).first()[0] > 0.5
    scores = modeling.tree_model_scores(prepared, forests, boostings).collect()
    assert {(r["model"], r["split"]) for r in scores} == {
        (m, s) for m in ("forest_tuned", "boosted", "boosted_tuned") for s in ("train", "test")}
    assert all(r["r2"] > 0.5 and r["rmse"] == pytest.approx(r["mse"] ** 0.5) for r in scores)
