"""Reasons behind the ranking, errors by community and the versions of the base table, on small rows."""

from __future__ import annotations

import numpy as np
import pytest

from tractflow.models.linear import linear_regression, regression_pipeline
from tractflow.plans import bias, comparison, ranking
from tractflow.plans.features import LABEL
from tractflow.plans.prepare import Prepared
from tractflow.sources.schemas import CENSUS_MEASURES

TRACTS = 24


def _table():
    draw = np.random.default_rng(5)
    rows = []
    for n in range(TRACTS):
        for year in range(2):
            x, z = draw.normal(size=2)
            rows.append((f"t{n:02}", n % 3, float(10 + n % 5 + 2 * x - z), float(x), None if n % 7 == 0 else float(z), 0.0))
    return rows


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(_table(), f"census_tract string, fold int, {LABEL} double, x double, z double, same double")


def test_predictions_come_from_the_other_folds(rows):
    got = {r["census_tract"]: r["predicted"] for r in bias.unseen_predictions(Prepared(rows, ["x", "z", "same"], None), 0.0).collect()}
    table = _table()
    for fold in range(3):
        fitted = [r for r in table if r[1] != fold]
        middle = np.median([r[4] for r in fitted if r[4] is not None])
        design = lambda part: np.array([[1.0, r[3], middle if r[4] is None else r[4]] for r in part])
        weights = np.linalg.lstsq(design(fitted), np.array([r[2] for r in fitted]), rcond=None)[0]
        for tract in {r[0] for r in table if r[1] == fold}:
            own = design([r for r in table if r[0] == tract]) @ weights
            assert got[tract] == pytest.approx(own.mean(), abs=1e-8)
    assert len(got) == TRACTS


def test_reasons_add_up_to_the_prediction(rows):
    model = regression_pipeline(["x", "z", "same"], linear_regression(0.05, label=LABEL)).fit(rows)
    predicted = {r["census_tract"]: r["avg(prediction)"]
                 for r in model.transform(rows).groupBy("census_tract").avg("prediction").collect()}
    reasons = {}
    for r in ranking.tract_priority_reasons(rows, model).orderBy("reason_rank").collect():
        reasons.setdefault(r["census_tract"], []).append(r)
    assert set(reasons) == set(predicted)
    for tract, found in reasons.items():
        assert [r["reason_rank"] for r in found] == [1, 2, 3]
        assert sum(r["contribution"] for r in found) + model.stages[-1].fitted_intercept == pytest.approx(predicted[tract])
        sizes = [abs(r["contribution"]) for r in found]
        assert sizes == sorted(sizes, reverse=True) and found[-1]["feature"] == "same"


def test_errors_by_community(spark):
    census = spark.read.schema("censustract string, borough string, childpoverty double, hispanic double, white double, "
                               "black double, native double, asian double").json(spark.sparkContext.parallelize([
        '{"censustract": "a", "borough": "Bronx", "childpoverty": 10, "hispanic": 40, "white": 40, "asian": 5}',
        '{"censustract": "b", "borough": "Bronx", "childpoverty": 20}',
        '{"censustract": "c", "borough": "Queens", "childpoverty": 30, "asian": 90, "white": 1}',
        '{"censustract": "d", "borough": "Queens", "asian": 90}']))
    for name in CENSUS_MEASURES:
        if name not in census.columns:
            census = census.selectExpr("*", f"CAST(NULL AS DOUBLE) AS {name}")
    predicted = spark.createDataFrame([("a", 13.0), ("b", 16.0), ("c", 30.0)], "census_tract string, predicted double")
    got = {(r["grouping"], r["group_name"]): tuple(r)[2:] for r in bias.prediction_bias_audit(census, predicted).collect()}
    assert got == {
        ("all", "all"): (3, 20.0, pytest.approx(59 / 3), pytest.approx(-1 / 3), pytest.approx((25 / 3) ** 0.5)),
        ("borough", "bronx"): (2, 15.0, 14.5, -0.5, pytest.approx(12.5 ** 0.5)),
        ("borough", "queens"): (1, 30.0, 30.0, 0.0, 0.0),
        ("largest_group", "hispanic"): (1, 10.0, 13.0, 3.0, 3.0),
        ("largest_group", "unknown"): (1, 20.0, 16.0, -4.0, 4.0),
        ("largest_group", "asian"): (1, 30.0, 30.0, 0.0, 0.0)}


def test_versions_are_scored_on_the_same_tracts(rows):
    sides = rows.selectExpr("census_tract", "IF(census_tract < 't18', 'train', 'test') AS split", "fold").distinct()
    table = rows.drop("fold")
    # The second version knows one feature only in some folds and another never; the third lacks what matters.
    partly = table.selectExpr("*", "IF(census_tract IN ('t00', 't03'), 1.0D, NULL) AS rare", "CAST(NULL AS DOUBLE) AS never")
    got = {(r["version"], r["split"]): r for r in comparison.base_table_comparison(
        {"whole": table, "partly": partly, "blind": table.select("census_tract", LABEL, "same")}, sides).collect()}
    assert {(v, s): r["tracts"] for (v, s), r in got.items()} == {
        (v, s): n for v in ("whole", "partly", "blind") for s, n in (("train", 18), ("test", 6))}
    assert got["whole", "train"]["r2"] > 0.3 and got["blind", "train"]["r2"] < 0.1
    assert got["partly", "test"]["rmse"] == pytest.approx(got["whole", "test"]["rmse"], rel=0.2)
