"""Boosted trees against values worked out by hand and a brute-force search for the best split."""

from __future__ import annotations

import numpy as np
import pytest

from pyspark.ml.feature import VectorAssembler

from tractflow.models.block_boosting import fit_together
from tractflow.models.boosting import fit_boosted, grow, leaf_steps, medians


def one_round(loss: str, y: list[float]) -> list[float]:
    x = np.array([[0.0], [0.0], [0.0], [1.0], [1.0], [1.0]])
    return fit_boosted({"loss": loss, "learning_rate": 1.0, "max_depth": 1}, x, np.array(y), rounds=1)(x[[0, 3]]).tolist()


def test_one_round_by_hand():
    assert one_round("squared", [1, 2, 6, 10, 10, 40]) == pytest.approx([3, 20])
    # Start 8; medians of -7, -6, -2 and of 2, 2, 32.
    assert one_round("absolute", [1, 2, 6, 10, 10, 40]) == pytest.approx([2, 10])
    # The threshold is the 0.9 quantile of 2, 2, 2, 6, 7, 32: 19.5. Steps: -6 + (-1 + 0 + 4) / 3 and 2 + 19.5 / 3.
    assert one_round("huber", [1, 2, 6, 10, 10, 40]) == pytest.approx([3, 16.5])


def test_first_split_is_the_best_of_all():
    draw = np.random.default_rng(1)
    codes, target = draw.integers(0, 9, (80, 5)), draw.normal(size=80)
    feature, cut, node = grow(codes, target, 1)
    error = lambda mask: sum(((target[m] - target[m].mean()) ** 2).sum() for m in (mask, ~mask) if m.any())
    best = min(error(codes[:, f] <= c) for f in range(5) for c in range(8))
    assert error(codes[:, feature[0]] <= cut[0]) == pytest.approx(best)
    assert (node == 1 + (codes[:, feature[0]] > cut[0])).all()


def test_group_medians_and_huber_step():
    values, group = np.array([5.0, 1, 2, 9, 4]), np.array([0, 0, 0, 1, 1])
    assert medians(values, group, 2).tolist() == [2, 6.5]
    assert leaf_steps("huber", values, group, 2, 1.0).tolist() == pytest.approx([2, 6.5])


def test_deep_trees_learn_the_training_rows():
    draw = np.random.default_rng(2)
    x, y = draw.integers(0, 60, (300, 4)).astype(float), draw.normal(size=300)
    # Absolute loss only sees on which side a row lies, so it needs more rounds.
    for loss, share in (("squared", 0.001), ("absolute", 0.1), ("huber", 0.05)):
        predict = fit_boosted({"loss": loss, "learning_rate": 0.3, "max_depth": 8}, x, y)
        assert np.abs(predict(x) - y).mean() < share * np.abs(y - y.mean()).mean()
    constant = fit_boosted({"loss": "huber", "learning_rate": 0.3, "max_depth": 3}, np.zeros((4, 2)), np.full(4, 7.0))
    assert constant(np.ones((1, 2))).tolist() == [7.0]


def test_block_boosting_equals_boosting_in_one_task_and_few_jobs_do(spark):
    rng = np.random.default_rng(5)
    x = np.round(rng.normal(size=(400, 3)), 1)[:, :3].clip(-1.5, 1.5)  # few values, so that both cut in the same places
    y = x[:, 0] * 3 + np.sin(4 * x[:, 1]) + rng.standard_t(2, size=400)
    rows = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], "a double, b double, c double, label double")
    rows = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(rows)
    members = [{"loss": "squared", "max_depth": 3, "learning_rate": 0.3}, {"loss": "huber", "max_depth": 2, "learning_rate": 0.5}]
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("together", "")
    found = fit_together(rows, members, "features", "label", rounds=12)
    assert len(tracker.getJobIdsForGroup("together")) < 12 * 10 + 10
    for settings, trees in zip(members, found):
        assert trees.predict(x) == pytest.approx(fit_boosted(settings, x, y, rounds=12)(x), abs=1e-4)


def test_first_tree_of_a_member_may_count_in_full(spark):
    x, y = np.arange(8.0)[:, None] % 4, np.array([1, 2, 5, 9] * 2, float)
    rows = VectorAssembler(inputCols=["a"], outputCol="features").transform(
        spark.createDataFrame(list(zip(x[:, 0].tolist(), y.tolist())), "a double, label double"))
    member = {"loss": "squared", "max_depth": 2, "learning_rate": 0.01, "first_rate": 1.0}
    assert fit_together(rows, [member], "features", "label", rounds=2)[0].predict(x) == pytest.approx(y)
