"""The quality model against the likelihood of all pairs, counted out."""

from __future__ import annotations

import numpy as np

from tractflow.llm.labelled import PROFILE, sigmoid
from tractflow.llm.quality import fit_pairs


def test_every_pair_of_a_good_and_a_poor_document_counts(spark):
    draw = np.random.default_rng(8)
    good = np.arange(300) % 5 > 0
    x = np.zeros((300, PROFILE), np.float32)
    x[:, :4] = draw.normal(size=(300, 4)) + good[:, None] * np.array([1, 0.5, 0, -0.5])
    blocks = spark.sparkContext.parallelize([(x[a:b], good[a:b]) for a, b in ((0, 10), (10, 200), (200, 300))], 2)
    ranker = fit_pairs(blocks)
    scale = x.astype(float).std(axis=0) + 1e-3
    w = ranker.weights * scale
    pairs = ((x[good][:, None] - x[~good][None]) / scale).reshape(-1, PROFILE)
    gradient = -(sigmoid(-pairs @ w)[:, None] * pairs).mean(axis=0) + 1e-3 * w
    assert np.abs(gradient).max() < 1e-3 and w[0] > 0.5
    scores = x @ ranker.weights
    assert (scores < ranker.threshold).sum() == (~good).sum()  # as many fail as are labelled poor
    assert fit_pairs(blocks.map(lambda b: (b[0], b[1] | True))).weights.any() == np.False_
