"""The toxicity model learns from every labelled document."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tractflow.llm import toxicity
from tractflow.llm.labelled import fit_logistic, sigmoid


def test_documents_that_a_large_sample_misses_are_learned_from(spark):
    ids = spark.range(12_300)
    last = [r.id for r in ids.orderBy(F.xxhash64("id"), "id").collect()[-200:]]
    rude = F.col("id").isin(last)  # a draw of 12,000 labels by hash has none of them
    docs = ids.select(F.col("id").alias("doc_id"), F.when(rude, "stone blorfing").otherwise("stone river").alias("text"))  # made-up insult
    labels = ids.select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"), rude.cast("int").alias("toxic"))
    found = toxicity.score_toxicity(docs, labels).where("is_toxic").select("doc_id").collect()
    assert {r.doc_id for r in found} == set(last)


def test_models_fitted_together_are_each_at_their_least_loss(spark):
    draw = np.random.default_rng(4)
    x = np.c_[draw.normal(size=(600, 4)) * [1, 0.1, 3, 1], np.ones(600)].astype(np.float32)
    y = (x[:, 0] + draw.normal(size=600) > 0.5).astype(np.float32)
    used = np.c_[np.ones(600, bool), np.arange(600) % 3 > 0]
    blocks = spark.sparkContext.parallelize([(x[a:b], y[a:b], used[a:b]) for a, b in ((0, 10), (10, 400), (400, 600))], 2)
    weights = fit_logistic(blocks, lambda block: block, penalty=1e-3)
    for w, rows in zip(weights.T, used.T):
        slope = x[rows].T @ (sigmoid(x[rows] @ w) - y[rows]) / rows.sum() + 1e-3 * w
        assert np.abs(slope).max() < 5e-3
    assert fit_logistic(spark.sparkContext.parallelize([], 2), lambda block: block) is None
