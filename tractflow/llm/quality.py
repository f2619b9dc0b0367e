"""Quality scores learned from preference pairs.

In the Bradley-Terry model a document wins against another with probability
``sigmoid(s(a) - s(b))``. Here ``s`` is linear in a profile of the whole text, so
the model is a logistic regression on differences of profiles. A document
passes when it would beat one that stands at the quantile of the scores below
which the labelled share of poor documents lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractflow.blocks import PARTITIONS, quantiles, total
from tractflow.llm.encoding import slices, split_words
from tractflow.llm.labelled import PROFILE, text_profiles, sigmoid
from tractflow.llm.storage import stored

#: Scores at which documents are compared while the model is fitted.
CENTRES = np.linspace(-16, 16, 257)


@dataclass
class PairwiseRanker:
    """Score weights per profile value, and the score that a document must reach."""

    weights: np.ndarray
    threshold: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1; 0.5 at the threshold."""
        return sigmoid(text_profiles(texts, *split_words(texts)).astype(float) @ self.weights - self.threshold)


def score_shares(scores: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The two places among ``CENTRES`` that each score lies between, with its share in each."""
    at = np.clip((scores - CENTRES[0]) / (CENTRES[1] - CENTRES[0]), 0, len(CENTRES) - 1.001)
    return [(at.astype(int), 1 - at % 1), (at.astype(int) + 1, at % 1)]


def fit_pairs(blocks: RDD, penalty: float = 1e-3, most: int = 40) -> PairwiseRanker:
    """Fit on every pair of a good and a poor document. Without both kinds every score is 0.5.

    ``blocks`` holds profiles and whether each is good. What a document adds to the likelihood of all its pairs
    depends on its own score and on how many documents of the other kind have which score. So each
    Newton step takes one pass that counts scores, not one over pairs.
    """
    def moments(block: tuple) -> list[np.ndarray]:
        x, good = block[0].astype(float), block[1]
        return [np.array([(~good).sum(), good.sum()]), x.sum(axis=0), (x**2).sum(axis=0)]

    found = total(blocks, moments)
    if not found or not found[0].all():
        return PairwiseRanker(np.zeros(PROFILE), 0.0)
    kinds, rows = found[0], found[0].sum()
    mean = found[1] / rows
    scale = np.sqrt(np.maximum(found[2] / rows - mean**2, 0)) + 1e-3
    ahead = CENTRES[:, None] - CENTRES
    lost, curved = sigmoid(-ahead), sigmoid(ahead) * sigmoid(-ahead)
    w, best, least = np.zeros(PROFILE), np.zeros(PROFILE), np.inf
    weight = np.full((2, len(CENTRES)), 0.25)  # curvature of a document's pairs, by kind and score
    for _ in range(most):
        def sums(block: tuple, w: np.ndarray = w, weight: np.ndarray = weight) -> list[np.ndarray]:
            x, kind = (block[0] - mean) / scale, block[1].astype(int)
            counts, by_score, own = np.zeros(2 * len(CENTRES)), np.zeros((2 * len(CENTRES), PROFILE)), 0
            for cell, share in score_shares(x @ w):
                place = kind * len(CENTRES) + cell
                order = np.argsort(place, kind="stable")
                starts = np.flatnonzero(np.diff(place[order], prepend=-1))
                counts += np.bincount(place, share, len(counts))
                by_score[place[order][starts]] += np.add.reduceat((x * share[:, None])[order], starts)
                own = own + share * weight[kind, cell]
            return [counts, by_score, (x * (own / kinds[kind])[:, None]).T @ x]

        counts, by_score, own = total(blocks, sums)
        poor, good = counts.reshape(2, -1) / kinds[:, None]
        of_poor, of_good = by_score.reshape(2, len(CENTRES), PROFILE) / kinds[:, None, None]
        loss = good @ np.logaddexp(0, -ahead) @ poor + penalty * w @ w / 2
        if loss > least + 1e-9:
            w = (w + best) / 2
            if np.abs(w - best).max() < 1e-6:
                break
            continue
        settled, best, least = least - loss < 1e-8, w, loss
        if settled:
            break
        gradient = good @ lost @ of_poor - (lost @ poor) @ of_good + penalty * w
        crossed = of_good.T @ curved @ of_poor
        # ``own`` is weighted by the scores before, so some directions may come out below zero; they count as flat.
        curvature = own - crossed - crossed.T
        values, vectors = np.linalg.eigh((curvature + curvature.T) / 2)
        w = w - vectors @ ((vectors.T @ gradient) / (np.maximum(values, 0) + penalty))
        weight = np.stack([good @ curved, curved @ poor])
    weights = best / scale
    bound = blocks.map(lambda b: float(np.abs(b[0].astype(float) @ weights).max())).max() + 1e-9
    scores = lambda b: (b[0].astype(float) @ weights, np.zeros(len(b[1]), int))
    return PairwiseRanker(weights, float(quantiles(blocks, scores, kinds[0] / rows, 1, bound)[0]))


def fit_ranker(docs: DataFrame, labels: DataFrame) -> PairwiseRanker:
    """Learn from the mark ``quality`` (1: good) of every labelled document. Labels with a null id or mark are left out."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                found = [x.astype("<f4").tobytes() for x in text_profiles(texts, *split_words(texts))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)), pa.array(found, pa.binary())],
                                                 ["doc_id", "profile"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.record_batch({"x": [b"".join(batch.column("profile").to_pylist())],
                                       "good": [batch.column("good").to_numpy(zero_copy_only=False).tobytes()]})

    marks = labels.select("doc_id", (F.col("quality").cast("int") == 1).alias("good")).dropna().distinct()
    # Profiles are shorter than texts, so they are what meets the labels.
    profiles = docs.select("doc_id", "text").mapInArrow(profile, "doc_id long, profile binary")
    labelled = stored(profiles.join(marks, "doc_id").select("profile", "good"), "profiles")
    blocks = (labelled.coalesce(PARTITIONS).mapInArrow(pack, "x binary, good binary").rdd
              .map(lambda r: (np.frombuffer(r.x, "<f4").reshape(-1, PROFILE), np.frombuffer(r.good, bool)))
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        return fit_pairs(blocks)
    finally:
        blocks.unpersist()


def held_out() -> F.Column:
    """A third of the ids, by checksum, from whose labels nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1: score of 0.5 or more).

    Only the text enters a score; null and empty texts are scored as a text
    without bytes. Without labels of both kinds every score is 0.5. Repeated
    rows are scored each; other columns are ignored.
    """
    ranker = fit_ranker(docs, labels.where(~held_out()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)),
                                                  pa.array(ranker.scores(texts))], ["doc_id", "score"])

    return (docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text reaches the quality threshold."""
    ranker = fit_ranker(docs, labels)
    return filter_texts(docs, lambda texts: ranker.scores(texts) >= 0.5)


def filter_texts(docs: DataFrame, keep, at_once: int = 2 << 20) -> DataFrame:
    """The rows of ``docs`` for whose texts ``keep`` (Arrow array to boolean array) is true.

    Whole rows pass through Python, so only ``at_once`` bytes of text are judged together.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column("text"), at_once):
                yield batch.slice(first, len(texts)).filter(pa.array(keep(texts)))
        pa.default_memory_pool().release_unused()  # the worker process stays for other tasks

    return docs.mapInArrow(choose, docs.schema)
