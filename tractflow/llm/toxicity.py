"""Toxicity by a chain of linear classifiers.

Categories are predicted in order. Each model sees the text's features and the
probabilities of the categories before it. For training, those probabilities
come from models fitted on other folds, so that a later model learns from
predictions as good as the ones it will get, not from fitted labels.

Features are the words and word beginnings that tell the categories apart best
in all labelled documents, each present or absent in the whole text, and a profile
of the text. Beginnings catch inflected and compounded insults.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractflow.blocks import PARTITIONS
from tractflow.llm.encoding import slices, split_words
from tractflow.llm.labelled import PROFILE, text_profiles, fit_logistic, sigmoid
from tractflow.llm.quality import filter_texts
from tractflow.llm.storage import stored

CATEGORIES = ("low_quality", "toxic")
_WORD = re.compile(r"[^\W\d_]+")
_BEGINNINGS = (4, 5, 6)
#: Weight of the profile beside words, which count as 1.
_PROFILE_SCALE = 0.5
#: Parts of the labelled documents; a document's earlier categories are predicted by models of the other parts.
FOLDS = 3


def word_features(word: str) -> set[str]:
    """Lower-case words in ``word`` and their beginnings, the latter marked with a dash."""
    return {f for w in _WORD.findall(word.lower()) for f in (w, *(f"{w[:n]}-" for n in _BEGINNINGS if len(w) >= n))}


class TextFeatures:
    """Turns texts into rows: chosen word features, then the text's profile, then 1."""

    def __init__(self, chosen: list[str]) -> None:
        self.place = {f: k for k, f in enumerate(chosen)}

    def __call__(self, texts: pa.Array) -> np.ndarray:
        words, offsets = split_words(texts)
        pairs = [(n, self.place[f]) for n, w in enumerate(words.dictionary.to_pylist()) for f in word_features(w)
                 if f in self.place]
        out = np.zeros((len(texts), len(self.place) + PROFILE + 1), np.float32)
        if pairs:
            number, place = np.array(pairs).T
            first = np.searchsorted(number, np.arange(len(words.dictionary) + 1))
            used = words.indices.to_numpy()
            times = (first[1:] - first[:-1])[used]
            at = np.flatnonzero(times)
            doc = np.searchsorted(offsets, at, side="right") - 1
            for k in range(times.max()):  # a word has a few features at most
                more = times[at] > k
                out[doc[more], place[first[used[at[more]]] + k]] = 1
        out[:, len(self.place) : -1] = text_profiles(texts, words, offsets) * _PROFILE_SCALE
        out[:, -1] = 1
        return out


@dataclass
class Chain:
    """Models in order; each takes the features and the probabilities before it."""

    features: TextFeatures
    weights: list[np.ndarray]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """A column for each category."""
        x, found = self.features(texts), np.zeros((len(texts), 0), np.float32)
        for w in self.weights:
            found = np.c_[found, sigmoid(np.c_[x, found] @ w)].astype(np.float32)
        return found


def fit_chain(blocks: RDD, width: int, categories: int) -> list[np.ndarray]:
    """A model for each category, later ones trained on out-of-fold probabilities.

    ``blocks`` holds features (``width`` columns), marks (a column for each category) and folds.
    """
    weights, outside = [], []
    for k in range(categories):
        def rows(block: tuple, k: int = k, outside: tuple = tuple(outside)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            x, marks, fold = unpacked(block)
            for w in outside:
                x = np.c_[x, sigmoid((x @ w)[np.arange(len(x)), fold])]
            used = np.ones((len(x), 1), bool)
            return x, marks[:, k], np.c_[used, fold[:, None] != np.arange(FOLDS)] if k + 1 < categories else used

        found = fit_logistic(blocks, rows)
        if found is None:
            return [np.zeros(width + k, np.float32) for k in range(categories)]
        weights.append(found[:, 0].astype(np.float32))
        outside.append(found[:, 1:].astype(np.float32))
    return weights


def packed(x: np.ndarray, marks: np.ndarray, fold: np.ndarray) -> dict[str, list]:
    """A block as a row of bytes: a bit for each word feature, and the profile in half precision."""
    words = x.shape[1] - PROFILE - 1
    return {"n": [len(x)], "words": [np.packbits(x[:, :words] > 0, axis=1).tobytes()], "n_words": [words],
            "profile": [x[:, words:].astype("<f2").tobytes()], "marks": [marks.astype("i1").tobytes()],
            "fold": [fold.astype("i1").tobytes()]}


def unpacked(block: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n, words, n_words, profile, marks, fold = block
    bits = np.frombuffer(words, np.uint8).reshape(n, -1)
    x = np.empty((n, n_words + PROFILE + 1), np.float32)
    x[:, :n_words] = np.unpackbits(bits, axis=1, count=n_words)
    x[:, n_words:] = np.frombuffer(profile, "<f2").reshape(n, -1)
    return x, np.frombuffer(marks, "i1").reshape(n, -1).astype(np.float32), np.frombuffer(fold, "i1")


def choose_features(labelled: DataFrame, categories: tuple[str, ...], each: int) -> list[str]:
    """For each category the ``each`` features whose presence tells most about it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [batch.column(c).to_numpy(zero_copy_only=False) for c in categories]
            seen, marked = Counter(), [Counter() for _ in categories]
            for first, texts in slices(batch.column("text")):
                words, offsets = split_words(texts)
                features = [word_features(w) for w in words.dictionary.to_pylist()]
                numbers = words.indices.to_numpy()
                for k in range(len(texts)):
                    present = set().union(*(features[n] for n in np.unique(numbers[offsets[k] : offsets[k + 1]])))
                    seen.update(present)
                    for c, m in zip(marked, marks):
                        if m[first + k]:
                            c.update(present)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64()),
                 *(pa.array([c[f] for f in seen], pa.int64()) for c in marked)], ["feature", "docs", *categories])

    totals = labelled.agg(F.count("*").alias("docs"), *(F.sum(c).alias(c) for c in categories)).first()
    counts = (labelled.mapInArrow(count, "feature string, docs long, " + ", ".join(f"{c} long" for c in categories))
              .groupBy("feature").agg(*(F.sum(c).alias(c) for c in ("docs", *categories))).where("docs >= 5").persist())
    chosen: dict[str, None] = {}
    for c in categories:
        if totals[c]:
            expected = F.col("docs") * (totals[c] / totals["docs"])
            chi = (F.col(c) - expected) ** 2 / expected
            chosen |= dict.fromkeys(r["feature"] for r in counts.orderBy(chi.desc(), "feature").limit(each).collect())
    counts.unpersist()
    return list(chosen)


def train_chain(docs: DataFrame, labels: DataFrame, features: int = 500) -> Chain:
    """Fit the chain on every labelled document with ``features`` word features for each category.

    ``labels`` has the marks ``quality`` and ``toxic``; poor quality is the first category. Labels with a null id
    or mark are left out.
    """
    marks = labels.select("doc_id", (1 - F.col("quality")).cast("int").alias(CATEGORIES[0]),
                          F.col("toxic").cast("int").alias(CATEGORIES[1])).dropna().distinct()
    # The number of labels has no bound, so they are not broadcast.
    labelled = stored(docs.select("doc_id", "text").join(marks.hint("merge"), "doc_id")
                      .withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int")).drop("doc_id"),
                      "labelled", compression="zstd")
    convert = TextFeatures(choose_features(labelled, CATEGORIES, features))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = np.c_[tuple(batch.column(c).to_numpy() for c in CATEGORIES)]
            fold = batch.column("fold").to_numpy()
            for first, texts in slices(batch.column("text")):
                last = first + len(texts)
                yield pa.record_batch(packed(convert(texts), marked[first:last], fold[first:last]))

    rows = stored(labelled.mapInArrow(pack, "n long, words binary, n_words long, profile binary, marks binary, fold binary"),
                  "features")
    blocks = rows.coalesce(PARTITIONS).rdd.map(tuple).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return Chain(convert, fit_chain(blocks, len(convert.place) + PROFILE + 1, len(CATEGORIES)))
    finally:
        blocks.unpersist()


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's ``doc_id``, the probability of each category, and ``is_toxic`` (0.5 or more).

    Null and empty texts have no words and score accordingly. Without labels
    every probability is 0.5 and nothing is toxic. Repeated rows are scored each; other
    columns are ignored.
    """
    chain = train_chain(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                found = chain.probabilities(texts).astype(float)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)), *map(pa.array, found.T)],
                                                 ["doc_id", *CATEGORIES])

    return (docs.select("doc_id", "text").mapInArrow(score, "doc_id long, low_quality double, toxic double")
            .withColumn("is_toxic", F.col("toxic") > 0.5))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, that the chain doesn't hold for toxic."""
    chain = train_chain(docs, labels)
    return filter_texts(docs, lambda texts: chain.probabilities(texts)[:, -1] <= 0.5)
