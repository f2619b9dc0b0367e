"""Hard negatives for contrastive training: other labels' rows that score just below a positive.

For each anchor the nearest rows of its own label are its positives. A negative
has another label and a score within a window below the positive's. Both come
from threshold joins: an index over a segment of rows finds all that reach a
threshold, and the threshold is lowered until every window is full.

The index holds a row's components, block by block, only as far as the norm of those that
follow could still bring the row up to the threshold. Scores grow block by block, and a
row is dropped once the norms of what remains can't lift it to the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractflow.llm.storage import stored
from tractflow.llm.vectors import common_length, matrix

#: Rows in a segment, and anchors that visit it at once.
SEGMENT_ROWS = 4096
#: Components that are added to the scores at once.
BLOCK = 8
#: Factor by which a threshold is lowered.
LOWER = 0.75
#: Share of the largest possible score below which a threshold falls to the windows' end at once.
LEAST = 0.05
#: Room for rounding where bounds are compared.
SLACK = 1e-9


class ThresholdIndex:
    """Rows of a segment by blocks of components, strongest components first."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray) -> None:
        self.rows, self.ids = rows, ids
        self.order = np.argsort(-(rows**2).sum(axis=0), kind="stable")
        self.blocks = [self.order[k : k + BLOCK] for k in range(0, rows.shape[1], BLOCK)]
        self.values = [np.ascontiguousarray(rows[:, block]) for block in self.blocks]
        self.rests = self.remaining(rows)

    def remaining(self, x: np.ndarray) -> np.ndarray:
        """Norms of each row's components from each block on; 0 after the last."""
        squares = np.array([(x[:, block] ** 2).sum(axis=1) for block in self.blocks]).reshape(len(self.blocks), -1)
        return np.sqrt(np.vstack([np.cumsum(squares[::-1], axis=0)[::-1], np.zeros((1, len(x)))]))

    def reaching(self, query: np.ndarray, rests: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all rows that reach ``threshold`` with ``query``."""
        threshold -= SLACK * (1 + abs(threshold))
        found = np.flatnonzero(rests[0] * self.rests[0] >= threshold)
        scores = np.zeros(len(found))
        for k, block in enumerate(self.blocks):
            scores += self.values[k][found] @ query[block]
            stay = scores + rests[k + 1] * self.rests[k + 1][found] >= threshold
            found, scores = found[stay], scores[stay]
        exact = (self.rows[found] * query).sum(axis=1)
        return found, exact


def first_in_windows(index: ThresholdIndex, allowed: np.ndarray, query: np.ndarray, windows: list[tuple[float, float]],
                     wanted: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and scores of the first ``wanted`` allowed rows in each window (lowest and highest score), best first.

    A window is full when it has ``wanted`` rows above the threshold, or the threshold has passed its lower end.
    """
    rests = index.remaining(query[None, :])[:, 0]
    most = rests[0] * index.rests[0].max(initial=0.0)
    ends = [(max(low, -most), high) for low, high in windows]
    out: list = [None] * len(windows)
    threshold = min(most, max(high for _, high in ends)) * LOWER
    while any(x is None for x in out):
        lowest = min(low for x, (low, _) in zip(out, ends) if x is None)
        threshold = lowest if threshold <= LEAST * most else max(threshold, lowest)
        found, scores = index.reaching(query, rests, threshold)
        use = allowed[found]
        found, scores = found[use], scores[use]
        for k, (low, high) in enumerate(windows):
            if out[k] is None:
                passed = threshold <= ends[k][0]
                inside = np.flatnonzero((scores >= (low if passed else threshold)) & (scores <= high))
                if len(inside) >= wanted or passed:
                    ids = index.ids[found[inside]]
                    best = np.lexsort((ids, -scores[inside]))[:wanted]
                    out[k] = ids[best], scores[inside][best]
        threshold *= LOWER
    return out


def _join(rows: DataFrame, anchors: DataFrame, segment: Column, keys: list[str], segments: int, blocks: int,
          visit: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Let every block of anchors visit every segment of rows."""
    left = rows.withColumn("segment", segment).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = (anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
             .withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(segments - 1)))))
    keys = ["segment", "block", *keys]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(visit, schema)


def _table(found: Iterator[tuple], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*found)) or [()] * len(schema)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def mine_negatives(vectors: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, lowest: int = 50,
                   highest: int = 95) -> DataFrame:
    """Negatives for each anchor and positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    Anchors are the rows whose ``vec_id`` is divisible by ``every``. An anchor's positives are the
    ``positives`` rows of its ``label`` with the largest inner product. For each of them the
    first ``negatives`` rows of other labels are returned whose score lies between ``lowest`` and
    ``highest`` percent of the positive's. Higher scores come first, ties by smaller id; where
    there are fewer rows, all are returned. A negative positive score has no such window.

    Scores are sums in double precision, exact for whole numbers below 2^53. Rows with a null id, label,
    vector or component, with a component that isn't finite, or with another length than the most
    common take no part. Rows that repeat an id count once, with the smallest label and vector.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(whole & (F.size("embedding") > 0), F.lit(False)))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    rows = stored(rows, "labelled_vectors")
    rows, count = rows.where(F.size("embedding") == common_length(rows)), rows.count()
    segments, blocks = max(1, -(-count // SEGMENT_ROWS)), max(1, -(-count // every // SEGMENT_ROWS))
    segment = F.pmod(F.xxhash64("vec_id"), F.lit(segments)).cast("int")
    anchors = rows.where(F.col("vec_id") % every == 0)

    near = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("score", pa.float64())])

    def same_label(some: pa.Table, asking: pa.Table) -> pa.Table:
        if not len(some) or not len(asking):
            return near.empty_table()
        ids = some.column("vec_id").to_numpy()
        index = ThresholdIndex(matrix(some.column("embedding")), ids)

        def found() -> Iterator[tuple]:
            for anchor, query in zip(asking.column("vec_id").to_pylist(), matrix(asking.column("embedding"))):
                every_score = [(-np.inf, np.inf)]
                for other, score in zip(*first_in_windows(index, ids != anchor, query, every_score, positives)[0]):
                    yield anchor, int(other), float(score)

        return _table(found(), near)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    pairs = (_join(rows, anchors, segment, ["label"], segments, blocks, same_label,
                   "anchor_id long, positive_id long, score double")
             .withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives))
    wanted = pairs.groupBy("anchor_id").agg(F.collect_list("positive_id").alias("positive_ids"),
                                            F.collect_list("score").alias("scores"))
    asked = stored(anchors.join(wanted, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "positives")

    hard = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("negative_id", pa.int64()),
                      ("positive_score", pa.float64()), ("negative_score", pa.float64())])

    def other_labels(some: pa.Table, asking: pa.Table) -> pa.Table:
        if not len(some) or not len(asking):
            return hard.empty_table()
        ids, labels = some.column("vec_id").to_numpy(), some.column("label").to_numpy()
        index = ThresholdIndex(matrix(some.column("embedding")), ids)
        questions = zip(*(asking.column(c).to_pylist() for c in ("vec_id", "label", "positive_ids", "scores")),
                        matrix(asking.column("embedding")))

        def found() -> Iterator[tuple]:
            for anchor, label, positive_ids, scores, query in questions:
                usable = [(p, s) for p, s in zip(positive_ids, scores) if s >= 0]
                windows = [(lowest * s / 100, highest * s / 100) for _, s in usable]
                if windows:
                    filled = first_in_windows(index, labels != label, query, windows, negatives)
                    for (positive, score), (others, reached) in zip(usable, filled):
                        for other, value in zip(others.tolist(), reached.tolist()):
                            yield anchor, positive, other, score, value

        return _table(found(), hard)

    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (_join(rows, asked, segment, [], segments, blocks, other_labels,
                  "anchor_id long, positive_id long, negative_id long, positive_score double, negative_score double")
            .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
