"""Nearest vectors by inner product through an index of pivot permutations.

A vector is represented by the order in which it ranks a set of pivots. For
each pivot an inverted file holds the pivot's place in the order of every vector
of a segment. A query adds up, file by file, how far its own places lie from
the vectors' (the footrule distance). The closest are ranked again by their
inner products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractflow.llm.storage import stored
from tractflow.llm.vectors import common_length, matrix, usable

SEGMENT_ROWS = 4096
QUERIES_AT_ONCE = 16


def spread_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` vectors, each the one with the widest angle to those chosen before it."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    chosen, closest = [0], unit @ unit[0]
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(np.argmin(closest)))
        closest = np.maximum(closest, unit @ unit[chosen[-1]])
    return sample[chosen]


def orders(scores: np.ndarray, depth: int) -> np.ndarray:
    """Place of each pivot (column) in each row's order, from 0; all beyond ``depth`` count as ``depth``."""
    places = np.empty(scores.shape, np.int64)
    np.put_along_axis(places, np.argsort(-scores, axis=1, kind="stable"), np.arange(scores.shape[1])[None, :], axis=1)
    return np.minimum(places, depth).astype(np.uint8)


def footrule(files: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Distances of queries (rows of ``places``) to all vectors, from the pivots' inverted files."""
    total = np.zeros((len(places), files.shape[1]), np.uint16)
    for file, place in zip(files, places.T):
        total += np.maximum(file, place[:, None]) - np.minimum(file, place[:, None])
    return total


def search(vectors: np.ndarray, files: np.ndarray, ids: np.ndarray, queries: np.ndarray, places: np.ndarray,
           query_ids: np.ndarray, k: int, share: float, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its id, and the ids and inner products of its ``k`` best vectors among the closest.

    The closest are the ``share`` of vectors (``least`` or more) with the smallest
    distances, all that tie with the last of these, and all within a third of the
    median distance, so that a large group of near copies is ranked whole.
    """
    wanted = min(len(ids), max(least, int(len(ids) * share))) - 1
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        some = slice(start, start + QUERIES_AT_ONCE)
        for query, query_id, distance in zip(queries[some], query_ids[some].tolist(), footrule(files, places[some])):
            ranked = np.partition(distance, (wanted, len(distance) // 2))
            close = np.flatnonzero((distance <= max(ranked[wanted], ranked[len(distance) // 2] / 3)) & (ids != query_id))
            scores = (vectors[close] * query).sum(axis=1)
            best = np.lexsort((ids[close], -scores))[:k]
            yield query_id, ids[close][best], scores[best]


def nearest(vectors: DataFrame, every: int = 50, k: int = 20, pivots: int = 128, depth: int = 128, share: float = 0.08,
            least: int = 400, sample_rows: int = 2000) -> DataFrame:
    """The ``k`` nearest rows, by inner product, of each row whose ``vec_id`` is divisible by ``every``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    id. Null, zero and non-finite vectors, those of another length than
    the most common, and rows without an id take no part. Rows that repeat an id
    count once, with the smallest of their vectors. The ``pivots`` are
    chosen from up to ``sample_rows`` vectors; all rows are indexed.
    """
    rows = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    rows = rows.where(F.size("embedding") == common_length(rows))
    rows = stored(rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(sample_rows).select("embedding").toArrow()
    drawn = spread_pivots(matrix(sample.column("embedding")), pivots) if len(sample) else np.zeros((0, 0))
    square = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") ** 2)
    count, longest = rows.agg(F.count("*"), F.max(square)).first()

    def lifted(x: np.ndarray) -> np.ndarray:
        """One more coordinate gives all vectors the greatest norm, so that inner products rank like angles."""
        return np.c_[x, np.sqrt(np.maximum(0, longest - (x**2).sum(axis=1)))]

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = matrix(batch.column("embedding"))
                for name, points in (("row", lifted(x)), ("query", np.c_[x, np.zeros(len(x))])):
                    ids = batch.column("vec_id").to_numpy()
                    use = np.ones(len(ids), bool) if name == "row" else ids % every == 0
                    places = [p.tobytes() for p in orders(points[use] @ lifted(drawn).T, depth)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[use]), batch.column("embedding").filter(pa.array(use)),
                         pa.array(places, pa.binary()), pa.array(np.full(len(places), name == "query"))],
                        ["vec_id", "embedding", "places", "is_query"])

    segments = max(1, -(-count // SEGMENT_ROWS))
    blocks = max(1, -(-count // every // SEGMENT_ROWS))
    indexed = stored(rows.mapInArrow(order, "vec_id long, embedding array<float>, places binary, is_query boolean"), "orders")
    # Every block of queries visits every segment.
    segment, block = F.pmod(F.xxhash64("vec_id"), F.lit(segments)), F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    numbers = F.when(F.col("is_query"), F.sequence(F.lit(0), F.lit(segments - 1))).otherwise(
        F.sequence(F.lit(0), F.lit(blocks - 1)))
    cells = (indexed.withColumn("_n", F.explode(numbers))
             .withColumn("segment", F.when(F.col("is_query"), F.col("_n")).otherwise(segment))
             .withColumn("block", F.when(F.col("is_query"), block).otherwise(F.col("_n"))).drop("_n"))

    def visit(cell: pa.Table) -> pa.Table:
        asks = cell.column("is_query").to_numpy()
        ids, x = cell.column("vec_id").to_numpy(), matrix(cell.column("embedding"))
        places = np.frombuffer(b"".join(p.as_py() for p in cell.column("places")), np.uint8).reshape(len(ids), -1)
        found = [] if asks.all() else list(search(
            x[~asks], np.ascontiguousarray(places[~asks].T), ids[~asks], x[asks], places[asks], ids[asks], k, share, least))
        return pa.table({"query_id": pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]), pa.int64()),
                         "vec_id": pa.array(np.concatenate([f[1] for f in found] or [[]]), pa.int64()),
                         "score": pa.array(np.concatenate([f[2] for f in found] or [[]]), pa.float64())})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (cells.groupBy("segment", "block").applyInArrow(visit, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
