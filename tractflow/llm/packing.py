"""Documents packed into training sequences of a fixed length by repeated length patterns.

Only the histogram of piece lengths decides the plan, so planning costs the
same for any number of documents:

1. Enumerate patterns of one to three lengths that fill a sequence (nearly).
2. Fit how often each pattern is used to the histogram by non-negative least
   squares, and round down.
3. Pack what is left, longest first, each piece into the fullest sequence that
   still takes it. Sequences of equal room are handled together.

Every piece then finds its place from its length and its number among the
pieces of that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractflow.llm.encoding import encoder
from tractflow.llm.storage import numbered, stored

_CUT = "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long"
_CUT_ARROW = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary()), ("ids_crc32", pa.int64())])


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, remember: bool = True) -> DataFrame:
    """The documents' ids, each closed with ``end_id``, in pieces of at most ``capacity``.

    Workers ``remember`` the words they have met for their next task, or free that memory (about 130 MB each).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for first, ids, offsets in encoder(tokenizer).encode(batch.column("text")):
                data, at, rows = memoryview(ids).cast("B"), (offsets * 4).tolist(), []
                for k in range(len(at) - 1):
                    whole = bytes(data[at[k] : at[k + 1]]) + end
                    rows += [(doc_ids[first + k], n, start // 4, len(x := whole[start : start + step]) // 4, x, zlib.crc32(x))
                             for n, start in enumerate(range(0, len(whole), step))]
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), _CUT_ARROW)], schema=_CUT_ARROW)
        if not remember:
            encoder.cache_clear()
            pa.default_memory_pool().release_unused()

    return docs.select("doc_id", "text").mapInArrow(cut, _CUT)


def patterns(histogram: np.ndarray, capacity: int, thirds: int = 24) -> np.ndarray:
    """Rows of up to three lengths (0: none), each closed with the longest length that still fits.

    ``histogram[n]`` counts the pieces of length n. For each longest length,
    ``thirds`` second lengths are tried besides the best pair.
    """
    present = np.flatnonzero(histogram)
    present = present[present > 0]
    if not len(present):
        return np.zeros((0, 3), np.int64)
    fits = np.zeros(capacity + 1, np.int64)  # the longest present length up to n
    fits[present] = present
    fits = np.maximum.accumulate(fits)
    first = present
    pairs = np.c_[first, fits[capacity - first], np.zeros_like(first)]
    a = np.repeat(first, thirds)
    share = np.tile(np.arange(1, thirds + 1) / (thirds + 1), len(first))
    b = fits[((capacity - a) * share).astype(np.int64)]
    triples = np.c_[a, b, fits[capacity - a - b]]
    every = np.unique(-np.sort(-np.r_[pairs, triples], axis=1), axis=0)
    return every[every.sum(axis=1) >= capacity - max(1, capacity // 256)]


def repeats(found: np.ndarray, histogram: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Whole numbers of uses that fit the histogram in the least-squares sense and never exceed it."""
    if not len(found):
        return np.zeros(0, np.int64)
    size, goal = len(histogram), histogram.astype(float)
    goal[0] = 0
    used = found > 0

    def lengths(x: np.ndarray) -> np.ndarray:
        return np.bincount(found.ravel(), np.where(used, x[:, None], 0).ravel(), size)

    x = np.zeros(len(found))
    ahead, momentum = x, 1.0
    steps = 1 / np.maximum(1, np.where(used, lengths(np.ones(len(found)))[found], 0).sum(axis=1))
    for _ in range(rounds):  # projected gradient with momentum; each pattern has a step of its own
        rest = lengths(ahead) - goal
        new = np.maximum(0, ahead - steps * np.where(used, rest[found], 0).sum(axis=1))
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, x, momentum = new + (momentum - 1) / following * (new - x), new, following
    left, out = histogram.copy(), np.zeros(len(found), np.int64)
    for k in np.argsort(-x, kind="stable"):
        if x[k] < 0.5:
            break
        kinds, times = np.unique(found[k][used[k]], return_counts=True)
        out[k] = min(round(x[k]), int((left[kinds] // times).min()))
        left[kinds] -= times * out[k]
    return out


@dataclass
class Plan:
    """Runs of places, sorted by length: ``first`` is a run's first piece when pieces are numbered by length."""

    before: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def places(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers within the length."""
        at = self.before[length] + number
        run = np.searchsorted(self.first, at, side="right") - 1
        return self.sequence[run] + at - self.first[run], self.offset[run]


def make_plan(histogram: np.ndarray, capacity: int) -> Plan:
    """Places for ``histogram[n]`` pieces of each length n up to ``capacity``."""
    left, runs, sequences = histogram.copy(), [], 0  # runs: length, pieces, first sequence, offset
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room left: first sequence, count

    def put(length: int, count: int, first: int, free: int) -> None:
        runs.append((length, count, first, capacity - free))
        left[length] -= count

    found = patterns(histogram, capacity)
    for pattern, count in zip(found.tolist(), repeats(found, histogram).tolist()):
        if count:
            free = capacity
            for length in filter(None, pattern):
                put(length, count, sequences, free)
                free -= length
            room[free].append((sequences, count))
            sequences += count
    for length in range(capacity, 0, -1):
        free = length
        while left[length]:
            while free <= capacity and not room[free]:
                free += 1
            if free > capacity:
                count = -(-int(left[length]) // (capacity // length))
                room[capacity].append((sequences, count))
                sequences, free = sequences + count, capacity
            first, count = room[free].pop()
            some = min(count, int(left[length]))
            if some < count:
                room[free].append((first + some, count - some))
            put(length, some, first, free)
            room[free - length].append((first, some))
            free = max(length, free - length) if free - length >= length else free
    order = sorted(runs)
    counts = np.array([r[1] for r in order], np.int64)
    return Plan(np.cumsum(histogram) - histogram, np.cumsum(counts) - counts, np.array([r[2] for r in order], np.int64),
                np.array([r[3] for r in order], np.int64), sequences)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
                   remember: bool = True) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``) into few sequences of at most ``capacity`` ids.

    ``tokenizer`` is the tokenizer's file. Only documents longer than a
    sequence are cut. Returns each piece's ``doc_id``, ``piece``, ``start`` in its
    document, ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``sequence_id`` and ``offset`` there: a sequence is the ``ids`` of its pieces, laid end
    to end by ``offset``. A null or empty text is its end id alone; repeated rows are
    packed each for itself; other columns are ignored; an empty table gives no rows.
    Without ``remember``, workers free the memory of their words after each task.
    """
    pieces = stored(cut_documents(docs, tokenizer, capacity, end_id, remember), "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        histogram[row["length"]] = row["count"]
    plan = make_plan(histogram, capacity)

    @F.pandas_udf("sequence_id long, offset long")  # only lengths and numbers go to Python, not the ids
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.places(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return (numbered(pieces, "length", ["doc_id", "piece", "ids_crc32"], "_number")
            .withColumn("_place", place("length", F.col("_number").cast("long")))
            .select("doc_id", "piece", "start", "length", "ids", "_place.sequence_id", "_place.offset"))
