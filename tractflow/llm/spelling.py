"""Spelling variants: rare words that are one edit away from a much more frequent one.

Two words one edit apart have nearly equal letter counts: the squared distance of the
counts is 1 if a letter was added and 2 if one was replaced. The words are laid into blocks by length
and by how many of their letters fall into each of a few classes. Within a block one matrix product
gives the squared distances of all its words; only pairs at most 2 apart are compared letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractflow.llm.encoding import slices, split_words
from tractflow.llm.storage import stored

#: Bytes of text that are split at once.
SLICE_BYTES = 4 << 20
#: Distinct words that a task counts before it passes them on.
COUNTED = 400_000
#: Classes of letters that tell blocks of equal word length apart.
CLASSES = 8
#: Words of a block that one task compares with as many others.
PART_WORDS = 4096
#: Rows of a matrix product, and pairs compared letter by letter, at once.
TILE, PAIRS = 512, 200_000


def letter_runs(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All runs of letters in ``texts``, A-Z in lower case, and how many each text has.

    Letters are A to Z and the code points U+00C0 to U+00FF, in UTF-8 the bytes C3 80 to C3 BF.
    """
    texts = pc.ascii_lower(pc.fill_null(texts, ""))
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    accented = data == 0xC3
    accented[1:] |= accented[:-1]
    letters = np.where(accented | ((data >= 97) & (data <= 122)), data, 32).astype(np.uint8)
    blanked = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(letters))
    words, ends = split_words(blanked)
    real = pc.not_equal(words.dictionary, "").to_numpy(zero_copy_only=False)[words.indices.to_numpy()]
    runs = pa.DictionaryArray.from_arrays(words.indices.filter(pa.array(real)), words.dictionary)
    return runs, np.diff(np.r_[0, np.cumsum(real)][ends])


def count_words(docs: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """``word`` and ``n`` of the runs of letters in all texts, A-Z in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for _, texts in slices(batch.column("text"), SLICE_BYTES):
                runs, _ = letter_runs(texts)
                times = np.bincount(runs.indices.to_numpy(), minlength=len(runs.dictionary))
                long = (pc.utf8_length(runs.dictionary).to_numpy() >= least_letters) & (times > 0)
                found.update(dict(zip(runs.dictionary.filter(pa.array(long)).to_pylist(), times[long].tolist())))
                if len(found) > COUNTED:
                    yield flush()
                    found.clear()
        yield flush()

    return (docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count))


def letter_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words end to end, and each word's length."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4"), np.array([len(w) for w in words], np.int64)


def blocks_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The blocks that each word enters: word's place, block, and the class of the letter left out (-1: none).

    A word enters the block of its own class counts, and for each class that it has letters
    of, the block of the counts without one of them. Two words one edit apart so meet in one block.
    """
    codes, lengths = letter_codes(words.to_pylist())
    counts = np.zeros((len(words), CLASSES), np.int64)
    np.add.at(counts, (np.repeat(np.arange(len(words)), lengths), codes % CLASSES), 1)
    place, left_out = np.nonzero(np.c_[np.ones(len(words), bool), counts > 0])
    entered = counts[place]
    without = left_out > 0
    entered[without, left_out[without] - 1] -= 1
    return place, entered, left_out - 1


def one_edit_apart(a: np.ndarray, b: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """For rows of code points, padded with 0 to equal width: does one edit turn ``a`` into ``b``?

    ``shorter`` marks the rows in which ``a`` lacks one letter of ``b``.
    """
    differ = a != b
    replaced = differ.sum(axis=1) == 1
    same_start = np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])
    # Behind the first difference the longer word must go on like the shorter one.
    behind = np.arange(a.shape[1] - 1)[None, :] >= same_start[:, None]
    inserted = ~((a[:, :-1] != b[:, 1:]) & behind).any(axis=1)
    return np.where(shorter, inserted, replaced)


@dataclass
class Spelt:
    """Words as padded rows of code points, and how often each letter occurs in them."""

    codes: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray
    squares: np.ndarray

    @staticmethod
    def of(words: list[str]) -> Spelt:
        flat, lengths = letter_codes(words)
        owner = np.repeat(np.arange(len(words)), lengths)
        codes = np.zeros((len(words), int(lengths.max(initial=0)) + 1), np.uint32)
        codes[owner, np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
        letters, column = np.unique(flat, return_inverse=True)
        counts = np.bincount(owner * len(letters) + column, minlength=len(words) * len(letters))
        counts = counts.reshape(len(words), -1).astype(np.float32 if codes.shape[1] < 4096 else np.float64)
        return Spelt(codes, lengths, counts, (counts**2).sum(axis=1))


def close_pairs(spelt: Spelt, left_out: np.ndarray, ours: np.ndarray, theirs: np.ndarray) -> Iterator[np.ndarray]:
    """Places of words of a block that are one edit apart; each pair comes once, in one block only.

    ``ours`` and ``theirs`` are the places of two parts of the block, or twice those of the same part.
    """
    same_part = ours[0] == theirs[0]
    for k in range(0, len(ours), TILE):
        some = ours[k : k + TILE]
        distance = spelt.squares[some][:, None] + spelt.squares[theirs] - 2 * (spelt.counts[some] @ spelt.counts[theirs].T)
        i, j = np.nonzero(distance <= 2)
        i, j = some[i], theirs[j]
        # Words that left out letters of one class also meet in the block of their full counts.
        use = ((i < j) | (not same_part)) & ((left_out[i] != left_out[j]) | (left_out[i] < 0))
        i, j = i[use], j[use]
        for m in range(0, len(i), PAIRS):
            a, b = i[m : m + PAIRS], j[m : m + PAIRS]
            lower = spelt.lengths[a] <= spelt.lengths[b]
            a, b = np.where(lower, a, b), np.where(lower, b, a)
            width = int(spelt.lengths[b].max(initial=0)) + 1
            near = one_edit_apart(spelt.codes[a, :width], spelt.codes[b, :width], spelt.lengths[a] < spelt.lengths[b])
            yield np.c_[a[near], b[near]]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows in tables that hold whole groups of equal ``keys``, with the places where groups begin and the end."""
    rest: list[pa.Table] = []

    def starts(rows: pa.Table) -> np.ndarray:
        change = np.zeros(len(rows) - 1, bool)
        for key in keys:
            column = rows.column(key).combine_chunks()
            change |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        return np.r_[0, np.flatnonzero(change) + 1]

    for batch in batches:
        if len(batch):
            rows = pa.concat_tables([*rest, pa.Table.from_batches([batch])]).combine_chunks()
            begin = starts(rows)
            if len(begin) > 1:
                yield rows[: begin[-1]], begin
            rest = [rows[begin[-1] :]]
    if rest:
        yield rest[0], np.array([0, len(rest[0])])


def near_words(words: DataFrame) -> DataFrame:
    """For each ``word`` with its count ``n``: how many words are one edit away (``n_near``), and the first of them.

    ``first`` is the most frequent, of equals the smallest: minus its count (``less``) and its ``word``.
    Blocks of more than ``PART_WORDS`` words are cut into parts that are compared pair by pair.
    """

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, entered, left_out = blocks_of(batch.column("word"))
            data = pa.py_buffer(np.ascontiguousarray(entered, "<u4").tobytes())
            blocks = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * CLASSES), len(place), [None, data])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(place)) for c in ("word", "n")), blocks.cast(pa.binary()),
                 pa.array(left_out.astype(np.int32))], ["word", "n", "block", "left_out"])

    entries = stored(words.mapInArrow(enter, "word string, n long, block binary, left_out int"), "letter_blocks")
    # There is at most one large block for every PART_WORDS entries.
    large = (entries.groupBy("block").count().where(F.col("count") > PART_WORDS)
             .select("block", F.ceil(F.col("count") / PART_WORDS).cast("int").alias("parts")))
    dealt = (entries.join(F.broadcast(large), "block", "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("block", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                     "part", "left_out", "word", "n"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, begin in whole_groups(batches, ["block", "low", "high"]):
            words, n = rows.column("word").to_pylist(), rows.column("n").to_numpy()
            left_out, part, low, high = (rows.column(c).to_numpy() for c in ("left_out", "part", "low", "high"))
            order = np.array(sorted(range(len(words)), key=lambda k: (-n[k], words[k])), np.int64)
            place, spelt = np.argsort(order), Spelt.of(words)
            count, first = np.zeros(len(words), np.int64), np.full(len(words), len(words))
            for a, b in zip(begin.tolist(), begin[1:].tolist()):
                if b - a > 1:
                    ours, theirs = (a + np.flatnonzero(part[a:b] == side[a]) for side in (low, high))
                    for pairs in close_pairs(spelt, left_out, ours, theirs) if len(ours) and len(theirs) else ():
                        for one, other in (pairs.T, pairs[:, ::-1].T):
                            np.add.at(count, one, 1)
                            np.minimum.at(first, one, place[other])
            # Each word's own block reports it even if nothing is near.
            told = np.flatnonzero((count > 0) | ((left_out < 0) & (low == high)))
            best = [int(order[first[k]]) if count[k] else None for k in told.tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([words[k] for k in told.tolist()], pa.string()), pa.array(n[told]), pa.array(count[told]),
                 pa.array([None if b is None else -int(n[b]) for b in best], pa.int64()),
                 pa.array([None if b is None else words[b] for b in best], pa.string())], ["word", "n", "n_near", "less", "near"])

    keys = ["block", "low", "high"]
    found = (dealt.repartition(*keys).sortWithinPartitions(*keys)
             .mapInArrow(compare, "word string, n long, n_near long, less long, near string"))
    first = F.when(F.col("near").isNotNull(), F.struct("less", F.col("near").alias("word")))
    return found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), F.min(first).alias("first"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and the end ``root`` of its chain of forms, for a table of ``word`` and ``form`` without circles."""
    chains = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:  # each round doubles the steps that a row has taken
        further = chains.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        chains = stored(chains.join(further, F.col("root") == F.col("_word"), "left").select(
            "word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved")), "roots")
        if not chains.where("moved").limit(1).count():
            return chains.select("word", "root")


def group_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Frequent words with their usual spelling: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are runs of Latin letters in ``text``, A-Z in lower case, of ``least_letters`` letters or more that
    occur (``n``) ``least_count`` times or more in all documents. ``n_near`` counts the words one
    inserted, deleted or replaced letter away. ``form`` is the most frequent of these (of equals
    the smallest), with its count ``form_n``, if it is ``times`` as frequent as the word or more; else both are null.
    ``root`` is where the forms lead from word to word: the word itself if it has none.
    Null and empty texts hold no words; repeated rows count each; other columns are ignored.
    """
    words = stored(count_words(docs, least_letters, least_count), "words")
    usual = -F.col("first.less") >= times * F.col("n")
    found = stored(near_words(words).select("word", "n", "n_near", F.when(usual, F.col("first.word")).alias("form"),
                                            F.when(usual, -F.col("first.less")).alias("form_n")), "near_words")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"),
                                                    "n", "n_near", "form_n")
