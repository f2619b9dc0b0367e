"""Piece counts of whole texts under a unigram vocabulary, without building the pieces.

An Aho-Corasick automaton finds every vocabulary piece in a word in one pass.
Dynamic programming over the end positions keeps the best score and its number
of pieces. Ties go to the piece that starts first, as in the tokenizers
library: a later start wins only with a higher score.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tractflow.llm.encoding import REMEMBERED, slices, split_words

#: White space beyond ASCII also ends a word.
_SPACES = re.compile("[\x85\xa0  -     　]+")
#: How far the score of an unknown character lies below the lowest piece.
UNKNOWN_PENALTY = 10.0


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file, in id order."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class PieceCounter:
    """Counts the pieces of a word's best segmentation; characters without a piece count as their bytes."""

    def __init__(self, vocabulary: list[tuple[str, float]]) -> None:
        import ahocorasick

        self.found = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {"": 0}

    def best(self, word: str) -> int:
        """Pieces of ``word``, which starts with its word mark."""
        size = len(word)
        scores, counts, matches = [0.0] * (size + 1), [0] * (size + 1), self.found.iter(word)
        at, (length, score) = next(matches, (size, (0, 0.0)))
        for end in range(size):
            top, pieces, single = None, 0, False
            while at == end:  # the longest match, which starts first, comes first
                total = scores[end + 1 - length] + score
                if top is None or total > top:
                    top, pieces = total, counts[end + 1 - length] + 1
                single |= length == 1
                at, (length, score) = next(matches, (size, (0, 0.0)))
            if not single and (top is None or scores[end] + self.unknown > top):
                top, pieces = scores[end] + self.unknown, counts[end] + len(word[end].encode())
            scores[end + 1], counts[end + 1] = top, pieces
        return counts[size]

    def words(self, words: list[str]) -> np.ndarray:
        if len(self.known) + len(words) > REMEMBERED:
            self.known = {"": 0}
        for w in words:
            if w not in self.known:
                self.known[w] = sum(self.best("▁" + x) for x in _SPACES.split(w) if x)
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))


@functools.lru_cache(maxsize=1)
def counter(path: str) -> PieceCounter:
    """The worker's counter for a vocabulary file."""
    return PieceCounter(read_vocabulary(path))


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Each document's ``doc_id``, number of words and number of pieces, from its whole text.

    ``vocabulary`` is a sentencepiece model file, whose pieces and scores are
    taken as a unigram vocabulary with byte fallback. Null, empty and blank texts
    have none; repeated rows are counted each; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                words, offsets = split_words(texts)
                distinct, numbers = words.dictionary.to_pylist(), words.indices.to_numpy()
                sums = [np.r_[0, np.cumsum(x[numbers])] for x in (
                    np.array([w != "" for w in distinct], np.int64), counter(vocabulary).words(distinct))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), *(pa.array(np.diff(x[offsets])) for x in sums)],
                    ["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")
