"""Exact subword encoding of whole texts with a tokenizer file.

White space ends every word of the supported tokenizers, so a text's ids are
the ids of its words in order. Each batch is split into words, words into letters
and signs, and both are reduced to distinct ones in Arrow; only those that this
worker has not met go to the tokenizers library.
"""

from __future__ import annotations

import functools
import json
import os
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct words that a worker remembers (about 200 bytes each).
REMEMBERED = 600_000
#: Bytes of text that are split at once.
SLICE_BYTES = 8 << 20
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]*"
#: Only Latin letters or only ASCII signs: the tokenizer does not part such words.
_WHOLE = re.compile(f"{_LETTERS}|[{re.escape(string.punctuation)}]*")


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """``texts`` in runs of about ``limit`` bytes, each with the place of its first text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts, dictionary-encoded, and where each text's words begin and end.

    A null text counts as empty. Empty words stand beside repeated white space.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    offsets = lists.offsets.to_numpy()
    return lists.flatten().dictionary_encode(), offsets - offsets[0]


def joined(parts: pa.Array, numbers: pa.Array, offsets: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """``parts`` (bytes by word number) laid end to end, and the byte offsets of each text."""
    laid = parts.take(numbers)
    ends = np.frombuffer(laid.buffers()[1], np.int64, len(laid) + 1 + laid.offset)[laid.offset:]
    return memoryview(laid.buffers()[2] or b""), ends[offsets]


class TextEncoder:
    """Encodes Arrow arrays of texts; remembers the ids of the words it has met."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            suffix = json.load(f)["model"].get("end_of_word_suffix")
        pieces = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(pieces.values()) + 1, bool)
        if suffix:
            self.ends[[i for piece, i in pieces.items() if piece.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {"": b""}

    def coded(self, words: pa.Array) -> pa.Array:
        """Ids of each word, as little-endian unsigned 32-bit integers.

        Latin letters with ASCII signs behind them are two words for the tokenizer, whatever the letters' case.
        They are looked up apart, since a text has fewer distinct parts than words.
        """
        words = words.cast(pa.large_string())
        letters = pc.ascii_rtrim(words, string.punctuation)
        parted = pc.match_substring_regex(letters, f"^{_LETTERS}$")
        starts = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
        cuts = np.append(np.repeat(starts[:-1], 2), starts[-1])
        cuts[1::2] += pc.binary_length(pc.if_else(parted, letters, words)).to_numpy()
        parts = pa.LargeStringArray.from_buffers(2 * len(words), pa.py_buffer(cuts), words.buffers()[2])
        parts = pc.if_else(pa.array(np.repeat(parted.to_numpy(zero_copy_only=False), 2)), pc.utf8_lower(parts), parts)
        parts = parts.dictionary_encode()
        ids = pa.array(self._ids(parts.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        data, ends = joined(ids, parts.indices, np.arange(0, 2 * len(words) + 1, 2))
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(data)])

    def _ids(self, words: list[str]) -> list[bytes]:
        found = list(map(self.known.get, words))
        new = [w for w, x in zip(words, found) if x is None]
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {"": b""} | {w: x for w, x in zip(words, found) if x is not None}
        whole = [w for w in new if _WHOLE.fullmatch(w)]
        self._single(whole)
        if len(whole) < len(new):
            self._each([w for w in new if not _WHOLE.fullmatch(w)])
        return [self.known[w] if x is None else x for w, x in zip(words, found)]

    def _single(self, words: list[str], at_once: int = 4096) -> None:
        """Words that the tokenizer does not part: each ends with the only piece that ends a word."""
        for k in range(0, len(words), at_once):
            some = words[k : k + at_once]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            stops = np.flatnonzero(self.ends[ids]) + 1
            if len(stops) != len(some):
                self._each(some)
                continue
            data, start = ids.tobytes(), 0
            for w, stop in zip(some, (stops * 4).tolist()):
                self.known[w], start = data[start:stop], stop

    def _each(self, words: list[str], at_once: int = 4096) -> None:
        for k in range(0, len(words), at_once):
            some = words[k : k + at_once]
            for w, x in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[w] = np.array(x.ids, "<u4").tobytes()

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For runs of texts: the first text's place, all ids, and the offsets of each text's ids."""
        for first, some in slices(texts):
            words, offsets = split_words(some)
            data, ends = joined(self.coded(words.dictionary), words.indices, offsets)
            yield first, np.frombuffer(data, "<u4", ends[-1] // 4), ends // 4


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file; later tasks on the worker reuse it."""
    return TextEncoder(path)
