"""Quality rules applied line by line: bad lines go first, then documents that lose too much.

A line fails if it isn't written like prose (the punctuation rule), if it is a row
of links (the navigation rule), or if it repeats an earlier line or holds a
stock phrase of web pages (the boilerplate rule). What is left of a document is its clean
text. A document is kept if enough of its characters are left and the
whole text passes two plain limits, on length and on repetition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tractflow.llm.encoding import slices, split_words

#: Bytes of text that are measured at once.
SLICE_BYTES = 4 << 20
#: Signs that stand for markup, prices or menus rather than sentences.
SYMBOLS = "[#*$%&|<>]"
#: A sentence ends somewhere in the line.
SENTENCE_END = "[.!?…。！？](?:[\\s\"'”’»)\\]]|$)"
#: Signs that prose uses about once in ten words; several for each word are noise.
NOISE = "[#*$%&|<>!?=+~^_{}\\\\]"
#: What stands between the links of a menu.
SEPARATOR = "[|»›•·]|>"
#: Phrases of web pages, in lower case: notices, consent, sign-up and scripts.
STOCK_PHRASES = [
    "accept cookies", "all rights reserved", "click here", "cookie policy", "enable javascript", "lorem ipsum",
    "privacy policy", "read more", "sign in", "sign up", "subscribe to", "terms of service", "terms of use",
    "use cookies",
]
SCHEMA = ("doc_id long, text string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, n_bad_lines long, left_chars long")


def repeated_positions(words: np.ndarray, distinct: int, width: int = 3) -> int:
    """How many of the numbered ``words`` lie in a run of ``width`` that occurs twice or more."""
    if len(words) <= width:
        return 0
    runs, count = words[: len(words) - width + 1].astype(np.int64), distinct
    for k in range(1, width):
        if count * distinct >= 1 << 62:  # number the runs anew before they outgrow an integer
            found, runs = np.unique(runs, return_inverse=True)
            count = len(found)
        runs, count = runs * distinct + words[k : len(words) - width + 1 + k], count * distinct
    _, place, times = np.unique(runs, return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[place] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, again, 1)
    np.add.at(change, again + width, -1)
    return int(np.count_nonzero(np.cumsum(change)))


def failing_lines(lines: pa.Array, n_words: np.ndarray, noise_per_word: float, words_per_link: float) -> np.ndarray:
    """True for each distinct line, of one word or more, that fails a rule for single lines."""
    per_word = np.maximum(n_words, 1)
    prose = pc.match_substring_regex(lines, SENTENCE_END).to_numpy(zero_copy_only=False)
    noisy = pc.count_substring_regex(lines, NOISE).to_numpy() > noise_per_word * per_word
    links = pc.count_substring_regex(lines, SEPARATOR).to_numpy() + 1
    menu = (links > 3) & (n_words < words_per_link * links)
    stock = pc.match_substring_regex(pc.ascii_lower(lines), "|".join(STOCK_PHRASES)).to_numpy(zero_copy_only=False)
    return ~prose | noisy | menu | stock


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring ``offsets``."""
    return np.diff(np.r_[0, np.cumsum(values)][offsets])


def measured(texts: pa.Array, noise_per_word: float, words_per_link: float) -> list[pa.Array]:
    """Clean texts and measures of ``texts``, in the order of ``SCHEMA`` after the id."""
    texts = pc.fill_null(texts, "")
    words, offsets = split_words(texts)
    numbers, distinct = words.indices.to_numpy(), words.dictionary
    chars = pc.utf8_length(distinct).to_numpy().astype(np.int64)
    symbols = pc.count_substring_regex(distinct, SYMBOLS).to_numpy().astype(np.int64)
    real = chars[numbers] > 0
    bounds = np.r_[0, np.cumsum(real)][offsets]
    flat = numbers[real]
    repeats = [repeated_positions(flat[a:b], len(distinct)) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]

    split = pc.split_pattern(texts, "\n")
    ends = split.offsets.to_numpy() - split.offsets[0].as_py()
    lines = split.flatten().dictionary_encode()
    line, document = lines.indices.to_numpy(), np.repeat(np.arange(len(texts)), np.diff(ends))
    parts, part_ends = split_words(lines.dictionary)
    part_chars = pc.utf8_length(parts.dictionary).to_numpy().astype(np.int64)[parts.indices.to_numpy()]
    line_words, line_chars = _sums(part_chars > 0, part_ends), _sums(part_chars, part_ends)
    filled = line_words[line] > 0
    _, first = np.unique(document * np.int64(len(lines.dictionary) + 1) + line, return_index=True)
    repeated = filled.copy()
    repeated[first] = False
    bad = filled & (failing_lines(lines.dictionary, line_words, noise_per_word, words_per_link)[line] | repeated)
    left = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(~bad)][ends].astype(np.int32)),
                                    lines.dictionary.take(lines.indices.filter(pa.array(~bad))))
    return [pc.binary_join(left, "\n"), *map(pa.array, (
        np.diff(bounds), _sums(chars[numbers], offsets), _sums(symbols[numbers], offsets), _sums(repeated, ends),
        np.array(repeats, np.int64), _sums(bad, ends), _sums(np.where(bad, 0, line_chars[line]), ends)))]


def clean_lines(docs: DataFrame, noise_per_word: float = 0.5, words_per_link: float = 4.0, least_words: int = 50,
                most_repeated: float = 0.5, least_left: float = 0.7) -> DataFrame:
    """Each document's clean ``text``, what was measured, and whether it is ``kept``.

    A line is removed if no sentence ends in it, if it has more than
    ``noise_per_word`` signs of noise for each word, if it holds more than three links of fewer than
    ``words_per_link`` words each, if it holds a stock phrase, or if it equals an earlier
    line of the document. Blank lines stay.

    ``base_failed`` says that the whole text has fewer than ``least_words`` words, or that
    more than the share ``most_repeated`` of them lie in three-word runs that the text repeats.
    Such documents aren't kept, nor are those of whose characters less than ``least_left`` is left.
    Null and empty texts fail for their length and have an empty clean text. Rows that repeat
    are measured each; other columns than ``doc_id`` and ``text`` are ignored.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        for batch in batches:
            for first, texts in slices(batch.column("text"), SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)),
                                                  *measured(texts, noise_per_word, words_per_link)], names)

    base_failed = f"n_words < {least_words} OR n_repeat_words > {most_repeated} * n_words"
    return docs.select("doc_id", "text").mapInArrow(measure, SCHEMA).selectExpr(
        "*", f"{base_failed} AS base_failed", f"NOT ({base_failed}) AND left_chars >= {least_left} * word_chars AS kept")
