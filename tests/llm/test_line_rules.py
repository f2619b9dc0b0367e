"""Line-first cleaning against a plain count of words, lines and repeated runs, on made-up texts."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from tractflow.llm.line_rules import clean_lines, repeated_positions

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SENTENCES = [" ".join(f"word{k}{x}" for x in "abcdefg") + "." for k in range(18)]
PROSE = "\n".join(SENTENCES)
MENU = "Home | News | Sport | Help | Login | Search"
#: Made-up pages: clean, odd, noisy, repeated, empty.
TEXTS = {
    1: PROSE, 2: f"{MENU}\n{PROSE}\nAll rights reserved.\n\n{SENTENCES[0]}", 3: None, 4: "", 5: " \n\t\n", 6: "Too short.",
    7: "\n".join([MENU] * 3 + ["Price $$$ %%% ### now"] * 3 + SENTENCES[:8]), 8: "again and again. " * 400,
    9: PROSE.replace(" ", "!! "), 10: "é\x1fx\x0bÀ. " + PROSE, 11: "x" * 300_000 + " " + PROSE, 12: PROSE + "\n" + "no end " * 200,
}


@pytest.fixture(scope="module")
def cleaned(spark):
    docs = spark.createDataFrame([(i, t, 7, "n") for i, t in [*TEXTS.items(), (1, PROSE), (None, PROSE)]],
                                 "doc_id long, text string, n_words int, kept string")
    return clean_lines(docs).collect()


def test_counts_match_plain_ones(cleaned):
    assert len(cleaned) == len(TEXTS) + 2
    for row in cleaned:
        text = TEXTS[row.doc_id or 1] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {k + d for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for d in range(3)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_bad_lines_go_and_documents_that_lose_too_much(cleaned):
    rows = {r.doc_id: r for r in cleaned}
    assert {i for i, r in rows.items() if r.kept} == {None, 1, 2, 10, 11}
    assert rows[1].text == PROSE and rows[2].text == PROSE + "\n"
    assert rows[2].n_bad_lines == 3
    assert rows[7].text == "\n".join(SENTENCES[:8]) and not rows[7].kept
    assert rows[3].text == rows[4].text == "" and rows[5].text == TEXTS[5]


def test_no_documents(spark):
    assert clean_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_runs_are_numbered_anew_before_they_overflow():
    words = np.array([5, 6, 7, 1, 5, 6, 7])
    assert repeated_positions(words, 8) == repeated_positions(words, 1 << 31) == 6
