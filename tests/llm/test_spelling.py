"""Spelling variants against a comparison of all pairs of made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from tractflow.llm import spelling
from tractflow.llm.spelling import group_variants


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def grouped(texts: list[str | None]) -> dict[str, tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [] for w in words}
    for a, b in combinations(words, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {w: min(x, key=lambda o: (-words[o], o)) for w, x in near.items() if x}
    form = {w: b for w, b in best.items() if words[b] >= 5 * words[w]}

    def last(w: str) -> str:
        return last(form[w]) if w in form else w

    return {w: (w, form.get(w), last(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: words of few letters, so that many are anagrams or near; chains, ties and odd ones."""
    draw = random.Random(4)
    words = ["".join(draw.choice("abé") for _ in range(draw.choice((5, 6, 7, 8)))) for _ in range(500)]
    words = [w for w in words for _ in range(draw.choice((1, 5, 6, 40, 300)))]
    draw.shuffle(words)
    chain = ["harbour"] * 1000 + ["harbor"] * 150 + ["harbors"] * 20 + ["Harbers"] * 3 + ["harbers"]
    odd = ["x" * 5000] * 6 + ["x" * 5001] * 40 + ["ÉCOLES"] * 5 + ["écoles"] * 30 + ["naïve×s"] * 5
    rows = [" ".join(words[k : k + 100]) for k in range(0, len(words), 100)]
    return [*rows, "-".join(chain), " 1".join(odd), None, "", "日本語 ab", "harbor"]


@pytest.mark.parametrize("part_words", [4096, 20])
def test_equals_all_pairs(spark, monkeypatch, texts, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    docs = spark.createDataFrame([(k, t, "w") for k, t in enumerate(texts)], "n long, text string, word string")
    found = group_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = grouped(texts)
    assert len(want) > 200 and want["harbors"][2] == "harbour"
    assert {r.word: tuple(r) for r in found.collect()} == want


def test_no_words(spark):
    assert group_variants(spark.createDataFrame([(None,), ("ab",)], "text string")).count() == 0
    assert group_variants(spark.createDataFrame([], "text string")).count() == 0
