"""Subword ids against the tokenizers library, and what the encoder looks up for them."""

from __future__ import annotations

import os
import random

import pyarrow as pa

from tractflow.llm import encoding

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_the_library_whatever_the_words_hold(monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED", 3000)  # the words are forgotten in between
    draw = random.Random(5)
    # Texts made up for the test: contractions, combining marks, letters that change when lower-cased, odd white space.
    signs = "aAbhHtsdmlvZéÉÿŸİıſKǺ̱'’.,!-_`~019 \t\n\x0b\x1c\x85 漢кКΣς😀×ªµ"
    texts = ["".join(draw.choices(signs, k=draw.randrange(60))) for _ in range(4000)] + [None, "", " \n"]
    tool = encoding.TextEncoder(WORDS)
    for some in (texts[:2000], texts[2000:]):
        (first, ids, offsets), = tool.encode(pa.array(some))
        want = tool.tokenizer.encode_batch([t or "" for t in some], add_special_tokens=False)
        assert first == 0 and [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [x.ids for x in want]


def test_letters_are_looked_up_once_whatever_their_case_and_the_signs_behind_them():
    tool = encoding.TextEncoder(WORDS)
    list(tool.encode(pa.array(["Tract tract, TRACT. tract", "tract! été ÉTÉ, it's 42."])))
    assert set(tool.known) == {"", "tract", "été", ",", ".", "!", "it's", "42."}
