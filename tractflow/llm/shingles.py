"""Sets of hashed word n-grams of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tractflow.llm.encoding import slices, split_words

#: Bytes of text whose sets are held at once; the sets take several times as much.
SLICE_BYTES = 6 << 20
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit integers evenly; distinct values stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For runs of texts, the first one's place and each text's sorted set of hashed ``width``-word shingles.

    Words are runs without ASCII white space, with A-Z in lower case. A text of
    fewer words has its whole sequence as the one shingle; without words, or
    null, it has none.
    """
    for first, some in slices(texts, SLICE_BYTES):
        words, offsets = split_words(pc.ascii_lower(some))
        distinct = words.dictionary.to_pylist()
        hashes = pd.util.hash_array(np.array(distinct, object), categorize=False) if distinct else np.zeros(0, np.uint64)
        numbers = words.indices.to_numpy()
        real = np.array([w != "" for w in distinct], bool)[numbers]
        offsets = np.r_[0, np.cumsum(real)][offsets]
        flat = hashes[numbers[real]]
        rolled = np.zeros(max(0, len(flat) - width + 1), np.uint64)
        for k in range(width):
            rolled += flat[k : len(flat) - width + 1 + k] * _ODD[k]
        rolled, sets = mixed(rolled), []
        for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
            if b - a >= width:
                sets.append(np.unique(rolled[a : b - width + 1]))
            elif b > a:
                sets.append(mixed((flat[a:b] * _ODD[: b - a]).sum(keepdims=True) + np.uint64(b - a)))
            else:
                sets.append(np.zeros(0, np.uint64))
        yield first, sets
