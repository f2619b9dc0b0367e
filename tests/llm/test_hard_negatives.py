"""Hard negatives against a full ranking of small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tractflow.llm import hard_negatives
from tractflow.llm.hard_negatives import ThresholdIndex, mine_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score string, segment int"


def made_up(rows: int, seed: int) -> list[tuple]:
    """Whole-number vectors around a few centres, with many exact copies."""
    draw = np.random.default_rng(seed)
    centres = draw.integers(-40, 60, (6, 12))
    vectors = centres[draw.integers(0, 6, rows)] + draw.integers(-15, 15, (rows, 12))
    vectors[draw.random(rows) < 0.3] = vectors[0]
    return [(int(i) - 20, int(draw.integers(0, 4)), [float(x) for x in v], "s", 1) for i, v in enumerate(vectors)]


def ranked(rows: list[tuple], every: int) -> list[tuple]:
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors, found = np.array([r[2] for r in rows]), []
    for a in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[a]
        order = [k for k in np.lexsort((ids, -scores)) if k != a]
        for p in [k for k in order if labels[k] == labels[a]][:5]:
            fits = [k for k in order if labels[k] != labels[a] and 50 * scores[p] <= 100 * scores[k] <= 95 * scores[p]]
            found += [(ids[a], ids[p], n + 1, ids[k], scores[p], scores[k]) for n, k in enumerate(fits[:3])]
    return sorted(tuple(float(x) for x in r) for r in found)


@pytest.mark.parametrize("segment_rows", [4096, 37])
def test_equals_a_full_ranking(spark, monkeypatch, segment_rows):
    monkeypatch.setattr(hard_negatives, "SEGMENT_ROWS", segment_rows)
    rows = made_up(400, 3)
    odd = [(None, 1, rows[0][2], "s", 1), (1000, None, rows[0][2], "s", 1), (1001, 1, None, "s", 1), (1002, 1, [1.0], "s", 1),
           (1003, 1, [None] * 12, "s", 1), (1004, 2, [float("nan")] * 12, "s", 1), (1005, 2, [], "s", 1), rows[7]]
    found = mine_negatives(spark.createDataFrame(rows + odd, SCHEMA), every=10).collect()
    want = ranked(rows, 10)
    assert want and sorted(tuple(map(float, r)) for r in found) == want


def test_few_rows_and_none(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_negatives(empty).count() == 0
    rows = [(0, 1, [4.0, 0.0], "", 0), (1, 1, [4.0, 1.0], "", 0), (2, 2, [3.0, 0.0], "", 0), (3, 2, [1.0, 0.0], "", 0)]
    assert [tuple(r) for r in mine_negatives(spark.createDataFrame(rows, SCHEMA)).collect()] == [(0, 1, 1, 2, 16.0, 12.0)]
    zero = [(0, 1, [0.0, 0.0], "", 0), (1, 1, [4.0, 1.0], "", 0), (2, 2, [3.0, 0.0], "", 0)]
    assert [tuple(r) for r in mine_negatives(spark.createDataFrame(zero, SCHEMA)).collect()] == [(0, 1, 1, 2, 0.0, 0.0)]


def test_index_finds_all_rows_above_a_threshold():
    draw = np.random.default_rng(5)
    rows, query = draw.normal(size=(500, 20)), draw.normal(size=20)
    index, scores = ThresholdIndex(rows, np.arange(500)), rows @ query
    for threshold in (-3.0, 0.0, 2.0, 6.0):
        found, exact = index.reaching(query, index.remaining(query[None, :])[:, 0], threshold)
        assert set(np.flatnonzero(scores >= threshold)) <= set(found)
        assert np.allclose(exact, scores[found])
