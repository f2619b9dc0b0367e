"""Corpus operators against brute-force versions, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tractflow.llm import (ngram_join, packing, pivot_search, projection_trees, quality, queries, sharding,
                           token_counts, token_files, toxicity, word_table)
from tractflow.llm.storage import numbered

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
#: Made-up texts: null, empty, blank, repeated, special tokens, combining marks, odd white space, one very long word.
TEXTS = [None, "", "  \n ", "The cat sat.", "The cat sat.", "It's O'Neill's 1234 <|endoftext|> end", "éà İ ΣΣ",
         "a\x1cb c\x0bd\x85e", "x" * 5000, "Straße, ÜBER!! ###%%%", "日本語 \U0001f600 text", "word " * 9000]
COLUMNS = "doc_id long, text string, text_key long, node string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a null id, a repeated row, and extra columns with clashing names."""
    rows = [(n, t, 1, "x") for n, t in enumerate(TEXTS)] + [(3, TEXTS[3], 1, "x"), (None, "no id", None, None)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def encoded(docs):
    tool = Tokenizer.from_file(WORDS)
    return tool, [(r.doc_id, tool.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()]


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def _sorted(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory):
    """A folder with the odd texts as its documents."""
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    return path


def test_word_table_encodes_and_decodes_like_the_library(docs, encoded, monkeypatch):
    monkeypatch.setattr(word_table, "RUN_BYTES", 60)  # several runs in a block here too
    tool, ids = encoded
    want = [(d, x, tool.decode(x, skip_special_tokens=False)) for d, x in ids]
    assert _sorted(word_table.round_trip(docs, WORDS).collect()) == _sorted(want)
    assert word_table.round_trip(docs.limit(0), WORDS).count() == 0


def test_round_trip_digests(spark, folder, encoded):
    tool, ids = encoded
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    want = [(d, len(x), digest(" ".join(map(str, x))), digest(tool.decode(x, skip_special_tokens=False))) for d, x in ids]
    assert _sorted(queries.document_round_trip(spark, folder).collect()) == _sorted(want)


def test_token_blocks_round_trip(spark, docs, encoded):
    path = token_files.new_folder(spark)
    token_files.write_token_blocks(docs, path, WORDS, end_id=2, block_bytes=200)
    rows = sorted(token_files.token_digests(spark, path).collect(), key=lambda r: r.start)
    assert _sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == _sorted(
        (d, len(x) + 1, _crc([*x, 2])) for d, x in encoded[1])
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]
    assert [r.doc_id or -1 for r in rows] == sorted(r.doc_id or -1 for r in rows)
    assert token_files.read_document(spark, path, 5) == [*dict(encoded[1])[5], 2]


def test_packing_places_every_token_once(docs, encoded):
    rows = packing.pack_documents(docs, WORDS, capacity=256, end_id=1).collect()
    whole = [(d, [*x, 1]) for d, x in encoded[1]]
    assert _sorted((*r[:4], np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == _sorted(
        (d, k, k * 256, len(p := x[k * 256 : k * 256 + 256]), p) for d, x in whole for k in range(-(-len(x) // 256)))
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for found in places.values():
        ends = np.cumsum([n for _, n in sorted(found)])
        assert [o for o, _ in sorted(found)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack_documents(docs.limit(0), WORDS).count() == 0


def test_packed_documents_have_checksums(spark, folder, encoded):
    rows = queries.packed_documents(spark, folder).collect()
    whole = [(d, [*x, 1]) for d, x in encoded[1]]
    assert _sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == _sorted(
        (d, k, k * 4096, len(p := x[k * 4096 : k * 4096 + 4096]), _crc(p)) for d, x in whole for k in range(-(-len(x) // 4096)))


def test_numbers_have_no_gaps_and_null_is_a_key(spark):
    rows = spark.range(600).selectExpr("id", "nullif(id % 3, 0) key")
    found = defaultdict(list)
    for r in numbered(rows, "key", ["id"], "n", buckets=7).collect():
        found[r.key].append(r.n)
    assert {k: sorted(n) for k, n in found.items()} == {k: list(range(200)) for k in (None, 1, 2)}


def test_packing_plan_comes_close_to_full_sequences():
    draw = np.random.default_rng(1)
    histogram = np.bincount(np.minimum(4096, draw.lognormal(6.5, 1, 20_000).astype(int) + 1), minlength=4097)
    plan = packing.make_plan(histogram, 4096)
    assert plan.sequences <= 1.01 * (histogram * np.arange(4097)).sum() / 4096 + 1


def test_piece_counts_equal_the_library(docs):
    tool = Tokenizer(models.Unigram(token_counts.read_vocabulary(PIECES), 0, True))
    tool.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()])
    want = [(r.doc_id, len(tool.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect()]
    got = [(r.doc_id, r.n_tokens) for r in token_counts.count_tokens(docs, PIECES).collect()]
    assert _sorted(got) == _sorted(want)


def test_growth_moves_documents_only_into_the_new_shard(spark, docs):
    rows = sharding.shard_documents(docs.unionByName(spark.range(20, 3000).selectExpr(
        "id doc_id", "'t' text", "1L text_key", "'' node")), sharding.even_tree(16)).collect()
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {16}
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(slots) == 16 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    whole = [(r.doc_id, r.text, r.text_key, r.node) for r in rows]
    assert _sorted(x for x in whole if x[0] is None or x[0] < 20) == _sorted(docs.collect())


def test_sharded_documents_have_sizes_and_checksums(spark, folder):
    rows = queries.document_shards(spark, folder).collect()
    odd = {r.doc_id: (r["size"], r.text_crc32) for r in rows}
    assert odd[0] == (1, 0) and odd[9] == (len(TEXTS[9].encode()) + 1, zlib.crc32(TEXTS[9].encode()))


def _linked(sets, percent):
    """Smallest place reachable by links, by comparing all pairs."""
    first = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    first[i] = first[j] = min(first[i], first[j])
    return first


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_ngram_join_equals_all_pairs(spark, monkeypatch, width, percent):
    monkeypatch.setattr(ngram_join, "TILE_ROWS", 8)  # cut groups into tiles here too
    draw = random.Random(3)
    passage = [f"p{k}" for k in range(40)]
    texts = [None, "", "One two", "one TWO", "one"]
    for _ in range(12):
        base = [f"w{draw.randrange(400)}" for _ in range(draw.choice([6, 30, 120]))] + draw.choice([[], passage])
        for _ in range(draw.choice([1, 3, 9])):
            copy = [w if draw.random() > 0.01 else "new" for w in base]
            texts.append(" ".join(copy[: len(copy) - draw.randrange(3)]))
    words = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set() for w in words]
    table = spark.createDataFrame([(n, t, 0, "x") for n, t in enumerate(texts)], COLUMNS)
    want = _linked(sets, percent)
    got = ngram_join.link_documents(table, width, percent).collect()
    assert _sorted(got) == _sorted((n, len(s), f) for n, (s, f) in enumerate(zip(sets, want)))
    kept = ngram_join.keep_one_of_each(table, width, percent)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == set(want)
    assert ngram_join.link_documents(table.limit(0), width, percent).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_block_key(percent):
    draw = np.random.default_rng(percent)
    for size in [*range(4, 60)] * 12 + [100, 333, 1000, 3000] * 10:
        every = np.unique(draw.integers(0, 2**64, size, np.uint64))
        apart = size * (100 - percent) // 100  # as different as similar sets can be
        left = draw.integers(0, apart + 1)
        order = draw.permutation(size)
        a, b = np.sort(every[order[left:]]), np.sort(every[np.r_[order[:left], order[apart:]]])
        if apart:
            assert np.intersect1d(ngram_join.block_keys(a, percent), ngram_join.block_keys(b, percent)).size


def _vectors(spark, draw, groups=40):
    rows = [(-1, None, 0), (-2, [0.0] * 8, 0), (-3, [float("nan")] * 8, 0), (-4, [None] * 8, 0), (-5, [1.0] * 8, None)]
    for g in range(groups):
        base = draw.normal(size=8)
        rows += [(8 * g + k, [float(np.float32(v)) for v in base + draw.normal(size=8) * 0.05 * (k % 4)], g % 2) for k in range(8)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_projection_trees_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(projection_trees, "TILE_ROWS", 30)
    rows, table = _vectors(spark, np.random.default_rng(5))
    good = rows[5:]
    unit = np.array([r[1] for r in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98) & np.equal.outer([r[2] for r in good], [r[2] for r in good])
    got = {r.vec_id: r for r in projection_trees.near_duplicates(table, leaf_rows=60, spill=0.25).collect()}
    assert [got[r[0]].n_links for r in good] == (links.sum(axis=1) - 1).tolist()
    assert all(got[n].kept and not got[n].n_links for n in range(-5, 0))
    for k, r in enumerate(good):
        assert len({got[good[j][0]].component_id for j in np.flatnonzero(links[k])}) == 1
    assert projection_trees.near_duplicates(table.limit(0)).count() == 0


def test_pivot_search_finds_the_nearest(spark):
    rows, table = _vectors(spark, np.random.default_rng(6), 100)
    good = [r for r in rows if r[0] >= 0 or r[0] == -5]
    x, ids = np.array([r[1] for r in good]), np.array([r[0] for r in good])
    found = defaultdict(list)
    for r in sorted(pivot_search.nearest(table, every=20, k=5, least=200).collect()):
        found[r.query_id].append(r.vec_id)
    hits = []
    for k in np.flatnonzero(ids % 20 == 0):
        scores = x @ x[k]
        best = [i for i in ids[np.lexsort((ids, -scores))] if i != ids[k]][:5]
        hits.append(len({*best} & {*found[ids[k]]}) / 5)
    assert len(found) == len(hits) and np.mean(hits) >= 0.9
    assert pivot_search.nearest(table.limit(0)).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up prose; a third is shouted junk, and a fifth holds one of two made-up insults."""
    draw, rows, marks = random.Random(9), [], []
    for n in range(900):
        junk, rude = n % 3 == 0, n % 5 == 0
        words = [draw.choice("alpha beta gamma delta river stone light water".split()) for _ in range(60)]
        if rude:
            words[draw.randrange(60)] = draw.choice(["blorfing", "blorfed", "zwexel"])
        text = " ".join(w.upper() + "!!" if junk else w for w in words)
        rows.append((n, text, 0, "x"))
        marks.append((n, int(not junk), int(rude)))
    rows += [(None, None, None, None), (5000, "", 0, "")]
    return (spark.createDataFrame(rows, COLUMNS), spark.createDataFrame(marks + [(None, 1, 1), (3, None, None)],
            "doc_id long, quality int, toxic int"), marks)


def test_quality_on_held_out_labels(labelled):
    docs, labels, marks = labelled
    got = {r.doc_id: r for r in quality.score_documents(docs, labels).collect()}
    assert np.mean([got[d].predicted == q for d, q, _ in marks if got[d].held_out]) > 0.97
    assert all(got[d].held_out == (zlib.crc32(str(d).encode()) % 3 == 1) for d, _, _ in marks)
    assert Counter(r.score for r in quality.score_documents(docs, labels.limit(0)).collect()) == {0.5: docs.count()}
    assert quality.keep_good(docs, labels).columns == docs.columns


def test_toxicity_on_unseen_labels(labelled):
    docs, labels, marks = labelled
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels.where("doc_id % 2 = 0")).collect()}
    assert np.mean([got[d].is_toxic == bool(t) for d, _, t in marks if d % 2]) > 0.97
    assert not any(r.is_toxic for r in toxicity.score_toxicity(docs, labels.limit(0)).collect())
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns
