"""Documents whose word n-gram sets are nearly equal, by a blocked sparse matrix product.

Overlaps of n-gram sets are the product of the document by n-gram incidence
matrix with its transpose. Set sizes alone rule out most of it:

* The sizes of two sets say in how many n-grams they may differ and still be
  similar. With the columns dealt into more blocks than that, similar sets agree
  on a whole block. Documents that merely share a passage hardly ever do.
* Rows connected in this way are multiplied, a block of columns at a time.
  Pairs whose count so far plus what is left can't reach the overlap that their
  sizes require are discarded.

Equal sets are one row of the matrix. Large connected groups are cut into
tiles of rows, and only tiles of similar set sizes meet. A tile returns each
row's link to its group, not all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractflow.llm.components import connected_components, spread_labels
from tractflow.llm.shingles import mixed, shingle_sets
from tractflow.llm.storage import stored

#: Between the sizes of neighbouring levels, or more if similar sets may differ more.
LEVEL_RATIO = 1.5
#: Blocks of columns for each n-gram in which similar sets of a level may differ.
BLOCKS = 1.2
TILE_ROWS = 1024
TILE_NGRAMS = 2_000_000
COLUMNS_AT_ONCE = 4096


def block_keys(ngrams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a sorted set, one of which it shares with every other set of ``percent`` similarity.

    A key stands for the set's n-grams in one block of columns. Sets of a level of
    sizes share the blocks; a set that could have a smaller partner on the level
    below signs there too. Of two similar sets at most ``apart`` blocks differ, so
    the first ``apart + 1`` of each, fullest blocks first, have one in common. Should a
    set fill too few blocks for that, single n-grams are keys as well.
    """
    size, keys = len(ngrams), [np.zeros(0, np.uint64)]
    apart = size * (100 - percent) // percent
    ratio = max(LEVEL_RATIO, 101 / percent)
    for level in {int(math.log(x) / math.log(ratio)) for x in (size, -(-size * percent // 100)) if x}:
        most = (ratio ** (level + 1) + 1) * (100 - percent) / percent
        if most < 1:  # sets this small are equal or not similar
            continue
        salt, blocks = mixed(np.array([level], np.uint64)), np.uint64(BLOCKS * most + 2)
        block = ((ngrams >> np.uint64(32)) * blocks) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(block, prepend=blocks))
        found = mixed(np.add.reduceat(mixed(ngrams ^ salt), starts))
        if len(found) > apart:
            filled = np.diff(starts, append=size)
            keys.append(found[np.lexsort((found, -filled))[: apart + 1]])
        else:
            keys += [found, mixed(ngrams[: size - -(-size * percent // 100) + 1] + salt)]
    return np.concatenate(keys)


def set_rows(sets: list[np.ndarray]) -> list[int | None]:
    """A number for each set's content; None for an empty set."""
    return [int(mixed(mixed(s).sum(keepdims=True) + np.uint64(len(s))).view(np.int64)[0]) if len(s) else None for s in sets]


def linked_rows(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the place of the first set that it is linked with, directly or through others."""
    sizes, first = np.array([len(s) for s in sets], np.int64), np.arange(len(sets))
    column = np.unique(np.concatenate(sets), return_inverse=True)[1]
    row, alive = np.repeat(first, sizes), first
    needed = -(-(sizes[:, None] + sizes) * percent // (100 + percent))
    np.fill_diagonal(needed, np.iinfo(np.int64).max)
    while True:  # columns of a single row never count; rows that can't reach any bound go
        shared = np.bincount(column)[column] > 1
        row, column = row[shared], column[shared]
        rest = np.bincount(row, minlength=len(sets))[alive]
        able = (np.minimum(rest[:, None], rest) >= needed[np.ix_(alive, alive)]).any(axis=1)
        if able.all():
            break
        alive = alive[able]
        stays = np.isin(row, alive)
        row, column = row[stays], column[stays]
    if not len(alive):
        return first
    order = np.argsort(column, kind="stable")
    row, column = np.searchsorted(alive, row[order]), np.cumsum(np.diff(column[order], prepend=column[order[0]]) > 0)
    needed, overlap = needed[np.ix_(alive, alive)], np.zeros((len(alive), len(alive)), np.float32)
    for start in range(0, int(column[-1]) + 1, COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, (start, start + COLUMNS_AT_ONCE))
        open_rows = np.flatnonzero((overlap + np.minimum(rest[:, None], rest) >= needed).any(axis=1))
        block = np.zeros((len(alive), int(column[b - 1]) - start + 1), np.float32)
        block[row[a:b], column[a:b] - start] = 1
        overlap[np.ix_(open_rows, open_rows)] += block[open_rows] @ block[open_rows].T
        rest = rest - np.bincount(row[a:b], minlength=len(alive))
    first[alive] = alive[spread_labels(overlap >= needed)]
    return first


def _tiles(rows: DataFrame, percent: int) -> DataFrame:
    """Add the tile pairs (``left``, ``right``) in which a row of its ``group`` is multiplied."""
    band = F.floor(F.log("n_shingles") / F.lit(math.log(100 / percent) * 1.000001)).cast("long")
    rows = rows.withColumn("band", band)
    parts = F.greatest(F.ceil(F.col("rows") / TILE_ROWS), F.ceil(F.col("ngrams") / TILE_NGRAMS))
    bands = rows.groupBy("group", "band").agg(F.count("*").alias("rows"), F.sum("n_shingles").alias("ngrams"))
    groups = (bands.groupBy("group").agg(
        F.sum("rows").alias("rows"), F.sum("ngrams").alias("ngrams"),
        F.collect_list(F.struct("band", parts.alias("parts"))).alias("bands"))
        .select("group", (parts <= 1).alias("whole"), F.when(parts > 1, F.col("bands")).alias("bands")))
    own = F.expr("shiftleft(band, 32) + pmod(node, element_at(filter(bands, x -> x.band = band), 1).parts)")
    near = F.expr("flatten(transform(filter(bands, x -> abs(x.band - band) <= 1), "
                  "x -> transform(sequence(0L, x.parts - 1), p -> shiftleft(x.band, 32) + p)))")
    return (rows.join(groups, "group").withColumn("own", F.when(F.col("whole"), F.lit(0)).otherwise(own))
            .withColumn("other", F.explode(F.when(F.col("whole"), F.array(F.lit(0).cast("long"))).otherwise(near)))
            .select("group", "doc_id", "text_key", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right")))


def _linked(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles`` and ``set`` of every row; linked rows share a ``set``, null if they have no words."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column("text"), width):
                keys = [block_keys(s, percent).view(np.int64) for s in sets]
                ends = np.cumsum([0, *map(len, keys)])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, len(sets)) for c in ("doc_id", "text_key")),
                     pa.array([len(s) for s in sets], pa.int64()), pa.array(set_rows(sets), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys)))],
                    ["doc_id", "text_key", "n_shingles", "node", "keys"])

    signed = stored(docs.mapInArrow(sign, "doc_id long, text_key long, n_shingles long, node long, keys array<long>"), "ngrams")

    # Rows that agree on a block, each tied to the smallest of them. Keys are dealt out once, for the smallest and for the ties.
    keyed = (signed.where("node is not null").select("node", F.explode("keys").alias("key"))
             .where("key is not null").repartition("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    ties = keyed.join(shared.select("key", "low"), "key").where("node != low").select(F.col("node").alias("a"), F.col("low").alias("b"))
    groups = connected_components(ties).select("node", F.col("component").alias("group"))

    # One document stands for each set; its text goes to the tiles of its group.
    chosen = (signed.where("node is not null").groupBy("node", "n_shingles")
              .agg(F.min(F.struct("doc_id", "text_key")).alias("row")).join(groups, "node")
              .select("node", "n_shingles", "group", "row.*"))
    tiles = _tiles(chosen, percent).groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("group", "left", "right")).alias("tiles"))
    wanted = tiles.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "tiles")
    texts = (docs.join(wanted, (F.col("text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")))
             .select("text", "tiles"))

    def multiply(tile: pa.Table) -> pa.Table:
        sets = [x for texts in tile.column("text").chunks for _, some in shingle_sets(texts, width) for x in some]
        nodes, place = np.unique(np.array(set_rows(sets), np.int64), return_index=True)
        linked = linked_rows([sets[k] for k in place.tolist()], percent)
        return pa.table({"a": nodes, "b": nodes[linked]})

    # Texts travel instead of n-grams: they take a fraction of the space.
    links = (texts.select("text", F.explode("tiles").alias("tile")).select("tile.*", "text")
             .groupBy("group", "left", "right").applyInArrow(multiply, "a long, b long"))
    merged = connected_components(links)

    return signed.drop("keys").join(merged, "node", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component", "node").alias("set"))


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles`` (size of the set) and ``component_id`` (smallest
    ``doc_id`` reachable by links) for every row. Null, empty and blank texts have an
    empty set and are linked with nothing. Rows that repeat an id are
    documents of their own. Other columns are ignored.
    """
    rows = _linked(docs, width, percent)
    lowest = rows.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("lowest"))
    return rows.join(lowest, "set", "left").select("doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, unchanged, without those linked to a row with a smaller ``doc_id``.

    A row without an id stays only if its group has no other. Texts without words all stay, but of
    rows with the same id and text only one does.
    """
    rows = stored(_linked(docs, width, percent), "linked")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    kept = (rows.where("set is not null").groupBy("set").agg(first).select("first.doc_id", "first.text_key")
            .unionByName(rows.where("set is null").select("doc_id", "text_key").distinct())
            .select(F.struct("doc_id").alias("_id"), F.col("text_key").alias("_text")))
    # A struct is never null, so rows without an id meet in a plain join, and the texts travel once for join and duplicates.
    return (docs.withColumn("_id", F.struct("doc_id")).withColumn("_text", F.xxhash64("text")).join(kept, ["_id", "_text"])
            .dropDuplicates(["_id", "_text"]).select(*docs.columns))
