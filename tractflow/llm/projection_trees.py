"""Near-duplicate vectors through a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random
projection. Vectors close to a split go to both sides, so that close neighbours
part only rarely, and each further tree catches those that did. Vectors are
compared only where they share a leaf. A pair counts in the first leaf that it
shares, so counts stay exact over all trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractflow.llm.components import connected_components, spread_labels
from tractflow.llm.storage import stored
from tractflow.llm.vectors import matrix, usable

TILE_ROWS = 1536


@dataclass
class Forest:
    """``directions`` by tree and depth, ``splits`` by tree and node (heap order)."""

    directions: np.ndarray
    splits: np.ndarray
    spill: float

    def leaves(self, unit: np.ndarray) -> list[np.ndarray]:
        """Ascending numbers of the leaves that hold each unit vector, over all trees."""
        found: list[list[np.ndarray]] = [[] for _ in unit]
        trees, depth = self.directions.shape[:2]
        for t in range(trees):
            row, node = np.arange(len(unit)), np.ones(len(unit), np.int64)
            for level in range(depth):
                side = (unit @ self.directions[t, level])[row] - self.splits[t, node]
                low, high = side <= self.spill, side >= -self.spill
                row, node = np.r_[row[low], row[high]], np.r_[2 * node[low], 2 * node[high] + 1]
            order = np.lexsort((node, row))
            cuts = np.searchsorted(row[order], np.arange(1, len(unit)))
            for k, some in enumerate(np.split(node[order] + t * (2 << depth), cuts) if len(unit) else []):
                found[k].append(some)
        return [np.concatenate(x) for x in found]


def grow_forest(sample: np.ndarray, trees: int, depth: int, spill: float) -> Forest:
    """Random directions, split at the median of the sample's vectors in each node.

    All nodes of a level share a direction. A node without sample vectors splits at 0.
    """
    draw = np.random.default_rng(11)
    directions = draw.normal(size=(trees, max(1, depth), sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    splits = np.zeros((trees, 2 << depth))
    for t in range(trees):
        node = np.ones(len(sample), np.int64)
        for level in range(depth):
            side = sample @ directions[t, level]
            for k in np.unique(node):
                splits[t, k] = np.median(side[node == k])
            node = 2 * node + (side > splits[t, node])
    return Forest(directions[:, :depth], splits, spill)


def compare(rows: pa.Table, threshold: float, leaf: int, cross: bool) -> pa.Table:
    """Links within a leaf: for each row the number of its new partners and the smallest row that it hangs on."""
    unit = matrix(rows.column("embedding"))
    unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
    links = unit @ unit.T >= threshold
    np.fill_diagonal(links, False)
    if cross:  # rows of one tile meet in a pair of their own
        tile = rows.column("tile").to_numpy()
        links &= tile[:, None] != tile[None, :]
    lists = rows.column("leaves").combine_chunks()
    flat, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    row, earlier = np.repeat(np.arange(len(unit)), sizes), flat < leaf
    before, place = np.unique(flat[earlier], return_inverse=True)
    held = np.zeros((len(unit), len(before)), np.float32)
    held[row[earlier], place] = 1
    new = links & (held @ held.T == 0)
    linked = np.flatnonzero(links.any(axis=1))
    nodes = rows.column("node").to_numpy()
    first = spread_labels(links[np.ix_(linked, linked)])
    return pa.table({"node": nodes[linked], "partners": (new @ rows.column("copies").to_numpy())[linked],
                     "tied": nodes[linked][first]})


def near_duplicates(vectors: DataFrame, threshold: float = 0.98, trees: int = 5, leaf_rows: int = 1000,
                    spill: float = 0.04, sample_rows: int = 20_000) -> DataFrame:
    """Link vectors of equal ``label`` with a cosine of ``threshold`` or more.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest ``vec_id`` reachable by links) and ``kept`` (the row is that one) for
    every row. Vectors that are null or zero or hold a null or non-finite value, and rows
    without a label, are linked with nothing. Rows that repeat an id are vectors of
    their own. The trees are grown on up to ``sample_rows`` vectors and
    hold every one; their depth follows the largest label.
    """
    rows = vectors.select("vec_id", "label", "embedding").withColumn(
        "node", F.when(usable(F.col("embedding")) & F.col("label").isNotNull(), F.xxhash64("label", "embedding")))
    rows = stored(rows, "vectors")
    # Equal vectors are compared once.
    distinct = stored(rows.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies")), "distinct")
    sizes = distinct.groupBy("label", F.size("embedding").alias("length")).count()
    links = None
    for length, largest in sizes.groupBy("length").agg(F.max("count")).collect():
        links_here = _links(distinct.where(F.size("embedding") == length), int(largest), threshold, trees, leaf_rows,
                            spill, sample_rows)
        links = links_here if links is None else links.unionByName(links_here)
    if links is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    links = stored(links, "links")
    merged = connected_components(links.select(F.col("node").alias("a"), F.col("tied").alias("b")))
    partners = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    found = (distinct.select("node", "copies").join(partners, "node", "left").join(merged, "node", "left")
             .select("node", (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "node").alias("set")))
    every = rows.select("vec_id", "node").join(found, "node", "left")
    lowest = every.where("set is not null").groupBy("set").agg(F.min("vec_id").alias("lowest"))
    component = F.coalesce("lowest", "vec_id")
    return every.join(lowest, "set", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def _links(distinct: DataFrame, largest: int, threshold: float, trees: int, leaf_rows: int, spill: float,
           sample_rows: int) -> DataFrame:
    sample = matrix(distinct.orderBy("node").limit(sample_rows).select("embedding").toArrow().column("embedding"))
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    depth = max(0, int(np.ceil(np.log2(largest / leaf_rows))))
    forest = grow_forest(sample, trees, depth, spill)

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = matrix(batch.column("embedding"))
            leaves = forest.leaves(unit / np.linalg.norm(unit, axis=1, keepdims=True)) if len(unit) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int64()))],
                                             [*batch.schema.names, "leaves"])

    placed = stored(distinct.mapInArrow(
        descend, "node long, label int, embedding array<float>, copies long, leaves array<long>"), "leaves")
    held = placed.select("*", F.explode("leaves").alias("leaf"))
    # A crowded leaf is cut into tiles by hash; every pair of tiles is compared.
    tiles = held.groupBy("label", "leaf").agg(F.ceil(F.count("*") / TILE_ROWS).alias("tiles"))
    own = F.pmod("node", "tiles")
    paired = (held.join(tiles, ["label", "leaf"]).withColumn("tile", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
              .withColumn("left", F.least("tile", "other")).withColumn("right", F.greatest("tile", "other")))

    def meet(key: tuple, rows: pa.Table) -> pa.Table:
        _, leaf, left, right = (x.as_py() for x in key)
        return compare(rows, threshold, leaf, left != right)

    return (paired.select("label", "leaf", "left", "right", "tile", "node", "copies", "leaves", "embedding")
            .groupBy("label", "leaf", "left", "right").applyInArrow(meet, "node long, partners long, tied long"))
