"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractflow.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node on an edge (``a``, ``b``).

    Edges are rewired until each node hangs on its component's smallest node
    (alternating large-star and small-star steps). Every step is a grouped
    minimum and a join, so a node with very many neighbours is no bottleneck, and
    each round is written to the shared folder. Loops and repeated edges are
    allowed; no edge may hold a null.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, state = stored(edges, "edges"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        # Large star: neighbours above a node move to the lowest node around it.
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Small star: so do the node itself and its neighbours below.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                             F.col("low").alias("b")).where("a != b").distinct())
        edges = stored(small, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now


def spread_labels(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix the first row that it is connected with."""
    first = np.arange(len(links))
    while True:  # each row takes the smallest label around it, then that label's own
        new = np.array([min(k, first[x].min()) if x.any() else k for k, x in zip(first.tolist(), links)], np.int64)
        new = new[new] if len(new) else new
        if (new == first).all():
            return first
        first = new
