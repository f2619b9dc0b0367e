"""Placement of documents into shards by a weighted hash tree.

A document descends from the root over region and rack to a shard. At each
level every child draws ``-ln(u) / weight`` with ``u`` hashed from the
document's id and the child's name, and the smallest draw wins. A child's draw
depends on nothing but its own name and weight, so a change of weights moves
documents only into or out of the subtrees whose weights changed. A shard that
joins in a region of its own takes documents only into itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractflow.llm.storage import numbered, stored


@dataclass(frozen=True)
class Leaf:
    """A shard, where it stands, and its share of the rows."""

    shard: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, regions: int = 2, racks: int = 2) -> list[Leaf]:
    """``shards`` equal shards dealt over ``regions`` with ``racks`` each."""
    return [Leaf(s, f"region{s % regions}", f"rack{s // regions % racks}") for s in range(shards)]


def grown(tree: list[Leaf]) -> list[Leaf]:
    """The tree with one more shard of the mean weight, in a new region."""
    shard = max(x.shard for x in tree) + 1
    return [*tree, Leaf(shard, f"region of shard {shard}", "rack0", sum(x.weight for x in tree) / len(tree))]


def place(key: Column, tree: list[Leaf]) -> Column:
    """The shard of ``key``, a column expression; a null key is placed like any other value."""

    def choose(leaves: list[Leaf], levels: list[str], path: str) -> Column:
        if not levels:
            return F.lit(leaves[0].shard)
        children: dict[str, list[Leaf]] = {}
        for x in leaves:
            children.setdefault(str(getattr(x, levels[0])), []).append(x)
        if len(children) == 1:
            name, below = next(iter(children.items()))
            return choose(below, levels[1:], f"{path}/{name}")
        draws = []
        for number, (name, below) in enumerate(children.items()):
            bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11)
            u = (bits + F.lit(0.5)) / F.lit(float(2**53))
            draws.append(F.struct((-F.log(u) / F.lit(sum(x.weight for x in below))).alias("draw"),
                                  F.lit(number).alias("child")))
        won = F.array_min(F.array(*draws))["child"]
        chosen = F
        for number, (name, below) in enumerate(children.items()):
            chosen = chosen.when(won == number, choose(below, levels[1:], f"{path}/{name}"))
        return chosen

    return choose(tree, ["region", "rack", "shard"], "").cast("int")


def shard_documents(docs: DataFrame, tree: list[Leaf]) -> DataFrame:
    """The whole documents with their shard, their slot there, and their shard once another shard has joined.

    Adds to the columns of ``docs``: ``shard``, ``slot`` (from 0 without gaps in each
    shard) and ``grown_shard``; columns that already have these names are replaced.
    Only ``doc_id`` and the tree decide on the shard. Rows that repeat a ``doc_id``
    share its shard in slots of their own. An empty table gives no rows.
    """
    rows = stored(docs.withColumns({"shard": place(F.col("doc_id"), tree),
                                    "grown_shard": place(F.col("doc_id"), grown(tree))}), "shards")
    return numbered(rows, "shard", ["doc_id", "text"], "slot").withColumn("slot", F.col("slot").cast("long"))
