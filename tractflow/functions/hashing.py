"""Keyed hashes for repeatable sampling, splitting and fold assignment.

A keyed hash depends only on a seed and the row's key text, never on
partitioning, row order or the cluster, so a split or sample can be rebuilt
anywhere and tasks that are retried after an executor loss choose the same
rows. The value is the first 8 hex digits of ``md5('<seed>:<text>')`` read as
an unsigned 32-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 4294967296.0  # 2**32


def keyed_hash(seed: str, text) -> Column:
    """Unsigned 32-bit hash of ``seed:text`` as a long."""
    text = F.col(text) if isinstance(text, str) else text
    digest = F.md5(F.concat(F.lit(f"{seed}:"), text))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def keyed_uniform(seed: str, text) -> Column:
    """The keyed hash scaled to [0, 1)."""
    return keyed_hash(seed, text).cast("double") / F.lit(HASH_RANGE)


def row_key(*cols) -> Column:
    """Key text of a row: the columns as text joined by ``'|'`` (NULL as empty)."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
             for c in cols]
    return F.concat_ws("|", *parts)
