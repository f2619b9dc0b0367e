"""Sums and quantiles over blocks of numbers that stay on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark import RDD

#: The most partitions of blocks, since the driver adds up one set of sums for each.
PARTITIONS = 64
#: Ranges in which values are counted at once.
CELLS = 4096


def total(blocks: RDD, sums: Callable[[tuple], list[np.ndarray]]) -> list[np.ndarray]:
    """The arrays that ``sums`` returns for a block, added up over all blocks."""
    def part(some: Iterator[tuple]) -> Iterator[list[np.ndarray]]:
        added = None
        for block in some:
            new = sums(block)
            added = new if added is None else [a + b for a, b in zip(added, new)]
        if added is not None:
            yield added

    return [sum(x) for x in zip(*blocks.mapPartitions(part).collect())]


def quantiles(blocks: RDD, valued: Callable[[tuple], tuple[np.ndarray, np.ndarray]], share: float, groups: int,
              bound: float) -> np.ndarray:
    """The quantile ``share`` of each group's values, which lie within ``bound`` of 0.

    ``valued`` gives a block's values and their groups. Both neighbours of the quantile are
    found to within a ``CELLS ** 2``-th of the whole range.
    """
    def counts(grids: np.ndarray) -> np.ndarray:
        def of(block: tuple) -> list[np.ndarray]:
            values, group = valued(block)
            return [np.array([[np.bincount(np.searchsorted(grid, values[group == g], "right"), minlength=CELLS + 2)
                               for grid in pair] for g, pair in enumerate(grids)])]

        return total(blocks, of)[0].cumsum(axis=2)

    grids = np.tile(np.linspace(-bound, bound, CELLS + 1), (groups, 1, 1))
    below = counts(grids)
    at = np.maximum(below[:, 0, -1] - 1, 0) * share
    ranks = np.stack([np.floor(at), np.ceil(at)], axis=1)
    for last in (False, True):
        below = np.broadcast_to(below, (groups, 2, CELLS + 2))
        grids = np.broadcast_to(grids, (groups, 2, CELLS + 1))
        cell = np.clip((below <= ranks[:, :, None]).sum(axis=2), 1, CELLS)[:, :, None]
        low, high = (np.take_along_axis(grids, c, axis=2)[:, :, 0] for c in (cell - 1, cell))
        if not last:
            grids = np.linspace(low, high, CELLS + 1, axis=2)
            below = counts(grids)
    found = (low + high) / 2
    return found[:, 0] + (found[:, 1] - found[:, 0]) * (at % 1)
