"""Bounding boxes and the point-in-box range join.

Spark has no spatial range join: four bare inequalities plan as a
broadcast nested-loop join, which compares every point with every box. Here
the join becomes an equi-join on grid cells:

* each box is assigned to one level of a multi-level grid (cell size grows by
  ``fanout`` per level) where it spans at most ``max_span`` cells per axis,
  and is exploded to those cells;
* each point gets exactly one cell per level;
* (level, cell) is the equi-join key and the exact inclusive predicate is
  applied to the candidates.

A point has one cell per level and a box lives on one level, so every
(point, box) pair is found exactly once and no pair is produced twice. Wide
boxes move to coarser levels instead of exploding into many cells, so the
box side stays small however boxes are sized. The box side is broadcast only
after its row count is checked; past the bound both sides shuffle on the
cell key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractflow.functions.parsing import parse_number
from tractflow.operators.relational import BROADCAST_MAX_ROWS, bounded_broadcast

BOX_COLUMNS = ("min_lat", "max_lat", "min_long", "max_long")


def _finite(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def bounding_boxes(blocks: DataFrame, id_col: str = "blockCode", lat: str = "latitude",
                   lon: str = "longitude", prefix: int = 11,
                   key: str = "census_tract") -> DataFrame:
    """Point count and min/max of both coordinates per id prefix (a tract's box).

    NULL and NaN coordinates are ignored by the bounds; every row counts.
    """
    return blocks.groupBy(F.substring(F.col(id_col), 1, prefix).alias(key)).agg(
        F.count(F.lit(1)).alias("point_count"),
        F.min(_finite(lat)).alias("min_lat"), F.max(_finite(lat)).alias("max_lat"),
        F.min(_finite(lon)).alias("min_long"), F.max(_finite(lon)).alias("max_long"))


def count_points(df: DataFrame, lat: str = "latitude", lon: str = "longitude",
                 by: Sequence[Column | str] = (), name: str = "count") -> DataFrame:
    """Collapse rows to distinct (latitude, longitude, *by) with a row count.

    Coordinates are parsed from text; rows with either one blank or not a
    number are left out. Collapsing before the range join keeps a coordinate
    shared by many rows (one building, one station) to a single join row, and
    the count is combined map-side before the shuffle.
    """
    pts = df.select(parse_number(lat).alias("latitude"), parse_number(lon).alias("longitude"),
                    *by)
    pts = pts.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return pts.groupBy(*pts.columns).agg(F.count(F.lit(1)).alias(name))


def _grid_levels(boxes: DataFrame, cell: float | None, fanout: int, max_span: int) -> list[float]:
    side = F.greatest(F.col("max_lat") - F.col("min_lat"), F.col("max_long") - F.col("min_long"))
    stats = boxes.agg(F.percentile_approx(side, 0.5, 1000).alias("median"),
                      F.max(side).alias("max")).first()
    largest = float(stats["max"] or 0.0)
    if cell is None:
        cell = float(stats["median"] or 0.0)
    if cell <= 0.0:
        cell = largest / 64.0 if largest > 0.0 else 1e-6
    levels = [cell]
    # The coarsest level must hold the widest box within max_span cells per axis:
    # a box of side s spans at most s / c + 2 cells.
    while largest / levels[-1] + 2 > max_span:
        levels.append(levels[-1] * fanout)
    return levels


def _span(lo: str, hi: str, size: float) -> Column:
    return F.floor(F.col(hi) / F.lit(size)) - F.floor(F.col(lo) / F.lit(size)) + 1


def point_in_box_join(points: DataFrame, boxes: DataFrame, lat: str = "latitude",
                      lon: str = "longitude", box_key: str = "census_tract",
                      cell: float | None = None, fanout: int = 4, max_span: int = 4,
                      broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Inner join of points to every box holding them, all four edges inclusive.

    ``points`` needs double columns ``lat`` and ``lon``; ``boxes`` needs
    ``box_key`` and ``min_lat``, ``max_lat``, ``min_long``, ``max_long``. The
    result has the point columns plus ``box_key``. A point in two boxes gives
    two rows; a point in none gives none. ``cell`` defaults to the median box
    side, computed by one small aggregate over the boxes.
    """
    boxes = boxes.select(box_key, *BOX_COLUMNS).where(
        F.col("min_lat").isNotNull() & F.col("max_lat").isNotNull()
        & F.col("min_long").isNotNull() & F.col("max_long").isNotNull())
    levels = _grid_levels(boxes, cell, fanout, max_span)

    level = F.lit(len(levels) - 1)
    for k in range(len(levels) - 2, -1, -1):
        fits = ((_span("min_lat", "max_lat", levels[k]) <= max_span)
                & (_span("min_long", "max_long", levels[k]) <= max_span))
        level = F.when(fits, F.lit(k)).otherwise(level)
    size = F.element_at(F.array(*[F.lit(s) for s in levels]), level + 1)
    box_cells = (boxes.withColumn("_level", level).withColumn("_size", size)
                 .withColumn("_cy", F.explode(F.sequence(F.floor(F.col("min_lat") / F.col("_size")),
                                                          F.floor(F.col("max_lat") / F.col("_size")))))
                 .withColumn("_cx", F.explode(F.sequence(F.floor(F.col("min_long") / F.col("_size")),
                                                          F.floor(F.col("max_long") / F.col("_size")))))
                 .select("_level", "_cy", "_cx", box_key, *BOX_COLUMNS))
    box_cells, _ = bounded_broadcast(box_cells, broadcast_rows)

    point_cells = points.withColumn("_cell", F.explode(F.array(*[
        F.struct(F.lit(k).alias("_level"),
                 F.floor(F.col(lat) / F.lit(s)).alias("_cy"),
                 F.floor(F.col(lon) / F.lit(s)).alias("_cx"))
        for k, s in enumerate(levels)]))).select("*", "_cell.*").drop("_cell")

    inside = ((F.col(lat) >= F.col("min_lat")) & (F.col(lat) <= F.col("max_lat"))
              & (F.col(lon) >= F.col("min_long")) & (F.col(lon) <= F.col("max_long")))
    joined = point_cells.join(box_cells, ["_level", "_cy", "_cx"], "inner").where(inside)
    return joined.select(*points.columns, box_key)


def boxes_of_points(points: DataFrame, boxes: DataFrame, box_key: str = "census_tract") -> DataFrame:
    """Every row of ``points`` with the keys of all boxes that hold it, in a new column (``box_key`` and an s).

    A point outside all boxes keeps its row and has an empty array. Rows of ``points`` must differ.
    """
    pairs = point_in_box_join(points, boxes, box_key=box_key)
    none = points.withColumn(box_key, F.lit(None).cast("string"))
    return pairs.unionByName(none).groupBy(*points.columns).agg(F.collect_set(box_key).alias(f"{box_key}s"))


def count_in_boxes(pairs: DataFrame, weight: str, box_key: str = "census_tract",
                   by: Sequence[str] = (), name: str = "count") -> DataFrame:
    """Sum point weights per box (and ``by``) after the range join."""
    return pairs.groupBy(box_key, *by).agg(F.sum(weight).alias(name))

