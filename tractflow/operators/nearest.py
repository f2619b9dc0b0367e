"""The nearest of many places for every point on a sphere, without comparing all pairs.

Places and points are dealt to cubes around their position in space, so neither poles nor the date line
need care. Each place is copied to the neighbouring cubes; a point then meets all places within one cube
side. Points that find nothing so near go on to cubes eight times as wide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractflow.operators.relational import bounded_broadcast
from tractflow.session import cut_lineage

EARTH_RADIUS_M = 6_371_000.0
#: Places at most this much farther away than the nearest count as equally near.
TIE_M = 0.001


def distance_m(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Metres between two positions in degrees, along the sphere."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def closest(candidates: DataFrame, points: list[str], key: str) -> DataFrame:
    """For each point the ``key`` of its nearest candidate and ``distance_m``; among equally near ones the smallest key."""
    by_key = candidates.groupBy(*points, key).agg(F.min("distance_m").alias("distance_m"))
    listed = by_key.groupBy(*points).agg(F.min("distance_m").alias("distance_m"),
                                         F.collect_list(F.struct("distance_m", key)).alias("_all"))
    near = F.filter("_all", lambda c: c["distance_m"] <= F.col("distance_m") + TIE_M)
    return listed.select(*points, F.array_min(F.transform(near, lambda c: c[key])).alias(key), "distance_m")


def _cube(side: float) -> list[Column]:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    position = {"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)}
    return [F.floor(v / F.lit(side)).alias(name) for name, v in position.items()]


def nearest_places(points: DataFrame, places: DataFrame, key: str, first_m: float = 500.0) -> DataFrame:
    """Every row of ``points`` with the ``key`` of the nearest place and ``distance_m``.

    Both tables need ``latitude`` and ``longitude`` in degrees, without NULL or NaN. Rows of ``points`` must
    differ. Several places may share a key. Without places the result is empty. ``first_m`` is the first
    cube side; a point far from all places meets many of them, so such points should be few.
    """
    names, found, reach = points.columns, [], first_m
    places = places.select(key, F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "latitude", "longitude")
    shift = F.explode(F.array(*[F.struct(*[F.lit(d).alias(n) for d, n in zip((x, y, z), ("dx", "dy", "dz"))])
                                for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]))
    while True:
        everywhere = reach >= 2 * EARTH_RADIUS_M
        side = 2.0 if everywhere else reach / EARTH_RADIUS_M
        copies = places.select(key, "_lat", "_lon", *_cube(side)).withColumn("_d", shift).select(
            key, "_lat", "_lon", *[(F.col(f"_{a}") + F.col(f"_d.d{a}")).alias(f"_{a}") for a in "xyz"])
        copies, _ = bounded_broadcast(copies)
        met = points.select("*", *_cube(side)).join(copies, ["_x", "_y", "_z"])
        met = met.withColumn("distance_m", distance_m(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon")))
        near = closest(met, names, key)
        if everywhere:
            return reduce(DataFrame.unionByName, found, near)
        near = cut_lineage(near.where(F.col("distance_m") + TIE_M <= reach))
        found.append(near)
        points = cut_lineage(points.join(near, names, "left_anti"))
        if points.isEmpty():
            return reduce(DataFrame.unionByName, found)
        reach *= 8
