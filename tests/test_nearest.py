"""The nearest place of every point equals a comparison with all places."""

from __future__ import annotations

import math
import random

from tractflow.operators.nearest import TIE_M, nearest_places


def _metres(a, b):
    (lat, lon), (other_lat, other_lon) = [[math.radians(v) for v in p] for p in (a, b)]
    h = (math.sin((other_lat - lat) / 2) ** 2
         + math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2)
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_places_equal_brute_force(spark):
    draw = random.Random(3)
    near = lambda spread: (40.7 + draw.uniform(-spread, spread), -74 + draw.uniform(-spread, spread))
    # Two places at one spot tie; others lie at the date line and a pole.
    places = [("b", 40.7, -74.0), ("a", 40.7, -74.0), ("line", 10.0, 179.99), ("pole", 89.9, 0.0)]
    places += [(f"p{i % 20:02}", *near(0.05)) for i in range(60)]
    points = {(40.7, -74.0), (10.0, -179.99), (90.0, 120.0), (0.0, 0.0), (-40.7, 106.0)}
    points |= {near(spread) for spread in (0.01, 0.1, 1.0, 10.0) for _ in range(30)}
    got = nearest_places(spark.createDataFrame([(*p, i) for i, p in enumerate(points)], "latitude double, longitude double, n int"),
                         spark.createDataFrame(places, "name string, latitude double, longitude double"), "name").collect()
    assert sorted(r["n"] for r in got) == list(range(len(points)))
    for r in got:
        found = [(_metres((r["latitude"], r["longitude"]), p[1:]), p[0]) for p in places]
        least = min(found)[0]
        assert abs(r["distance_m"] - least) < 1e-3
        assert r["name"] == min(name for d, name in found if d <= least + TIE_M)


def test_no_points_or_no_places(spark):
    one = spark.createDataFrame([(1.0, 2.0)], "latitude double, longitude double")
    places = spark.createDataFrame([("a", 1.0, 2.0)], "name string, latitude double, longitude double")
    assert nearest_places(one.limit(0), places, "name").count() == 0
    assert nearest_places(one, places.limit(0), "name").count() == 0
