"""Parsing, keys, pivots and the grid range join against brute force."""

from __future__ import annotations

import itertools
import random


from tractflow.functions.parsing import area_key, parse_number, parse_us_date, year_label
from tractflow.operators.relational import count_by, pivot_sum
from tractflow.operators.spatial import point_in_box_join


def test_us_dates(spark):
    df = spark.createDataFrame([(s,) for s in ["01/05/2019", "1/5/2019", "02/30/2019", "",
                                                None, "1/5/19", "00/00/0000", "2/29/2020"]],
                               "s string")
    got = [r[0] for r in df.select(parse_us_date("s").cast("string")).collect()]
    assert got == ["2019-01-05", "2019-01-05", None, None, None, None, None, "2020-02-29"]


def test_numbers(spark):
    df = spark.createDataFrame([(s,) for s in ["40.5", "-73.9", "s", "", None, " 1", "NaN",
                                                "1e3", ".5", "7"]], "s string")
    got = [r[0] for r in df.select(parse_number("s")).collect()]
    assert got == [40.5, -73.9, None, None, None, None, None, None, 0.5, 7.0]


def test_area_key_merges_case_and_nulls_blank(spark):
    df = spark.createDataFrame([("BRONX",), ("Bronx",), ("",), (None,), ("Staten Island",)],
                               "b string")
    counts = {r[0]: r[1] for r in count_by(df, [area_key("b").alias("b")]).collect()}
    assert counts == {"bronx": 2, None: 2, "staten island": 1}


def test_year_label_is_null_without_category(spark):
    df = spark.createDataFrame([(2019, "FELONY"), (2019, ""), (2019, None)], "y int, c string")
    assert [r[0] for r in df.select(year_label("y", "c")).collect()] == ["2019 - FELONY", None, None]


def test_pivot_fills_zero_and_drops_null_keys(spark):
    df = spark.createDataFrame([("a", -1, 3), ("a", 0, 4), ("b", 0, 5), (None, 0, 9),
                                ("b", 7, 1)], "k string, r int, n long")
    wide = pivot_sum(df, "k", "r", [-1, 0], {"n": "n"})
    assert wide.columns == ["k", "n_m1", "n_0"]
    assert sorted(tuple(r) for r in wide.collect()) == [("a", 3, 4), ("b", 0, 5)]


def _brute(points, boxes):
    out = []
    for (lat, lon, pid), (bid, a, b, c, d) in itertools.product(points, boxes):
        if a <= lat <= b and c <= lon <= d:
            out.append((pid, bid))
    return sorted(out)


def test_grid_join_equals_plain_range_join(spark):
    rnd = random.Random(7)
    boxes = [("edge", 0.0, 1.0, 0.0, 1.0), ("overlap", 0.9, 2.0, 0.9, 2.0),
             ("zero", 5.0, 5.0, 5.0, 5.0), ("negative", -3.5, -1.0, -74.3, -73.7),
             ("wide", -50.0, 50.0, -60.0, 60.0), ("thin", 3.0, 3.0001, -10.0, 10.0)]
    for i in range(40):
        lat, lon = rnd.uniform(-5, 5), rnd.uniform(-75, 5)
        boxes.append((f"r{i}", lat, lat + rnd.uniform(0, 0.8), lon, lon + rnd.uniform(0, 0.8)))
    points = [(1.0, 1.0, "corner"), (0.95, 0.95, "both"), (5.0, 5.0, "zero"), (2.5, 2.5, "none"),
              (-1.0, -73.7, "negedge"), (3.00005, 0.0, "thin"), (100.0, 100.0, "far")]
    points += [(rnd.uniform(-6, 6), rnd.uniform(-76, 6), f"p{i}") for i in range(400)]
    pdf = spark.createDataFrame(points, "latitude double, longitude double, pid string")
    bdf = spark.createDataFrame(boxes, "census_tract string, min_lat double, max_lat double, "
                                       "min_long double, max_long double")
    joined = point_in_box_join(pdf, bdf)
    got = sorted((r["pid"], r["census_tract"]) for r in joined.collect())
    assert got == _brute(points, boxes)
    # an explicit tiny cell forces many levels; the answer must not change
    got_fine = sorted((r["pid"], r["census_tract"])
                      for r in point_in_box_join(pdf, bdf, cell=0.001).collect())
    assert got_fine == got


def test_grid_join_plans_no_nested_loop(spark):
    pdf = spark.createDataFrame([(0.5, 0.5)], "latitude double, longitude double")
    bdf = spark.createDataFrame([("t", 0.0, 1.0, 0.0, 1.0)],
                                "census_tract string, min_lat double, max_lat double, "
                                "min_long double, max_long double")
    plan = point_in_box_join(pdf, bdf)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan
    assert "HashJoin" in plan


def test_grid_join_without_broadcast_gives_the_same_pairs(spark):
    rnd = random.Random(3)
    boxes = [(f"b{i}", lat, lat + rnd.uniform(0, 1), lon, lon + rnd.uniform(0, 1))
             for i, (lat, lon) in enumerate((rnd.uniform(0, 5), rnd.uniform(0, 5)) for _ in range(30))]
    points = [(rnd.uniform(0, 6), rnd.uniform(0, 6), f"p{i}") for i in range(300)]
    pdf = spark.createDataFrame(points, "latitude double, longitude double, pid string")
    bdf = spark.createDataFrame(boxes, "census_tract string, min_lat double, max_lat double, "
                                       "min_long double, max_long double")
    joined = point_in_box_join(pdf, bdf, broadcast_rows=0)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan
    got = sorted((r["pid"], r["census_tract"]) for r in joined.collect())
    assert got == _brute(points, boxes)


def test_complaint_counts_combine_before_the_shuffle(spark, sf001):
    from tractflow.plans.aggregates import complaints_by_borough_year_type
    from tractflow.sources.tables import read_source

    df = complaints_by_borough_year_type(read_source(spark, sf001, "crime"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    scan = plan[plan.index("ReadSchema"):]
    assert "ReadSchema: struct<cmplnt_fr_dt:string,law_cat_cd:string,borough:string>" in scan
