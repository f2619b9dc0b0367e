"""Results follow the sources, and odd values have a defined result."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F
from tractflow import jobs
from tractflow.functions.parsing import parse_integer, parse_number, parse_us_date
from tractflow.plans import split
from tractflow.plans.features import one_hot


def test_outputs_of_two_source_folders_stay_apart(spark, sf001, sf0001):
    small = jobs.abt_stratified_split(spark, sf0001)
    before = small.count()
    assert jobs.abt_stratified_split(spark, sf001).count() != before
    assert small.count() == before


def test_only_whole_numbers_and_dates_are_read(spark):
    values = ["12", "12\n", "1/5/2019", "001/5/2019", "1/5/+20190", "1/5/2019\n", "2/30/2019"]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(
        "v", parse_number("v").alias("n"), parse_integer("v").alias("i"), F.year(parse_us_date("v")).alias("y")).collect()
    assert [(r.v, r.n, r.i, r.y) for r in rows if r.n is not None or r.i is not None or r.y is not None] == [
        ("12", 12.0, 12, None), ("1/5/2019", None, None, 2019)]


def test_missing_category_has_zero_in_every_indicator(spark):
    rows = one_hot(spark.createDataFrame([("a", 1), (None, 2)], "kind string, n int"), ["kind"]).orderBy("n").collect()
    assert [r["kind_a"] for r in rows] == [1.0, 0.0]


def test_rows_without_a_tract_take_one_side(spark):
    rows = spark.createDataFrame([(t,) for t in [None, None, "1", "2", "3", "3"]], "census_tract string")
    sides = split.grouped_split(rows).groupBy("census_tract").agg(F.collect_set("split").alias("s")).collect()
    assert len(sides) == 4 and all(len(r.s) == 1 for r in sides)
