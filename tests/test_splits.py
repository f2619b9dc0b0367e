"""Exact quotas, disjoint and complete sides, independence from partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from tractflow.plans.split import assign_folds, grouped_split, stratified_split


def _rows(spark, sizes):
    data = []
    for stratum, n in sizes.items():
        for i in range(n):
            data.append((f"t{stratum}{i // 3}", i % 3 - 1, f"c{i}", stratum))
    return spark.createDataFrame(data, "census_tract string, relative_data_year int, "
                                       "complaint_type string, borough string")


def test_quotas_follow_largest_remainder(spark):
    df = _rows(spark, {"a": 50, "b": 30, "c": 20})
    for frame in (df, df.repartition(7), df.coalesce(1)):
        got = {r[0]: r[1] for r in stratified_split(frame).where(F.col("split") == "test")
               .groupBy("borough").count().collect()}
        assert got == {"a": 10, "b": 6, "c": 4}


def test_uneven_quotas_and_ties_by_stratum(spark):
    # n = 7, T = 2; every stratum has remainder, ties go to the first by name.
    df = _rows(spark, {"x": 3, "y": 2, "z": 2})
    got = {r[0]: r[1] for r in stratified_split(df).where(F.col("split") == "test")
           .groupBy("borough").count().collect()}
    assert sum(got.values()) == 2 and got.get("x") == 1 and got.get("y") == 1


def test_split_is_repeatable_and_complete(spark):
    df = _rows(spark, {"a": 40, "b": 25})
    a = sorted(tuple(r) for r in stratified_split(df).collect())
    b = sorted(tuple(r) for r in stratified_split(df.repartition(5)).collect())
    assert a == b and len(a) == 65


def test_grouped_split_keeps_tracts_whole(spark):
    df = _rows(spark, {"a": 45, "b": 45})
    split = grouped_split(df)
    sides = split.groupBy("census_tract").agg(F.countDistinct("split").alias("n"))
    assert sides.where(F.col("n") > 1).count() == 0
    tracts = df.select("census_tract").distinct().count()
    test_tracts = split.where(F.col("split") == "test").select("census_tract").distinct().count()
    assert test_tracts == -(-tracts // 5)


def test_folds_do_not_depend_on_partitioning(spark):
    df = _rows(spark, {"a": 60})
    a = sorted(tuple(r) for r in assign_folds(df).collect())
    b = sorted(tuple(r) for r in assign_folds(df.repartition(9)).collect())
    assert a == b
    assert {r[-1] for r in a} <= set(range(5))
