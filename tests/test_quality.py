"""Sparse-column threshold, dropping helpers and stratum keys."""

from __future__ import annotations

from tractflow.plans.features import drop_low_variance, stratum_key
from tractflow.plans.quality import drop_sparse, sparse_columns


def test_sparse_threshold_is_strict(spark):
    rows = [(None if i < 5 else 1.0, None if i < 6 else 2.0, float(i)) for i in range(100)]
    df = spark.createDataFrame(rows, "five double, six double, full double")
    report = {r["column_name"]: r["null_fraction"] for r in sparse_columns(df).collect()}
    assert report == {"six": 0.06}
    assert drop_sparse(df).columns == ["five", "full"]


def test_low_variance_columns_are_dropped_only_on_request(spark):
    rows = [(1.0, float(i % 2), float(i)) for i in range(40)]
    df = spark.createDataFrame(rows, "constant double, binary double, spread double")
    assert drop_low_variance(df, ["constant", "binary", "spread"]).columns == ["binary", "spread"]
    assert df.columns == ["constant", "binary", "spread"]


def test_stratum_key_concatenates_indicators(spark):
    df = spark.createDataFrame([(0.0, 1.0, 0.0), (1.0, 0.0, 0.0)], "a double, b double, c double")
    assert [r[0] for r in df.select(stratum_key(["a", "b", "c"])).collect()] == ["010", "100"]
