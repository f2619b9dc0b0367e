"""Shared fixtures: one local Spark session, the test-data folders and DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from tractflow.session import build_session

SOURCE_TABLES = ["census", "census_block", "crime", "evictions", "grad_outcomes", "hs_info", "jobs"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="tractflow-tests", shuffle_partitions=8,
                            spark_driver_memory="8g")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tractflow-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}") + 0.0
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(values) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in values), key=repr)


DUCK_TYPES = {"string": "VARCHAR", "int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE",
              "boolean": "BOOLEAN", "date": "DATE", "array<double>": "DOUBLE[]"}


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql: str, check_types: bool = True, ordered_by: str | None = None):
    """Spark DataFrame equals the SQL result: names, types, row count and row multiset."""
    rel = con.sql(sql)
    assert df.columns == rel.columns, (df.columns, rel.columns)
    if check_types:
        spark_types = [DUCK_TYPES.get(f.dataType.simpleString(), f.dataType.simpleString())
                       for f in df.schema.fields]
        duck_types = [str(t) for t in rel.types]
        assert spark_types == duck_types, list(zip(df.columns, spark_types, duck_types))
    got = [tuple(r) for r in df.collect()]
    want = rel.fetchall()
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(rows_of(got), rows_of(want)):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            assert _close(a, b), (g, w)
    if ordered_by:
        i = df.columns.index(ordered_by)
        keys = [r[i] for r in got]
        assert keys == sorted(keys, key=lambda k: (k is None, k))
    return got
