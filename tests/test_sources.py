"""Delimited scans, partitioned writes, partition pruning and CSV round trips."""

from __future__ import annotations

import gzip
import os
import tempfile

from pyspark.sql import functions as F

from tractflow.plans import setup
from tractflow.plans.features import save_encoded_csv
from tractflow.sources.tables import read_delimited, register_table, write_delimited
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

SCHEMA = StructType([StructField("name", StringType()), StructField("n", IntegerType()),
                     StructField("note", StringType())])


def test_delimited_edge_cases(spark):
    folder = tempfile.mkdtemp(prefix="tsv-")
    # Made-up rows for the test: a blank field, a short row, an extra field, text in an int column.
    lines = ["name\tn\tnote", "a\t1\t", "b\t2", "c\t3\tx\textra", "d\tabc\ty", 'e\t5\t"quoted']
    with open(os.path.join(folder, "part1.tsv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    with gzip.open(os.path.join(folder, "part2.tsv.gz"), "wt") as f:
        f.write("name\tn\tnote\nf\t6\tz\n")
    rows = {r["name"]: (r["n"], r["note"]) for r in
            read_delimited(spark, folder, SCHEMA, sep="\t").collect()}
    assert rows == {"a": (1, None), "b": (2, None), "c": (3, "x"), "d": (None, "y"),
                    "e": (5, '"quoted'), "f": (6, "z")}


def test_quoted_text_keeps_every_value(spark):
    # Made-up values with everything that delimited text could trip over.
    odd = ['a,b', 'a\tb', '"', '""', 'say "x", "y"', "line\nbreak", "mac\rbreak", "dos\r\nbreak", "  outer  ", "\t", "\n", "back\\slash",
           '\\"', "'", "#no comment", "日本 \U0001f600 é", "\u2028\u0085\xa0", "NaN", "null", "name", "", None, "\x01\x1f", "x" * 70_000]
    rows = [(v, n, odd[-1 - n]) for n, v in enumerate(odd)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for sep, packed in ((",", "none"), ("\t", "gzip")):
        folder = tempfile.mkdtemp(prefix="quoted-") + "/files"
        write_delimited(df, folder, sep, packed)
        register_table(spark, "default", "quoted_source", SCHEMA, folder, sep=sep, quoted=True)
        back = sorted(((r.n, r.name or "", r.note or "") for r in spark.table("default.quoted_source").collect()))
        assert back == sorted((n, v or "", w or "") for v, n, w in rows)


def test_register_table_twice_replaces(spark):
    folder = tempfile.mkdtemp(prefix="tbl-")
    with open(os.path.join(folder, "p.tsv"), "w") as f:
        f.write("name\tn\tnote\nq\t1\tw\n")
    for _ in range(2):
        assert register_table(spark, "default", "tiny_source", SCHEMA, folder, sep="\t")
    assert spark.table("default.tiny_source").count() == 1


def test_partitioned_copy_replaces_and_prunes(spark, odd):
    crime = spark.read.parquet(f"{odd}/crime.parquet")
    path = tempfile.mkdtemp(prefix="crime-") + "/copy"
    for _ in range(2):
        copy = setup.write_crime_partitioned(spark, crime, "crime_copy_test", path)
    assert copy.count() == crime.count()
    assert copy.columns[-2:] == ["law_cat_cd", "borough"]
    blank_or_null = crime.where(F.col("borough").isNull() | (F.col("borough") == "")).count()
    assert copy.where(F.col("borough").isNull()).count() == blank_or_null
    probe = setup.crime_probe_ci(copy)
    plan = probe._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "law_cat_cd" in plan.split("PartitionFilters")[1][:200]
    assert probe.count() == setup.crime_probe_ci(crime).count()


def test_encoded_csv_round_trip(spark):
    df = spark.createDataFrame([(1.0, 0.1 + 0.2, "x y", None), (0.0, -1e-17, "z", 3)],
                               "a double, b double, c string, d int")
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    for _ in range(2):
        back = save_encoded_csv(spark, df, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
