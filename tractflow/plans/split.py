"""Repeatable train/test splits and cross-validation folds.

Rows are ordered by a keyed hash of their key text, so a split depends only
on the data and the seed - not on partitioning, row order or retries.

The stratified split meets exact quotas without ranking a whole stratum in
one task: rows are counted per (stratum, hash bucket), running totals over
that small table say how many rows precede each bucket, and only the rows
inside a bucket are ranked. A stratum holding a third of the table is still
spread over thousands of buckets.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractflow.functions.hashing import keyed_hash, row_key
from tractflow.operators.relational import bounded_broadcast

KEY_COLUMNS = ["census_tract", "relative_data_year", "complaint_type"]
SPLIT_SEED = "1699"
FOLD_SEED = "42"
TEST_FRACTION = 0.2
HASH_BITS = 32


def _ratio(fraction: float) -> tuple[int, int]:
    r = Fraction(fraction).limit_denominator(1_000_000)
    return r.numerator, r.denominator


def stratum_quotas(counts: DataFrame, stratum: str, test_fraction: float) -> DataFrame:
    """Exact test quota per stratum from per-stratum row counts ``n_s``.

    ``T = ceil(fraction * n)``; stratum ``s`` gets ``floor(T n_s / n)`` and the
    leftover rows go one each to the largest remainders, ties by stratum
    ascending. All arithmetic is on integers. ``counts`` holds one row per
    stratum, so the windows here run over a handful of rows.
    """
    num, den = _ratio(test_fraction)
    everything = Window.partitionBy()
    q = counts.withColumn("_n", F.sum("n_s").over(everything))
    q = q.withColumn("_t", F.floor((F.col("_n") * num + (den - 1)) / den).cast("long"))
    q = q.withColumn("_base", F.floor(F.col("_t") * F.col("n_s") / F.col("_n")).cast("long"))
    q = q.withColumn("_rem", F.col("_t") * F.col("n_s") - F.col("_base") * F.col("_n"))
    q = q.withColumn("_left", F.col("_t") - F.sum("_base").over(everything))
    order = Window.orderBy(F.col("_rem").desc(), F.col(stratum).asc_nulls_first())
    q = q.withColumn("_pos", F.row_number().over(order))
    return q.select(stratum, (F.col("_base") + (F.col("_pos") <= F.col("_left")).cast("long"))
                    .alias("quota"))


def first_by_hash(df: DataFrame, stratum: str, key_text: Column, seed: str, quotas: DataFrame,
                  bucket_bits: int = 12) -> DataFrame:
    """Flag (``_selected``) the ``quota`` rows per stratum with the smallest keyed hash.

    Ties on the hash are broken by the key text. Returns ``df`` with the flag.
    """
    shift = 2 ** (HASH_BITS - bucket_bits)
    rows = df.withColumn("_key", key_text).withColumn("_h", keyed_hash(seed, F.col("_key")))
    rows = rows.withColumn("_bucket", F.floor(F.col("_h") / F.lit(shift)).cast("long"))
    per_bucket = rows.groupBy(stratum, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(stratum).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_before", F.coalesce(F.sum("_c").over(running), F.lit(0)))
    per_bucket = per_bucket.join(quotas, stratum, "left").select(
        stratum, "_bucket", "_before", F.coalesce("quota", F.lit(0)).alias("_quota"))
    per_bucket, _ = bounded_broadcast(per_bucket)
    rows = rows.join(per_bucket, [stratum, "_bucket"], "inner")
    within = Window.partitionBy(stratum, "_bucket").orderBy("_h", "_key")
    rows = rows.withColumn("_selected", F.col("_before") + F.row_number().over(within)
                           <= F.col("_quota"))
    return rows.drop("_key", "_h", "_bucket", "_before", "_quota")


def stratified_split(df: DataFrame, stratum: str = "borough", key_cols=KEY_COLUMNS,
                     test_fraction: float = TEST_FRACTION, seed: str = SPLIT_SEED) -> DataFrame:
    """Add ``split`` ('train'/'test') with exact per-stratum test quotas.

    NULL strata are compared as their own stratum (join keys are NULL-safe here).
    """
    strat = F.coalesce(F.col(stratum), F.lit("\u0000"))
    marked = df.withColumn("_stratum", strat)
    counts = marked.groupBy("_stratum").agg(F.count(F.lit(1)).alias("n_s"))
    quotas = stratum_quotas(counts, "_stratum", test_fraction)
    flagged = first_by_hash(marked, "_stratum", row_key(*key_cols), seed, quotas)
    return flagged.withColumn("split", F.when(F.col("_selected"), "test").otherwise("train")) \
        .drop("_selected", "_stratum")


def grouped_split(df: DataFrame, group: str = "census_tract",
                  test_fraction: float = TEST_FRACTION, seed: str = SPLIT_SEED) -> DataFrame:
    """Add ``split`` so that whole groups (tracts) fall on one side.

    The ``ceil(fraction * G)`` groups with the smallest keyed hash (ties by
    group text) are 'test'. The group table is one row per tract, so it is
    broadcast back to the rows after a size check.
    """
    # Rows without a group are one group and share a side.
    key = F.coalesce(F.col(group).cast("string"), F.lit("\u0000"))
    groups = df.select(key.alias("_group")).distinct().withColumn("_all", F.lit(1))
    counts = groups.groupBy("_all").agg(F.count(F.lit(1)).alias("n_s"))
    quotas = stratum_quotas(counts, "_all", test_fraction)
    flagged = first_by_hash(groups, "_all", F.col("_group"), seed, quotas)
    sides = flagged.select("_group", F.when(F.col("_selected"), "test").otherwise("train")
                           .alias("split"))
    sides, _ = bounded_broadcast(sides)
    return df.join(sides, key == F.col("_group"), "left").drop("_group")


def assign_folds(df: DataFrame, k: int = 5, key: Column | None = None,
                 seed: str = FOLD_SEED) -> DataFrame:
    """Add ``fold`` in 0..k-1 from a keyed hash of the row key (or of ``key``)."""
    key = key if key is not None else row_key(*KEY_COLUMNS)
    return df.withColumn("fold", F.pmod(keyed_hash(seed, key), F.lit(k)).cast("int"))


def save_split(df: DataFrame, path: str) -> None:
    """Persist both sides as one keyed Parquet dataset partitioned by ``split``."""
    df.write.mode("overwrite").partitionBy("split").parquet(path)


def load_split(spark: SparkSession, path: str, columns: list[str] | None = None,
               split: str | None = None) -> DataFrame:
    """Reload a saved split (optionally one side, pruned to its folder)."""
    df = spark.read.parquet(path)
    if split is not None:
        df = df.where(F.col("split") == split)
    return df.select(*columns) if columns else df
