"""Intermediate tables in the folder that the cluster shares, and gapless numbering."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractflow.session import work_dir


#: Removes the shuffle files of a query at its end, instead of when the frame is no longer referenced.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that run in this block leave no shuffle files behind. Spark's setting is as before afterwards."""
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(CLEANUP) if before is None else spark.conf.set(CLEANUP, before)


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to the shared work folder and continue from the written table.

    What follows reads the table instead of repeating the work, also after an
    executor is lost. Each call takes a folder of its own. Shuffle files are removed once
    the table is written, so that disk holds those of one step only. ``compression`` is Parquet's codec,
    if not the session's.
    """
    path = f"{work_dir(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, key: str, spread: list[str], into: str, buckets: int = 256) -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps, in the new column ``into``.

    Rows of a key are dealt into hash buckets of ``spread``. Only a bucket's
    rows are sorted together, and each bucket starts where the buckets before
    it end, so a key that holds a third of all rows is still shared out.
    The rows are shuffled once, so they may carry whole documents.
    ``df`` is read twice and must give the same rows both times.
    """
    # A struct is never null, so null keys meet in a plain join, which keeps the window's partitions.
    rows = df.withColumn("_key", F.struct(key)).withColumn("_bucket", F.pmod(F.xxhash64(*spread), F.lit(buckets)))
    before = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("_key", "_bucket").count()
              .select("_key", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy("_key", "_bucket").orderBy(*spread)
    return (rows.withColumn("_row", F.row_number().over(within) - 1)
            .join(starts, ["_key", "_bucket"])
            .withColumn(into, F.col("_start") + F.col("_row"))
            .drop("_key", "_bucket", "_row", "_start"))
