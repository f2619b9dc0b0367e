"""The current version of every complaint, kept up to date batch by batch.

A complaint number may come again with a later report date. The state holds, for each number, the raw record
of its latest version and how many records it had. Both can be merged in any order, so a batch
is reduced to one row per number before it meets the state, and several batches give what one would.
Each batch writes a new generation of the state and moves the table to it; readers of the
earlier generation aren't disturbed.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractflow.functions.parsing import blank_to_null, parse_number, parse_us_date
from tractflow.session import cut_lineage
from tractflow.sources.schemas import SOURCES
from tractflow.sources.tables import register_table

COLUMNS = [f.name for f in SOURCES["crime"].fields]
DATES = ["cmplnt_fr_dt", "cmplnt_to_dt", "rpt_dt"]
NUMBERS = ["latitude", "longitude"]
#: Repeated complaint numbers that are broadcast, as hashes of 8 bytes.
REPEATED_NUMBERS = 4_000_000


def typed(name: str) -> Column:
    """A raw complaint field as a date, a number or text; blank and unreadable values are NULL."""
    return (parse_us_date if name in DATES else parse_number if name in NUMBERS else blank_to_null)(name).alias(name)


def latest_versions(records: DataFrame) -> DataFrame:
    """One raw record per complaint number and the sum of ``versions``.

    The latest report date wins, an unreadable one loses; of equals the record with the greatest raw values does.
    Only records whose number comes again are sent around and compared, unless there are too many such numbers.
    """
    records = records.select(*COLUMNS, "versions").withColumn("_number", F.xxhash64("cmplnt_num"))
    repeated = cut_lineage(records.groupBy("_number").count().where("count > 1").select("_number"))
    if repeated.count() > REPEATED_NUMBERS:
        return merged_versions(records)
    again = F.broadcast(repeated)
    return (records.join(again, "_number", "left_anti").select(*COLUMNS, "versions")
            .unionByName(merged_versions(records.join(again, "_number", "left_semi"))))


def merged_versions(records: DataFrame) -> DataFrame:
    """``latest_versions`` by comparing all records of each number."""
    order = F.struct(parse_us_date("rpt_dt").alias("reported"), F.struct(*COLUMNS).alias("record"))
    return (records.groupBy("cmplnt_num").agg(F.max(order).alias("latest"), F.sum("versions").alias("versions"))
            .select("latest.record.*", "versions"))


def unreadable(records: DataFrame) -> DataFrame:
    """Records with text in a date or coordinate field that can't be read, and the names of those fields."""
    bad = [F.when(blank_to_null(c).isNotNull() & typed(c).isNull(), F.lit(c)) for c in DATES + NUMBERS]
    return records.withColumn("unreadable", F.array_compact(F.array(*bad))).where(F.size("unreadable") > 0)


class CurrentComplaints:
    """A table of current complaints and one of records to review, in a folder and under names of their own."""

    def __init__(self, spark: SparkSession, path: str, table: str) -> None:
        self.spark, self.path, self.table, self.state = spark, f"{path}/{uuid.uuid4().hex}", table, None
        self.batches = 0

    def take_in(self, records: DataFrame) -> None:
        """Update both tables with a batch of raw complaint records."""
        new = latest_versions(records.select(*COLUMNS, F.lit(1).cast("long").alias("versions")))
        merged = new if self.state is None else latest_versions(self.state.unionByName(new))
        place = f"{self.path}/state/{self.batches:06}"
        merged.write.parquet(place)
        self.state = self.spark.read.schema(merged.schema).parquet(place)
        current = f"{self.path}/current/{self.batches:06}"
        result = self.state.select(*[typed(c) for c in COLUMNS], "versions")
        result.write.parquet(current)
        register_table(self.spark, "default", self.table, result.schema, current, fmt="parquet")
        review = unreadable(records)
        review.write.parquet(f"{self.path}/review/batch={self.batches:06}")
        register_table(self.spark, "default", f"{self.table}_review", review.schema, f"{self.path}/review/*", fmt="parquet")
        self.batches += 1

    def current(self) -> DataFrame:
        return self.spark.table(self.table)

    def review(self) -> DataFrame:
        return self.spark.table(f"{self.table}_review")


def complaints_current(spark: SparkSession, crime: DataFrame, path: str, table: str, from_year: int = 2022) -> DataFrame:
    """Current complaints after two batches: records reported before ``from_year`` or undated, then the later ones."""
    late = F.coalesce(F.year(parse_us_date("rpt_dt")) >= from_year, F.lit(False))
    complaints = CurrentComplaints(spark, path, table)
    for batch in (crime.where(~late), crime.where(late)):
        complaints.take_in(batch)
    return complaints.current()
