"""Incremental yearly counts: the borough and tract aggregates kept current as records arrive.

Records are read with Structured Streaming from a folder of Parquet files
in arrival order. The same column logic as the batch queries groups them;
the running counts live in the state store (one entry per group, so state
is bounded by boroughs x years x categories, or tracts x labels, however
many records arrive). No watermark is set, so no late record is ever
dropped: a complaint reported years after it happened still counts.

Each micro-batch writes the current counts to a folder of its own, so readers
always find a complete table. The sink
is idempotent per batch, and source offsets and state are checkpointed, so
a stopped job resumes where it left off without losing or double counting
records. A file is read once; if one that was read is replaced or removed, all
files are counted again from the start (``state_folder``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tractflow.functions.parsing import parse_number, parse_us_date, year_label
from tractflow.operators.spatial import bounding_boxes, point_in_box_join
from tractflow.plans.aggregates import LABEL_FIRST_YEAR


def read_stream(spark: SparkSession, folder: str, schema: StructType,
                file_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream of records from Parquet files in ``folder`` (optionally a glob of names)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def state_folder(spark: SparkSession, base: str, sources: list[str]) -> str:
    """Folder under ``base`` for the state and counts of a stream that fits the files in ``sources`` as they are.

    Paths, sizes and times of the files are recorded. As long as every recorded file is unchanged the
    folder stays the same and only new files are read; else a new folder is taken.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(sources)
             .select("path", "length", "modificationTime"))
    schema, same = StructType([*files.schema.fields, StructField("run", LongType())]), files.columns
    try:
        seen = spark.read.schema(schema).parquet(f"{base}/files")
        run = seen.agg(F.max("run")).first()[0] or 0
    except AnalysisException:  # the stream's first run
        seen, run = spark.createDataFrame([], schema), 0
    seen = seen.where(F.col("run") == run).select(*same)
    if seen.join(files, same, "left_anti").limit(1).count():
        new, run = files, run + 1
    else:
        new = files.join(seen, same, "left_anti")
    new.withColumn("run", F.lit(run).cast("long")).write.mode("append").parquet(f"{base}/files")
    return f"{base}/run={run}"


def run_counts(counts: DataFrame, table_path: str, checkpoint: str,
               until_caught_up: bool = True):
    """Run a streaming aggregate, writing the full current counts under ``table_path``.

    With ``until_caught_up`` the query processes everything available and
    stops (``availableNow``); otherwise it keeps running and the handle is
    returned.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def current_counts(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """The counts of the last published batch; fails if no record file was ever found."""
    batches = spark.read.schema(f"{schema}, batch long").parquet(table_path)
    last = batches.agg(F.max("batch")).first()[0]
    return batches.where(F.col("batch") == F.lit(last)).drop("batch")


def complaint_label_rows(crime: DataFrame, first_year: int = LABEL_FIRST_YEAR) -> DataFrame:
    """Per-record coordinates and year-category label, without aggregating (stream-safe)."""
    year = F.year(parse_us_date("cmplnt_fr_dt"))
    rows = crime.select(parse_number("latitude").alias("latitude"),
                        parse_number("longitude").alias("longitude"),
                        year.alias("_year"), "law_cat_cd")
    rows = rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                      & (F.col("_year") >= first_year))
    return rows.select("latitude", "longitude", year_label("_year", "law_cat_cd").alias("label"))


def tract_label_counts(crime_stream: DataFrame, blocks: DataFrame) -> DataFrame:
    """Streaming complaints per (tract, label): each record joins the fixed tract boxes.

    The boxes are a static table broadcast to every task (after a size
    check), so records are matched where they are read and only the per-group
    counts are shuffled.
    """
    pairs = point_in_box_join(complaint_label_rows(crime_stream), bounding_boxes(blocks))
    return pairs.groupBy("census_tract", F.col("label").alias("year")).agg(
        F.count(F.lit(1)).alias("annual_complaints_x_census_tract"))
