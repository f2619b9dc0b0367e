"""Streaming counts: final results equal the batch queries, and a stopped run resumes exactly."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tractflow import jobs
from tractflow.plans import aggregates, expected_sql, tracts
from tractflow.sources.schemas import SOURCES
from tractflow.sources.tables import read_source
from tractflow.streaming import counts as streaming
from tests.conftest import assert_same, duck_for


BOROUGH_COUNTS = ("borough string, relative_data_year int, complaint_type string, "
                  "annual_complaint_counts long")


def test_stream_reads_a_folder_of_part_files_and_fails_without_files(spark, odd, tmp_path):
    read_source(spark, odd, "evictions").repartition(3).write.parquet(f"{tmp_path}/evictions.parquet")
    got = jobs.evictions_by_borough_year_stream(spark, str(tmp_path))
    assert _rows(got) == _rows(aggregates.evictions_by_borough_year(read_source(spark, odd, "evictions")))
    with pytest.raises(Exception):
        jobs.complaints_by_borough_year_type_stream(spark, str(tmp_path))


def test_stream_queries_equal_batch_sql(spark, odd):
    con = duck_for(odd)
    assert_same(jobs.complaints_by_borough_year_type_stream(spark, odd), con,
                expected_sql("complaints_by_borough_year_type"))
    assert_same(jobs.evictions_by_borough_year_stream(spark, odd), con,
                expected_sql("evictions_by_borough_year"))
    assert_same(jobs.complaints_by_tract_label_stream(spark, odd), con,
                expected_sql("complaints_by_tract_label"))


def test_replaced_files_are_counted_afresh(spark, odd, tmp_path):
    evictions, path = read_source(spark, odd, "evictions"), f"{tmp_path}/evictions.parquet"
    bronx = F.lower("borough") == "bronx"
    evictions.where(bronx).coalesce(1).write.parquet(path)
    few = _rows(jobs.evictions_by_borough_year_stream(spark, str(tmp_path)))
    evictions.where(~bronx).coalesce(1).write.mode("append").parquet(path)
    assert _rows(jobs.evictions_by_borough_year_stream(spark, str(tmp_path))) == _rows(aggregates.evictions_by_borough_year(evictions))
    evictions.where(bronx).coalesce(1).write.mode("overwrite").parquet(path)
    assert _rows(jobs.evictions_by_borough_year_stream(spark, str(tmp_path))) == few


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stopped_stream_resumes_without_loss_or_double_counting(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-")
    source = f"{work}/source"
    crime = read_source(spark, odd, "crime").withColumn("_part", F.pmod(F.xxhash64("cmplnt_num"), F.lit(3)))
    # Arrival in three files; the first run sees only the first file.
    for part in range(3):
        (crime.where(F.col("_part") == part).drop("_part").coalesce(1)
         .write.mode("overwrite").parquet(f"{work}/part{part}"))

    def arrive(part):
        df = spark.read.parquet(f"{work}/part{part}")
        df.coalesce(1).write.mode("append").parquet(source)

    def run():
        stream = streaming.read_stream(spark, source, SOURCES["crime"], files_per_batch=1)
        counts = aggregates.complaints_by_borough_year_type(stream)
        streaming.run_counts(counts, f"{work}/counts", f"{work}/checkpoint")
        return streaming.current_counts(spark, f"{work}/counts", BOROUGH_COUNTS)

    arrive(0)
    first = run()
    assert first.count() > 0
    arrive(1)
    arrive(2)
    final = run()
    again = run()  # nothing new: the published counts stay as they are
    expected = aggregates.complaints_by_borough_year_type(read_source(spark, odd, "crime"))
    assert _rows(final) == _rows(expected)
    assert _rows(again) == _rows(expected)


def test_tract_stream_matches_batch_counts(spark, sf001):
    got = jobs.complaints_by_tract_label_stream(spark, sf001)
    want = tracts.complaints_by_tract_label(read_source(spark, sf001, "census_block"),
                                            read_source(spark, sf001, "crime"))
    assert _rows(got) == _rows(want)


def test_tract_stream_resumes_across_arriving_files(spark, odd):
    work = tempfile.mkdtemp(prefix="tract-stream-")
    source = f"{work}/source"
    blocks = read_source(spark, odd, "census_block")
    crime = read_source(spark, odd, "crime")
    halves = crime.withColumn("_half", F.pmod(F.xxhash64("cmplnt_num", "rpt_dt"), F.lit(2)))

    def run():
        stream = streaming.read_stream(spark, source, SOURCES["crime"])
        counts = streaming.tract_label_counts(stream, blocks)
        streaming.run_counts(counts, f"{work}/counts", f"{work}/checkpoint")
        return streaming.current_counts(
            spark, f"{work}/counts", "census_tract string, year string, annual_complaints_x_census_tract long")

    for half in range(2):
        (halves.where(F.col("_half") == half).drop("_half").coalesce(1)
         .write.mode("append").parquet(source))
        got = run()
    want = tracts.complaints_by_tract_label(blocks, crime)
    assert _rows(got) == _rows(want)
