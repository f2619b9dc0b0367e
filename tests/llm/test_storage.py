"""Disk that written steps and the near-copy filter need."""

from __future__ import annotations

from pyspark.sql import functions as F

from tractflow.llm import ngram_join
from tractflow.llm.storage import CLEANUP, stored


def test_stored_table_is_written_with_shuffle_cleanup_and_restores_the_setting(spark):
    seen, before = [], spark.conf.get(CLEANUP, None)
    frame = spark.range(20).groupBy((F.col("id") % 3).alias("k")).count()
    write = type(frame.write).parquet

    def watched(self, *args, **kwargs):
        seen.append(spark.conf.get(CLEANUP))
        return write(self, *args, **kwargs)

    type(frame.write).parquet = watched
    try:
        assert sorted(r["count"] for r in stored(frame, "counts").collect()) == [6, 7, 7]
    finally:
        type(frame.write).parquet = write
    assert seen == ["true"] and spark.conf.get(CLEANUP, None) == before


def test_texts_travel_once_when_near_copies_are_removed(spark, capsys):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (None, "x y"), (None, None)],
                                 "doc_id long, text string")
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in names:  # as on tables too large to broadcast
        spark.conf.set(name, "-1")
    try:
        kept = ngram_join.keep_one_of_each(docs)
        kept.explain()
        assert sorted(map(tuple, kept.collect()), key=str) == [(1, "a b c d e f"), (None, "x y"), (None, None)]
    finally:
        for name in names:
            spark.conf.unset(name)
    above_the_join = capsys.readouterr().out.split("SortMergeJoin")[0]
    assert "Aggregate" in above_the_join and "Exchange" not in above_the_join
