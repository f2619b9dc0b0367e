"""Keyed sampling: repeatable, whole complaint numbers, estimates within the stated error."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tractflow.operators.sampling import keyed_sample
from tractflow.plans import aggregates
from tractflow.sources.tables import read_source


def test_sample_keeps_whole_keys_and_ignores_partitioning(spark, odd):
    crime = read_source(spark, odd, "crime")
    a = keyed_sample(crime, "cmplnt_num", 0.02).select("cmplnt_num").distinct()
    b = keyed_sample(crime.repartition(7), "cmplnt_num", 0.02).select("cmplnt_num").distinct()
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    kept = set(r[0] for r in a.collect())
    per_key = (keyed_sample(crime, "cmplnt_num", 0.02).groupBy("cmplnt_num").count()
               .join(crime.groupBy("cmplnt_num").count().withColumnRenamed("count", "all"),
                     "cmplnt_num"))
    assert per_key.where(F.col("count") != F.col("all")).count() == 0
    assert 0 < len(kept) < crime.select("cmplnt_num").distinct().count()


def test_sampled_estimates_within_error(spark, sf001):
    crime = read_source(spark, sf001, "crime")
    est = {tuple(r[:3]): r[3] for r in
           aggregates.complaints_by_borough_year_type_sampled(crime).collect()}
    true = {tuple(r[:3]): r[3] for r in
            aggregates.complaints_by_borough_year_type(crime).collect()}
    assert set(est) <= set(true)
    for key, c in true.items():
        assert abs(est.get(key, 0) - c) <= 5 * math.sqrt(50 * c) + 50, (key, c, est.get(key))
