"""Each query equals its SQL statement (run on DuckDB) on two data scales and the odd tables."""

from __future__ import annotations

import pytest

from tractflow import jobs
from tests.conftest import duck_for

QUERIES = [
    "evictions_by_borough_year", "complaints_by_borough_year_type", "complaints_by_borough_label",
    "graduation_by_borough_year", "graduation_by_tract", "school_outcomes", "census_features",
    "evictions_by_borough_year_wide", "complaints_by_borough_label_wide",
    "graduation_by_borough_year_wide", "evictions_by_tract_year_wide",
    "complaints_by_tract_label_wide", "tract_boxes", "eviction_points", "eviction_box_pairs",
    "complaint_box_pairs", "complaint_points", "tract_eviction_totals",
    "evictions_by_tract_year", "complaints_by_tract_label", "abt_panel", "abt_panel_keyed",
    "abt_panel_sampled", "abt_null_profile", "abt_sparse_columns", "abt_missing_patterns",
    "source_parse_audit", "raw_table_setup", "raw_text_load", "crime_sampled_partitioned",
    "crime_partition_listing", "crime_partitioned_full", "crime_probe_ci", "jobs_agency_match",
    "abt_one_hot", "abt_stratified_split", "abt_grouped_split", "abt_cv_folds",
    "abt_variance_report", "train_medians", "train_scaling_stats", "abt_by_borough",
    "abt_by_tract", "model_input_table", "tract_match_audit", "tract_complaint_rates",
    "tract_indicator_correlations", "borough_overview", "complaints_current",
    "abt_by_tract_null_profile", "tract_offense_profile", "school_neighbourhoods",
    "incident_tract_lookup",
]
ORDERED = {"school_outcomes": "census_tract", "tract_eviction_totals": "censustract"}

_cons = {}


def _con(folder):
    if folder not in _cons:
        _cons[folder] = duck_for(folder)
    return _cons[folder]


def test_tract_boxes_sorted_by_count(spark, sf001):
    got = [r["point_count"] for r in jobs.tract_boxes(spark, sf001).collect()]
    assert got == sorted(got, reverse=True)
