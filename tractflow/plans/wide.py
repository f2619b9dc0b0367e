"""Wide (pivoted) forms of the yearly aggregates: one row per area, one column per period.

The pivot values are fixed lists, so the output schema is known before any
data is read and no discovery job runs. Missing cells are 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tractflow.operators.relational import pivot_sum
from tractflow.plans import aggregates, tracts

RELATIVE_YEARS = [-4, -3, -2, -1, 0]
# Offense categories of complaint records, in text order.
CATEGORIES = ["FELONY", "MISDEMEANOR", "VIOLATION"]
LABEL_YEARS = list(range(2017, 2023))
EVICTION_TRACT_YEARS = list(range(2017, 2024))


def year_category_labels(years=LABEL_YEARS, categories=CATEGORIES) -> list[str]:
    """``'<year> - <category>'`` labels, years ascending, categories in text order."""
    return [f"{y} - {c}" for y in years for c in categories]


def _label_name(measure: str, label: str) -> str:
    return f"{measure}_{label.replace(' - ', '_')}"


def evictions_by_borough_year_wide(evictions: DataFrame) -> DataFrame:
    long = aggregates.evictions_by_borough_year(evictions)
    return pivot_sum(long, "borough", "relative_data_year", RELATIVE_YEARS,
                     {"annual_evictions_x_borough": "annual_evictions_x_borough"})


def complaints_by_borough_label_wide(crime: DataFrame) -> DataFrame:
    long = aggregates.complaints_by_borough_label(crime)
    return pivot_sum(long, "borough", "year_w_complaint", year_category_labels(),
                     {"annual_complaint_counts": "annual_complaint_counts"}, name=_label_name)


def graduation_by_borough_year_wide(grads: DataFrame, schools: DataFrame) -> DataFrame:
    long = aggregates.graduation_by_borough_year(grads, schools)
    return pivot_sum(long, "borough", "relative_data_year", RELATIVE_YEARS,
                     {"annual_grad_n": "annual_grad_n",
                      "annual_dropped_out_n": "annual_dropped_out_n"}, fill=0.0)


def evictions_by_tract_year_wide(blocks: DataFrame, evictions: DataFrame) -> DataFrame:
    long = tracts.evictions_by_tract_year(blocks, evictions)
    return pivot_sum(long, "census_tract", "year", EVICTION_TRACT_YEARS,
                     {"annual_evictions_x_census_tract": "annual_evictions_x_census_tract"})


def complaints_by_tract_label_wide(blocks: DataFrame, crime: DataFrame) -> DataFrame:
    long = tracts.complaints_by_tract_label(blocks, crime)
    return pivot_sum(long, "census_tract", "year", year_category_labels(),
                     {"annual_complaints_x_census_tract": "annual_complaints_x_census_tract"},
                     name=_label_name)
