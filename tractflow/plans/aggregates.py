"""Yearly aggregates per borough and school tract, and the census feature table.

Each source covers a different period, so years are expressed relative to a
per-source anchor year (relative year 0 is the anchor): evictions 2018-2022
(anchor 2022), complaints 2017-2021 (anchor 2021), graduation cohorts
2002-2006 (anchor 2006). Borough names are lower-cased to one join key, and a
blank borough becomes NULL, which forms its own group but never joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractflow.functions.parsing import (
    area_key, blank_to_null, parse_integer, parse_us_date, relative_year, year_label,
)
from tractflow.operators.relational import count_by, drop_sentinels, filter_years, sum_by
from tractflow.operators.sampling import keyed_sample
from tractflow.sources.schemas import CENSUS_MEASURES

EVICTION_YEARS = (2018, 2022)
EVICTION_ANCHOR = 2022
COMPLAINT_YEARS = (2017, 2021)
COMPLAINT_ANCHOR = 2021
LABEL_FIRST_YEAR = 2017
COHORTS = (2002, 2006)
COHORT_ANCHOR = 2006
# Values that mark a suppressed count and a non-standard cohort in outcome rows.
SUPPRESSED = "s"
AUGUST_COHORT = "2006 Aug"


def evictions_by_borough_year(evictions: DataFrame, years=EVICTION_YEARS,
                              anchor: int = EVICTION_ANCHOR) -> DataFrame:
    """Evictions per (borough, relative year) for executed dates within ``years``."""
    year = F.year(parse_us_date("executed_date"))
    rows = evictions.select(area_key("borough").alias("borough"), year.alias("year"))
    rows = rows.where(filter_years("year", *years))
    return count_by(rows, ["borough", relative_year("year", anchor).alias("relative_data_year")],
                    "annual_evictions_x_borough")


def complaints_by_borough_year_type(crime: DataFrame, years=COMPLAINT_YEARS,
                                    anchor: int = COMPLAINT_ANCHOR) -> DataFrame:
    """Complaints per (borough, relative year, offense category), every row counted."""
    year = F.year(parse_us_date("cmplnt_fr_dt"))
    rows = crime.select(area_key("borough").alias("borough"), year.alias("year"),
                        blank_to_null("law_cat_cd").alias("complaint_type"))
    rows = rows.where(filter_years("year", *years))
    return count_by(rows, ["borough", relative_year("year", anchor).alias("relative_data_year"),
                           "complaint_type"], "annual_complaint_counts")


def complaints_by_borough_label(crime: DataFrame, first_year: int = LABEL_FIRST_YEAR) -> DataFrame:
    """Complaints per (borough, ``'<year> - <category>'`` label) from ``first_year`` on."""
    year = F.year(parse_us_date("cmplnt_fr_dt"))
    rows = crime.select(area_key("borough").alias("borough"), year.alias("year"), "law_cat_cd")
    rows = rows.where(filter_years("year", first_year))
    return count_by(rows, ["borough", year_label("year", "law_cat_cd").alias("year_w_complaint")],
                    "annual_complaint_counts")


def _outcomes_with_schools(grads: DataFrame, schools: DataFrame) -> DataFrame:
    # The school directory is a small lookup table (one row per school), so
    # Spark broadcasts it by its file statistics; outcomes never shuffle.
    school_cols = schools.select("dbn", F.col("borough").alias("school_borough"),
                                 F.col("census_tract").alias("school_tract"))
    return drop_sentinels(grads, {"total_grads_n": [SUPPRESSED]}).join(school_cols, "dbn", "left")


def graduation_by_borough_year(grads: DataFrame, schools: DataFrame, cohorts=COHORTS,
                               anchor: int = COHORT_ANCHOR) -> DataFrame:
    """Graduates and dropouts summed per (school borough, relative cohort year).

    Sums run over every demographic row, so overlapping groups count twice;
    suppressed counts (``'s'``) are skipped, and a sum over nothing is NULL.
    """
    rows = _outcomes_with_schools(grads, schools)
    cohort = parse_integer("cohort")
    rows = rows.where((F.col("cohort") != AUGUST_COHORT)
                      & blank_to_null("school_borough").isNotNull()
                      & filter_years(cohort, *cohorts))
    return sum_by(rows, [area_key("school_borough").alias("borough"),
                         relative_year(cohort, anchor).alias("relative_data_year")],
                  {"annual_grad_n": "total_grads_n", "annual_dropped_out_n": "dropped_out_n"})


def graduation_by_tract(grads: DataFrame, schools: DataFrame) -> DataFrame:
    """Graduates and dropouts per school census tract over all cohorts.

    Outcomes of schools missing from the directory, or with a blank tract,
    fall into one NULL-tract group.
    """
    rows = _outcomes_with_schools(grads, schools)
    return sum_by(rows, [blank_to_null("school_tract").alias("census_tract")],
                  {"annual_grad_n": "total_grads_n", "annual_dropped_out_n": "dropped_out_n"})


def school_outcomes(grads: DataFrame, schools: DataFrame) -> DataFrame:
    """Outcome rows with their school's borough, tract and building, for located schools."""
    located = schools.where(blank_to_null("census_tract").isNotNull()).select(
        "dbn", "borough", "census_tract", "bin")
    rows = grads.select("dbn", "school_name", "cohort", "total_grads_n", "dropped_out_n")
    return rows.join(located, "dbn", "inner").orderBy(F.col("census_tract").asc_nulls_last())


def census_features(census: DataFrame, labelled: bool = True) -> DataFrame:
    """Tracts with a known child-poverty label (or all tracts): id, lower-cased borough and 33 measures."""
    label = F.col("childpoverty")
    rows = census.where(label.isNotNull() & ~F.isnan(label)) if labelled else census
    return rows.select(
        F.col("censustract").alias("census_tract"), F.lower("borough").alias("borough"),
        *CENSUS_MEASURES)


def complaints_by_borough_year_type_sampled(crime: DataFrame, fraction: float = 0.02,
                                            seed: str = "0") -> DataFrame:
    """Complaint counts per (borough, relative year, category) estimated from a keyed sample.

    Each complaint number is kept with probability ``fraction`` (a keyed hash,
    so repeats of a number stay together) and group counts are scaled by
    ``1 / fraction``. For a group of true size c the estimate's standard
    error is about ``sqrt(c / fraction)``; groups with no sampled row are
    absent (estimate 0).
    """
    counts = complaints_by_borough_year_type(keyed_sample(crime, "cmplnt_num", fraction, seed))
    return counts.select("borough", "relative_data_year", "complaint_type",
                         F.round(F.col("annual_complaint_counts") / F.lit(fraction))
                         .cast("long").alias("estimated_count"))
