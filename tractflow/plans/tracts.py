"""Tract-level counts from coordinates: tract boxes, event points and the range join.

A tract is approximated by the bounding box of its sampled block
coordinates. Events are collapsed to distinct coordinates first, then matched
to every box holding them (edges included): a point in two overlapping boxes
counts in both, a point in none is lost, so tract totals need not add up to
the event count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractflow.functions.parsing import parse_number, parse_us_date, year_label
from tractflow.operators.nearest import closest, distance_m, nearest_places
from tractflow.operators.relational import bounded_broadcast
from tractflow.operators.spatial import (
    bounding_boxes, boxes_of_points, count_in_boxes, count_points, point_in_box_join,
)
from tractflow.plans.aggregates import LABEL_FIRST_YEAR
from tractflow.session import cut_lineage
from tractflow.sources.schemas import CENSUS_MEASURES


def tract_boxes(blocks: DataFrame) -> DataFrame:
    """Every tract prefix of the block codes with its point count and box, largest first."""
    return bounding_boxes(blocks).orderBy(F.col("point_count").desc())


def eviction_points(evictions: DataFrame) -> DataFrame:
    """Distinct eviction coordinates with the number of evictions at each."""
    return count_points(evictions, name="eviction_count")


def eviction_box_pairs(blocks: DataFrame, evictions: DataFrame) -> DataFrame:
    """(tract, point) pairs where a distinct eviction coordinate lies in the tract box."""
    pairs = point_in_box_join(eviction_points(evictions), bounding_boxes(blocks))
    return pairs.select("census_tract", "latitude", "longitude", "eviction_count")


def complaint_box_pairs(blocks: DataFrame, crime: DataFrame) -> DataFrame:
    """(tract, point) pairs for distinct complaint coordinates, all dates included.

    Complaint coordinates are heavily skewed (one station coordinate can hold
    a large share of a precinct); collapsing to distinct points first makes
    that coordinate a single join row.
    """
    points = count_points(crime, name="complaint_count")
    pairs = point_in_box_join(points, bounding_boxes(blocks))
    return pairs.select("census_tract", "latitude", "longitude", "complaint_count")


_TOTALS_MEASURES = [c for c in CENSUS_MEASURES
                    if c not in ("incomeerr", "incomepercap", "incomepercaperr")]


def tract_eviction_totals(census: DataFrame, blocks: DataFrame,
                          evictions: DataFrame) -> DataFrame:
    """Each census tract with its all-years eviction count inside its box.

    ``blockCode`` holds the tract id when the box matched at least one point;
    both it and the count are NULL otherwise.
    """
    totals = count_in_boxes(eviction_box_pairs(blocks, evictions), "eviction_count",
                            name="eviction_count_x_lat_long")
    totals = totals.withColumnRenamed("census_tract", "blockCode")
    joined = census.join(totals, census["censustract"] == totals["blockCode"], "left")
    return joined.select("censustract", "borough", *_TOTALS_MEASURES, "blockCode",
                         "eviction_count_x_lat_long").orderBy("censustract")


def evictions_by_tract_year(blocks: DataFrame, evictions: DataFrame) -> DataFrame:
    """Evictions per (tract, calendar year) from coordinates inside tract boxes."""
    dated = evictions.withColumn("year", F.year(parse_us_date("executed_date")))
    dated = dated.where(F.col("year").isNotNull())
    points = count_points(dated, by=["year"], name="eviction_count")
    pairs = point_in_box_join(points, bounding_boxes(blocks))
    return count_in_boxes(pairs, "eviction_count", by=["year"],
                          name="annual_evictions_x_census_tract")


def complaint_points(crime: DataFrame, first_year: int = LABEL_FIRST_YEAR) -> DataFrame:
    """Distinct (coordinate, year-category label) of complaints from ``first_year`` on."""
    dated = crime.withColumn("_year", F.year(parse_us_date("cmplnt_fr_dt")))
    dated = dated.where(F.col("_year") >= first_year)
    return count_points(dated, by=[year_label("_year", "law_cat_cd").alias("label")],
                        name="complaint_count")


def complaints_by_tract_label(blocks: DataFrame, crime: DataFrame,
                              first_year: int = LABEL_FIRST_YEAR) -> DataFrame:
    """Complaints per (tract, ``'<year> - <category>'`` label) from coordinates in boxes."""
    pairs = point_in_box_join(complaint_points(crime, first_year), bounding_boxes(blocks))
    counts = count_in_boxes(pairs, "complaint_count", by=["label"],
                            name="annual_complaints_x_census_tract")
    return counts.withColumnRenamed("label", "year")


def incident_points(crime: DataFrame, evictions: DataFrame) -> DataFrame:
    """Distinct coordinates on the globe with the complaints and the evictions recorded there."""
    def located(df: DataFrame, complaints: int, evicted: int) -> DataFrame:
        return df.select(parse_number("latitude").alias("latitude"), parse_number("longitude").alias("longitude"),
                         F.lit(complaints).alias("complaints"), F.lit(evicted).alias("evictions"))

    rows = located(crime, 1, 0).unionByName(located(evictions, 0, 1))
    on_globe = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    return rows.where(on_globe).groupBy("latitude", "longitude").agg(
        F.sum("complaints").alias("complaints"), F.sum("evictions").alias("evictions"))


def incident_tract_lookup(blocks: DataFrame, crime: DataFrame, evictions: DataFrame) -> DataFrame:
    """Every incident coordinate placed in one tract: that of the nearest block coordinate.

    Only tracts whose boxes hold the point compete, or all tracts if none does, so a point between boxes isn't
    lost and one in several boxes isn't counted twice.
    """
    known = blocks.where(~F.isnan("latitude") & ~F.isnan("longitude")).select(
        F.substring("blockCode", 1, 11).alias("census_tract"), "latitude", "longitude").distinct()
    points = cut_lineage(incident_points(crime, evictions))
    boxed = cut_lineage(boxes_of_points(points, bounding_boxes(blocks)).withColumn("boxes", F.size("census_tracts")))
    names = [*points.columns, "boxes"]
    own, _ = bounded_broadcast(known.select("census_tract", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon")))
    held = boxed.select(*names, F.explode("census_tracts").alias("census_tract")).join(own, "census_tract").withColumn(
        "distance_m", distance_m(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon")))
    outside = nearest_places(boxed.where(F.col("boxes") == 0).select(*names), known, "census_tract")
    return closest(held, names, "census_tract").unionByName(outside).select(
        "latitude", "longitude", "census_tract", "boxes", "distance_m", "complaints", "evictions")
