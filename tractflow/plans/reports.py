"""Reports that set the sources side by side: rates, correlations, a borough overview and a check of the tract boxes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractflow.functions.parsing import parse_integer, parse_number, parse_us_date
from tractflow.operators.relational import enrich
from tractflow.operators.spatial import (
    bounding_boxes, boxes_of_points, count_in_boxes, count_points, point_in_box_join,
)
from tractflow.plans import aggregates, tracts
from tractflow.session import cut_lineage
from tractflow.sources.schemas import CENSUS_MEASURES

#: County part of a tract id, by borough.
COUNTY_CODES = {"bronx": "005", "brooklyn": "047", "manhattan": "061", "queens": "081", "staten island": "085"}
STATE_CODE = "36"


def per_1000(count: Column, population: Column) -> Column:
    """``count`` per 1,000 residents; NULL without residents."""
    return F.when(population > 0, count * F.lit(1000.0) / population)


def tract_complaint_rates(census: DataFrame, blocks: DataFrame, crime: DataFrame) -> DataFrame:
    """Complaints per 1,000 residents for each census tract and year-category label with a complaint."""
    counts = tracts.complaints_by_tract_label(blocks, crime)
    people = census.select(F.col("censustract").alias("census_tract"), "totalpop")
    return counts.join(people, "census_tract").select(
        "census_tract", "year", "annual_complaints_x_census_tract", "totalpop",
        per_1000(F.col("annual_complaints_x_census_tract"), F.col("totalpop")).alias("complaints_per_1000"))


def tract_rates(census: DataFrame, blocks: DataFrame, crime: DataFrame, evictions: DataFrame) -> DataFrame:
    """Census measures of every inhabited tract that has a box, with its complaint and eviction rates."""
    complaints = (tracts.complaints_by_tract_label(blocks, crime).groupBy("census_tract")
                  .agg(F.sum("annual_complaints_x_census_tract").alias("complaints")))
    evicted = tracts.eviction_box_pairs(blocks, evictions).groupBy("census_tract").agg(F.sum("eviction_count").alias("evictions"))
    boxed = bounding_boxes(blocks).select("census_tract")
    people = census.where(F.col("totalpop") > 0).withColumnRenamed("censustract", "census_tract")
    joined = enrich(people, [(boxed, "census_tract", "inner"), (complaints, "census_tract", "left"),
                             (evicted, "census_tract", "left")])
    rates = [per_1000(F.coalesce(F.col(c), F.lit(0)), F.col("totalpop")).alias(f"{c}_per_1000") for c in ("complaints", "evictions")]
    return joined.select("census_tract", *CENSUS_MEASURES, *rates)


def tract_indicator_correlations(rates: DataFrame) -> DataFrame:
    """Pearson correlation of every census measure with both rates, all from one pass over the tracts.

    ``tracts`` counts those whose measure is known. Without two of them, or if one side is
    constant, the correlation is NULL.
    """
    found = []
    for measure in CENSUS_MEASURES:
        value = F.col(measure).cast("double")
        value = F.when(~F.isnan(value), value)
        for indicator in ("complaints_per_1000", "evictions_per_1000"):
            other = F.when(value.isNotNull(), F.col(indicator))
            varies = (F.min(value) < F.max(value)) & (F.min(other) < F.max(other))
            r = F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr(value, other))))
            found.append(F.struct(F.lit(measure).alias("measure"), F.lit(indicator).alias("indicator"),
                                  F.count(value).alias("tracts"), r.alias("correlation")))
    return rates.agg(F.array(*found).alias("found")).select(F.explode("found").alias("r")).select("r.*")


def tract_offense_profile(blocks: DataFrame, crime: DataFrame) -> DataFrame:
    """Complaints per tract and offense against what the tract's and the offense's totals would suggest.

    ``excess`` is the difference in units of the square root of the expected number; ``excess_rank``
    orders a tract's offenses by it. Complaints without an offense are left out.
    """
    offense = F.upper(F.trim("ofns_desc"))
    named = (crime.withColumn("offense", offense).where(F.col("offense").isNotNull() & ~F.col("offense").isin("", "(NULL)"))
             .where(F.year(parse_us_date("cmplnt_fr_dt")) >= aggregates.LABEL_FIRST_YEAR))
    pairs = point_in_box_join(count_points(named, by=["offense"], name="n"), bounding_boxes(blocks))
    counts = cut_lineage(count_in_boxes(pairs, "n", by=["offense"], name="complaints"))
    by_offense = counts.groupBy("offense").agg(F.sum("complaints").alias("_offense"))
    everything = counts.agg(F.sum("complaints")).first()[0] or 1
    tract = Window.partitionBy("census_tract")
    expected = F.sum("complaints").over(tract) * F.col("_offense") / F.lit(everything)
    rows = counts.join(by_offense, "offense").withColumn("expected", expected)
    excess = (F.col("complaints") - F.col("expected")) / F.sqrt("expected")
    order = tract.orderBy(F.desc("excess"), "offense")
    return rows.withColumn("excess", excess).select("census_tract", "offense", "complaints", "expected", "excess",
                                                    F.row_number().over(order).alias("excess_rank"))


def own_tract(borough: Column, code: str) -> Column:
    """Tract id from a borough's name and a tract code of one to six digits; NULL for other values."""
    county = F.element_at(F.create_map(*[F.lit(x) for pair in COUNTY_CODES.items() for x in pair]), F.lower(borough))
    digits = F.when(F.col(code).rlike(r"^[0-9]{1,6}\z"), F.lpad(code, 6, "0"))
    return F.concat(F.lit(STATE_CODE), county, digits)


def school_neighbourhoods(schools: DataFrame, grads: DataFrame, census: DataFrame, rates: DataFrame) -> DataFrame:
    """Every high school's graduation and dropout shares beside child poverty and ``tract_rates`` of its tract.

    The shares add up the school's total cohorts of 2002 to 2006; repeated outcome rows count once.
    """
    fields = ["total_cohort", "total_grads_n", "dropped_out_n"]
    cohorts = grads.where((F.col("demographic") == "Total Cohort") & F.col("cohort").isin("2002", "2003", "2004", "2005", "2006"))
    numbers = cohorts.select("dbn", "cohort", *[parse_number(c).alias(c) for c in fields]).dropna(subset=fields).distinct()
    sums = numbers.groupBy("dbn").agg(*[F.sum(c).alias(c) for c in fields])
    share = lambda c: F.when(F.col("total_cohort") != 0, F.col(c) / F.col("total_cohort"))
    poverty = census.select(F.col("censustract").alias("census_tract"),
                            F.when(~F.isnan("childpoverty"), F.col("childpoverty")).alias("childpoverty"))
    rows = schools.select("dbn", "school_name", F.lower("borough").alias("borough"),
                          own_tract(F.col("borough"), "census_tract").alias("census_tract"))
    joined = enrich(rows, [(sums, "dbn", "left"), (poverty, "census_tract", "left"),
                           (rates.select("census_tract", "complaints_per_1000", "evictions_per_1000"), "census_tract", "left")])
    return joined.select("dbn", "school_name", "borough", "census_tract", share("total_grads_n").alias("graduation_share"),
                         share("dropped_out_n").alias("dropout_share"), "childpoverty", "complaints_per_1000", "evictions_per_1000")


def advertised_positions(postings: DataFrame) -> DataFrame:
    """Advertised positions per lower-cased place: what follows the last comma of the work location.

    A job's external and internal rows name the same positions and count once for each place, with the larger number.
    """
    place = F.lower(F.trim(F.element_at(F.split("work_location", ","), -1)))
    number = F.coalesce(parse_integer("num_of_positions"), F.lit(0))
    return (postings.where(F.col("work_location").isNotNull()).groupBy(place.alias("borough"), "job_id")
            .agg(F.max(number).alias("positions")).groupBy("borough").agg(F.sum("positions").alias("advertised_positions")))


def borough_overview(census: DataFrame, crime: DataFrame, evictions: DataFrame, grads: DataFrame, schools: DataFrame,
                     postings: DataFrame) -> DataFrame:
    """One row per borough: people, child poverty, complaint and eviction rates, graduation and advertised city jobs."""
    rate = F.when(~F.isnan("childpoverty"), F.col("childpoverty"))
    known = F.sum(F.when(rate.isNotNull(), F.col("totalpop")))
    people = census.groupBy(F.lower("borough").alias("borough")).agg(
        F.sum("totalpop").alias("population"), F.when(known > 0, F.sum(rate * F.col("totalpop")) / known).alias("child_poverty"))
    total = lambda df, column, name: df.groupBy("borough").agg(F.sum(column).alias(name))
    outcomes = aggregates.graduation_by_borough_year(grads, schools).groupBy("borough").agg(
        F.coalesce(F.sum("annual_grad_n"), F.lit(0.0)).alias("graduates"),
        F.coalesce(F.sum("annual_dropped_out_n"), F.lit(0.0)).alias("dropouts"))
    sides = [total(aggregates.complaints_by_borough_year_type(crime), "annual_complaint_counts", "complaints"),
             total(aggregates.evictions_by_borough_year(evictions), "annual_evictions_x_borough", "evictions"),
             outcomes, advertised_positions(postings)]
    joined = enrich(people, [(side, "borough", "left") for side in sides])
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    finished = F.col("graduates") + F.col("dropouts")
    return joined.select("borough", "population", "child_poverty",
                         per_1000(zero("complaints"), F.col("population")).alias("complaints_per_1000"),
                         per_1000(zero("evictions"), F.col("population")).alias("evictions_per_1000"),
                         F.when(finished != 0, F.col("graduates") / finished).alias("graduation_share"),
                         zero("advertised_positions").cast("long").alias("advertised_positions"))


def tract_match_audit(blocks: DataFrame, evictions: DataFrame) -> DataFrame:
    """Evictions per borough by how the tract boxes place them, against the tract recorded on each.

    An eviction is located if it has coordinates, a borough with a county code and a tract code of one to
    six digits. Evictions that agree in all of these are matched once, with their number.
    """
    places = evictions.select(F.lower("borough").alias("borough"), parse_number("latitude").alias("latitude"),
                              parse_number("longitude").alias("longitude"),
                              own_tract(F.col("borough"), "census_tract").alias("own_tract"))
    places = places.groupBy(*places.columns).agg(F.count(F.lit(1)).alias("n"))
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("own_tract").isNotNull()
    boxed = boxes_of_points(places.where(located), bounding_boxes(blocks))
    own, boxes = F.array_contains("census_tracts", F.col("own_tract")), F.size("census_tracts")
    kind = (F.when(own & (boxes == 1), "own_box_only").when(own, "own_and_other_boxes")
            .when(boxes > 0, "other_boxes_only").otherwise("no_box"))
    rows = boxed.select("borough", "n", kind.alias("kind")).unionByName(
        places.where(~located).select("borough", "n", F.lit("not_located").alias("kind")))
    kinds = ["not_located", "own_box_only", "own_and_other_boxes", "other_boxes_only", "no_box"]
    return rows.groupBy("borough").agg(F.sum("n").alias("evictions"), *[
        F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(k) for k in kinds])
